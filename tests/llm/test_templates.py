"""Benchmark items in documents, as they are and with other names and numbers."""

from __future__ import annotations

import random
import time

from ledgerscope.llm.templates import drop_leaks, find_leaks

ITEM = "then Tom had 12 apples and gave 5 of them to Ann before Tom walked 3 km home with the other apples"
CHANGED = "then Bob had 40 apples and gave 7 of them to Eve before Bob walked 9 km home with the other apples"
MIXED = "then Bob had 40 apples and gave 7 of them to Eve before Jim walked 9 km home with the other apples"


def test_changed_questions_are_found(spark):
    noise = "some words that have nothing to do with any of it at all "
    rows = [(1, noise + ITEM, 0), (2, f"{noise} {CHANGED}, {noise}", 0), (3, noise * 3, 0), (4, None, 0), (5, "", 0), (6, noise + ITEM[:50], 0), (None, ITEM, 0), (7, "NO NO NO NO NO NO NO", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(10, ITEM), (11, None), (None, noise), (12, "ONE TWO THREE FOUR FIVE SIX"), (13, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.n_slots, r.n_changed) for r in find_leaks(docs, benchmark).collect()}
    assert got == {(1, 10): (7, 0), (2, 10): (7, 6), (None, 10): (7, 0)}
    assert sorted(r.doc_id for r in drop_leaks(docs, benchmark).collect()) == [3, 4, 5, 6, 7]
    assert find_leaks(docs.limit(0), benchmark).count() == 0 == find_leaks(docs, benchmark.limit(0)).count()


def test_clean_rows_stay_when_repeated(spark):
    rows = [(1, "clean words"), (1, "clean words"), (None, None), (None, None), (2, ITEM), (2, ITEM), (2, "clean words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, ITEM)], "item_id long, text string")
    assert sorted(map(str, drop_leaks(docs, benchmark).collect())) == sorted(map(str, docs.where("text is null or text = 'clean words'").collect()))


def test_letter_case_does_not_matter(spark):
    half = ITEM[:40].upper() + CHANGED[40:]
    docs = spark.createDataFrame([(1, ITEM.upper()), (2, ITEM.lower()), (3, half), (4, "OTHER WORDS IN CAPITALS " * 9)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, ITEM), (11, "SCHLIESSEN SIE DIE TÜR UND GEHEN")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.n_slots, r.n_changed) for r in find_leaks(docs, benchmark).collect()}
    assert got.keys() == {(1, 10), (2, 10), (3, 10)} and got[1, 10] == got[2, 10] == (4, 0)
    german = spark.createDataFrame([(5, "schließen Sie die Tür und gehen")], "doc_id long, text string")
    assert [r.item_id for r in find_leaks(german, benchmark).collect()] == [11]


def test_longer_names_and_edited_words(spark):
    longer = ITEM.replace("Tom", "Billy Ray").replace("Ann", "Mary Lou").replace("12", "12 000")
    short = "which of these small animals can live longest without any fresh water"
    rows = [(1, longer), (2, "so " + short.replace("live", "survive")), (3, "they say " + short[:45] + " in a cold and dark place under the ground")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, ITEM), (11, short)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.n_slots, r.n_changed) for r in find_leaks(docs, benchmark).collect()}
    assert got == {(1, 10): (7, 4), (2, 11): (0, 0)}


def test_inconsistent_slots_do_not_count(spark):
    docs = spark.createDataFrame([(1, CHANGED), (2, MIXED)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, ITEM)], "item_id long, text string")
    assert {r.doc_id for r in find_leaks(docs, benchmark, percent=80).collect()} == {1, 2}
    assert {r.doc_id for r in find_leaks(docs, benchmark, percent=90).collect()} == {1}


def test_planted_passages(spark, medium_dir, data_root):
    for folder in (medium_dir, f"{data_root}/sf0.1"):
        docs, benchmark = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "benchmark"))
        texts, items = ({r[0]: " ".join(r[1].split()).lower() for r in df.select(key, "text").collect()} for df, key in ((docs, "doc_id"), (benchmark, "item_id")))
        planted = {(d, i) for d, text in texts.items() for i, item in items.items() if item in text}
        found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
        assert planted and found == planted


def test_short_items_are_found_word_for_word(spark):
    items = {10: "Who wrote Hamlet?", 11: "Is London in England?", 12: "wrote Hamlet?", 13: "12 13 14", 14: ITEM}
    rows = [(1, "so who\nwrote HAMLET? he said"), (2, "Who wrote Macbeth?"), (3, "Is London in England?"), (None, "Who wrote Hamlet?"), (4, ""), (5, "a 12 13 14"), (6, ITEM)]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(1, 10), (None, 10), (3, 11), (5, 13), (6, 14)}
    assert sorted(r.doc_id for r in drop_leaks(docs, benchmark).collect()) == [2, 4]


def test_very_long_items(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklm", k=rng.randint(2, 9))) for _ in range(20_000)]
    changed = [w if i % 11 else "Other" for i, w in enumerate(words)]
    rows = [(1, "x y " + " ".join(words)), (2, " ".join(changed)), (3, " ".join(words[500:520])), (4, " ".join(rng.sample(words, 20_000)))]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(10, " ".join(words))], "item_id long, text string")
    start = time.time()
    assert {r.doc_id for r in find_leaks(docs, benchmark).collect()} == {1, 2}
    assert time.time() - start < 120
