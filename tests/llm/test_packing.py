"""Packing: ids against the tokenizers library, places without gaps, limits kept."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerscope.llm.packing import Room, best_fit, encoder, pack_documents, packed_documents


@pytest.fixture(scope="module")
def definition() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _check(rows, texts: dict, definition: str, size: int) -> int:
    tokenizer = Tokenizer.from_file(definition)
    pieces: dict = {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
    assert pieces.keys() == texts.keys()
    for doc_id, own in pieces.items():
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert len(own) == -(-len(ids) // size) and all(r.length == size for r in own[1:])
        at = 0
        for row in own:
            assert row.start == at and row.ids_crc32 == zlib.crc32(np.array(ids[at : at + row.length], "<u4").tobytes())
            at += row.length
    sequences: dict = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    return len(sequences)


def test_documents_are_packed_tightly(spark, medium_dir, definition):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    rows = packed_documents(spark, medium_dir).collect()
    assert _check(rows, texts, definition, 1024) <= 1.01 * sum(r.length for r in rows) / 1024 + 1


def test_odd_texts(spark, definition):
    texts = {1: None, 2: "", 3: " \u00e9\U0001f600<|endoftext|> x", 4: "word " * 200, 5: "a" * 5000, None: "no id"}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, piece string")
    _check(pack_documents(docs, definition, end_id=2, room=Room(tokens=64)).collect(), texts, definition, 64)
    assert pack_documents(docs.limit(0), definition, end_id=2).count() == 0


def test_special_text_and_plain_text_have_the_same_ids(definition):
    with open(definition, encoding="utf-8") as file:
        encode = encoder(file.read())
    text = "It's  12 o'clock\n\n\tna\u00efve \u4f60\u597d <|endoftext|>!"
    assert encode(text) == Tokenizer.from_file(definition).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_every_limit_holds(by):
    lengths = np.sort(np.random.default_rng(1).integers(1, 60, 500))[::-1]
    chosen = best_fit(lengths, Room(100, documents=4, attention=4000), by=by)
    for sequence in range(chosen.max() + 1):
        own = lengths[chosen == sequence]
        assert own.sum() <= 100 and 0 < len(own) <= 4 and np.square(own).sum() <= 4000


def test_long_white_space(spark, definition):
    texts = {1: " " * 2_000_000, 2: "a" + "\n" * 1_000_000 + "b", 3: "<|endoftext|> \u00a0 x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    _check(pack_documents(docs, definition, end_id=2).collect(), texts, definition, 1024)
