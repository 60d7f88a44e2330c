"""Licences named or quoted in texts, by ordered signatures.

Few words of a text are the keyword of a signature.  Each such word is cut out
with its neighbours, and only the signatures filed under it are tried there, so
the cost follows the keywords and not texts times signatures.

Places found can overlap: "GNU Lesser General Public License" also reads as the
name of the GPL.  A place is then suppressed if it lies within one that says
more: of a stronger kind, or of the same kind and longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.llm.license_rules import KINDS, Rule, licence_rules
from ledgerscope.llm.rows import number_texts

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONFIDENCE = {"text": 1.0, "tag": 0.95, "notice": 0.9, "name": 0.6}
REACH = 30  # words on each side of a keyword that a signature can look at
BLOCK = 2000  # words of a text that are searched at once
NO_PLACES = "array<struct<start:long,stop:long,label:string,kind:string,signature:string,suppressed:boolean>>"

# The plain phrases that always count, and the label of each.
PHRASES = {"mit {license}": "mit", "apache {license}": "apache", "general public {license}": "gpl"}


def plain_words(text: Column) -> Column:
    """``text`` as lower-case words (A-Z only) with one space between them; null is empty."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.btrim(F.regexp_replace(lower, SEPARATORS, " "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _neighbourhoods(texts: DataFrame, keywords: list[str]) -> DataFrame:
    """``unit``, ``at``, ``keyword`` and ``around``: every keyword's word number, and the words next to it with the keyword in braces."""
    some = texts.where(F.col("plain").rlike(f"(?:^| )(?:{'|'.join(keywords)})(?: |$)")).select("unit", F.split("plain", " ").alias("words"))
    # Texts go on in blocks that overlap, so that a long one with many keywords is never held with all its neighbourhoods.
    blocks = F.transform(
        F.sequence(F.lit(0), F.size("words"), F.lit(BLOCK)),
        lambda low: F.struct(
            low.alias("low"),
            F.greatest(low - REACH, F.lit(0)).alias("begin"),
            F.slice("words", F.greatest(low - REACH, F.lit(0)) + 1, F.lit(BLOCK + 2 * REACH)).alias("part"),
        ),
    )
    rows = some.select("unit", F.inline(blocks))
    numbered = F.transform("part", lambda word, i: F.struct(i.alias("i"), word.alias("keyword")))
    own = F.filter(numbered, lambda w: w["keyword"].isin(keywords) & (w["i"] + F.col("begin") >= F.col("low")) & (w["i"] + F.col("begin") < F.col("low") + BLOCK))

    def around(w: Column) -> Column:
        first = F.greatest(w["i"] - REACH, F.lit(0))
        before, after = F.slice("part", first + 1, w["i"] - first), F.slice("part", w["i"] + 2, F.lit(REACH))
        return F.concat_ws(" ", F.lit(""), before, F.concat(F.lit("{"), w["keyword"], F.lit("}")), after, F.lit(""))

    places = F.transform(own, lambda w: F.struct((w["i"] + F.col("begin")).cast("long").alias("at"), w["keyword"].alias("keyword"), around(w).alias("around")))
    return rows.select("unit", F.inline(places))


def _expression(pattern: str) -> str:
    start = pattern.index("{")
    stop = pattern.index("}", start)
    return f"(?<= ){pattern[:start]}\\{{{pattern[start + 1 : stop]}\\}}{pattern[stop + 1 :]}(?= )"


def find_licences(docs: DataFrame, rules: list[Rule] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences in every text: ``id_col``, ``n_words`` and ``places``.

    Words are runs of ASCII letters, digits and all characters beyond ASCII,
    with A-Z in lower case.  ``places`` lists, by start, the word numbers
    ``start`` and ``stop`` (exclusive) of each signature found, its ``label``,
    ``kind`` and ``signature``, and whether it is ``suppressed`` by another.
    At most :data:`REACH` words on each side of its keyword belong to a place.

    A null or empty text has no words and no places.  Texts without an id, or
    sharing one, are searched one by one; rows equal in both have equal results.
    """
    rules = licence_rules() if rules is None else rules
    spark = docs.sparkSession
    numbered = number_texts(docs, id_col, text_col)
    texts = numbered.texts.select("unit", plain_words(F.col("text")).alias("plain"))
    table = spark.createDataFrame(
        [(r.number, r.rank, r.kind, r.label, r.keyword, r.pattern, _expression(r.pattern)) for r in rules],
        "number int, rank int, kind string, label string, keyword string, signature string, expression string",
    )
    near = _neighbourhoods(texts, sorted({r.keyword for r in rules}))
    match = F.call_function("regexp_extract", "around", "expression", F.lit(0))
    found = near.join(F.broadcast(table), "keyword").withColumn("match", match).where("match <> ''")
    start = F.col("at") - _spaces(F.substring_index("match", "{", 1))
    hits = found.select("unit", "number", "rank", "kind", "label", "signature", start.alias("start"), (start + _spaces(F.col("match")) + 1).alias("stop"))

    # What suppresses a place comes before it in this order.
    before = Window.partitionBy("unit").orderBy("start", F.desc("stop"), "rank", "number").rowsBetween(Window.unboundedPreceding, -1)
    reach = [F.max(F.when(F.col("rank") <= rank, F.col("stop"))).over(before) for rank in range(len(KINDS))]
    hits = hits.withColumn("reach", F.get(F.array(*reach), F.col("rank"))).withColumn("suppressed", F.coalesce(F.col("reach") >= F.col("stop"), F.lit(False)))
    places = hits.groupBy("unit").agg(F.array_sort(F.collect_list(F.struct("start", "stop", "label", "kind", "signature", "suppressed"))).alias("places"))
    counts = texts.select("unit", F.when(F.col("plain") == "", 0).otherwise(_spaces(F.col("plain")) + 1).cast("long").alias("n_words"))
    result = counts.join(places, "unit", "left").select("unit", "n_words", F.coalesce("places", F.array().cast(NO_PLACES)).alias("places"))
    return numbered.restore(result, id_col).select(id_col, "n_words", "places")


def _labels(*labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of each document: where the plain phrases stand, all labels, and how sure the best place is."""
    found = find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    kept = F.filter("places", lambda p: ~p["suppressed"])
    surest = F.transform(kept, lambda p: F.element_at(F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair]), p["kind"]))
    named = found.withColumn("phrases", F.filter("places", lambda p: p["signature"].isin(*PHRASES)))
    return named.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        _labels(F.col("phrases.label")).alias("base_labels"),
        _labels(F.col("phrases.label"), F.transform(kept, lambda p: p["label"])).alias("labels"),
        F.coalesce(F.array_max(surest), F.lit(0.0)).alias("score"),
    )
