"""Benchmark questions in documents, also with other numbers, names and units.

Texts are turned into templates: numbers, capitalised names and units after a
number become placeholders of their kind, one for each run of names or numbers.
Documents and benchmark items that share a window of template words are compared
word by word and slot by slot: what stands in a slot must change consistently, so
that each name or number of the question has one counterpart.

Letter case can differ too.  A text is therefore read in two forms: as it is,
and with its case folded, where names are ordinary words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.rows import number_texts, stored

SPACES = " \t\n\x0b\f\r"
UNITS = (
    "km/h", "km", "cm", "mm", "m", "kg", "mg", "g", "ml", "cl", "l", "ft", "in", "mi", "lb", "lbs", "oz", "s", "min", "h", "ms", "kwh", "kw", "w", "v", "%",
    "metres", "meters", "kilometres", "kilometers", "miles", "feet", "inches", "grams", "kilograms", "pounds", "litres", "liters",
    "seconds", "minutes", "hours", "days", "weeks", "months", "years", "euros", "dollars", "cents", "degrees", "percent",
)
NAME, NUMBER, UNIT = "N", "0", "U"
A_NAME, A_NUMBER, SPACE = r"\p{Lu}[\p{L}\p{M}'’-]*+", r"[0-9]++(?:[.,:/][0-9]++)*+", r"[\x20\t-\r]"
JOINT = "\x1f"
BROADCAST_WINDOWS = 1_000_000
LEAST_WORDS = 3


def template(text: Column) -> Column:
    """``text`` with names, numbers and units as placeholders; names in a row are one, and so are numbers."""
    units = "|".join(sorted(UNITS, key=len, reverse=True))
    for kind, one in ((NAME, A_NAME), (NUMBER, A_NUMBER)):
        text = F.regexp_replace(text, f"{one}(?:{SPACE}++{one})*+", kind)
    return F.regexp_replace(text, rf"{NUMBER}({SPACE}?)(?:{units})(?![\p{{L}}\p{{N}}])", rf"{NUMBER}$1{UNIT}")


def _joined(text: Column) -> Column:
    """``text`` with ``JOINT`` for the spaces inside a run of names or numbers, so that its words match those of the template."""
    text = F.regexp_replace(text, rf"({A_NAME}){SPACE}++(?=\p{{Lu}})", f"$1{JOINT}")
    return F.regexp_replace(text, f"([0-9]){SPACE}++(?=[0-9])", f"$1{JOINT}")


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(SPACES)), f"{SPACE}+")


def _starts(words: Column) -> Column:
    """For each of the joined ``words``, how many words of the text stand before it."""
    firsts = F.flatten(F.transform(words, lambda word: F.transform(F.split(word, JOINT), lambda _, i: i == 0)))
    return F.filter(F.transform(firsts, lambda first, i: F.when(first, i)), lambda i: i.isNotNull())


def _place(form: Column, shift: Column, at: Column) -> Column:
    """A form, a shift and a word number as one number, as Spark tells numbers apart much faster than structs."""
    return (form.cast("long") * (1 << 31) + shift + (1 << 30)) * (1 << 31) + at


def _distinct(places: Column) -> Column:
    """The different ones of numbers made by :func:`_place`, taken apart again."""
    def part(place: Column, low: int, bits: int) -> Column:
        return F.shiftright(place, low).bitwiseAND(F.lit((1 << bits) - 1)).cast("int")

    return F.transform(
        F.array_distinct(places), lambda p: F.struct(part(p, 62, 1).alias("form"), (part(p, 31, 31) - (1 << 30)).alias("shift"), part(p, 0, 31).alias("at"))
    )


def _coded(words: Column) -> Column:
    """One character for each of ``words``, one of a million by its hash, so that edit distances count words."""
    digits = F.transform(words, lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(word), F.lit(0x100000)) + 0x10000), 8, "0"))
    return F.decode(F.unhex(F.array_join(digits, "")), "UTF-32")


def _forms(text: Column) -> list[Column]:
    """``text`` as it is and with its case folded, where ß is ss as in capitals."""
    return [text, F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))]


def _windows(texts: DataFrame, keys: list[str], size: int, literal: int) -> DataFrame:
    """``keys``, ``form``, ``place`` and ``window`` (a hash) of the template windows with at least ``literal`` unchanged words."""
    words = F.col("words")
    count = F.greatest(F.size(words) - (size - 1), F.lit(0))
    zipped = F.arrays_zip(*[F.slice(words, i + 1, count).alias(f"w{i}") for i in range(size)])
    forms = texts.select(*keys, F.posexplode(F.array(*_forms(F.col("text")))).alias("form", "text"))
    rows = forms.select(*keys, "form", _words(template(F.col("text"))).alias("words")).select(*keys, "form", F.posexplode(zipped).alias("place", "w"))
    parts = [F.col("w").getField(f"w{i}") for i in range(size)]
    plain = sum((F.when(x.rlike(f"[{NAME}{NUMBER}{UNIT}]"), 0).otherwise(1) for x in parts), F.lit(0))
    rows = rows.where(plain >= literal) if literal else rows
    return rows.select(*keys, "form", "place", F.xxhash64("form", *parts).alias("window"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 80, literal: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents that hold a benchmark item, possibly with other names, numbers or units.

    A pair is reported if the document holds at least ``percent`` % of the
    item's template windows of ``size`` words, or shares a window and differs
    around it in at most the remaining share of the item's template words (a
    word put in or left out shifts the rest and can count twice).  Besides, at
    least ``percent`` % of the slots in shared windows must have the counterpart
    that is usual for their value.
    A window is held if it matches as it is or with its case folded; the share
    is taken of the windows of the form in which it is higher.  Where only the
    folded form matches, names are words and not slots.
    Returns ``id_col``, ``item_id``, ``n_windows``, ``n_found``, ``n_slots`` and
    ``n_changed`` (slots whose value differs from the item's).

    Windows with fewer than ``literal`` unchanged words say too little and are
    left out.  Items without any other window are matched whole, word for word
    but for letter case; of fewer than :data:`LEAST_WORDS` words, they match
    nothing.  So do null texts.
    Items that share an id count as one.  Documents without an id, or sharing
    one, are searched one by one.
    """
    leaks = _leaks(numbered := number_texts(docs, id_col, text_col), benchmark, size, percent, literal)
    return numbered.restore(leaks, id_col)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that :func:`find_leaks` reports, and with all columns.

    Every other row stays, also null and empty texts, repeated rows and rows
    without an id.  An empty benchmark removes nothing.
    """
    numbered = number_texts(docs, id_col, text_col)
    return numbered.rows_of(docs, _leaks(numbered, benchmark, 5, 80, 2).select("unit").distinct(), "left_anti", id_col, text_col)


def _short_leaks(numbered, items: DataFrame) -> DataFrame:
    """Documents that hold the ``items`` word for word; these have few words, so their phrases have few lengths."""
    folded = _words(_forms(F.col("text"))[1])
    short = items.select("item_id", F.array_join(folded, " ").alias("phrase"), F.size(folded).alias("length")).where(F.col("length") >= LEAST_WORDS)
    lengths = [row.length for row in short.select("length").distinct().collect()]
    words = numbered.texts.select("unit", folded.alias("words"))
    nothing = F.lit(0).cast("long")
    result = short.limit(0).select(nothing.alias("unit"), "item_id")
    for length in lengths:
        starts = F.when(F.size("words") >= length, F.sequence(F.lit(1), F.size("words") - length + 1))
        phrases = words.select("unit", F.explode(F.transform(starts, lambda at: F.array_join(F.slice("words", at, F.lit(length)), " "))).alias("phrase"))
        result = result.unionByName(phrases.join(short, "phrase").select("unit", "item_id"))
    one = F.lit(1).cast("long")
    return result.distinct().select("unit", "item_id", one.alias("n_windows"), one.alias("n_found"), nothing.alias("n_slots"), nothing.alias("n_changed"))


def _leaks(numbered, benchmark: DataFrame, size: int, percent: int, literal: int) -> DataFrame:
    items = benchmark.where("item_id is not null and text is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    index = stored(_windows(items, ["item_id"], size, literal).withColumnRenamed("place", "item_place"), "benchmark-windows")
    small = index.count() <= BROADCAST_WINDOWS

    hits = _windows(numbered.texts, ["unit"], size, 0).drop("form").join(F.broadcast(index) if small else index, "window")
    hits = hits.groupBy("unit", "item_id").agg(F.collect_set(F.struct("form", (F.col("place") - F.col("item_place")).alias("shift"), "item_place")).alias("hits"))
    found = stored(hits, "template-matches")

    words, templates = (F.array(*[_words(read(form)) for form in _forms(F.col("text"))]) for read in (_joined, template))
    indexed = index.groupBy("item_id").agg(F.collect_set(F.struct("form", "item_place")).alias("windows"))
    asked = items.select("item_id", words.alias("asked"), templates.alias("template")).withColumn("starts", F.transform("asked", _starts)).join(indexed, "item_id")
    texts = numbered.texts.join(found.select("unit").distinct(), "unit", "left_semi").select("unit", words.alias("given"), templates.alias("given_template"))
    pairs = found.join(asked, "item_id").join(texts, "unit")

    def start(p: Column, at: str) -> Column:
        return F.get(F.get("starts", p["form"]), p[at])

    def share(form: int) -> Column:
        held = F.transform("hits", lambda h: start(h, "item_place"))
        windows = F.transform(F.filter("windows", lambda w: w["form"] == form), lambda w: start(w, "item_place"))
        n_windows, n_found = F.size(windows).cast("long"), F.size(F.array_intersect(windows, held)).cast("long")
        return F.struct(F.try_divide(n_found, n_windows).alias("share"), F.lit(-form).alias("order"), n_windows.alias("n_windows"), n_found.alias("n_found"))

    def near(h: Column) -> Column:
        item = F.get("template", h["form"])
        there = F.slice(F.get("given_template", h["form"]), F.greatest(h["shift"], F.lit(0)) + 1, F.size(item))
        most = F.floor(F.size(item) * (100 - percent) / 100).cast("int")
        return F.call_function("levenshtein", _coded(item), _coded(there), most) >= 0

    shifts = _distinct(F.transform("hits", lambda h: _place(h["form"], h["shift"], F.lit(0))))
    pairs = pairs.withColumn("best", F.array_max(F.array(share(0), share(1))))
    pairs = pairs.where((F.col("best.n_found") * 100 >= F.col("best.n_windows") * percent) | F.exists(shifts, near))
    places = _distinct(F.flatten(F.transform("hits", lambda h: F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda j: _place(h["form"], h["shift"], h["item_place"] + j)))))

    def word(texts: str, p: Column, shift: Column | int = 0) -> Column:
        return F.get(F.get(texts, p["form"]), p["at"] + shift)

    slots = F.filter("places", lambda p: word("asked", p) != word("template", p))
    plain = F.transform(F.filter("slots", lambda p: p["form"] == 0), lambda p: start(p, "at"))
    once = F.filter("slots", lambda p: (p["form"] == 0) | ~F.array_contains("plain", start(p, "at")))

    def bare(word: Column) -> Column:
        return F.regexp_replace(word, r"[^\p{L}\p{N}]+$", "")

    values = F.transform(
        once, lambda p: F.struct(p["form"].alias("form"), p["shift"].alias("shift"), bare(word("asked", p)).alias("asked"), bare(word("given", p, p["shift"])).alias("given"))
    )
    pair = ["unit", "item_id", "n_windows", "n_found"]
    counted = (
        pairs.withColumn("places", places)
        .withColumn("slots", slots)
        .withColumn("plain", plain)
        .select("unit", "item_id", "best.n_windows", "best.n_found", F.explode_outer(values).alias("slot"))
        .groupBy(*pair, "slot")
        .agg(F.count("slot").alias("count"))
        .groupBy(*pair, "slot.form", "slot.shift", "slot.asked")
        .agg(F.sum("count").alias("n"), F.max("count").alias("usual"), F.sum(F.when(F.col("slot.given") != F.col("slot.asked"), F.col("count")).otherwise(0)).alias("changed"))
        .groupBy(*pair)
        .agg(F.sum("n").alias("n_slots"), F.sum("usual").alias("n_usual"), F.sum("changed").alias("n_changed"))
    )
    leaks = counted.where(F.col("n_usual") * 100 >= F.col("n_slots") * percent).drop("n_usual")
    unindexed = items.join(index.select("item_id").distinct(), "item_id", "left_anti")
    return leaks if unindexed.isEmpty() else leaks.unionByName(_short_leaks(numbered, unindexed))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other names, numbers or units."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(docs, benchmark)
