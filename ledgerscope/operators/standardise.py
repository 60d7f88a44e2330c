"""Standardisation: typed postings and vendors from raw export text.

Bad values are kept as NULLs so that controls can flag their rows later; only
exact repeats are removed.  Every step is a native Spark expression, and the
only shuffles are the de-duplications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions import clean_name, parse_amount, parse_date, strip_ws
from ledgerscope.functions.dates import parse_date_shapes
from ledgerscope.session import spread

CLEAN_COLUMNS = (
    "transaction_id",
    "vendor_id",
    "invoice_number",
    "txn_date",
    "amount",
    "currency",
    "gl_account",
    "description",
    "source_file",
    "line_no",
    "exported_at",
)
ROW_KEY = ("source_file", "line_no", "exported_at")


def trim_keys(postings: DataFrame) -> DataFrame:
    """Trim Unicode whitespace around transaction and vendor IDs of every line.

    Case and inner characters are kept, whitespace-only IDs become the empty
    string and NULL stays NULL.  Repeated lines stay repeated.
    """
    return postings.select(
        *ROW_KEY,
        strip_ws(F.col("transaction_id")).alias("transaction_id"),
        strip_ws(F.col("vendor_id")).alias("vendor_id"),
    )


def standardise_amounts(postings: DataFrame, column: str = "amount") -> DataFrame:
    """Each distinct money text of the ledger with its parsed decimal(18,2)."""
    raw = postings.select(F.col(column).alias("raw_amount")).distinct()
    return raw.select("raw_amount", parse_amount(F.col("raw_amount")).alias("amount"))


def standardise_dates(postings: DataFrame, column: str = "txn_date") -> DataFrame:
    """Each distinct date text of the ledger with its parsed timestamp_ntz."""
    raw = postings.select(F.col(column).alias("raw_date")).distinct()
    return raw.select("raw_date", parse_date(F.col("raw_date")).alias("txn_date"))


def standardise_names(vendors: DataFrame, column: str = "vendor_name") -> DataFrame:
    """Each distinct vendor name of the master with its cleaned form."""
    raw = vendors.select(F.col(column).alias("raw_name")).distinct()
    return raw.select("raw_name", clean_name(F.col("raw_name")).alias("vendor_name"))


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one row per group of rows equal in every column (NULL equals NULL).

    The same posting in two files or under two export times differs in those
    columns and so is kept twice.  Lines that :func:`~ledgerscope.session.spread`
    has brought together by their position need no further shuffle.
    """
    return df.distinct()


def parse_postings(postings: DataFrame, columns: tuple[str, ...] = CLEAN_COLUMNS) -> DataFrame:
    """Type one raw line per row: parsed amount and date, trimmed IDs.

    Other columns pass through untouched; unparseable values become NULL rather
    than dropping the row.  ``columns`` names the fields to keep, so that a job
    parses and shuffles only what it reads.  Texts are trimmed in their own
    projection so each is stripped once per row.
    """
    parsers = {"txn_date": parse_date, "amount": parse_amount}
    trimmed = ("transaction_id", "vendor_id")
    stripped = postings.select(
        *[
            strip_ws(F.col(c)).alias(f"_{c}_text") if c in parsers else strip_ws(F.col(c)).alias(c) if c in trimmed else F.col(c)
            for c in columns
        ]
    )
    parsed = [parse(F.col(f"_{c}_text"), trimmed=True).alias(c) for c, parse in parsers.items() if c in columns]
    if parsed:
        # The parsed fields come out of a one-row generator: filters on them then
        # stay above it instead of being pushed down with the parsers inlined,
        # which would parse every line twice (once to filter, once to project).
        stripped = stripped.select("*", F.inline(F.array(F.struct(*parsed))))
    types = {"line_no": "bigint", "exported_at": "timestamp_ntz"}
    return stripped.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in columns])


def clean_transactions(postings: DataFrame, columns: tuple[str, ...] = CLEAN_COLUMNS) -> DataFrame:
    """The clean ledger: every raw line parsed, then exact repeats removed.

    Lines are hash-partitioned on (source_file, line_no, exported_at) before
    parsing.  Those columns pass through parsing unchanged, so rows that are
    equal after parsing share a partition: the de-duplication needs no second
    shuffle, and parsing runs in parallel after the one exchange whatever the
    layout of the input files.

    ``columns`` narrows the result; the three position columns are always kept.
    Lines with the same position are copies of each other, so the narrow ledger
    has the same rows as the full one.
    """
    kept = tuple(dict.fromkeys((*columns, *ROW_KEY)))
    return drop_exact_duplicates(parse_postings(spread(postings, *ROW_KEY), kept))


def latest_export(clean: DataFrame) -> DataFrame:
    """The ledger as it stands now: per (source_file, line_no), the row of its latest export.

    Lines are brought together first: most have one export, so reducing them
    before the shuffle would only sort, and spill, the whole ledger once more.
    """
    latest = spread(clean, "source_file", "line_no").groupBy("source_file", "line_no").agg(
        F.max_by(F.struct(*clean.columns), F.col("exported_at")).alias("_row")
    )
    return latest.select("_row.*")


def parse_settings_impact(postings: DataFrame, date_shapes: tuple[str, ...] = (), money_scale: int = 2) -> DataFrame:
    """Ledger lines whose date or amount changes when read with the caller's settings.

    ``date_shapes`` (such as ``d/M/yy``) are tried after the default ones, and
    amounts are rounded to ``money_scale`` places.  Each line is read both ways
    in one pass.  Settings equal to the defaults give no rows.
    """
    lines = postings.select(*ROW_KEY, strip_ws(F.col("txn_date")).alias("_date"), strip_ws(F.col("amount")).alias("_amount")).distinct()
    usual = parse_date(F.col("_date"), trimmed=True)
    readings = F.struct(
        usual.alias("default_date"),
        F.coalesce(usual, parse_date_shapes(F.col("_date"), date_shapes)).alias("new_date"),
        parse_amount(F.col("_amount"), trimmed=True).alias("default_amount"),
        parse_amount(F.col("_amount"), precision=16 + money_scale, scale=money_scale, trimmed=True).alias("new_amount"),
    )
    # Out of a generator, so that the filter below does not parse every text again.
    read = lines.select(*ROW_KEY, F.inline(F.array(readings)))
    same = F.col("default_date").eqNullSafe(F.col("new_date")) & F.col("default_amount").eqNullSafe(F.col("new_amount"))
    return read.where(~same)


def cleaning_summary(postings: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """One row of counts describing :func:`clean_transactions` over ``postings``.

    ``rows_in``, ``exact_duplicates_removed``, ``rows_out`` and the NULL counts
    of parsed amount, parsed date and trimmed vendor ID in the clean ledger.
    """
    clean = clean if clean is not None else clean_transactions(postings)
    rows_in = postings.agg(F.count(F.lit(1)).alias("rows_in"))
    out = clean.agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("txn_date").isNull()).alias("null_date"),
        F.count_if(F.col("vendor_id").isNull()).alias("null_vendor_id"),
    )
    return rows_in.crossJoin(out).select(
        "rows_in",
        (F.col("rows_in") - F.col("rows_out")).alias("exact_duplicates_removed"),
        "rows_out",
        "null_amount",
        "null_date",
        "null_vendor_id",
    )


def keep_first_per_key(
    df: DataFrame,
    key: str = "vendor_id",
    order: tuple[str, ...] = ("source_file", "line_no"),
) -> DataFrame:
    """Keep the earliest row per trimmed key, ordered by ``order``.

    The key is trimmed of Unicode whitespace with case kept, and all NULL keys
    form one group.  Runs as a grouped ``min_by`` so each key is reduced
    map-side before the shuffle; a key holding most rows never lands whole in
    one task.
    """
    others = [c for c in df.columns if c != key]
    trimmed = df.withColumn(key, strip_ws(F.col(key)))
    first = trimmed.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order])).alias("_first")
    )
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in others])


def clean_vendors(vendors: DataFrame) -> DataFrame:
    """The clean vendor master: trimmed IDs, cleaned names, first line per ID kept."""
    first = keep_first_per_key(vendors.select("vendor_id", "vendor_name", "category", "source_file", "line_no"))
    return first.select("vendor_id", clean_name(F.col("vendor_name")).alias("vendor_name"), "category")
