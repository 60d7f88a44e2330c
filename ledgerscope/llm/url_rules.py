"""URL filtering by pattern rules that are looked up by their rarest token.

Each rule is filed under the one of its literal tokens that the fewest URLs
hold.  A URL's own tokens fetch the few rules filed under them, and only those
run as regular expressions.

A pattern is literal text in which ``*`` stands for anything and ``^`` for a
separator or the end.  ``||`` at its start ties it to a host name or any of its
subdomains.  Hosts are matched in lower case, the rest as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_FIELDS = "rule string, verdict string, pattern string, site boolean"

# Host and path prefixes with a verdict of their own.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

# Words in host names and paths that mark unwanted pages, and exceptions to them.
PATTERN_RULES = (
    ("block", "^adult^"), ("block", "^casino^"), ("block", "^pills^"), ("block", "^porn^"), ("block", "^xxx^"), ("block", "^viagra^"),
    ("block", "^betting^"), ("block", "^torrent^"), ("block", "^ads^"), ("block", "^login^"), ("block", "^signup^"), ("block", "^cart^"),
    ("allow", "^adult^education^"),
)


def _lower(column: Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_part(url: Column, group: int) -> Column:
    """Host (1), path (2) or everything after the host (3) of a URL; empty without ``://``."""
    pattern = ("", r"(?s)^.*?://([^/?#]*)", r"(?s)^.*?://[^/?#]*([^?#]*)", r"(?s)^.*?://[^/?#]*(.*)$")[group]
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(_lower(text), F.lit("[a-z0-9]+"), F.lit(0)))


def _expression(pattern: Column) -> Column:
    """The regular expression of a pattern, over ``://``, host and the rest of a URL."""
    quoted = F.regexp_replace(F.regexp_replace(pattern, r"^\|\|", ""), r"([^A-Za-z0-9*^\s])", r"\\$1")
    body = F.replace(F.replace(quoted, F.lit("^"), F.lit("(?:[^A-Za-z0-9]|$)")), F.lit("*"), F.lit(".*"))
    return F.concat(F.when(pattern.startswith("||"), F.lit(r"(?s)^://(?:[^/?#]*\.)?")).otherwise(F.lit("(?s)")), body)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns of RULE_FIELDS.  The longest site rule that fits
    decides and is named in ``rule``.  Where none does, ``rule`` is null and
    pattern rules decide, "allow" before "block", or else ``default``.
    Columns of ``pages`` with the names of the new ones are replaced.

    A null URL, or one without ``://``, has an empty host and path; patterns
    that are not tied to a host still apply to it.  Repeated URLs are judged
    once.  Rules without a pattern are ignored.
    """
    url = F.col("url")
    urls = pages.select(F.col(url_col).alias("url")).where("url is not null").distinct()
    subject = F.when(url.contains("://"), F.concat(F.lit("://"), _lower(url_part(url, 1)), url_part(url, 3))).otherwise(url)
    found = urls.select("url", subject.alias("subject"), F.explode(F.array_append(_tokens(subject), F.lit(""))).alias("token"))

    # Tokens count only where the pattern bounds them on both sides.
    pattern = F.regexp_replace(_lower(F.col("pattern")), r"^\|\|", "/")
    whole = F.regexp_extract_all(pattern, F.lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), F.lit(0))
    filed = rules.where("pattern is not null").withColumn("token", F.explode(F.array_append(whole, F.lit(""))))
    frequency = found.join(filed.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    rarest = F.min_by("token", F.struct(F.col("token") == "", F.coalesce("count", F.lit(0)), "token"))
    index = filed.join(frequency, "token", "left").groupBy("rule", "verdict", "pattern", "site").agg(rarest.alias("token"))
    index = index.withColumn("expression", _expression(F.col("pattern")))

    fits = found.join(index, "token").where("subject rlike expression")
    site = F.when(F.col("site"), F.struct(F.length("rule").alias("length"), "rule", "verdict"))
    verdicts = fits.groupBy("url").agg(F.max(site).alias("site"), F.min(F.when(~F.col("site"), F.col("verdict"))).alias("general"))
    rows = pages.drop("host", "path", "rule", "verdict")
    return (
        rows.join(verdicts, rows[url_col] == verdicts["url"], "left")
        .select(
            *[rows[c] for c in rows.columns],
            _lower(url_part(rows[url_col], 1)).alias("host"),
            url_part(rows[url_col], 2).alias("path"),
            verdicts["site"]["rule"].alias("rule"),
            F.coalesce(verdicts["site"]["verdict"], verdicts["general"], F.lit(default)).alias("verdict"),
        )
    )


def standard_rules(spark: SparkSession) -> DataFrame:
    """The rules above as a table."""
    sites = [(rule, verdict, f"||{rule}", True) for verdict, rule in SITE_RULES]
    return spark.createDataFrame(sites + [(rule, verdict, rule, False) for verdict, rule in PATTERN_RULES], RULE_FIELDS)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, standard_rules(spark)).select("page_id", "host", "path", "rule", "verdict")
