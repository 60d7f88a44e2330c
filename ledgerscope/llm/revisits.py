"""Bodies for "not modified" crawl records, from the latest earlier full response.

A crawler that asks again for an unchanged page stores a revisit without a
body.  Its body is that of the latest earlier full response for the same
canonical URL, provided the validators of both agree, with the headers that a
304 response may update taken from the revisit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 response may carry to update a stored response.
UPDATABLE = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """``url`` without fragment, default port and user, with scheme and host in lower case and at least ``/`` as path."""
    pattern = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#@]*@)?([^/?#:]*)(?::([0-9]*))?([^?#]*)(\?[^#]*)?.*$"
    scheme, host, port, path, query = (F.regexp_extract(url, pattern, i) for i in range(1, 6))
    scheme = F.lower(scheme)
    usual = (port == "") | ((scheme == "http") & (port == "80")) | ((scheme == "https") & (port == "443"))
    whole = F.concat(scheme, F.lit("://"), F.lower(host), F.when(usual, "").otherwise(F.concat(F.lit(":"), port)), F.when(path == "", "/").otherwise(path), query)
    return F.when(scheme == "", F.regexp_replace(url, "(?s)#.*$", "")).otherwise(whole)


def _lower_names(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ in case only, the first in binary order counts."""
    entries = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    renamed = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(renamed, lambda e: e["key"])
    return F.map_from_entries(F.filter(renamed, lambda e, i: F.array_position(names, e["key"]) == i + 1))


def resolve_revisits(records: DataFrame, bucket: str = "day") -> DataFrame:
    """``records`` with the body and headers that each revisit stands for.

    ``records`` has ``record_id`` (unique), ``url``, ``fetched_at``, ``status``,
    ``headers`` (a map) and ``body``.  A full response has status 200 and a
    body, a revisit status 304.  Adds ``source_id``, the record that a body
    comes from, and ``outcome``: "full", "resolved", "changed" (the validators
    disagree), "missing" (there is no earlier full response) or "other".  Only
    resolved revisits get a body.

    Records of one moment are ordered by id.  A record without a URL or time
    resolves nothing.  Where neither response has a validator they agree.
    Other columns stay as they are, behind the six above.

    Every URL's history is searched per ``bucket`` of time, then across
    buckets, so a page that is fetched very often is spread over tasks.
    """
    fields = ["record_id", "url", "fetched_at", "status", "headers", "body"]
    extra = [c for c in records.columns if c not in (*fields, "source_id", "outcome")]
    names = [*fields, *extra]
    rows = records.select(*names).withColumn("headers", _lower_names(F.col("headers")))
    full = (F.col("status") == 200) & F.col("body").isNotNull()
    keys = rows.where("url is not null and fetched_at is not null").select(
        F.xxhash64(canonical_url(F.col("url"))).alias("page"),
        F.date_trunc(bucket, "fetched_at").alias("bucket"),
        "record_id",
        (F.col("status") == 304).alias("asks"),
        F.struct("fetched_at", "record_id").alias("moment"),
        F.when(full, F.struct("fetched_at", "record_id")).alias("answer"),
    )
    within = Window.partitionBy("page", "bucket").orderBy("moment").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("page").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    near = keys.withColumn("source", F.max("answer").over(within)).where("asks").select("page", "bucket", "record_id", "source")
    far = keys.groupBy("page", "bucket").agg(F.max("answer").alias("latest")).select("page", "bucket", F.max("latest").over(before).alias("earlier"))
    sources = near.join(far, ["page", "bucket"]).select("record_id", F.coalesce("source", "earlier").getField("record_id").alias("source_id"))

    # Bodies move once, to the revisits that stand for them; other records stay where they are.
    answers = rows.where(full).select(F.col("record_id").alias("_source"), F.col("headers").alias("_old"), F.col("body").alias("_old_body"))
    asking = F.coalesce(F.col("status") == 304, F.lit(False))
    asked = rows.where(asking).join(sources, "record_id", "left")
    # Revisits without a source would all share one key, so each goes by its own id.
    place = F.coalesce(F.col("source_id"), F.col("record_id")) == F.col("_source")
    joined = asked.join(answers, place & (F.col("source_id") == F.col("_source")), "left")

    def tag(headers: str) -> Column:
        return F.regexp_replace(F.col(headers)["etag"], "^W/", "")

    same = (
        F.when(tag("headers").isNotNull() & tag("_old").isNotNull(), tag("headers") == tag("_old"))
        .when(F.col("headers")["last-modified"].isNotNull() & F.col("_old")["last-modified"].isNotNull(), F.col("headers")["last-modified"] == F.col("_old")["last-modified"])
        .otherwise(tag("headers").isNull() & tag("_old").isNull() & F.col("headers")["last-modified"].isNull() & F.col("_old")["last-modified"].isNull())
    )
    outcome = F.when(F.col("_old_body").isNull(), "missing").when(same, "resolved").otherwise("changed")
    news = F.map_filter("headers", lambda k, _: k.isin(*UPDATABLE))
    merged = F.map_concat(F.map_filter("_old", lambda k, _: ~F.array_contains(F.map_keys(news), k)), news)
    resolved = F.col("outcome") == "resolved"
    revisits = joined.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", "status",
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("_old_body")).alias("body"),
        F.when(resolved, F.col("source_id")).alias("source_id"),
        "outcome",
        *extra,
    )
    others = rows.where(~asking).select(*names, F.when(full, F.col("record_id")).alias("source_id"), F.when(full, "full").otherwise("other").alias("outcome"))
    return others.unionByName(revisits)
