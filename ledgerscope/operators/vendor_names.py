"""Vendor names that differ by a few characters: misspelt second entries, or imitations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.session import spread


def _shortened(names: DataFrame, most: int) -> DataFrame:
    """``name`` and ``rest``: each name without any 0 to ``most`` of its characters.

    Characters go from left to right, and each step is a row generator, so a
    long name is never held with all its shortened forms.
    """
    step = names.select("name", F.lower("name").alias("rest"), F.lit(1).alias("next"))
    out = step
    for _ in range(most):
        places = step.where(F.col("next") <= F.length("rest")).select("name", "rest", F.explode(F.sequence("next", F.length("rest"))).alias("next"))
        step = places.select("name", F.concat(F.expr("left(rest, next - 1)"), F.expr("substring(rest, next + 1)")).alias("rest"), "next")
        out = out.unionByName(step)
    return out.select("name", "rest")


def misspelt_vendor_names(vendors: DataFrame, most: int = 2) -> DataFrame:
    """Pairs of cleaned vendor names at most ``most`` edits apart, with the IDs that hold each.

    An edit inserts, deletes or replaces one character; letter case does not
    count.  Two such names have a form in common once up to ``most`` characters
    are left out of each.  Names are therefore joined on the hash of their
    shortened forms and confirmed by their distance.  Common endings such as
    "Ltd" bring no names together, as they would as search keys of their own.
    A name has hundreds of these forms, which Spark can't foresee from the size
    of the master: the joins are merge joins, so that no side is broadcast.

    Vendors without an ID, a name or letters in it take no part.
    """
    held = vendors.where("vendor_id is not null and vendor_name <> ''").select(F.col("vendor_name").alias("name"), "vendor_id")
    names = spread(held.select("name"), "name").distinct()
    forms = spread(_shortened(names, most).select("name", F.xxhash64("rest").alias("form")), "form").distinct()
    first, second = (forms.withColumnRenamed("name", name) for name in ("first_name", "second_name"))
    pairs = first.join(second.hint("merge"), "form").where("first_name < second_name").select("first_name", "second_name").distinct()
    distance = F.levenshtein(F.lower("first_name"), F.lower("second_name"), most)
    pairs = pairs.withColumn("distance", distance).where("distance > 0")

    involved = pairs.select(F.explode(F.array("first_name", "second_name")).alias("name"))
    ids = held.join(involved.hint("merge"), "name", "left_semi").groupBy("name").agg(F.sort_array(F.collect_set("vendor_id")).alias("ids"))
    for side in ("first", "second"):
        holders = ids.select(F.col("name").alias(f"{side}_name"), F.col("ids").alias(f"{side}_ids"))
        pairs = pairs.join(holders.hint("merge"), f"{side}_name")
    return pairs.select("first_name", "second_name", "distance", "first_ids", "second_ids")
