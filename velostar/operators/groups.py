"""Groups of rows that are linked with each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.operators.storage import shared_dir


def _to_least(links: DataFrame, of: DataFrame) -> DataFrame:
    """Link what each point of `of` is linked with, and the point itself, to the smallest of them."""
    least = of.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    met = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return met.unionByName(least.select("a", F.col("least").alias("b"))).filter("a > b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """`id` and `group_id`, the smallest id of its group, for every id in `links` (`a` and `b`, long).

    Every round links neighbours to the smallest id among them, first those above each point, then those
    below it, until each id is linked with the smallest of its group alone. No group is gathered in
    one place. Links of an id with itself and links without an id make no group.
    """
    shared_dir(links.sparkSession)
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, state = None, lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    while (now := state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        above = _to_least(both.filter("b > a"), both)
        links = _to_least(above, above).checkpoint()
    heads = links.select(F.col("b").alias("id"), F.col("b").alias("group_id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("group_id")).unionByName(heads)
