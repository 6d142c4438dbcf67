"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billing_ledger.sources.ledger import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def _star(edges: DataFrame) -> DataFrame:
    """Every node's neighbours tied to the smallest of them.

    ``edges`` holds (a, b), each read from a. The minimum is combined before
    the shuffle and joined back, so a node with very many neighbours is never
    one group in memory."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return tied.union(own).filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b): the component is its smallest node.

    Stars are re-tied to ever smaller centres, first over all neighbours that
    are larger, then over those that are smaller, until nothing changes; the
    rounds grow with the logarithm of the longest chain. Each round is written
    to the checkpoint folder. Loops and repeated edges do no harm; no edges
    give no rows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    now = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        size = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if size == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = size
        both = _both_ways(now)
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = _star(large.distinct()).checkpoint()
