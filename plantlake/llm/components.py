"""Connected components of a graph held in a DataFrame.

Alternates two joins until nothing changes: every node hands its larger neighbours to the
smallest node it knows, then does the same among its smaller neighbours. Each round about
halves the distance to the smallest node, so long chains need few rounds, and every edge
ends up pointing at its component's smallest node.

Most links of a large component soon share one node. Its links are split into shares that
are reduced and joined apart, so that they never meet in one task.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlake.session import stored, stored_meanwhile

SHARES = 32
"""Parts that the links of one node are split into."""


def _with_least(links: DataFrame) -> DataFrame:
    """Each link from ``a`` to ``b`` with ``least``, the smallest ``b`` linked from its ``a``."""
    links = links.withColumn("share", F.pmod(F.xxhash64("b"), F.lit(SHARES)))
    shares = links.groupBy("a", "share").agg(F.min("b").alias("low"))
    least = shares.groupBy("a").agg(F.min("low").alias("least"))
    return links.join(shares.join(least, "a").select("a", "share", "least"), ["a", "share"])


def _larger(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    both = _with_least(edges.union(edges.select("b", "a")))
    return both.where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))


def _smaller(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    down = _with_least(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    return down.select(F.when(F.col("b") > F.col("least"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("least").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for all linked nodes but those smallest ones.

    ``edges`` holds two BIGINT columns; direction, repeats and loops do not matter.
    """
    a, b = edges.columns
    with ExitStack() as rounds:

        def written(links: DataFrame) -> DataFrame:
            return rounds.enter_context(stored_meanwhile(links.distinct(), "links"))

        now = written(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b"))
        state = None
        while True:
            found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if found == state:
                return stored(now.select(F.col("a").alias("node"), F.col("b").alias("component")), "components")
            state = found
            now = written(_smaller(_larger(now)))
