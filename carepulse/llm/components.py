"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it reaches.

    Returns ``node, component``; nodes without a link to another node are absent.
    Each pass points the larger neighbours of every node at its smallest one, then
    does the same for the smaller neighbours, so paths shorten quickly and a node
    with very many neighbours is only ever joined, never gathered. Every pass is
    checkpointed, which keeps the plan short and lets lost tasks restart from it.
    """
    edges = (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b")
        .distinct()
        .checkpoint()
    )
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (
            both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        ).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        near = large.join(lowest, "a")
        edges = (
            near.select("a", F.col("low").alias("b"))
            .union(near.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        previous, state = state, _state(edges)
        if state == previous:
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.union(roots)


def _state(edges: DataFrame) -> tuple:
    """A digest of the link table; equal digests mean that a pass changed nothing."""
    row = edges.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a", F.lit(1)))
    ).first()
    return tuple(row)
