"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm.stored import stored


def spanning_forest(links: DataFrame) -> DataFrame:
    """Links (a, b) that hold the same components together, without those that close a circle within a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def top(node: int) -> int:
            while (up := above.setdefault(node, node)) != node:
                above[node] = node = above[up]
            return node

        for batch in batches:
            joins = []
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = top(a), top(b)
                joins.append(a != b)
                above[max(a, b)] = min(a, b)
            yield batch.filter(pa.array(joins, pa.bool_()))

    return links.select("a", "b").mapInArrow(run, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b); label is the smallest node of its component.

    Every round takes the smallest label among a node and its neighbours, then follows labels one step further, which
    halves the remaining distance. Rounds end when no label changes.
    """
    arcs = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    labels = stored(arcs.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("label")))
    while True:
        near = arcs.join(labels, arcs.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        hooked = labels.join(near, labels.node == near.a).select("node", "label", F.least("label", "near").alias("next"))
        ahead = labels.select(F.col("node").alias("next"), F.col("label").alias("ahead"))
        moved = stored(hooked.join(ahead, "next").select("node", "label", F.least("next", "ahead").alias("next")))
        labels = moved.select("node", F.col("next").alias("label"))
        if moved.where("next != label").isEmpty():
            return labels
