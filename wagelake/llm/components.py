"""Connected components of a link table too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.session import shared_dir


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, root) that connect exactly what the given links connect.

    At most one link per node comes back, so a task that has found all pairs
    of a large group of copies passes on a star instead of every pair. The
    root of a group is its smallest node.
    """
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = index[: len(left)], index[len(left) :]
    parent = np.arange(len(nodes))
    while True:
        high, low = np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        open_links = high != low
        if not open_links.any():
            break
        a, b = a[open_links], b[open_links]
        np.minimum.at(parent, high[open_links], low[open_links])
        while (parent[parent] != parent).any():
            parent = parent[parent]
    linked = parent != np.arange(len(nodes))
    return nodes[linked], nodes[parent[linked]]


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: `id` and `component`, its smallest node.

    `links` has two long columns; direction, repeats and self-links don't
    matter, and rows with a null are ignored. Each pass hooks every node to
    the smallest node it knows of (first among its larger neighbours, then
    among its smaller ones), until only stars are left; the number of passes
    grows with the logarithm of the longest chain. Minima are aggregated
    before they are joined back, so a node with a very large number of links
    isn't gathered in one task. Each pass is cut off by a checkpoint in the
    shared folder.
    """
    shared_dir(links.sparkSession)
    first, second = links.columns
    a, b = F.col(first), F.col(second)
    stars = (
        links.where(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = (
            both.join(least, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        stars = (
            larger.join(least, "node")
            .select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
            .where(F.col("node") != F.col("root"))
            .distinct()
            .checkpoint()
        )
    roots = stars.select(F.col("root").alias("id")).distinct()
    return stars.select(F.col("node").alias("id"), F.col("root").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )
