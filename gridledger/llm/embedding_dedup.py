"""Near-duplicate vectors: tiles compared along their main directions until a pair cannot reach the threshold."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.shared import attach_groups, checkpointed, components, join_sets, pair_groups

STEPS = (8, 16, 32)
SLACK = 1e-9  # more than the rounding of a rotated dot product, so no pair is lost before the exact check


def similar_pairs(a: np.ndarray, b: np.ndarray, threshold: float, block: int = 512):
    """Yield index arrays of rows of ``a`` and ``b`` whose cosine is at least ``threshold``, in double precision.

    Unit vectors are rotated onto the principal directions of the tile, the ones
    with most variance first.  After each step a pair's product is known for the
    leading directions, and the norms of the rest bound what can still be added.
    """
    unit_a, unit_b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (a, b))
    both = np.concatenate((unit_a, unit_b))
    turn = np.linalg.eigh(both.T @ both)[1][:, ::-1]
    turned_a, turned_b = unit_a @ turn, unit_b @ turn
    steps = [k for k in STEPS if k < a.shape[1]] + [a.shape[1]]
    rest_a, rest_b = ([np.sqrt((v[:, k:] ** 2).sum(axis=1)) for k in steps] for v in (turned_a, turned_b))
    norm_a, norm_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    for low in range(0, len(a), block):
        rows = slice(low, low + block)
        known = turned_a[rows, :steps[0]] @ turned_b[:, :steps[0]].T
        x, y = np.nonzero(known + np.outer(rest_a[0][rows], rest_b[0]) >= threshold - SLACK)
        for part in range(0, len(x), 1 << 16):  # bounds the memory of pairs that need a closer look
            i, j = x[part:part + (1 << 16)] + low, y[part:part + (1 << 16)]
            product = known[i - low, j]
            for step in range(1, len(steps)):
                own = slice(steps[step - 1], steps[step])
                product = product + np.einsum("ij,ij->i", turned_a[i, own], turned_b[j, own])
                open_ = product + rest_a[step][i] * rest_b[step][j] >= threshold - SLACK
                i, j, product = i[open_], j[open_], product[open_]
            close = np.einsum("ij,ij->i", a[i], b[j]) / (norm_a[i] * norm_b[j]) >= threshold
            yield i[close], j[close]


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 threshold: float = 0.93, tile: int = 4096) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors with the same label are linked when their cosine is at least
    ``threshold``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks that
    vector.  Vectors that are null, empty or zero, hold a null or non-finite
    number or have no label link with nothing.  Vectors of different length never
    link.

    Equal vectors are compared once and counted by their number.  Labels with more
    than ``tile`` different vectors are cut into tiles that meet in pairs.
    """
    value = F.col("vector")
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists(value, lambda x: x != 0), F.lit(False))
    # Two hashes of 64 bits name a vector; a row that links with nothing gets a name of its own.
    name = F.concat_ws(" ", F.hex(F.xxhash64("label", value)), F.hex(F.xxhash64(value, F.lit("second"), "label")))
    rows = checkpointed(rows.withColumn("name", F.when(usable, name).otherwise(
        F.concat(F.lit("single "), F.monotonically_increasing_id()))))
    groups = checkpointed(rows.groupBy("name").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("size"), F.first("vector").alias("vector"),
        F.concat_ws(" ", F.first("label").cast("string"), F.first(F.size("vector"))).alias("shard")))
    members = groups.filter(~F.col("name").startswith("single ")).select("name", "size", "vector", "shard")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        data, size, tiles = np.array(group["vector"].tolist(), float), group["size"].to_numpy(), group["tile"].to_numpy()
        mixed_tiles = group["tile_a"].iloc[0] != group["tile_b"].iloc[0]
        first = np.flatnonzero(tiles == group["tile_a"].iloc[0])
        second = np.flatnonzero(tiles == group["tile_b"].iloc[0])
        links, root = np.zeros(len(group), np.int64), np.arange(len(group))
        if len(first) and len(second):
            for i, j in similar_pairs(data[first], data[second], threshold):
                i, j = first[i], second[j]
                if not mixed_tiles:
                    i, j = i[i < j], j[i < j]
                links += np.bincount(i, size[j], len(links)).astype(np.int64) + np.bincount(j, size[i], len(links)).astype(np.int64)
                root = join_sets(root, i, j)
        linked = links > 0
        names = group["name"].to_numpy()
        return pd.DataFrame({"name": names[linked], "links": links[linked], "other": names[root[linked]]})

    found = checkpointed(pair_groups(members, "shard", "name", tile).groupBy("shard", "tile_a", "tile_b")
                         .applyInPandas(compare, "name string, links long, other string"))
    linked = components(found, "name", "other").select(F.col("node").alias("name"), "root")
    links = found.groupBy("name").agg(F.sum("links").alias("links"))
    whole = (groups.select("name", "first_id", "size").join(linked, "name", "left").join(links, "name", "left")
             .withColumn("root", F.coalesce("root", "name")))
    smallest = whole.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("members"))
    whole = attach_groups(whole, smallest, "root", "members")
    copies = F.when(F.col("name").startswith("single "), 0).otherwise(F.col("size") - 1)
    result = whole.select("name", "size", "component_id", (copies + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (attach_groups(rows.select("vec_id", "name"), result, "name", "size")
            .select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))
