"""SimHash near duplicates: fingerprints of word shingles, linked by BK-trees."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.shared import attach_groups, batch_udf, checkpointed, components, id_and_text, join_sets, pair_groups, release_memory

FINGERPRINT_BITS = 64
SEED = 42


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text as a bigint.

    Letters A-Z are lower-cased and words are runs of anything but ASCII white
    space.  A bit is 1 if it is set in over half of the hashes of all shingles,
    repeats included.  A text shorter than a shingle counts as one shingle; one
    without words has fingerprint 0.
    """
    def make():
        def one(text: bytes) -> int:
            words = text.lower().split()  # for bytes, both mean ASCII only
            if not words:
                return 0
            runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
            hashes = b"".join(map(xxhash.xxh64_digest, map(b" ".join, runs), repeat(SEED)))
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, FINGERPRINT_BITS)
            ones = bits.sum(axis=0, dtype=np.int32)
            return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big", signed=True)

        return lambda texts: pa.array([one(t) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return batch_udf(make, "long")(text)


def bk_trees(tree: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one BK-tree for each value of ``tree``, level by level.

    A child hangs under its parent by their Hamming distance, which is unique
    among the children of a node.  Returns each member's root, and the edges as
    sorted keys ``parent * 65 + distance`` with the child of each key.
    """
    _, first, inverse = np.unique(tree, return_index=True, return_inverse=True)
    root = first[inverse]
    waiting = np.flatnonzero(root != np.arange(len(tree)))
    at = root[waiting]
    keys, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(waiting):
        key = at * (FINGERPRINT_BITS + 1) + np.bitwise_count(code[waiting] ^ code[at])
        level, first, inverse = np.unique(key, return_index=True, return_inverse=True)
        keys.append(level)
        children.append(waiting[first])
        below = np.ones(len(waiting), bool)
        below[first] = False
        at = waiting[first][inverse][below]
        waiting = waiting[below]
    keys, children = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(keys)
    return root, keys[order], children[order]


def near_members(tree: np.ndarray, code: np.ndarray, radius: int, most: int = 1 << 21):
    """Yield pairs of members of one tree within ``radius`` bits, as two index arrays for each run of queries.

    A query follows only the edges whose distance differs from its own distance
    to the node by at most the radius; the triangle inequality rules out the rest.
    """
    root, keys, children = bk_trees(tree, code)
    if not len(keys):
        return
    sizes = np.bincount(root, minlength=len(tree))[root]
    members = np.flatnonzero(sizes > 1)
    members = members[np.argsort(sizes[members], kind="stable")]
    run = np.cumsum(sizes[members]) // most  # bounds the pairs of query and node in memory
    for asked in np.split(members, np.flatnonzero(np.diff(run)) + 1):
        query, node = asked, root[asked]
        while len(query):
            distance = np.bitwise_count(code[query] ^ code[node]).astype(np.int64)
            near = (distance <= radius) & (query < node)
            if near.any():
                yield query[near], node[near]
            edges = node * (FINGERPRINT_BITS + 1) + distance
            low = np.searchsorted(keys, edges - np.minimum(radius, distance))
            high = np.searchsorted(keys, edges + np.minimum(radius, FINGERPRINT_BITS - distance), "right")
            count = high - low
            query = np.repeat(query, count)
            node = children[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]


def near_links(codes: DataFrame, max_bits: int = 3, most: int = 8192) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints of column ``code`` within ``max_bits`` of each other.

    Two fingerprints that differ in at most ``max_bits`` bits agree in one of
    ``max_bits + 1`` parts, so each shard, the fingerprints with one value of one
    part, has its own tree and is asked by its own members only.  Large shards are
    cut into tiles that meet in pairs.  Each group returns a spanning forest of
    its links, never all pairs.
    """
    parts = max_bits + 1
    edge = [FINGERPRINT_BITS * i // parts for i in range(parts + 1)]
    shards = F.array(*[F.shiftleft(F.shiftrightunsigned("code", edge[i]), FINGERPRINT_BITS - (edge[i + 1] - edge[i]))
                       + F.lit(i) for i in range(parts)])
    members = codes.select("code", F.explode(shards).alias("shard"))
    grouped = pair_groups(members, "shard", "code", most)
    bundles = max(1, members.count() // (2 * most))
    grouped = grouped.select("code", F.xxhash64("shard", "tile_a", "tile_b").alias("tree"))

    def link(rows: pa.Table) -> pa.Table:
        code = rows["code"].to_numpy().view(np.uint64)
        forest = np.arange(len(code))
        for a, b in near_members(rows["tree"].to_numpy(), code, max_bits):
            forest = join_sets(forest, a, b)
        linked = np.flatnonzero(forest != np.arange(len(code)))
        signed = code.view(np.int64)
        release_memory()
        return pa.table({"a": signed[linked], "b": signed[forest[linked]]})

    return (grouped.groupBy(F.pmod("tree", F.lit(bundles)).alias("bundle"))
            .applyInArrow(lambda rows: link(rows), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that links lead to.  Null and blank
    texts have fingerprint 0 and are linked like any other; a row without an id
    keeps a null id and takes part too.
    """
    rows = id_and_text(docs, id_col, text_col)
    rows = checkpointed(rows.select("doc_id", fingerprint(F.col("text"), shingle).alias("code")))
    codes = checkpointed(rows.groupBy("code").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("size")))
    linked = components(near_links(codes, max_bits), "a", "b")
    whole = codes.join(linked, F.col("code") == F.col("node"), "left").withColumn("root", F.coalesce("root", "code"))
    smallest = whole.groupBy("root").agg(F.min("first_id").alias("component_id"), F.max("size").alias("members"))
    whole = attach_groups(whole.select("code", "size", F.hex("root").alias("root")),
                          smallest.withColumn("root", F.hex("root")), "root", "members")
    digits = F.lpad(F.lower(F.hex("code")), 16, "0")
    groups = whole.select(digits.alias("fingerprint"), "component_id", "size")
    found = attach_groups(rows.select("doc_id", digits.alias("fingerprint")), groups, "fingerprint", "size")
    return found.select("doc_id", "fingerprint", "component_id")
