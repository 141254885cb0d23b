"""Helpers that several corpus operators share."""

import ctypes
import gc
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_GROUPS = 1000


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the folder that ``spark.checkpoint.dir`` names.

    Only a session without that setting, such as one on a laptop, gets a
    temporary folder.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint(eager=True)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the text of every row; a null text becomes the empty text, any other column is left out."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def slices(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive runs of an Arrow string or binary array with about ``size`` bytes each, at least one run."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while True:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield values.slice(start, stop - start)
        start = stop
        if start >= len(values):
            return


def batch_udf(make: Callable[[], Callable[[pa.Array], pa.Array]], returns: str, size: int = 1 << 20):
    """An Arrow UDF over one string or binary column.

    ``make`` runs once per task and returns the function that maps a run of
    values to as many results, so vocabularies and word caches live as long as
    the task.  Runs hold about ``size`` bytes, which bounds the memory of a
    task whatever the number and length of the texts.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for batch in batches:
            yield pa.concat_arrays([work(part) for part in slices(batch, size)])
        del work
        release_memory()

    return F.arrow_udf(run, returns)


def release_memory() -> None:
    """Return freed memory to the system: the worker process goes on to other tasks, with caches of their own."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc keeps freed memory until it is asked to return it
    if trim:
        trim(0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after the other, and the offsets where each text starts and the last one ends."""
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def byte_runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """The maximal runs of bytes marked in ``inside`` that lie within one text.

    Returns the runs in order, where each starts in ``data`` and the number of its text.
    """
    if not inside.any():
        return pa.array([], pa.string()), np.empty(0, np.int64), np.empty(0, np.int64)
    bounds = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[bounds], last[bounds - 1] = inside[bounds], inside[bounds - 1]
    at = np.flatnonzero(first)
    ends = np.concatenate(([0], np.cumsum(np.flatnonzero(last) + 1 - at))).astype(np.int32)
    runs = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])])
    return runs, at, np.searchsorted(offsets, at, "right") - 1


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[starts[i]:starts[i] + lengths[i]]`` one after the other."""
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def binary_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values that lie one after the other in ``data``; ``ends`` are byte offsets."""
    offsets = np.concatenate(([0], ends)).astype(np.int64)
    large = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    return large.cast(pa.binary())


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """The distinct words of all texts, the number of each word in order, and where each text starts.

    Words are runs without spaces and line ends.  Work on the distinct words
    serves all texts that share them.
    """
    lists = pc.split_pattern(pc.replace_substring_regex(texts, "[ \\t\\r\\n]+", " "), " ")
    words = lists.flatten().dictionary_encode()
    codes, offsets, own = words.indices.to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py(), words.dictionary
    empty = pc.index(own, "").as_py()
    if empty >= 0:  # before the first and after the last space; it keeps its number, but no text has it
        filled = codes != empty
        offsets, codes = np.concatenate(([0], np.cumsum(filled)))[offsets], codes[filled]
    return own, codes, offsets


def string_hashes(words: pa.StringArray) -> np.ndarray:
    """64-bit hashes of strings, the same on every machine."""
    words = pa.concat_arrays([words])
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset).astype(np.int64)
    sizes = np.diff(offsets)
    letters = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]].astype(np.uint64) + np.uint64(1) if data else np.empty(0, np.uint64)
    powers = np.cumprod(np.full(int(sizes.max(initial=0)), 0x100000001B3, np.uint64))
    place = np.arange(len(letters)) - np.repeat(offsets[:-1] - offsets[0], sizes)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(letters * powers[place])))
    return mixed(np.diff(total[offsets - offsets[0]]))


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes of integers whose bits may be alike."""
    values = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


class WordTable:
    """Integer sequences of words: each word is encoded once per task, then found by array indexing.

    A long task starts its cache afresh, instead of growing without bound, when it
    would hold over ``most`` words or over ``room`` characters and integers.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 600_000, room: int = 16 << 20):
        self.encode, self.most, self.room = encode, most, room
        self.clear()

    def clear(self) -> None:
        self.letters = 0
        self.codes: dict[str, int] = {}
        self.flat, self.starts, self.lengths = (np.empty(0, np.int64) for _ in range(3))

    def look_up(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The integers of all words one after the other, and how many belong to each word."""
        packed = words.dictionary_encode()
        own = packed.dictionary.to_pylist()
        new = [w for w in own if w not in self.codes]
        if new:
            letters = sum(map(len, new))
            if len(self.codes) + len(new) > self.most or self.letters + len(self.flat) + letters > self.room:
                self.clear()
                new, letters = own, sum(map(len, own))
            self.letters += letters
            flat, lengths = self.encode(new)
            self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new))))
            self.starts = np.concatenate((self.starts, len(self.flat) + np.cumsum(lengths) - lengths))
            self.lengths = np.concatenate((self.lengths, lengths))
            self.flat = np.concatenate((self.flat, flat))
        codes = np.fromiter(map(self.codes.__getitem__, own), np.int64, len(own))[packed.indices.to_numpy()]
        lengths = self.lengths[codes]
        return gather(self.flat, self.starts[codes], lengths), lengths


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run ``values[offsets[i]:offsets[i + 1]]``."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[offsets])


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join ``rows`` to one row per group by a string key, safe when one group holds most rows.

    The thousand largest groups are broadcast, a bounded amount whatever the
    input.  Every other group has less than a thousandth of all rows, so its
    rows can meet in one task; rows already served are spread evenly.
    """
    values = [c for c in groups.columns if c != key]
    hot = groups.orderBy(F.desc(size), key).limit(HOT_GROUPS)
    first = hot.select(F.col(key).alias("__hot_key"), F.struct(*values).alias("__hot"))
    second = groups.select(F.col(key).alias("__key"), F.struct(*values).alias("__group"))
    served = F.col("__hot_key").isNotNull()
    return (rows.join(F.broadcast(first), F.col(key) == F.col("__hot_key"), "left")
            .withColumn("__look_up", F.when(served, F.concat(F.lit("served "), F.monotonically_increasing_id()))
                        .otherwise(F.col(key)))
            .join(second, F.col("__look_up") == F.col("__key"), "left")
            .withColumn("__found", F.coalesce("__hot", "__group"))
            .select(*[F.col(f"`{c}`") for c in rows.columns if c not in values],
                    *[F.col(f"__found.{c}").alias(c) for c in values]))


def pair_groups(members: DataFrame, shard: str, member: str, most: int) -> DataFrame:
    """Copies of ``members`` for comparing all members of a shard within groups of bounded size.

    A shard with more than ``most`` members is cut into tiles; each pair of
    tiles ``tile_a <= tile_b`` makes one group, so every two members of a shard
    meet in exactly one group when members of different tiles are compared in
    mixed groups and members of the same tile in the others.  Column ``tile``
    is the member's own tile.
    """
    counts = members.groupBy(shard).count()
    # At most 100,000 shards can exceed this limit, which bounds the broadcast.
    most = max(most, members.count() // 100_000)
    cut = (counts.filter(F.col("count") > most)
           .select(F.col(shard).alias("__cut"), F.ceil(F.col("count") / most).cast("int").alias("__tiles")))
    tiled = (members.join(F.broadcast(cut), F.col(shard) == F.col("__cut"), "left")
             .withColumn("__tiles", F.coalesce("__tiles", F.lit(1)))
             .withColumn("tile", F.pmod(F.xxhash64(member, F.lit("tile")), F.col("__tiles")).cast("int"))
             .withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__tiles") - 1))))
    return tiled.select(*members.columns, "tile", F.least("tile", "__other").alias("tile_a"),
                        F.greatest("tile", "__other").alias("tile_b"))


def join_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a[i]`` and ``b[i]``; ``root[i]`` is the smallest member of the set of ``i``."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        root[np.maximum(x, y)] = np.minimum(x, y)
        while not np.array_equal(root, up := root[root]):
            root = up


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of an undirected graph: ``node`` and ``root`` for every end of an edge.

    Every node points to the neighbour with the smallest hash, itself included;
    then each node is replaced by what it points to.  At least half of the nodes
    in a component vanish with every pass in the expected case, so a few passes
    are enough for long chains too.  All state stays in checkpointed tables.
    """
    def order(c: str):
        return F.struct(F.xxhash64(c).alias("hash"), F.col(c).alias("node"))

    live = checkpointed(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b").distinct())
    passes = []
    while not live.isEmpty():
        both = live.union(live.select("b", "a"))
        step = checkpointed(both.groupBy("a").agg(F.min(order("b")).alias("least"))
                            .select(F.col("a").alias("node"), F.least(order("a"), F.col("least"))["node"].alias("root")))
        passes.append(step)
        live = checkpointed(live.join(step.select(F.col("node").alias("a"), F.col("root").alias("x")), "a")
                            .join(step.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
                            .filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not passes:
        return live.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = passes[-1]
    for step in reversed(passes[:-1]):
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = step.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found
