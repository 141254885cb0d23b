"""Packing documents into fixed windows by a non-negative least-squares fit of length combinations."""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.shared import batch_udf, binary_array, checkpointed, sums
from gridledger.llm.token_counts import WordEncoder, WordSplitter

PIECES = "array<struct<start:bigint,length:bigint,doc_tokens:bigint,ids:binary>>"


def pieces_of(text: Column, tokenizer_json: str, end_id: int, window: int) -> Column:
    """A text's token ids and ``end_id``, cut into windows and a rest; ``ids`` are little-endian unsigned 32-bit integers."""
    def make():
        encoder = WordEncoder(WordSplitter(tokenizer_json, specials=False))

        def work(texts: pa.Array) -> pa.Array:
            words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
            ids, lengths = encoder.encode(words.flatten())
            tokens = sums(lengths, words.offsets.to_numpy() - words.offsets[0].as_py())
            ids = np.insert(ids, np.cumsum(tokens), end_id)
            tokens = tokens + 1
            pieces = -(-tokens // window)
            last = np.cumsum(pieces)
            number = np.arange(pieces.sum()) - np.repeat(last - pieces, pieces)
            length = np.minimum(window, np.repeat(tokens, pieces) - number * window)
            fields = [pa.array(number * window), pa.array(length), pa.array(np.repeat(tokens, pieces)),
                      binary_array(ids.astype("<u4"), 4 * np.cumsum(length))]
            return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], last)), pa.int32()),
                                            pa.StructArray.from_arrays(fields, ["start", "length", "doc_tokens", "ids"]))

        return work

    return batch_udf(make, PIECES, 2 << 20)(text)


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` with the smallest squared error of ``a @ x`` against ``b`` (active-set method)."""
    gram, goal = a.T @ a, a.T @ b
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        slope = np.where(used, -np.inf, goal - gram @ x)
        if slope.max() <= 1e-9 * max(1.0, np.abs(goal).max()):
            break
        used[slope.argmax()] = True
        while True:
            own = np.flatnonzero(used)
            best = np.linalg.lstsq(gram[np.ix_(own, own)], goal[own], rcond=None)[0]
            if best.min() > 0:
                x[:] = 0
                x[own] = best
                break
            out = best <= 0
            x[own] += (x[own][out] / (x[own][out] - best[out])).min() * (best - x[own])
            used[own[(x[own] <= 1e-12) & out]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


def combinations(units: int, depth: int) -> list[tuple[int, ...]]:
    """All ways to fill ``units`` with at most ``depth`` whole lengths, longest first."""
    def fill(left: int, most: int, depth: int):
        if left == 0:
            yield ()
        elif depth:
            for first in range(min(left, most), 0, -1):
                if first * depth < left:
                    break
                for rest in fill(left - first, first, depth - 1):
                    yield (first, *rest)

    return list(fill(units, units, depth))


def plan_windows(counts: dict[int, int], window: int, depth: int = 3) -> list[tuple[int, tuple[int, ...]]]:
    """How to fill windows with pieces of the given lengths: (number of windows, lengths in each).

    ``counts`` maps a length to its number of pieces, so the plan takes the same
    time for any number of documents.  Lengths are rounded up to whole units; the
    repeat counts of all combinations that fill a window are fitted to the
    histogram and rounded.  Pieces left over go, longest first, into the
    smallest gap that holds them.
    """
    unit = max(1, window // 128)
    left = {n: c for n, c in counts.items() if c}
    full = [(left.pop(window), (window,))] if window in left else []
    lengths = defaultdict(list)
    for n in sorted(left):
        lengths[-(-n // unit)].append(n)
    choices = combinations(window // unit, depth) if window % unit == 0 else []
    wanted = np.array([sum(left[n] for n in lengths.get(b, ())) for b in range(1, window // unit + 1)], float)
    gaps: dict[int, list] = defaultdict(list)
    if choices and wanted.any():
        a = np.zeros((len(wanted), len(choices)))
        for j, choice in enumerate(choices):
            np.add.at(a[:, j], np.array(choice) - 1, 1)
        repeats = least_squares(a, wanted)
        for j in np.argsort(-repeats, kind="stable"):
            n = int(min(round(repeats[j]), *(wanted[b - 1] // a[b - 1, j] for b in choices[j])))
            if n <= 0:
                continue
            drawn = [draw(left, lengths[b], n) for b in choices[j]]
            wanted -= n * a[:, j]
            cuts = sorted(set(chain.from_iterable(np.cumsum([c for c, _ in d]).tolist() for d in drawn)))
            for low, high in zip([0, *cuts], cuts):
                pattern = tuple(d[int(np.searchsorted(np.cumsum([c for c, _ in d]), low, "right"))][1] for d in drawn)
                gaps[window - sum(pattern)].append((high - low, pattern))
    open_gaps = sorted(gaps)
    for n in sorted((n for n in left if left[n]), reverse=True):
        while left[n]:
            at = bisect_left(open_gaps, n)
            gap = open_gaps[at] if at < len(open_gaps) else window
            groups = gaps[gap]
            number, pattern = groups.pop() if at < len(open_gaps) else (left[n], ())
            if not groups and at < len(open_gaps):
                open_gaps.pop(at)
            each = min(gap // n, left[n])
            filled = min(number, left[n] // each)
            left[n] -= filled * each
            for count, content in ((filled, pattern + (n,) * each), (number - filled if pattern else 0, pattern)):
                if count:
                    rest = window - sum(content)
                    if not gaps[rest]:
                        insort(open_gaps, rest)
                    gaps[rest].append((count, content))
    return full + [group for gap in sorted(gaps) for group in gaps[gap]]


def draw(left: dict[int, int], lengths: list[int], n: int) -> list[tuple[int, int]]:
    """Take ``n`` pieces out of ``left``, longest first, as (number, length)."""
    taken = []
    while n:
        count = min(n, left[lengths[-1]])
        if count:
            taken.append((count, lengths[-1]))
            left[lengths[-1]] -= count
            n -= count
        if not left[lengths[-1]]:
            lengths.pop()
    return taken


def places(plan: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where the pieces of a length go in order of rank."""
    rows, used, sequence = [], defaultdict(int), 0
    for number, pattern in plan:
        offset = 0
        for n in pattern:
            rows.append((n, used[n], sequence, offset))
            used[n] += number
            offset += n
        sequence += number
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a column ``length`` of 1 to ``window``; other columns stay.

    The driver sees one count for each length.  A piece finds its place from its
    rank among the pieces of the same length: tasks number their own pieces, and
    a running total over tasks gives the first rank of each task.
    """
    def numbered(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task, seen = TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
        for batch in batches:
            n = batch.to_numpy(zero_copy_only=False)
            order = np.argsort(n, kind="stable")
            count = np.bincount(n, minlength=window + 1)
            rank = np.empty(len(n), np.int64)
            rank[order] = np.arange(len(n)) - np.repeat(np.cumsum(count) - count, count)
            rank += seen[n]
            seen += count
            yield pa.StructArray.from_arrays([pa.array(np.full(len(n), task)), pa.array(rank)], ["task", "rank"])

    pieces = pieces.drop("sequence_id", "offset")
    number = F.arrow_udf(numbered, "struct<task:bigint,rank:bigint>")
    ranked = checkpointed(pieces.withColumn("__at", number(F.col("length"))))
    held = ranked.groupBy("length", F.col("__at.task").alias("__task")).count()
    counts = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    table = places(plan_windows(counts, window))
    key = table[:, 0] << 44 | table[:, 1]

    def placed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for length, rank in batches:
            n, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
            row = np.searchsorted(key, n << 44 | rank, "right") - 1
            yield pa.StructArray.from_arrays([pa.array(table[row, 2] + rank - table[row, 1]), pa.array(table[row, 3])],
                                             ["sequence_id", "offset"])

    place = F.arrow_udf(placed, "struct<sequence_id:bigint,offset:bigint>")
    before = held.selectExpr("length AS __length", "__task",
                             "sum(count) OVER (PARTITION BY length ORDER BY __task) - count AS __before")
    joined = ranked.join(before, (F.col("length") == F.col("__length")) & (F.col("__at.task") == F.col("__task")))
    placed_at = place(F.col("length"), F.col("__before") + F.col("__at.rank"))
    return (joined.withColumn("__place", placed_at)
            .select(*[F.col(f"`{c}`") for c in pieces.columns], "__place.sequence_id", "__place.offset"))


def document_pieces(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                    end_id: int = 2, window: int = 4096) -> DataFrame:
    """Tokenize documents and cut each into whole windows and one rest.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` and the piece's ``ids``.  A null or empty text has
    one piece with the end id alone; a row without an id keeps a null id.
    """
    return (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .select("doc_id", F.explode(pieces_of(F.col("text"), tokenizer_json, end_id, window)).alias("piece"))
            .select("doc_id", "piece.*"))
