"""Spelling variants: words one edit apart, found by scanning sorted word lists with shared rows of the edit matrix."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.shared import byte_runs, checkpointed, id_and_text, pair_groups, release_memory, slices, text_bytes

LEAD = 0xC3  # the first of the two bytes of each letter from U+00C0 to U+00FF
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), LEAD])
LOWER = np.where((np.arange(256) > 64) & (np.arange(256) < 91), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
SLICE = 8 << 20
#: The work of one task, in words and partners to compare.
BUNDLE = 20_000


def zero_byte_table() -> np.ndarray:
    """What each low byte of a CRC-32 state adds when a zero byte follows."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


def prefixed_checksums(prefixes: list[bytes], owner: np.ndarray, words: list[bytes], codes: np.ndarray) -> np.ndarray:
    """CRC-32 of ``prefixes[owner[i]] + words[codes[i]]`` for all i, from one checksum of each prefix and each word."""
    table, state = zero_byte_table(), np.fromiter(map(zlib.crc32, prefixes), np.uint32, len(prefixes))
    sizes = np.fromiter(map(len, words), np.int64, len(words))[codes]
    result = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))[codes]
    order = np.argsort(sizes, kind="stable")
    ends = np.searchsorted(sizes[order], np.arange(65), "right")
    for size in range(1, 65):
        state = table[state & 0xFF] ^ state >> 8
        own = order[ends[size - 1]:ends[size]]
        result[own] ^= state[owner[own]]
    for i in order[ends[64]:]:
        result[i] = zlib.crc32(prefixes[owner[i]] + words[codes[i]])
    return result


def words_of(ids: pa.Array, texts: pa.Array, noise: int, shortest: int) -> pa.RecordBatch:
    """Counts of the words of some texts; ``noise`` is explained at ``count_words``."""
    data, offsets = text_bytes(texts)
    inside = LETTERS[data]
    inside[1:] |= data[:-1] == LEAD
    runs, _, owner = byte_runs(LOWER[data], offsets, inside)
    runs = runs.dictionary_encode()
    codes, own = runs.indices.to_numpy(), runs.dictionary
    counts = np.bincount(codes, minlength=len(own))
    changed = []
    if noise and len(own):
        prefixes = [f"{i}:".encode() for i in pc.fill_null(ids.cast(pa.string()), "").to_pylist()]
        sums = prefixed_checksums(prefixes, owner, own.cast(pa.binary()).to_pylist(), codes)
        for i in np.flatnonzero(sums % noise == 0):
            word = own[int(codes[i])].as_py()
            at = int(sums[i]) % len(word)
            changed.append(word[:at] + word[at + 1:])
            counts[codes[i]] -= 1
    words = pa.concat_arrays([own, pa.array(changed, pa.string())])
    counts = np.concatenate((counts, np.ones(len(changed), np.int64)))
    stays = (counts > 0) & (pc.utf8_length(words).to_numpy() >= shortest)
    return pa.RecordBatch.from_arrays([words.filter(pa.array(stays)), pa.array(counts[stays])], ["word", "n"])


def count_words(docs: DataFrame, noise: int = 0, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n`` of all words with at least ``shortest`` letters and ``least`` occurrences in ``docs``.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, and only
    A-Z is lower-cased.  With ``noise``, about one occurrence in ``noise`` loses a
    letter, chosen by the CRC-32 of ``<doc_id>:<word>``: known misspellings to
    measure recall with.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch["text"], SLICE) if len(batch) else ():
                yield words_of(batch["doc_id"].slice(done, len(texts)), texts, noise, shortest)
                done += len(texts)
        release_memory()

    counted = id_and_text(docs).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def shared_prefixes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The length of the longest common prefix of each word and the one before it; 0 for the first word."""
    result = np.zeros(len(starts), np.int64)
    open_ = np.arange(1, len(starts))
    while len(open_):
        at = result[open_]
        open_, at = (a[at < np.minimum(lengths[open_], lengths[open_ - 1])] for a in (open_, at))
        open_ = open_[data[starts[open_] + at] == data[starts[open_ - 1] + at]]
        result[open_] += 1
    return result


def next_smaller(values: list[int]) -> np.ndarray:
    """For each value, the place of the next one that is smaller; the end if there is none."""
    result, waiting = np.full(len(values) + 1, len(values)), []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            result[waiting.pop()] = i
        waiting.append(i)
    return result


def one_edit_pairs(group: np.ndarray, words: list[bytes], most: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of words of one group that differ by one inserted, deleted or replaced byte.

    Rows must be sorted by group, then word, without repeats.  Every word walks
    down the list from its own place.  Only three cells of each row of the edit
    matrix can stay within one edit; rows of the prefix that two neighbours of the
    list share are kept.  When all three cells exceed one edit, the walk jumps
    over all words that share this prefix.  All walks advance together in numpy.
    """
    n = len(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    starts, data = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(words) + b"\0\0", np.uint8)
    shared = shared_prefixes(data, starts, lengths)
    shared[np.flatnonzero(np.diff(group, prepend=-1))] = -1  # a walk ends where its group ends
    jump = next_smaller(shared.tolist())
    shared = np.append(shared, -1)
    width = int(lengths.max(initial=0)) + 2
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for some in np.array_split(np.arange(n), max(1, n * width // most)):
        # rows[q, d]: edits between the first d bytes of the list's word and the first d-1, d and d+1 bytes of the query
        rows = np.empty((len(some), width, 3), np.int8)
        rows[:] = 1, 0, 1
        rows[:, 0, 0] = 2
        row, at = np.arange(len(some)), some + 1
        depth = shared[at]
        row, at, depth = (a[depth >= 0] for a in (row, at, depth))
        while len(row):
            query = some[row]
            ended = depth == lengths[at]
            rest = lengths[query] - depth
            final = ended & (np.abs(rest) <= 1)
            hit = np.flatnonzero(final)
            hit = hit[rows[row[hit], depth[hit], rest[hit] + 1] == 1]
            left.append(query[hit])
            right.append(at[hit])
            # one more row for the words that go on
            before = rows[row, depth]
            letter = data[np.minimum(starts[at] + depth, len(data) - 1)]
            place = depth[:, None] + np.array([-1, 0, 1])
            valid = (place >= 0) & (place < lengths[query][:, None])
            same = valid & (data[np.where(valid, starts[query][:, None] + place, 0)] == letter[:, None])
            after = np.minimum(before + np.where(same, 0, 1), 2)
            after[~valid] = 2
            after[:, :2] = np.minimum(after[:, :2], before[:, 1:] + 1)
            after[:, 1] = np.minimum(after[:, 1], after[:, 0] + 1)
            after[:, 2] = np.minimum(after[:, 2], after[:, 1] + 1)
            dead = ~ended & (after.min(axis=1) > 1)
            on = ~ended & ~dead
            rows[row[on], depth[on] + 1] = after[on]
            # the next word: right below one that has ended, or below all that share a dead prefix
            moved = ended | dead
            limit = np.where(dead, depth, np.iinfo(np.int64).max)
            at = at + moved
            while (over := np.flatnonzero(moved & (shared[at] > limit))).size:
                at[over] = jump[at[over]]
            depth = np.where(moved, shared[at], depth + 1)
            row, at, depth = (a[depth >= 0] for a in (row, at, depth))
    return np.concatenate(left), np.concatenate(right)


def near_words(words: DataFrame, shortest: int = 5, most: int = 8192) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words of ``words`` (``word``, ``n``) that are one edit apart.

    If the shorter of two such words has ``size`` letters, they share the first or
    the last ``size // 2`` letters.  Words are grouped by these letters, so only
    small groups are compared; a group with more than ``most`` words is cut into
    tiles that meet in pairs.
    """
    size = F.length("word")
    sizes = F.filter(F.array(size, size - 1), lambda s: s >= shortest)
    ways = F.flatten(F.transform(sizes, lambda s: F.array(*[F.struct(s.alias("size"), F.lit(side).alias("side")) for side in (0, 1)])))
    half = F.floor(F.col("way.size") / 2).cast("int")
    part = F.when(F.col("way.side") == 0, F.substring("word", F.lit(1), half)).otherwise(F.right("word", half))
    members = (words.select("word", "n", F.explode(ways).alias("way"))
               .select("word", "n", "way.size", "way.side", F.xxhash64("way.size", "way.side", part).alias("shard")))
    grouped = pair_groups(members, "shard", "word", most)
    bundles = max(1, members.count() // BUNDLE)
    grouped = grouped.withColumn("list", F.xxhash64("shard", "tile_a", "tile_b"))

    def compare(rows: pa.Table) -> pa.Table:
        side, size, group, tile = (rows[c].to_numpy() for c in ("side", "size", "list", "tile"))
        mixed = rows["tile_a"].to_numpy() != rows["tile_b"].to_numpy()
        letters = [w.encode("latin-1")[::-1 if s else 1] for w, s in zip(rows["word"].to_pylist(), side)]
        order = np.array(sorted(range(len(letters)), key=lambda i: (group[i], letters[i])), np.int64)
        left, right = one_edit_pairs(group[order], [letters[i] for i in order])
        left, right = order[left], order[right]
        lengths = np.fromiter(map(len, letters), np.int64, len(letters))
        own = (np.minimum(lengths[left], lengths[right]) == size[left]) & (~mixed[left] | (tile[left] != tile[right]))
        left, right = left[own], right[own]
        # words that also share their first letters meet in the list sorted from the front
        own = np.array([not side[a] or letters[a][-(size[a] // 2):] != letters[b][-(size[a] // 2):] for a, b in zip(left, right)], bool)
        left, right = left[own], right[own]
        one, other = np.concatenate((left, right)), np.concatenate((right, left))
        return pa.table({"word": rows["word"].take(one), "near": rows["word"].take(other), "near_n": rows["n"].take(other)})

    return (grouped.groupBy(F.pmod("list", F.lit(bundles)).alias("bundle"))
            .applyInArrow(lambda rows: compare(rows), "word string, near string, near_n long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the links from ``word`` to ``form`` end.  Each pass doubles the links that are followed."""
    found = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("last"))
        joined = checkpointed(found.join(further, "root", "left"))
        found = joined.select("word", F.coalesce("last", "root").alias("root"))
        if joined.filter("last is not null").isEmpty():
            return found


def spelling_variants(docs: DataFrame, noise: int = 0, shortest: int = 5, least: int = 3, factor: int = 2) -> DataFrame:
    """Every frequent word of ``docs`` with the more usual word that it may be a misspelling of.

    ``form`` is the most frequent word one edit away (the first in code-point
    order among equals) if it occurs at least ``factor`` times as often, else
    null; ``root`` is where forms lead to, the word itself without one.  ``n``,
    ``form_n`` and ``n_near`` count the word, its form and all words one edit away.

    Null and empty texts have no words.  Rows with the same or no id all count.
    See ``count_words`` for the other parameters.
    """
    words = checkpointed(count_words(docs, noise, shortest, least))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words, shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("best", F.when(-F.col("best.less") >= factor * F.col("n"), F.col("best")))
    found = checkpointed(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                      F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")))
    roots = last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
