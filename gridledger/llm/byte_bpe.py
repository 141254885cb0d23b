"""Byte-level BPE on padded numpy matrices: many words merge their best pairs at once."""

import base64
import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.llm.shared import WordTable, batch_udf, binary_array, gather, mixed, sums

#: The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.iinfo(np.int32).max
SLOTS = 1 << 20
LONG_WORD = 1024
CUT = "\ufdd0"  # a noncharacter, which marks where a text may be cut


@dataclass
class Vocabulary:
    """Token bytes by id, and a hash table from pairs of ids to the id of the merged token."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    byte_ids: np.ndarray
    keys: np.ndarray
    merged: np.ndarray
    probes: int

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id, which is also the rank, that each pair merges to; ``NONE`` where there is no such token."""
        key = left.astype(np.int64) << 32 | right
        slot = (mixed(key) % np.uint64(SLOTS)).astype(np.int64)
        found = np.where(self.keys[slot] == key, self.merged[slot], NONE)
        open_ = np.flatnonzero((self.keys[slot] != key) & (self.keys[slot] >= 0))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = (slot[open_] + step) % SLOTS
            hit = self.keys[at] == key[open_]
            found[open_[hit]] = self.merged[at[hit]]
            open_ = open_[~hit & (self.keys[at] >= 0)]
        return found


def read_vocabulary(ranks: bytes) -> Vocabulary:
    """A vocabulary from the lines of a rank file: a token in base 64 and its id."""
    ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    size = max(ids.values()) + 1
    tokens = [b""] * size
    for token, rank in ids.items():
        tokens[rank] = token
    pairs = {ids[token[:i]] << 32 | ids[token[i:]]: rank for token, rank in ids.items() for i in range(1, len(token))
             if token[:i] in ids and token[i:] in ids}
    key, merged = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int64, len(pairs))
    keys, values, step = np.full(SLOTS, -1, np.int64), np.zeros(SLOTS, np.int64), 0
    slot = (mixed(key) % np.uint64(SLOTS)).astype(np.int64)
    while len(key):
        at = (slot + step) % SLOTS
        _, first = np.unique(at, return_index=True)
        first = first[keys[at[first]] < 0]
        keys[at[first]], values[at[first]] = key[first], merged[first]
        key, merged, slot = (np.delete(a, first) for a in (key, merged, slot))
        step += 1
    lengths = np.fromiter(map(len, tokens), np.int64, size)
    return Vocabulary(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths,
                      np.array([ids[bytes([b])] for b in range(256)]), keys, values, step + 1)


def merge_rows(tokens: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Encode words of equal length, one in each row, given as ids of their bytes.

    In each round every row merges its leftmost pair of lowest rank, closes the
    gap and looks up the two pairs that changed.  Rows without a pair to merge
    leave the matrix.  Returns the rows padded with -1, and their lengths.
    """
    n, width = tokens.shape
    result, lengths = np.full((n, width), -1), np.full(n, width)
    row = np.arange(n)
    ranks = np.full((n, width), NONE)
    ranks[:, :-1] = vocabulary.merge(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(n, width - 1)
    while len(row):
        at = ranks.argmin(axis=1)
        best = ranks[np.arange(len(row)), at]
        done = best == NONE
        if done.any():
            result[row[done], :tokens.shape[1]], lengths[row[done]] = tokens[done], tokens.shape[1]
            row, tokens, ranks, at, best = (a[~done] for a in (row, tokens, ranks, at, best))
            if not len(row):
                break
        line, columns = np.arange(len(row)), np.arange(tokens.shape[1] - 1)
        tokens[line, at] = best
        closed = columns + (columns > at[:, None])
        tokens = np.take_along_axis(tokens, closed, axis=1)
        ranks = np.take_along_axis(ranks, closed, axis=1)
        has_next, has_previous = at < tokens.shape[1] - 1, at > 0
        ranks[line, at] = NONE
        ranks[line[has_next], at[has_next]] = vocabulary.merge(tokens[line[has_next], at[has_next]],
                                                               tokens[line[has_next], at[has_next] + 1])
        ranks[line[has_previous], at[has_previous] - 1] = vocabulary.merge(
            tokens[line[has_previous], at[has_previous] - 1], tokens[line[has_previous], at[has_previous]])
    return result, lengths


def merge_long(tokens: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The same merges for one very long word, with its pairs in a heap, as rounds over a wide row would take too long."""
    tokens, end = tokens.tolist(), len(tokens)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    ranks = vocabulary.merge(np.array(tokens[:-1]), np.array(tokens[1:])).tolist() + [NONE]
    heap = [(r, i) for i, r in enumerate(ranks) if r != NONE]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        if ranks[i] != rank:
            continue
        gone = after[i]
        tokens[i], after[i], ranks[gone], tokens[gone] = rank, after[gone], NONE, -1
        if after[i] < end:
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0:
                right = after[left]
                ranks[left] = NONE if right >= end else int(vocabulary.merge(np.array([tokens[left]]), np.array([tokens[right]]))[0])
                if ranks[left] != NONE:
                    heapq.heappush(heap, (ranks[left], left))
    found = np.array(tokens)
    return found[found >= 0]


def encode_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words one after the other, and how many each word has.  Words of one length share a matrix."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    data, starts = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)], np.cumsum(sizes) - sizes
    lengths, parts = np.zeros(len(words), np.int64), []
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        if size > LONG_WORD:
            for i in own:
                ids = merge_long(data[starts[i]:starts[i] + size], vocabulary)
                lengths[i] = len(ids)
                parts.append((np.array([i]), ids))
        elif size:
            for some in np.array_split(own, -(-len(own) * size // (1 << 19))):
                ids, lengths[some] = merge_rows(data[starts[some][:, None] + np.arange(size)], vocabulary)
                parts.append((some, ids[ids >= 0]))
    flat, ends = np.empty(int(lengths.sum()), np.int64), np.cumsum(lengths)
    for some, ids in parts:
        n = lengths[some]
        flat[np.repeat(ends[some] - n - (np.cumsum(n) - n), n) + np.arange(len(ids))] = ids
    return flat, lengths


def encode(text: Column, ranks: bytes, pattern: str = PATTERN) -> Column:
    """The token ids of a text as little-endian unsigned 32-bit integers, without special tokens."""
    def make():
        vocabulary, split = read_vocabulary(ranks), regex.compile(pattern)
        words = WordTable(lambda new: encode_words([w.encode() for w in new], vocabulary), most=200_000)

        def encode_chunks(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
            parts = [split.findall(c) for c in chunks]
            ids, lengths = words.look_up(pa.array([w for p in parts for w in p], pa.string()))
            return ids, sums(lengths, np.cumsum([0, *map(len, parts)]))

        table = WordTable(encode_chunks, most=150_000)

        def work(texts: pa.Array) -> pa.Array:
            # A match holds a space only at its start or among other white space, so a text may be cut before
            # a space that a visible character follows.  Most chunks are then words that many texts share.
            chunks, offsets = texts, np.arange(len(texts) + 1)
            if not pc.any(pc.match_substring(texts, CUT)).as_py():
                cut = pc.replace_substring_regex(texts, r" ([^\s\v\p{Z}\x{1c}-\x{1f}\x{85}])", CUT + r" \1")
                lists = pc.split_pattern(cut, CUT)
                chunks, offsets = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            ids, lengths = table.look_up(chunks)
            tokens = sums(lengths, offsets)
            return binary_array(ids.astype("<u4").view(np.uint8), 4 * np.cumsum(tokens))

        return work

    return batch_udf(make, "binary", 2 << 20)(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids, as ``encode`` returns them, stand for."""
    def make():
        vocabulary = read_vocabulary(ranks)

        def work(rows: pa.Array) -> pa.Array:
            tokens = np.frombuffer(b"".join(rows.to_pylist()), "<u4")
            lengths = vocabulary.lengths[tokens]
            sizes = np.cumsum([0, *(n // 4 for n in pc.binary_length(rows).to_pylist())])
            return binary_array(gather(vocabulary.data, vocabulary.starts[tokens], lengths), np.cumsum(sums(lengths, sizes)))

        return work

    return batch_udf(make, "binary", 4 << 20)(ids)


def encode_documents(docs, ranks: bytes, id_col: str = "doc_id", text_col: str = "text"):
    """``doc_id`` and the token ``ids`` of every document; a null or empty text has no ids."""
    return docs.select(F.col(id_col).alias("doc_id"), encode(F.coalesce(F.col(text_col), F.lit("")), ranks).alias("ids"))
