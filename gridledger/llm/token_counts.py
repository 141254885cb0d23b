"""Token counts of a word-level BPE vocabulary: many words merge their lowest-ranked pairs in step."""

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.byte_bpe import NONE, merge_long
from gridledger.llm.shared import WordTable, batch_udf, byte_runs, gather, sums, text_bytes

#: Words of printable ASCII and Latin letters, whose parts are found without the tokenizer's own splitting.
PLAIN_WORD = re.compile(r"[!-~À-ÿ]+")
PLAIN_PART = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
#: Symbols below 256 stand for a byte, those below 512 for the last byte of a word, the others for merges in order of rank.
FIRST_MERGE = 512
LONG_WORD = 1 << 14
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass
class Merges:
    """Sorted keys of the pairs that merge, and the symbol that each becomes; a lower symbol merges first.

    ``ids`` holds the token id of each symbol.
    """

    keys: np.ndarray
    symbols: np.ndarray
    ids: np.ndarray

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol of each pair, ``NONE`` where it does not merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.symbols[at], NONE)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else the next one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b if b in visible else 256 + hidden.index(b)) for b in range(256)]


def read_merges(model: dict) -> Merges:
    """The merges of a ``tokenizers`` BPE model with byte-level letters.

    Raises ``ValueError`` if two merges give the same token, as merging all
    pairs of a rank at once is exact only when a token can't come back at a
    lower rank.
    """
    letters, suffix = byte_letters(), model["end_of_word_suffix"] or ""
    symbols = {letter: i for i, letter in enumerate(letters)}
    last = {letter + suffix: 256 + i for i, letter in enumerate(letters)} if suffix else {}
    symbols |= last
    keys = []
    for pair in model["merges"]:
        left, right = pair if isinstance(pair, list) else pair.split(" ")
        keys.append(symbols[left] << 32 | symbols[right])
        if symbols.setdefault(left + right, FIRST_MERGE + len(keys) - 1) != FIRST_MERGE + len(keys) - 1:
            raise ValueError(f"two merges give the token {left + right!r}")
    ids = np.zeros(FIRST_MERGE + len(keys), np.int64)
    for token, symbol in symbols.items():
        ids[symbol] = model["vocab"][token]
    keys = np.array(keys, np.int64)
    order = np.argsort(keys)
    return Merges(keys[order], order + FIRST_MERGE, ids)


def merge_sequences(symbols: np.ndarray, lengths: np.ndarray, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The symbols that remain of all sequences, and how many of each; sequences lie one after the other and are not empty.

    In each round every sequence merges all occurrences of its lowest-ranked pair,
    from left to right.  Sequences without a pair to merge leave the arrays.
    """
    sizes, number = lengths.copy(), np.arange(len(lengths))
    order, remaining = [number[:0]], [symbols[:0]]
    found = np.full(len(symbols), NONE)
    found[:-1] = merges.merge(symbols[:-1], symbols[1:])
    found[np.cumsum(lengths) - 1] = NONE
    while len(number):
        lowest = np.minimum.reduceat(found, np.cumsum(lengths) - lengths)
        done = lowest == NONE
        if done.any():
            sizes[number[done]] = lengths[done]
            stays = np.repeat(~done, lengths)
            order.append(number[done])
            remaining.append(symbols[~stays])
            symbols, found = symbols[stays], found[stays]
            number, lengths, lowest = number[~done], lengths[~done], lowest[~done]
            if not len(number):
                break
        at = np.flatnonzero(found == np.repeat(lowest, lengths))
        step = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, step, 0))
        at = at[(step - run) % 2 == 0]  # in "aaa", the pairs overlap: only the first one merges
        symbols[at] = found[at]
        ends = np.zeros(len(symbols), bool)
        ends[np.cumsum(lengths) - 1] = True
        ends[at] |= ends[at + 1]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        lengths = np.add.reduceat(stays, np.cumsum(lengths) - lengths, dtype=np.int64)
        symbols, found, ends = symbols[stays], found[stays], ends[stays]
        at = at - np.arange(len(at))
        changed = np.zeros(len(symbols), bool)
        changed[at] = changed[at[at > 0] - 1] = True
        found[changed & ends] = NONE
        changed = np.flatnonzero(changed & ~ends)
        found[changed] = merges.merge(symbols[changed], symbols[changed + 1])
    order, starts = np.concatenate(order), np.empty(len(sizes), np.int64)
    starts[order] = np.cumsum(sizes[order]) - sizes[order]
    return gather(np.concatenate(remaining), starts, sizes), sizes


def merge_parts(parts: pa.BinaryArray, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all parts of words one after the other, and how many belong to each part."""
    data, offsets = text_bytes(parts)
    lengths, symbols = np.diff(offsets), data.astype(np.int64)
    symbols[offsets[1:] - 1] += 256
    long = lengths > LONG_WORD
    flat, sizes = merge_sequences(symbols[~np.repeat(long, lengths)], lengths[~long], merges) if not long.all() else (symbols[:0], lengths[:0])
    if long.any():  # rounds over one huge part would take too long
        starts, counts, found = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), [flat]
        starts[~long], counts[~long] = np.cumsum(sizes) - sizes, sizes
        for i in np.flatnonzero(long):
            found.append(merge_long(symbols[offsets[i]:offsets[i + 1]], merges))
            starts[i], counts[i] = sum(map(len, found[:-1])), len(found[-1])
        flat, sizes = gather(np.concatenate(found), starts, counts), counts
    return flat, sizes


class WordSplitter:
    """Splits words without white space as a lower-casing vocabulary of the ``tokenizers`` library does."""

    def __init__(self, tokenizer_json: str, specials: bool):
        """With ``specials``, strings of special tokens in a text stand for these tokens."""
        from tokenizers import Tokenizer

        setup = json.loads(tokenizer_json)
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in setup["added_tokens"]):
            raise ValueError("added tokens that depend on the text around them are not supported")
        self.merges, self.tokenizer = read_merges(setup["model"]), Tokenizer.from_str(tokenizer_json)
        self.marks = [t["content"] for t in setup["added_tokens"] if specials]
        self.special = re.compile("|".join(map(re.escape, self.marks)) or r"(?!)")
        self.byte_of = str.maketrans({letter: chr(b) for b, letter in enumerate(byte_letters())})

    def parts_of(self, word: str) -> tuple[list[bytes], int]:
        """The parts of a word that are merged on their own, and its number of special tokens."""
        if PLAIN_WORD.fullmatch(word) and not self.special.search(word):
            return [p.encode() for p in PLAIN_PART.findall(word.lower())], 0
        texts, whole = self.special.split(word), self.tokenizer
        parts = [p for text in texts if text for p, _ in whole.pre_tokenizer.pre_tokenize_str(whole.normalizer.normalize_str(text))]
        return [p.translate(self.byte_of).encode("latin-1") for p in parts], len(texts) - 1

    def split(self, words: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
        """The parts of all words, as ``parts_of`` finds them, where those of each word start and how many it has."""
        plain = pc.match_substring_regex(words, f"^{PLAIN_WORD.pattern}$")
        for mark in self.marks:
            plain = pc.and_not(plain, pc.match_substring(words, mark))
        # A plain word has no space, so spaces can mark the ends of its parts.
        spaced = pc.replace_substring_regex(pc.utf8_lower(words.filter(plain)), PLAIN_PART.pattern, r"\0 ")
        lists = pc.split_pattern(pc.ascii_rtrim(spaced, " "), " ")
        others = [self.parts_of(w)[0] for w in words.filter(pc.invert(plain)).to_pylist()]
        parts = pa.concat_arrays([lists.flatten().cast(pa.binary()), pa.array([p for own in others for p in own], pa.binary())])
        plain, counts = plain.to_numpy(zero_copy_only=False), np.zeros(len(words), np.int64)
        counts[plain], counts[~plain] = lists.value_lengths().to_numpy(), np.fromiter(map(len, others), np.int64, len(others))
        starts = np.cumsum(np.where(plain, counts, 0)) - counts
        starts[~plain] = len(lists.flatten()) + np.cumsum(counts[~plain]) - counts[~plain]
        return parts, starts, counts

    def count(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One number for each word: how many tokens it has."""
        found = [self.parts_of(w) for w in words]
        parts = pa.array([p for own, _ in found for p in own], pa.binary()).dictionary_encode()
        sizes = merge_parts(parts.dictionary, self.merges)[1][parts.indices.to_numpy()] if len(parts) else np.empty(0, np.int64)
        tokens = sums(sizes, np.cumsum([0, *(len(own) for own, _ in found)])) + np.array([n for _, n in found])
        return tokens, np.ones(len(words), np.int64)


class WordEncoder:
    """Token ids of words; special tokens are left out.

    Each part of a word is merged once per task, as many words differ only in
    capitals and punctuation.  A long task starts its table of parts afresh,
    instead of growing without bound, when it would hold over ``most`` parts or
    over ``room`` bytes and ids.
    """

    def __init__(self, splitter: WordSplitter, most: int = 200_000, room: int = 16 << 20):
        self.splitter, self.most, self.room = splitter, most, room
        self.clear()

    def clear(self) -> None:
        self.parts = pa.array([], pa.binary())
        self.ids, self.starts, self.lengths = (np.empty(0, np.int64) for _ in range(3))

    def look_up(self, parts: pa.BinaryArray) -> np.ndarray:
        """The place of each of these distinct parts in the table; new ones are merged and added."""
        places = pc.index_in(parts, value_set=self.parts).fill_null(-1).to_numpy().astype(np.int64)
        missing = places < 0
        if missing.any():
            new = parts.filter(pa.array(missing))
            held = sum(len(text_bytes(p)[0]) for p in (self.parts, new)) + len(self.ids)
            if len(self.parts) and (len(self.parts) + len(new) > self.most or held > self.room):
                self.clear()
                return self.look_up(parts)
            symbols, lengths = merge_parts(new, self.splitter.merges)
            places[missing] = len(self.parts) + np.arange(len(new))
            self.parts = pa.concat_arrays([self.parts, new])
            self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
            self.lengths = np.concatenate((self.lengths, lengths))
            self.ids = np.concatenate((self.ids, self.splitter.merges.ids[symbols]))
        return places

    def encode(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words one after the other, and how many each word has."""
        packed = words.dictionary_encode()
        parts, starts, counts = self.splitter.split(packed.dictionary)
        parts = parts.dictionary_encode()
        places = gather(self.look_up(parts.dictionary)[parts.indices.to_numpy()], starts, counts)
        lengths = self.lengths[places]
        ids = gather(self.ids, self.starts[places], lengths)
        lengths = sums(lengths, np.concatenate(([0], np.cumsum(counts))))
        used = packed.indices.to_numpy()
        return gather(ids, (np.cumsum(lengths) - lengths)[used], lengths[used]), lengths[used]


def token_count(text: Column, tokenizer_json: str) -> Column:
    """The number of tokens of a text, without begin and end tokens."""
    def make():
        table = WordTable(WordSplitter(tokenizer_json, specials=True).count, most=500_000)

        def work(texts: pa.Array) -> pa.Array:
            data, offsets = text_bytes(texts)
            words, _, owner = byte_runs(data, offsets, ~SPACES[data])
            tokens, _ = table.look_up(words)
            return pa.array(np.bincount(owner, tokens, len(texts)).astype(np.int64))

        return work

    return batch_udf(make, "long", 4 << 20)(text)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    A null text counts as empty and has no tokens.  Rows with the same or no id
    are counted each on their own; other columns of ``docs`` are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                        token_count(text, tokenizer_json).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
