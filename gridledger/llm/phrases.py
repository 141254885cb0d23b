"""Phrases that belong together: frequent word sequences, counted by walking broadcast tries over all positions at once."""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.shared import byte_runs, checkpointed, release_memory, slices, text_bytes

LOWER = np.where((np.arange(256) > 64) & (np.arange(256) < 91), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
STOPS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
INSIDE = ~STOPS & ~np.isin(np.arange(256), list(b" \t"))
SLICE = 8 << 20
DIGIT = 6
FANOUT = 1 << DIGIT
SPARSE = 8


@dataclass
class DoubleArray:
    """A double-array trie: the child of ``state`` by ``digit`` is at ``base[state] + digit`` if ``check`` names the state there.

    The number of a word is spelled in digits of six bits, so a state has at most 64 children.
    """

    digits: int
    base: np.ndarray = field(default_factory=lambda: np.zeros(FANOUT, np.int32))
    check: np.ndarray = field(default_factory=lambda: np.full(FANOUT, -1, np.int32))

    def digit(self, code: np.ndarray, place: int) -> np.ndarray:
        return code >> DIGIT * (self.digits - 1 - place) & FANOUT - 1

    def step(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The states that words lead to; -1 where the trie has no such child."""
        result, live = np.full(len(state), -1, np.int32), np.arange(len(state))
        for place in range(self.digits):
            slot = self.base[state] + self.digit(code, place)
            found = self.check[slot] == state
            live, state, code = live[found], slot[found], code[found]
        result[live] = state
        return result

    def add(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Add a child by a word for each pair of ``state`` and ``code``; the states must have no children yet."""
        for place in range(self.digits):
            edge, inverse = np.unique(state.astype(np.int64) << DIGIT | self.digit(code, place), return_inverse=True)
            state = self.place(edge >> DIGIT, edge & FANOUT - 1)[inverse]
        return state

    def place(self, parent: np.ndarray, digit: np.ndarray) -> np.ndarray:
        """Find free slots for the children of each parent.  Edges are sorted by parent."""
        first = np.flatnonzero(np.diff(parent, prepend=-1))
        sizes = np.diff(first, append=len(parent))
        large = sizes > SPARSE
        room = FANOUT * int(large.sum()) + 4 * len(parent) + FANOUT
        start = len(self.check)
        self.base = np.concatenate((self.base, np.zeros(room, np.int32)))
        self.check = np.concatenate((self.check, np.full(room, -1, np.int32)))
        bases = np.zeros(len(first), np.int64)
        bases[large] = start + FANOUT * np.arange(large.sum())
        slots = np.repeat(bases, sizes) + digit
        own = np.repeat(large, sizes)
        self.check[slots[own]] = parent[own]
        rng, waiting = np.random.default_rng(0), np.flatnonzero(~large)
        while len(waiting):  # small families try random places until all their slots are free
            edges = np.repeat(first[waiting] - (np.cumsum(sizes[waiting]) - sizes[waiting]), sizes[waiting]) + np.arange(sizes[waiting].sum())
            bases[waiting] = rng.integers(FANOUT, len(self.check) - FANOUT, len(waiting))
            tried = np.repeat(bases[waiting], sizes[waiting]) + digit[edges]
            _, winner = np.unique(tried, return_index=True)
            fits = np.zeros(len(tried), bool)
            fits[winner] = True
            fits &= self.check[tried] < 0
            placed = np.logical_and.reduceat(fits, np.cumsum(sizes[waiting]) - sizes[waiting])
            done = np.repeat(placed, sizes[waiting])
            self.check[tried[done]], slots[edges[done]] = parent[edges[done]], tried[done]
            waiting = waiting[~placed]
        self.base[parent] = np.repeat(bases, sizes)
        return slots


@dataclass
class PhraseTries:
    """The frequent phrases known so far, as one trie below the state of each language."""

    langs: pa.StringArray
    words: pa.StringArray
    trie: DoubleArray
    roots: np.ndarray


def split_pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The lower-cased words of some texts, whether each is followed by another one in its piece, and its text's number."""
    data, offsets = text_bytes(texts)
    words, at, owner = byte_runs(LOWER[data], offsets, INSIDE[data])
    piece = np.searchsorted(np.flatnonzero(STOPS[data]), at)
    joined = np.zeros(len(at), bool)
    joined[:-1] = (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1])
    return words.dictionary_encode(), joined, owner


def pieces_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Runs of texts of bounded size with their languages: what ``split_pieces`` returns, and the language of each text."""
    for batch in batches:
        done = 0
        for texts in slices(batch["text"], SLICE) if len(batch) else ():
            yield *split_pieces(texts), batch["lang"].slice(done, len(texts))
            done += len(texts)


def count_words(rows: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n`` of all words; the row without a word counts all words of the language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, owner, langs in pieces_by_language(batches):
            langs = langs.dictionary_encode()
            size = len(words.dictionary)
            keys, n = np.unique(langs.indices.to_numpy()[owner].astype(np.int64) * size + words.indices.to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(keys // max(size, 1))),
                                              words.dictionary.take(pa.array(keys % max(size, 1))), pa.array(n)], ["lang", "word", "n"])
            yield pa.RecordBatch.from_arrays([langs.dictionary, pa.nulls(len(langs.dictionary), pa.string()), pa.array(
                np.bincount(langs.indices.to_numpy()[owner], minlength=len(langs.dictionary)))], ["lang", "word", "n"])
        release_memory()

    return rows.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def count_longer(rows: DataFrame, known: PhraseTries, size: int) -> DataFrame:
    """``state``, ``code`` and ``n`` of the phrases of ``size`` words that may be frequent.

    A phrase is counted where the tries hold both its first and its last
    ``size - 1`` words.  ``state`` stands for the first ones, ``code`` for the last word.
    """
    shared = rows.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries = shared.value
        for words, joined, owner, langs in pieces_by_language(batches):
            own = pc.fill_null(pc.index_in(words.dictionary, tries.words), -1).to_numpy()
            code = own[words.indices.to_numpy()]
            place = np.flatnonzero(code >= 0)
            lang = pc.index_in(langs, tries.langs).to_numpy()
            level = np.full(len(code), -1, np.int32)
            level[place] = tries.trie.step(tries.roots[lang[owner[place]]], code[place])
            for further in range(1, size):
                place = np.flatnonzero(level >= 0)
                place = place[place + further < len(code)]
                place = place[joined[place + further - 1] & (level[np.minimum(place + 1, len(code) - 1)] >= 0)]
                state = level[place]
                if further < size - 1:
                    level = np.full(len(code), -1, np.int32)
                    level[place] = tries.trie.step(state, code[place + further])
            keys, n = np.unique(state.astype(np.int64) << 32 | code[place + size - 1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])
        release_memory()

    counted = rows.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return counted.select(F.shiftright("key", 32).alias("state"), F.col("key").bitwiseAND(F.lit((1 << 32) - 1)).alias("code"), "n")


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``a`` (occurrences) of all phrases that occur ``least`` times, and ``n``, all words of the language.

    Each pass over the texts adds one word: only phrases that extend frequent ones
    on both sides can be frequent.  What is gathered and broadcast are the
    frequent phrases alone, at most one for every ``least`` words of text and
    length.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = count_words(rows).filter((F.col("n") >= least) | F.col("word").isNull()).toArrow().combine_chunks()
    total = counted.filter(pc.is_null(counted["word"])).sort_by("lang")
    single = counted.filter(pc.is_valid(counted["word"])).sort_by([("lang", "ascending"), ("word", "ascending")])
    langs = total["lang"].combine_chunks()
    words = pc.unique(single["word"]).combine_chunks() if isinstance(pc.unique(single["word"]), pa.ChunkedArray) else pc.unique(single["word"])
    lang, code = (pc.index_in(single[c], values).to_numpy().astype(np.int64) for c, values in (("lang", langs), ("word", words)))
    trie = DoubleArray(max(1, -(-max(len(words), len(langs)).bit_length() // DIGIT)))
    known = PhraseTries(langs, words, trie, trie.add(np.zeros(len(langs), np.int64), np.arange(len(langs))) if len(langs) else np.empty(0, np.int64))
    found = [single.select(["lang", "word", "n"]).rename_columns(["lang", "phrase", "a"]).append_column("words", pa.array(np.ones(len(single), np.int32)))]
    state = trie.add(known.roots[lang], code) if len(single) else np.empty(0, np.int64)
    for size in range(2, longest + 1):
        if not len(state):
            break
        longer = count_longer(rows, known, size).filter(F.col("n") >= least).toArrow().combine_chunks()
        order = np.argsort(state)
        before = order[np.searchsorted(state[order], longer["state"].to_numpy())]
        code = longer["code"].to_numpy()
        first = found[-1].take(pa.array(before))
        phrase = pc.binary_join_element_wise(first["phrase"], words.take(pa.array(code)), " ")
        found.append(pa.table({"lang": first["lang"], "phrase": phrase, "a": longer["n"], "words": pa.array(np.full(len(code), size, np.int32))}))
        state = trie.add(longer["state"].to_numpy(), code) if len(code) else np.empty(0, np.int64)
    spark = docs.sparkSession
    totals = spark.createDataFrame(total.select(["lang", "n"]))
    return spark.createDataFrame(pa.concat_tables(found)).join(totals, "lang")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of each language whose parts occur together most often: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are cut at ``.,;:!?`` and line ends, words at blanks and tabs; A-Z is
    lower-cased.  A phrase of 2 to ``longest`` words occurs ``a`` times, at least
    ``least``.  Cut in two, its parts occur ``l`` and ``r`` times and give the
    score ``2000000 * a / (l + r)``, rounded down; the cut with the lowest score
    counts, the first one among equals.  A phrase is left out if at least
    ``covered`` percent of its occurrences lie in one longer phrase.  The best
    ``top`` phrases of each language stay, ties by ``a``, then phrase.

    A null language reads ``und``; null and empty texts have no words.  Repeated
    rows count each time.
    """
    known = checkpointed(frequent_phrases(docs, longest, least))
    parts = F.split("phrase", " ")
    phrases = known.filter("words > 1")
    cuts = phrases.select("lang", "phrase", "a", "n", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), parts.alias("w"))
    cuts = cuts.withColumns({"first": F.array_join(F.slice("w", F.lit(1), F.col("k")), " "),
                             "rest": F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ")}).drop("w")
    left = known.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    exact = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    scored = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(parts, at, size), " "))))
    within = (phrases.filter("words > 2").select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    free = scored.join(within, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("longer").cast("decimal(20,0)") < covered * F.col("a").cast("decimal(20,0)"), F.lit(True)))
    return (free.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
