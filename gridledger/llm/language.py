"""Language identification: scripts narrow the candidates, and a Viterbi path over word scores labels mixed text."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.shared import batch_udf, mixed, slices, split_words

UNKNOWN = "und"
#: First code points of runs of letters, and their script; what lies between belongs to the run before it.
SCRIPT_STARTS = ((0x0, "Latin"), (0x370, "Greek"), (0x400, "Cyrillic"), (0x530, "Armenian"), (0x590, "Hebrew"),
                 (0x600, "Arabic"), (0x900, "Devanagari"), (0x980, "other Indic"), (0xE00, "Thai"), (0xE80, "other Asian"),
                 (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1E00, "Latin"), (0x1F00, "Greek"),
                 (0x2E80, "Han"), (0x3040, "Kana"), (0x3130, "Hangul"), (0x31F0, "Kana"), (0x3400, "Han"),
                 (0xAC00, "Hangul"), (0xF900, "Han"), (0xFB50, "Arabic"), (0xFF66, "Kana"), (0x10000, "other"), (0x20000, "Han"))
SCRIPTS = tuple(dict.fromkeys(name for _, name in SCRIPT_STARTS))
GRAMS = (1, 2, 3, 4)


@dataclass
class LanguageModel:
    """Log-likelihoods of hashed letter sequences by language, and the scripts that each language is written in."""

    languages: list[str]
    loss: np.ndarray  # cell x language
    scripts: np.ndarray  # script x language


def letters_only(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}]+", " ")


def word_grams(words: list[str], cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter sequences of all words, word ends included, and the word of each."""
    points = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    space = points == 32
    word = np.cumsum(space) - 1
    found, owners = [], []
    rolled = np.zeros(len(points), np.uint64)
    inside = np.zeros(len(points), np.int64)  # word ends before the last letter of the sequence
    for n in range(1, max(GRAMS) + 1):
        size = len(points) - n + 1
        rolled = mixed(rolled[:size] + points[n - 1:] + np.uint64(n))
        whole = ~space if n == 1 else inside[:size] == 0
        if n in GRAMS:
            keep = np.flatnonzero(whole[:size])
            found.append((rolled[keep] % np.uint64(cells)).astype(np.int64))
            owners.append(word[keep])
        inside = inside[:size] + (space[n - 1:] if n > 1 else 0)
    return np.concatenate(found), np.concatenate(owners)


def script_of(words: list[str]) -> np.ndarray:
    """Number of the script of each word, judged by its first letter."""
    first = np.fromiter((ord(w[0]) for w in words), np.int64, len(words))
    row = np.searchsorted([start for start, _ in SCRIPT_STARTS], first, "right") - 1
    return np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS])[row]


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", cells: int = 1 << 16) -> LanguageModel:
    """Count hashed letter sequences and scripts by language over all rows with a language and a text.

    Tasks add up their own rows first, so the driver gets at most ``cells`` and
    the number of scripts for each language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(cells + len(SCRIPTS), np.int64))
        for batch in batches:
            languages = batch.column(0).dictionary_encode()
            for number, language in enumerate(languages.dictionary.to_pylist()):
                for texts in slices(batch.column(1).filter(pc.equal(languages.indices, number)), 4 << 20):
                    words, codes, _ = split_words(letters_only(texts))
                    times = np.bincount(codes, minlength=len(words))
                    if times.any():
                        own = [w or "a" for w in words.to_pylist()]
                        grams, owners = word_grams(own, cells)
                        totals[language] += np.bincount(grams, times[owners], cells + len(SCRIPTS)).astype(np.int64)
                        totals[language][cells:] += np.bincount(script_of(own), times, len(SCRIPTS)).astype(np.int64)
        for language, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                                             ["lang", "cell", "times"])

    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = (known.mapInArrow(count, "lang string, cell long, times long")
              .groupBy("lang", "cell").agg(F.sum("times").alias("times")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((cells + len(SCRIPTS), len(languages)))
    table[counts["cell"], np.searchsorted(languages, counts["lang"])] = counts["times"]
    grams, scripts = table[:cells] + 0.5, table[cells:]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)), scripts >= 0.01 * scripts.sum(axis=0))


def best_path(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path through each text, with ``penalty`` for every switch.

    All texts advance together, the longest first, one word at a time.
    """
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = offsets[:-1][order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")  # texts with a word at each step
    total = np.zeros((len(sizes), scores.shape[1]))
    history = []
    for step, n in enumerate(running):
        best = total[:n].argmax(axis=1)
        switched = total[np.arange(n), best] - penalty
        history.append((best, total[:n] < switched[:, None]))
        total[:n] = np.maximum(total[:n], switched[:, None]) + scores[starts[:n] + step]
    state, path = total.argmax(axis=1), np.empty(len(scores), np.int64)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        now, (best, changed) = state[:n], history[step]
        path[starts[:n] + step] = now
        state[:n] = np.where(changed[np.arange(n), now], best, now)
    return path


def identify(text: Column, model: LanguageModel, penalty: float = 12.0) -> Column:
    """The language with most letters in a text, its share of them, and the spans of words in one language.

    A text without letters has language ``und``, score 0 and no spans, and so has
    every text if no language was learned.
    """
    kind = "struct<lang:string,score:double,spans:array<struct<lang:string,first_word:bigint,words:bigint>>>"
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.array().alias("spans")).cast(kind)
    names = np.array([*model.languages, UNKNOWN], object)
    cells, width = model.loss.shape

    def make():
        def work(texts: pa.Array) -> pa.Array:
            words, codes, offsets = split_words(letters_only(texts))
            words = [w or "a" for w in words.to_pylist()]
            grams, owners = word_grams(words, cells) if words else (np.empty(0, np.int64),) * 2
            scores = np.stack([np.bincount(owners, model.loss[grams, j], len(words)) for j in range(width)], axis=1)
            allowed = model.scripts[script_of(words)]
            scores[~allowed & allowed.any(axis=1, keepdims=True)] = -1e6
            path = best_path(scores[codes], offsets, penalty)
            letters = np.fromiter(map(len, words), np.int64, len(words))[codes]
            doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
            shares = np.bincount(doc * width + path, letters, len(texts) * width).reshape(-1, width)
            total = shares.sum(axis=1)
            best = np.where(total > 0, shares.argmax(axis=1), width)
            change = np.flatnonzero(np.diff(path, prepend=-1).astype(bool) | np.diff(doc, prepend=-1).astype(bool))
            spans = pa.StructArray.from_arrays(
                [pa.array(names[path[change]], pa.string()), pa.array(change - offsets[doc[change]]),
                 pa.array(np.diff(change, append=len(path)))], ["lang", "first_word", "words"])
            ends = np.concatenate(([0], np.cumsum(np.bincount(doc[change], minlength=len(texts)))))
            return pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(shares.max(axis=1) / np.maximum(total, 1)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)], ["lang", "score", "spans"])

        return work

    return batch_udf(make, kind, 8 << 20)(text)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       penalty: float = 12.0) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every document; a null text has language ``und``."""
    found = docs.select(F.col(id_col).alias("doc_id"),
                        identify(F.coalesce(F.col(text_col), F.lit("")), model, penalty).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")
