"""Cross-entropy difference: how much better a target model predicts a document than a background model does."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.shared import checkpointed, id_and_text, mixed, slices, split_words, string_hashes, sums

SLICE = 11 << 20
#: Bytes of text for each range of keys that is counted at once.
RANGE = 16 << 20


@dataclass
class PairModels:
    """The texts of both corpora; their words and pairs are counted along with the documents to score."""

    target: DataFrame
    background: DataFrame
    smoothing: float


def packed(values: np.ndarray) -> bytes:
    """Compressed integers: all first bytes, then all second bytes and so on, so the empty ones take no room."""
    return pa.compress(np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def unpacked(data: bytes, number: int) -> np.ndarray:
    flat = np.frombuffer(pa.decompress(data, 8 * number, "zstd"), np.uint8)
    return np.ascontiguousarray(flat.reshape(8, number).T).view("<i8").ravel()


def written(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def read_slice(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def text_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct keys of the lower-cased texts, the place of each use among them, and where the texts start.

    Uses are all words, then all pairs of a word with the one before, then the
    starts of texts, which stand before first words.  Keys are 63-bit hashes with
    a last bit that is set for words only; a start has key 0.
    """
    words, codes, offsets = split_words(pc.utf8_lower(texts))
    word = string_hashes(words)[codes] | np.uint64(1)
    before = np.roll(word, 1)
    starts = offsets[:-1][np.diff(offsets) > 0]
    before[starts] = 0
    pair = mixed(mixed(before) + word) & ~np.uint64(1)
    keys, places = np.unique(np.concatenate((word, pair, np.zeros(len(starts), np.uint64))), return_inverse=True)
    return keys, places, offsets


def cut_into_slices(rows: DataFrame) -> DataFrame:
    """Runs of ``rows`` with up to 11 MB of text, each in one compressed value under a number of its own."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in slices(batch["text"], SLICE) if len(batch) else ():
                size = pc.sum(pc.binary_length(texts)).as_py()
                yield pa.RecordBatch.from_pydict({"rows": pa.array([written(batch.slice(start, len(texts)))], pa.binary()),
                                                  "size": pa.array([size], pa.int64())})
                start += len(texts)

    return checkpointed(rows.mapInArrow(cut, "rows binary, size long").withColumn("slice", F.monotonically_increasing_id()))


def count_keys(cut: DataFrame) -> DataFrame:
    """How often the keys of each slice occur in both corpora as a whole.

    A slice sends each distinct key once, as the step from the key before, so a frequent word or pair is no more
    work than a rare one.  A range of keys has one row for each slice, with counts
    in the order of the slice's keys; its first row also has the range's number of
    distinct words and of all words in both corpora.
    """
    ranges = max(1, -(-(cut.agg(F.sum("size")).first()[0] or 0) // RANGE))
    limits = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch["slice"].to_pylist(), batch["rows"]):
                rows = read_slice(data.as_py())
                keys, places, offsets = text_keys(rows["text"])
                sizes, cuts = np.diff(offsets), [0, *np.searchsorted(keys, limits), len(keys)]
                times = []
                for corpus in ("target", "background"):
                    counted = rows[corpus].to_numpy(zero_copy_only=False).astype(float)
                    uses = np.repeat(counted, sizes)
                    times.append(np.bincount(places, np.concatenate((uses, uses, counted[sizes > 0])), len(keys)))
                parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array([i for i, _, _ in parts], pa.int32()), "slice": pa.array([number] * len(parts), pa.int64()),
                    "number": pa.array([b - a for _, a, b in parts], pa.int64()),
                    "steps": pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
                    **{name: pa.array([packed(t[a:b]) for _, a, b in parts], pa.binary())
                       for name, t in zip(("target", "background"), times)}})

    def add_up(rows: pa.Table) -> pa.Table:
        numbers = rows["number"].to_pylist()
        parts = lambda name: [unpacked(data.as_py(), n) for data, n in zip(rows[name], numbers)]
        keys, places = np.unique(np.concatenate([*map(np.cumsum, parts("steps"))]), return_inverse=True)
        times = [np.bincount(places, np.concatenate(parts(name)), len(keys)) for name in ("target", "background")]
        word, first = keys & 1 == 1, np.arange(len(numbers)) == 0
        ends = np.cumsum(numbers)[:-1]
        return pa.table({
            "slice": rows["slice"], "range": rows["range"], "number": rows["number"],
            **{name: pa.array([packed(part) for part in np.split(t[places], ends)], pa.binary())
               for name, t in zip(("target", "background"), times)},
            "distinct": pa.array(first * int((word & (times[0] + times[1] > 0)).sum())),
            "target_words": pa.array(first * int(times[0][word].sum())),
            "background_words": pa.array(first * int(times[1][word].sum()))})

    sent = cut.select("slice", "rows").mapInArrow(
        send, "range int, slice long, number long, steps binary, target binary, background binary")
    return checkpointed(sent.groupBy("range").applyInArrow(
        add_up, "slice long, range int, number long, target binary, background binary, distinct long, target_words long, "
                "background_words long"))


def score_within(docs: DataFrame, target: Column, background: Column, scored: Column | None = None, id_col: str = "doc_id",
                 text_col: str = "text", smoothing: float = 50.0) -> DataFrame:
    """Score rows of ``docs`` by models of two corpora that are parts of ``docs`` too.

    ``target`` and ``background`` tell which rows belong to each corpus, ``scored``
    which ones to score (all by default); null means no.  Both models have the same
    order, smoothing and vocabulary, so their losses differ by what the corpora say
    alone.  Every word and every pair has a count of its own.  A document that is part
    of a corpus is left out of that corpus's model while it is scored, so the score
    tells what it is like, not whether it was counted.  Rows with the same or no id
    are scored each on their own.  See ``score_documents`` for the result.
    """
    flags = {"target": target, "background": background, "scored": F.lit(True) if scored is None else scored}
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()])
    cut = cut_into_slices(rows)
    counts = count_keys(cut)
    distinct, *totals = (n or 0 for n in counts.agg(*map(F.sum, ("distinct", "target_words", "background_words"))).first())

    def score(own: pa.Table, found: pa.Table) -> pa.Table:
        rows, found = read_slice(own["rows"][0].as_py()), found.sort_by("range")
        keys, places, offsets = text_keys(rows["text"])
        number, sizes = int(offsets[-1]), np.diff(offsets)
        word, pair = places[:number], places[number:2 * number]
        before = np.roll(word, 1)
        before[offsets[:-1][sizes > 0]] = places[2 * number:]
        result = {"doc_id": rows["doc_id"], "words": pa.array(sizes, pa.int64())}
        doc = np.repeat(np.arange(len(sizes)), sizes)
        _, same, often = np.unique(np.concatenate((doc, doc, np.flatnonzero(sizes))) * len(keys) + places, return_inverse=True, return_counts=True)
        own = often[same].astype(np.int32)  # how often each use's key occurs in its own document
        own_word, own_pair, own_before = own[:number], own[number:2 * number], np.roll(own[:number], 1)
        own_before[offsets[:-1][sizes > 0]] = own[2 * number:]
        del same, often
        for name, total in zip(("target", "background"), totals):
            counted = rows[name].to_numpy(zero_copy_only=False)[doc]
            times = np.concatenate([np.empty(0), *(unpacked(t.as_py(), n.as_py()) for t, n in zip(found[name], found["number"]))])
            # Pair counts are backed by word counts, and those by one more use of each word and of all unknown ones.
            single = smoothing * (times[word] - counted * own_word + 1) / (total - counted * sizes[doc] + distinct + 1)
            loss = (np.log(times[before] - counted * own_before + smoothing)
                    - np.log(times[pair] - counted * own_pair + single))
            result[f"{name}_loss"] = pa.array(sums(loss, offsets) / np.maximum(sizes, 1), mask=sizes == 0)
        return pa.table(result).filter(rows["scored"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    losses = (cut.select("slice", "rows").groupBy("slice")
              .cogroup(counts.select("slice", "range", "number", "target", "background").groupBy("slice"))
              .applyInArrow(score, f"doc_id {kind}, words long, target_loss double, background_loss double"))
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def train_pair_models(target: DataFrame, background: DataFrame, text_col: str = "text", smoothing: float = 50.0) -> PairModels:
    """Models of the words and word pairs in all rows of both corpora."""
    return PairModels(*(corpus.select(F.col(text_col).alias("text")) for corpus in (target, background)), smoothing)


def score_documents(docs: DataFrame, models: PairModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``words``, ``target_loss``, ``background_loss`` and ``score`` of every document.

    ``score`` is the target loss less the background loss for a word, in nats: the
    lower, the more a document resembles the target.  A text without words has null
    losses and a null score.  Use ``score_within`` for documents that are part of a
    corpus: it reads them once and leaves each out of the models that score it.
    """
    parts = [part.withColumn("part", F.lit(name)) for part, name in (
        (id_and_text(docs, id_col, text_col), "scored"), (models.target, "target"), (models.background, "background"))]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return score_within(rows, *[F.col("part") == name for name in ("target", "background", "scored")], smoothing=models.smoothing)
