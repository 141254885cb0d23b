"""Quality classifier: heuristic labellers, their accuracies by expectation-maximisation, and a hashed linear scorer."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.shared import batch_udf, checkpointed, mixed, split_words, string_hashes, sums

#: Common insults in English, one of the signs of an abusive text.
INSULTS = ("""bastard clown disgusting dumb fool idiot idiotic imbecile jerk loser moron moronic pathetic scum scumbag
    stupid trash ugly vermin worthless""".split())
#: Words with unusual symbols or a run of marks at the end, and words with a letter.
SYMBOLS = r"""[^\p{L}\p{M}\p{N}_\s.,;:'"()!?«»„“”‘’¿¡/%€$+@&=\-]|[^\p{L}\p{M}\p{N}_\s.'"()»“”’\-]{2,}$"""
LETTER = r"\p{L}"
AROUND = ".,;:!?\"'()#$%&*"
#: Signs against a text, as shares of its words: (name, share that speaks against the text, share that a plain text stays within).
MEASURES = (("symbols", 0.15, 0.05), ("shouting", 0.3, 0.05), ("no_letters", 0.25, 0.12), ("insults", 0.0005, 0.0),
            ("repeated", 0.15, 0.05), ("crowded", 0.3, 0.15))
#: Limits between the sizes of a measure that the scorer tells apart.
SIZES = (0.0005, 0.02, 0.05, 0.1, 0.15, 0.25, 0.5)
AGAINST, FOR, SILENT = 1, 0, 2
SLICE = 4 << 20


@dataclass
class Texts:
    """Measures of some texts and the distinct words of each text."""

    measures: np.ndarray
    words: pa.StringArray  # without marks around them, in lower case
    doc: np.ndarray
    word: np.ndarray


def read_texts(texts: pa.Array) -> Texts:
    words, codes, offsets = split_words(texts)
    bare = pc.utf8_trim(words, AROUND)
    lower = pc.utf8_lower(bare)
    flags = [pc.match_substring_regex(words, SYMBOLS), pc.and_(pc.utf8_is_upper(bare), pc.greater(pc.utf8_length(bare), 1)),
             pc.invert(pc.match_substring_regex(words, LETTER)), pc.is_in(lower, pa.array(INSULTS))]
    sizes = np.diff(offsets)
    total, doc = np.maximum(sizes, 1), np.repeat(np.arange(len(texts)), sizes)
    same = np.zeros(len(codes), bool)
    same[1:] = (codes[1:] == codes[:-1]) & (doc[1:] == doc[:-1])
    width = max(len(words), 1)
    pairs, times = np.unique(doc * width + codes, return_counts=True)
    most = np.zeros(len(texts), np.int64)  # the commonest word of a text; in a short text it says nothing
    np.maximum.at(most, pairs // width, times)
    shares = [sums(f.to_numpy(zero_copy_only=False)[codes], offsets) / total for f in flags]
    return Texts(np.stack([*shares, sums(same, offsets) / total, np.where(sizes >= 20, most / total, 0)], axis=1),
                 lower, pairs // width, pairs % width)


def votes(text: Column) -> Column:
    """The votes of all labellers on a text, as the digits of a number in base 3.

    Each labeller knows one sign and votes against a text that shows it.  The last
    one votes for texts that show no sign at all.
    """
    against, plain = (np.array([m[i] for m in MEASURES]) for i in (1, 2))

    def work(texts: pa.Array) -> pa.Array:
        values = read_texts(texts).measures
        vote = np.column_stack((np.where(values >= against, AGAINST, SILENT), np.where((values <= plain).all(axis=1), FOR, SILENT)))
        return pa.array(vote @ 3 ** np.arange(vote.shape[1]))

    return batch_udf(lambda: work, "bigint", SLICE)(text)


def label_odds(patterns: np.ndarray, times: np.ndarray, start: np.ndarray, weight: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The chance that texts with each pattern of votes are unfit, by expectation-maximisation.

    ``patterns`` has a row for each pattern and a column for each labeller.  The
    expected number of right votes gives each labeller's accuracy, and the
    accuracies weigh the votes.  Labellers that agree where they overlap gain, one
    that others contradict loses; without overlap a labeller keeps its ``start``,
    which counts as ``weight`` votes.
    """
    accuracy = start
    sign = np.where(patterns == AGAINST, 1, np.where(patterns == FOR, -1, 0))
    for _ in range(rounds):
        unfit = 1 / (1 + np.exp(-sign @ np.log(accuracy / (1 - accuracy))))
        right = np.where(sign > 0, unfit[:, None], 1 - unfit[:, None]) * (sign != 0)
        new = (times @ right + start * weight) / (times @ (sign != 0) + weight)
        new = np.clip(new, 0.5, 0.999)
        if np.abs(new - accuracy).max() < 1e-6:
            break
        accuracy = new
    return unfit


@dataclass
class LinearScorer:
    """Weights of hashed features; the last one belongs to every text."""

    weights: np.ndarray


def size_cells(size: np.ndarray, cells: int) -> np.ndarray:
    """The features that stand for the size of each measure."""
    return mixed(size * len(MEASURES) + np.arange(len(MEASURES)) + 1) % np.uint64(cells - 1)


def features(texts: pa.Array, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text and where they start: its distinct words, their beginnings and the size of its measures."""
    read = read_texts(texts)
    whole, beginning = string_hashes(read.words), mixed(string_hashes(pc.utf8_slice_codeunits(read.words, 0, 5)) + np.uint64(1))
    words = np.stack((whole[read.word], beginning[read.word]), axis=1).ravel() % np.uint64(cells - 1)
    cell = np.concatenate((words, size_cells(np.digitize(read.measures, SIZES), cells).ravel()))
    doc = np.concatenate((np.repeat(read.doc, 2), np.repeat(np.arange(len(texts)), len(MEASURES))))
    order = np.argsort(doc, kind="stable")
    return cell[order].astype(np.int64), np.searchsorted(doc[order], np.arange(len(texts) + 1))


def feature_values(starts: np.ndarray) -> np.ndarray:
    """The measures of a text, its last features, count fully; its words share one unit of length."""
    sizes = np.diff(starts)
    values = np.repeat(1 / np.sqrt(np.maximum(sizes - len(MEASURES), 1)), sizes)
    values[(starts[1:, None] - 1 - np.arange(len(MEASURES))).ravel()] = 1
    return values


def emphasis(texts: np.ndarray, unfit: np.ndarray, share: float, prior: float = 10.0) -> np.ndarray:
    """How much each feature counts: the square of what it adds to the log odds that a text is unfit.

    One telling word then outweighs hundreds that say nothing.  ``share`` of all
    texts are unfit, which counts as ``prior`` texts with each feature.  Sizes of
    measures count fully.
    """
    share = min(max(share, 1e-3), 1 - 1e-3)
    odds = (unfit + prior * share) / (texts - unfit + prior * (1 - share))
    result = np.log(odds * (1 - share) / share) ** 2
    result[size_cells(np.arange(len(SIZES) + 1)[:, None], len(texts))] = 1
    return result


def fit_scorer(rows: list[np.ndarray], unfit: np.ndarray, scale: np.ndarray, passes: int = 6, step: float = 0.3) -> LinearScorer:
    """Logistic regression on posterior labels by adaptive gradient steps over batches; ``scale`` multiplies the features."""
    cells = len(scale)
    weights, speed = np.zeros(cells), np.full(cells, 1e-6)
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes if rows else 0):
        for batch in np.array_split(order.permutation(len(rows)), max(1, len(rows) // 64)):
            cell, n = np.concatenate([rows[i] for i in batch]), sizes[batch]
            owner, value = np.repeat(np.arange(len(batch)), n), feature_values(np.cumsum([0, *n])) * scale[cell]
            total = np.bincount(owner, weights[cell] * value, len(batch)) + weights[-1]
            error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - unfit[batch]
            used, inverse = np.unique(cell, return_inverse=True)
            slope = np.bincount(inverse, error[owner] * value) / len(batch) + 1e-4 * weights[used]
            speed[used] += slope ** 2
            weights[used] -= step * slope / np.sqrt(speed[used])
            speed[-1] += error.mean() ** 2
            weights[-1] -= step * error.mean() / np.sqrt(speed[-1])
    weights[:-1] *= scale[:-1]
    return LinearScorer(weights.astype(np.float32))


def train_quality_scorer(docs: DataFrame, marks: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                         cells: int = 1 << 18, sample: int = 10_000, surety: float = 0.9) -> LinearScorer:
    """Learn to tell unfit texts (noise, repetition, shouting, abuse) from the votes of the labellers.

    ``marks`` may hold reviewers' verdicts as ``doc_id`` and ``unfit`` (0 or 1);
    they are one more labeller, silent on most documents.  The labellers' accuracies
    come from the votes on all documents, and give each document the chance that it
    is unfit.

    These chances teach the scorer.  As the labellers miss abuse in words that they
    do not know, only documents whose label is nearly as certain as the surest ones
    take part (``surety`` of their certainty): with reviews, mostly the reviewed
    ones.  About ``sample`` of them, chosen by a hash of their ids, fit the weights,
    so the same input always gives the same scorer.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    voted, mark = rows.select("doc_id", votes(F.col("text")).alias("votes")), F.lit(SILENT)
    if marks is not None:
        known = marks.dropna().groupBy("doc_id").agg(F.max("unfit").cast("int").alias("mark"))
        voted, mark = voted.join(known, "doc_id", "left"), F.coalesce("mark", F.lit(SILENT))
    voted = checkpointed(voted.select("doc_id", "votes", mark.alias("mark")))
    counts = voted.groupBy("votes", "mark").count().toPandas().sort_values(["votes", "mark"])
    digits = counts["votes"].to_numpy()[:, None] // 3 ** np.arange(len(MEASURES) + 1) % 3
    # Heuristics start as fairly good; reviewers are trusted whatever the heuristics say.
    start, weight = (np.array([a] * digits.shape[1] + [b]) for a, b in ((0.85, 0.998), (20.0, 1e12)))
    unfit = label_odds(np.column_stack((digits, counts["mark"])), counts["count"].to_numpy(float), start, weight)
    certain = np.abs(2 * unfit - 1)
    counts = counts.assign(unfit=unfit)[certain >= surety * certain.max(initial=0)]

    labels = rows.sparkSession.createDataFrame(
        [(int(v), int(m), float(u)) for v, m, u in zip(counts["votes"], counts["mark"], counts["unfit"])], "votes long, mark int, unfit double")
    share = min(1.0, sample / max(1, int(counts["count"].sum())))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000)
    taught = (voted.filter(chosen & F.col("doc_id").isNotNull()).join(F.broadcast(labels), ["votes", "mark"])
              .groupBy("doc_id").agg(F.max("unfit").alias("unfit")))

    def work(texts: pa.Array) -> pa.Array:
        cell, starts = features(texts, cells)
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(cell, pa.int32()))

    # About ``sample`` ids and labels are broadcast, so no text shuffles.
    table = (rows.join(F.broadcast(taught), "doc_id")
             .select("doc_id", "unfit", batch_udf(lambda: work, "array<int>", SLICE)(F.col("text")).alias("cells")).toArrow().sort_by("doc_id"))
    own, unfit = table["cells"].combine_chunks(), table["unfit"].to_numpy()
    cell, starts = own.flatten().to_numpy(), np.concatenate(([0], np.cumsum(pc.list_value_length(own).to_numpy())))
    used = np.bincount(cell, minlength=cells), np.bincount(cell, np.repeat(unfit, np.diff(starts)), cells)
    return fit_scorer(np.split(cell, starts[1:-1]) if len(table) else [], unfit, emphasis(*used, unfit.mean() if len(table) else 0))


def fitness(text: Column, scorer: LinearScorer) -> Column:
    """The chance that a text is fit for training, 0 to 1."""
    weights = scorer.weights

    def work(texts: pa.Array) -> pa.Array:
        cell, starts = features(texts, len(weights))
        return pa.array(1 / (1 + np.exp(np.clip(sums(weights[cell] * feature_values(starts), starts) + weights[-1], -30, 30))))

    return batch_udf(lambda: work, "double", SLICE)(text)


def classify_quality(docs: DataFrame, scorer: LinearScorer, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``quality_score`` and ``kept``, which replace columns of these names.

    A document is kept if its score reaches ``threshold``.  A null text counts as
    empty; an empty text is judged by its lack of any sign against it.
    """
    score = fitness(F.coalesce(F.col(text_col), F.lit("")), scorer)
    return docs.withColumn("quality_score", score).withColumn("kept", F.col("quality_score") >= threshold)
