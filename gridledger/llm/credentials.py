"""Credentials in text: patterns for single secrets, and weak candidates that count only beside their other parts."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.shared import batch_udf, id_and_text

#: Strong patterns, reported wherever they occur: (kind, pattern, group whose length counts, least length).
STRONG = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
#: Weak patterns, parts of a credential that mean little alone.
WEAK = (
    ("identifier", re.compile(r"""\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})""",
                              re.IGNORECASE | re.ASCII)),
    ("key", re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}={0,2}")),
    ("endpoint", re.compile(r"""\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|redis|amqp|mongodb)://[^\s"'<>]+""")),
)
#: Every text with a reported match has this: a name that is given a value, or a run long enough for the other secrets and
#: access keys.  Identifiers and endpoints count only beside a secret.
TRACE = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|[A-Za-z0-9+/_-]{20}"""
KINDS = tuple(kind for kind, *_ in STRONG + WEAK)
#: The part of a credential that each kind can be.
PART = {"assign": "secret", "hex": "secret", "key": "secret", "access": "identifier", "identifier": "identifier",
        "endpoint": "endpoint"}
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def scopes(text: str, scope_chars: int) -> np.ndarray:
    """Starts of the scopes of a text: paragraphs, the long ones cut every ``scope_chars`` characters."""
    starts = [0, *(m.end() for m in re.finditer(r"\n\s*\n", text))]
    return np.concatenate([np.arange(a, max(b, a + 1), scope_chars) for a, b in zip(starts, [*starts[1:], len(text)])])


def find_spans(text: str, scope_chars: int) -> list[tuple[int, int, str]]:
    """Spans (start, rank of the kind, end) in order.

    Strong matches always count.  A weak match counts if it overlaps no strong
    one and its scope, or the next or previous one, holds another part: a secret
    needs an identifier or an endpoint, an identifier or endpoint needs a secret.
    """
    found = [(m.start(), rank, m.end()) for rank, (_, pattern, group, least) in enumerate(STRONG)
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    weak = [(m.start(), rank, m.end()) for rank, (_, pattern) in enumerate(WEAK, len(STRONG)) for m in pattern.finditer(text)]
    if weak:
        strong = np.array(sorted((s, e) for s, _, e in found), np.int64).reshape(-1, 2)
        reach = np.maximum.accumulate(strong[:, 1]) if len(strong) else strong[:, 1]
        before = np.searchsorted(strong[:, 0], [e for _, _, e in weak])
        weak = [w for w, n in zip(weak, before) if not n or reach[n - 1] <= w[0]]
    if weak:
        starts = scopes(text, scope_chars)
        parts = {"secret": set(), "identifier": set(), "endpoint": set()}
        at = np.searchsorted(starts, [s for s, _, _ in found + weak], "right")
        for (_, rank, _), scope in zip(found + weak, at.tolist()):
            parts[PART[KINDS[rank]]].add(scope)
        other = {"secret": parts["identifier"] | parts["endpoint"], "identifier": parts["secret"], "endpoint": parts["secret"]}
        found += [w for w, scope in zip(weak, at[len(found):].tolist())
                  if not other[PART[KINDS[w[1]]]].isdisjoint((scope - 1, scope, scope + 1))]
    return sorted(found)


def traced(texts: pa.Array) -> list[bool | None]:
    """Whether each text can hold a secret, found in one fast search of the whole batch; null for a null text."""
    return pc.match_substring_regex(texts, TRACE).to_pylist()


def secret_spans(text: Column, scope_chars: int = 400) -> Column:
    """The secrets of a text as an array of ``kind``, ``start`` and ``end`` (code points, end exclusive), in order."""
    def make():
        def work(texts: pa.Array) -> pa.Array:
            rows = [find_spans(t, scope_chars) if trace else [] for t, trace in zip(texts.to_pylist(), traced(texts))]
            return pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in r] for r in rows],
                            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

        return work

    return batch_udf(make, SPANS)(text)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope_chars: int = 400) -> DataFrame:
    """``doc_id`` and the ``spans`` of every document; a null or clean text has an empty array."""
    return id_and_text(docs, id_col, text_col).select("doc_id", secret_spans(F.col("text"), scope_chars).alias("spans"))


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]", scope_chars: int = 400) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; null texts stay null."""
    def make():
        def clean(text: str) -> str:
            parts, done = [], 0
            for start, _, end in find_spans(text, scope_chars):
                if end <= done:
                    continue
                if start >= done:
                    parts += [text[done:start], mark]
                done = end
            return "".join(parts) + text[done:] if done else text

        return lambda texts: pa.array([clean(t) if trace else t for t, trace in zip(texts.to_pylist(), traced(texts))], pa.string())

    return docs.withColumn(text_col, batch_udf(make, "string")(F.col(text_col)))
