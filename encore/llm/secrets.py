"""Finding credentials in text: three exact patterns, and a small network for the rest.

Every run of characters that could be a credential is a candidate.  A character
convolutional network reads it with the text around it.  It learns from a bounded
sample of candidates, labelled by whether one of the exact patterns matched them,
and reports further candidates above a calibrated probability, chosen so that
nearly all labelled credentials of a held-out part would be found.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.sources.checkpoints import materialize

KINDS = ("assign", "access", "hex")
LEARNT = "learnt"
#: Labelled candidates of either label that the network learns from, and documents they are drawn from, at most about.
SAMPLE_FINDINGS = 2000
SAMPLE_DOCUMENTS = 50_000
RECALL = 0.98

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_DIGIT = re.compile(r"[0-9]")
_CANDIDATE = re.compile(r"""[^\s"'<>(),;]{12,}""")

CONTEXT = 16
SEGMENT = 256
WIDTH, FILTERS = 5, 24
_GROUPS = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", " \t\n\r", "\"'`", "=", ":",
           "_", "-", "/", "+", ".", "@", ",;()[]{}<>", "!#$%&*?^|~\\")
_OTHER, _PADDING = len(_GROUPS), len(_GROUPS) + 1
_CLASS = np.full(256, _OTHER, dtype=np.uint8)
for _k, _group in enumerate(_GROUPS):
    _CLASS[[ord(c) for c in _group]] = _k


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the exact patterns, by start, then kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(0, m) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(1, m) for m in _ACCESS.finditer(text)] + [(2, m) for m in _HEX.finditer(text)]
    return [(KINDS[k], m.start(), m.end()) for k, m in sorted(found, key=lambda x: (x[1].start(), x[0]))]


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of at least 12 characters without spaces, quotes or brackets that hold a digit."""
    if not _DIGIT.search(text):
        return []
    return [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(m[0])]


def _overlaps(span: tuple[int, int], spans: list[tuple[str, int, int]]) -> bool:
    return any(start < span[1] and span[0] < end for _, start, end in spans)


def _snippet(text: str, start: int, end: int) -> str:
    return text[max(0, start - CONTEXT): start] + text[start: end + CONTEXT]


def _segments(snippets: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character classes in rows of one width, and where each snippet's rows begin.

    A long snippet takes several rows that overlap, so that no window of it is lost."""
    rows, first = [], []
    for snippet in snippets:
        first.append(len(rows))
        codes = _CLASS[np.frombuffer(snippet.encode("latin-1", "replace"), dtype=np.uint8)]
        rows += [codes[at: at + SEGMENT] for at in range(0, max(len(codes) - WIDTH + 1, 1), SEGMENT - WIDTH + 1)]
    width = max((len(row) for row in rows), default=0)
    out = np.full((len(rows), max(width, WIDTH)), _PADDING, dtype=np.uint8)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out, np.array(first, dtype=int)


@dataclass
class CharacterNetwork:
    """One convolution over character classes, the largest response of each filter, one linear unit."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    scale: float = 1.0
    threshold: float = 1.0

    def _responses(self, codes: np.ndarray) -> np.ndarray:
        length = codes.shape[1] - WIDTH + 1
        return sum(self.filters[k][codes[:, k: k + length]] for k in range(WIDTH)) + self.bias

    def logits(self, snippets: list[str]) -> np.ndarray:
        out = np.zeros(len(snippets))
        for at in range(0, len(snippets), 500):
            codes, first = _segments(snippets[at: at + 500])
            peaks = np.concatenate([np.maximum(self._responses(codes[i: i + 500]).max(axis=1), 0)
                                    for i in range(0, len(codes), 500)])
            out[at: at + 500] = np.maximum.reduceat(peaks, first) @ self.weights
        return out

    def probabilities(self, snippets: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(snippets) + self.offset, -30, 30)))

    @classmethod
    def fit(cls, snippets: list[str], labels: np.ndarray, epochs: int = 12, batch: int = 64, seed: int = 5) -> CharacterNetwork:
        """Adam on the logistic loss over four fifths; the rest calibrates and sets the threshold."""
        order = np.random.default_rng(seed)
        net = cls(order.normal(0, 0.3, (WIDTH, _PADDING + 1, FILTERS)), np.zeros(FILTERS), order.normal(0, 0.3, FILTERS))
        offset = np.zeros(1)
        parameters = [net.filters, net.bias, net.weights, offset]
        means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
        shuffled = order.permutation(len(labels))
        train, test = shuffled[len(labels) // 5:], shuffled[: len(labels) // 5]
        step = 0
        for _ in range(epochs):
            for at in range(0, len(train), batch):
                rows = order.choice(train, min(batch, len(train)), replace=False)
                codes, first = _segments([snippets[i][:SEGMENT] for i in rows])
                codes = codes[first]
                responses = net._responses(codes)
                where = responses.argmax(axis=1)
                peaks = np.maximum(np.take_along_axis(responses, where[:, None], axis=1)[:, 0], 0)
                error = 1 / (1 + np.exp(-np.clip(peaks @ net.weights + offset, -30, 30))) - labels[rows]
                back = error[:, None] * net.weights * (peaks > 0) / len(rows)
                slopes = [np.zeros_like(net.filters), back.sum(axis=0), peaks.T @ error / len(rows), error.mean(keepdims=True)]
                for k in range(WIDTH):
                    np.add.at(slopes[0][k], (np.take_along_axis(codes, where + k, axis=1), np.arange(FILTERS)), back)
                step += 1
                for p, g, m, s in zip(parameters, slopes, means, squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        net.offset = float(offset[0])
        net._calibrate(net.logits([snippets[i] for i in test]) + net.offset, labels[test])
        return net

    def _calibrate(self, logits: np.ndarray, labels: np.ndarray) -> None:
        """Scale the logits to fit the held-out labels, and set the threshold that still finds ``RECALL`` of
        the credentials among them (within 0.5 to 0.9, as unseen kinds score lower than those learnt)."""
        if not labels.any() or labels.all():
            return
        scales = np.geomspace(0.1, 3, 30)
        loss = [np.mean(np.logaddexp(0, -np.where(labels > 0, 1, -1) * s * logits)) for s in scales]
        self.scale = float(scales[int(np.argmin(loss))])
        self.offset *= self.scale
        positive = 1 / (1 + np.exp(-self.scale * logits[labels > 0]))
        self.threshold = float(np.clip(np.quantile(positive, 1 - RECALL), 0.5, 0.9))


def fit(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id") -> CharacterNetwork | None:
    """A network learnt from a bounded sample of candidates, or None where one of the labels is missing."""

    @F.pandas_udf("array<struct<snippet string, label int>>")
    def labelled(texts: pd.Series) -> pd.Series:
        def of(text: str) -> list[dict]:
            spans = base_spans(text)
            return [{"snippet": _snippet(text, *c)[:SEGMENT], "label": int(_overlaps(c, spans))} for c in candidates(text)]
        return texts.map(of)

    total = docs.count()
    drawn = docs.where(F.pmod(F.xxhash64(id_column, F.lit("sample")), F.lit(1_000_000)) <
                       1_000_000 * SAMPLE_DOCUMENTS / max(total, 1)).where(F.col(text_column).isNotNull())
    found = materialize(drawn.select(F.explode(labelled(text_column)).alias("c")).select("c.*").distinct())
    counts = {row["label"]: row["n"] for row in found.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return None
    part = F.when(F.col("label") == 1, SAMPLE_FINDINGS / counts[1]).otherwise(SAMPLE_FINDINGS / counts[0])
    rows = found.where(F.pmod(F.xxhash64("snippet"), F.lit(1_000_000)) < 1_000_000 * part).orderBy("snippet", "label").collect()
    labels = np.array([row["label"] for row in rows], dtype=float)
    return CharacterNetwork.fit([row["snippet"] for row in rows], labels) if 0 < labels.sum() < len(labels) else None


SPANS = "array<struct<kind string, start int, end int, score double>>"


def spans_in(docs: DataFrame, network: CharacterNetwork | None, text: Column) -> Column:
    """All spans of each whole text by start; null has none.  ``start`` and ``end`` count characters."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        spans = [[(*span, 1.0) for span in base_spans(text)] if text else [] for text in texts]
        if shared.value is not None:
            more = [(i, c) for i, text in enumerate(texts) if text for c in candidates(text)
                    if not _overlaps(c, [span[:3] for span in spans[i]])]
            scores = shared.value.probabilities([_snippet(texts.iloc[i], *c) for i, c in more])
            for (i, c), score in zip(more, scores.tolist()):
                if score >= shared.value.threshold:
                    spans[i].append((LEARNT, *c, score))
        order = (*KINDS, LEARNT)
        return pd.Series([[dict(zip(("kind", "start", "end", "score"), span))
                           for span in sorted(own, key=lambda s: (s[1], order.index(s[0])))] for own in spans])

    return scan(text)


def find_secrets(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` with ``secret_spans``: where credentials stand in each whole text."""
    return docs.withColumn("secret_spans", spans_in(docs, fit(docs, text_column, id_column), F.col(text_column)))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of its spans (overlapping ones count as one)."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        def of(text: str | None, own) -> str | None:
            if text is None or own is None or not len(own):
                return text
            out, at = [], 0
            for span in own:
                if span["start"] >= at:
                    out += [text[at: span["start"]], mark]
                at = max(at, span["end"])
            return "".join(out) + text[at:]
        return pd.Series([of(*pair) for pair in zip(texts, found)], dtype=object)

    return cut(text, spans)
