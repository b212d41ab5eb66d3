"""Language identification: first the family, then the language within it.

Texts are profiles of hashed letter trigrams.  Linear support vector machines,
one for each pair of families and one for each pair of languages of a family,
vote on a profile.  They learn from a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
}
UNDETERMINED = "und"
FEATURES = 4096
SAMPLE_PER_LANGUAGE = 500
MOST_LANGUAGES = 200
SEGMENT_BYTES = 1 << 20

#: ASCII letters and the bytes of other characters stay, all else separates words.
_CLASS = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], dtype=np.uint32)


def profiles(texts: list[str]) -> np.ndarray:
    """One row per text: square roots of the shares of its hashed trigrams (a unit vector).

    Whole texts count; long ones are read in segments, so memory stays bounded."""
    counts = np.zeros((len(texts), FEATURES), dtype=np.float32)
    held: list[tuple[int, bytes]] = []
    size = 0

    def count() -> None:
        nonlocal size
        data = _CLASS[np.frombuffer(b"".join(part for _, part in held), dtype=np.uint8)]
        rows, slots = np.unique([row for row, _ in held], return_inverse=True)
        owner = np.repeat(slots, [len(part) for _, part in held])
        grams = ((data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA6B + data[2:] * 0xC2B2AE35) >> 16) % FEATURES
        found = np.bincount(owner[:-2] * FEATURES + grams, minlength=len(rows) * FEATURES)
        counts[rows] += found.reshape(len(rows), FEATURES)
        held.clear()
        size = 0

    for row, text in enumerate(texts):
        data = text.lower().encode("utf-8", "replace") + b"  "
        for at in range(0, len(data), SEGMENT_BYTES):
            held.append((row, data[at: at + SEGMENT_BYTES + 2]))
            size += len(held[-1][1])
            if size >= SEGMENT_BYTES:
                count()
    if held:
        count()
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 10.0, epochs: int = 20, seed: int = 7) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss (dual coordinate descent); ``y`` is +1 or -1.

    The last weight is the bias.  Both classes weigh the same, however many rows they have."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)]).astype(np.float64)
    cost = np.where(y > 0, penalty / max((y > 0).mean() * 2, 1e-9), penalty / max((y < 0).mean() * 2, 1e-9))
    squares = (x * x).sum(axis=1) + 0.5 / cost
    alpha, weights, order = np.zeros(len(x)), np.zeros(x.shape[1]), np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(x)):
            slope = y[i] * (x[i] @ weights) - 1 + alpha[i] * 0.5 / cost[i]
            new = max(alpha[i] - slope / squares[i], 0.0)
            weights += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return weights


@dataclass
class Vote:
    """One-versus-one machines over some labels."""

    labels: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Vote:
        labels = sorted(set(y.tolist()))
        machines = [fit_svm(x[own := (y == a) | (y == b)], np.where(y[own] == a, 1, -1))
                    for a, b in combinations(labels, 2)]
        return cls(labels, np.array(machines, dtype=np.float32).reshape(-1, FEATURES + 1).T)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the label with most votes (ties: the larger sum of margins), and
        the logistic of its smallest margin: over 0.5 when it beats every other label."""
        margins = x @ self.weights[:-1] + self.weights[-1]
        votes = np.zeros((len(x), len(self.labels)))
        least = np.full((len(x), len(self.labels)), 10.0)
        for k, (a, b) in enumerate(combinations(range(len(self.labels)), 2)):
            for label, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                votes[:, label] += (margin > 0) + 1e-3 * np.tanh(margin)
                least[:, label] = np.minimum(least[:, label], margin)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * least[np.arange(len(x)), best]))


@dataclass
class LanguageModel:
    families: Vote | None
    languages: dict[str, Vote]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """A language and a score from 0 to 1 per text; ``und`` and 0 without a letter."""
        names, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        rows = np.array([i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))], dtype=int)
        if self.families is None:
            return names.tolist(), scores
        for at in range(0, len(rows), 1000):
            part = rows[at: at + 1000]
            x = profiles([texts[i] for i in part])
            family, sure = self.families.predict(x)
            for k, name in enumerate(self.families.labels):
                own = np.flatnonzero(family == k)
                language, within = self.languages[name].predict(x[own])
                names[part[own]] = np.array(self.languages[name].labels, dtype=object)[language]
                scores[part[own]] = np.minimum(sure[own], within)
        return names.tolist(), scores


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, text_column: str = "text",
        lang_column: str = "lang", id_column: str = "doc_id") -> LanguageModel:
    """Learn from about ``per_language`` documents of each of the ``MOST_LANGUAGES`` most frequent labels.

    Rows without a label or a letter are passed over; without labelled rows every prediction is ``und``."""
    rows = labelled.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                           F.col(lang_column).alias("lang")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = rows.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES).collect()
    if not counts:
        return LanguageModel(None, {})
    share = F.create_map(*[F.lit(v) for row in counts for v in (row["lang"], per_language / row["n"])])
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(place < F.try_element_at(share, F.col("lang")))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([row.astype(np.float16).tobytes() for row in profiles(texts.tolist())])

    drawn = sample.select("lang", packed("text").alias("profile")).collect()
    x = np.array([np.frombuffer(row["profile"], dtype=np.float16) for row in drawn], dtype=np.float32).reshape(-1, FEATURES)
    y = np.array([row["lang"] for row in drawn], dtype=object)
    of = {language: family for family, several in FAMILIES.items() for language in several}
    family = np.array([of.get(language, language) for language in y], dtype=object)
    return LanguageModel(Vote.fit(x, family) if len(y) else None,
                         {name: Vote.fit(x[family == name], y[family == name]) for name in set(family.tolist())})


def predicted(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """``struct<lang, score>`` predicted from each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        lang, score = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang": lang, "score": score})

    # A filter on a deterministic function would run it again, in Python workers of its own.
    return predict.asNondeterministic()(text)


def held_out(id_column: str = "doc_id") -> Column:
    """The quarter of all documents kept for testing: CRC-32 of the id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row, learnt from the rows not held out.

    Repeated rows get the same answer; an empty table gives an empty result."""
    model = fit(docs.where(~held_out(id_column)), text_column=text_column, lang_column=lang_column, id_column=id_column)
    return (docs.withColumn("_found", predicted(docs, model, F.col(text_column)))
            .select(F.col(id_column).alias("doc_id"), held_out(id_column).alias("held_out"),
                    F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score")))
