"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Their letter counts then differ by a squared distance of 1 or 2, so blocks of words are
compared by one matrix product of their letter counts each, and only pairs within that
distance are checked letter by letter.

A block holds the words of equal length and equal letter sums over a few classes of letters.
An edit moves a word by one step there at most, so each block meets only its neighbours of
the same and the next length.  Blocks that grow large are cut into parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from encore.sources.checkpoints import materialize

LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A word takes the form of a near word that is at least so many times as frequent.
DOMINANCE = 2
LETTER_CLASSES = 5
PART_WORDS = 4000
WORDS_HELD = 300_000

#: A-Z in lower case, a-z and U+00C0 to U+00FF as they are, and a space for all else.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """The maximal runs of Latin letters in a text, with A-Z in lower case, one byte (Latin-1) a letter."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word, n``: how often each run of letters occurs in all texts; null and empty texts have none."""
    schema = "word string, n long"

    def rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(letter_runs(text.as_py()))
                if len(counts) >= WORDS_HELD:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return docs.select(text_column).mapInArrow(count, schema).groupBy("word").agg(F.sum("n").alias("n"))


@F.pandas_udf(ArrayType(IntegerType()))
def _class_sums(words: pd.Series) -> pd.Series:
    """How many letters of each class a word has."""
    letters = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).astype(np.int64)
    word = np.repeat(np.arange(len(words)), words.str.len())
    sums = np.bincount(word * LETTER_CLASSES + letters % LETTER_CLASSES, minlength=len(words) * LETTER_CLASSES)
    return pd.Series(list(sums.reshape(-1, LETTER_CLASSES).astype(np.int32)))


def _steps() -> Column:
    """What one edit adds to the class sums: nothing, a letter of any class, or a letter of one class for another's.

    Of two opposite steps only one is listed, as each pair of blocks is compared once."""
    unit = np.eye(LETTER_CLASSES, dtype=int)
    steps = [np.zeros(LETTER_CLASSES, dtype=int), *unit]
    steps += [unit[i] - unit[j] for i in range(LETTER_CLASSES) for j in range(i)]
    return F.array(*(F.array(*map(F.lit, step.tolist())) for step in steps))


def _letter_matrix(words: str) -> np.ndarray:
    """One row of letters per word of a block, as all its words are equally long."""
    return np.frombuffer(words.replace(" ", "").encode("latin-1"), dtype=np.uint8).reshape(words.count(" ") + 1, -1)


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``a`` and ``b`` that differ by one edit; words of ``b`` are as long as those of ``a`` or a letter longer."""
    letters = np.unique(np.concatenate([a.ravel(), b.ravel()]))
    exact = np.float32 if b.shape[1] <= 4000 else np.float64  # squares of the counts stay whole numbers

    def counts(words: np.ndarray) -> np.ndarray:
        cell = np.arange(len(words))[:, None] * len(letters) + np.searchsorted(letters, words)
        return np.bincount(cell.ravel(), minlength=len(words) * len(letters)).reshape(len(words), -1).astype(exact)

    one, other = counts(a), counts(b)
    distance = one @ (-2 * other.T)
    distance += (one * one).sum(axis=1)[:, None]
    distance += (other * other).sum(axis=1)
    i, j = np.nonzero(distance <= 2)
    found = []
    for at in range(0, len(i), 100_000):
        x, y = a[i[at: at + 100_000]], b[j[at: at + 100_000]]
        if a.shape[1] == b.shape[1]:
            found.append((x != y).sum(axis=1) == 1)
        else:
            # The words agree up to the inserted letter and, one place on, after it.
            ahead = np.logical_and.accumulate(x == y[:, :-1], axis=1).sum(axis=1)
            behind = np.logical_and.accumulate((x == y[:, 1:])[:, ::-1], axis=1).sum(axis=1)
            found.append(ahead + behind >= a.shape[1])
    near = np.concatenate(found) if found else np.zeros(0, dtype=bool)
    return i[near], j[near]


def _best_of(words: str, others: str, counts: np.ndarray, i: np.ndarray, j: np.ndarray) -> pd.DataFrame:
    """Per word ``i`` its number of near words ``j`` and the most frequent one; both lists are in code-point order."""
    order = np.lexsort((j, -counts[j], i))
    i, j = i[order], j[order]
    first = np.flatnonzero(np.diff(i, prepend=-1))
    own, other = np.array(words.split(" "), dtype=object), np.array(others.split(" "), dtype=object)
    return pd.DataFrame({"word": own[i[first]], "n_near": np.diff(np.append(first, len(i))),
                         "near_n": counts[j[first]], "near": other[j[first]]})


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for same, words, counts, others, other_counts in batch.itertuples(index=False):
            i, j = near_pairs(_letter_matrix(words), _letter_matrix(others))
            if len(i):
                yield _best_of(words, others, other_counts, i, j)
                if not same:
                    yield _best_of(others, words, counts, j, i)


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n`` for the words of ``counts(word, n)`` that have near words.

    ``form`` is the most frequent near word, of equals the smallest in code-point order."""
    words = materialize(counts.withColumn("block", _class_sums("word")))
    sizes = words.groupBy("block").agg(F.ceil(F.count("*") / PART_WORDS).cast("int").alias("parts"))
    listed = F.array_sort(F.collect_list(F.struct("word", "n")))
    parts = materialize(words.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
                        .groupBy("block", "part").agg(listed.alias("rows"))
                        .select("block", "part", F.array_join("rows.word", " ").alias("words"), F.col("rows.n").alias("counts")))
    step = F.explode(_steps()).alias("step")
    met = (parts.select("block", "part", step)
           .select("block", "part", F.zip_with("block", "step", lambda x, y: x + y).alias("other_block"))
           .join(sizes.withColumnRenamed("block", "other_block"), "other_block")
           .select("block", "part", "other_block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other_part"))
           .where("block <> other_block OR part <= other_part"))
    others = parts.toDF("other_block", "other_part", "others", "other_counts")
    cells = met.join(parts, ["block", "part"]).join(others, ["other_block", "other_part"])
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, parts.count() // 200)
    same = ((F.col("block") == F.col("other_block")) & (F.col("part") == F.col("other_part"))).alias("same")
    found = (cells.select(same, "words", "counts", "others", "other_counts").repartition(tasks)
             .mapInPandas(_compare, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of each word end; each pass doubles the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(roots.join(onward, "root", "left"))
        roots = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of enough letters and occurrences.

    ``form`` is the most frequent near word if it is ``dominance`` times as frequent as the word, else
    null; ``root`` is where the forms lead in the end, the word itself if it has none.  Each row of
    ``docs`` counts, repeated ones too; without words there are no rows."""
    counts = materialize(word_counts(docs, text_column).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
    found = materialize(counts.join(near_words(counts), "word", "left")
                        .withColumn("n_near", F.coalesce("n_near", F.lit(0)))
                        .withColumn("dominant", F.coalesce(F.col("form_n") >= dominance * F.col("n"), F.lit(False)))
                        .select("word", F.when(F.col("dominant"), F.col("form")).alias("form"), "n", "n_near",
                                F.when(F.col("dominant"), F.col("form_n")).alias("form_n")))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
