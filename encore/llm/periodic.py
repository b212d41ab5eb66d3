"""Finding stretches of words that repeat periodically, such as looping generated text.

Words are numbered, and prefix doubling ranks all stretches of 1, 2, 4, ... words, which
also sorts the suffixes.  A wavelet tree over the suffix array answers where a stretch
occurs next.  Every aligned (dyadic) block of 2^k words is looked up in the windows beside
it: the occurrences there form an arithmetic progression, and the distance to them, their
step, or the shift between the ends of two progressions is the period of any run around the
block.  Ranks then tell exactly how far each candidate period reaches.

Many texts are searched at once, each closed by a word of its own, so none matches across.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 24, 3
#: A run of 24 words or more holds an aligned block of 8 words and that block again, one period on.
FIRST_LEVEL = 3
WORDS_AT_ONCE = 400_000
RUN = "struct<start: long, length: long, period: long>"


class Stretches:
    """The ranks of all stretches of 2^k words: ``ranks[k][i]`` counts smaller ones than that at ``i``."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        order = np.argsort(words, kind="stable")
        opens = np.concatenate([[True], words[order][1:] != words[order][:-1]])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.maximum.accumulate(np.where(opens, np.arange(n), 0))
        self.ranks, self.n = [rank], n
        while True:
            rank, step = self.ranks[-1], 1 << (len(self.ranks) - 1)
            tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
            if not len(tied):
                break
            following = np.where(tied + step < n, rank[np.minimum(tied + step, n - 1)] + 1, 0)
            key = rank[tied] * (n + 1) + following
            order = np.argsort(key, kind="stable")
            key, tied = key[order], tied[order]
            place = np.arange(len(tied))
            first = np.maximum.accumulate(np.where(np.diff(rank[tied], prepend=-1) != 0, place, 0))
            own = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, place, 0))
            finer = rank.copy()
            finer[tied] += own - first
            self.ranks.append(finer)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on."""
        length = np.zeros_like(a)
        for level in range(len(self.ranks) - 1, -1, -1):
            rank, x, y = self.ranks[level], a + length, b + length
            inside = (x < self.n) & (y < self.n)
            same = inside & (rank[np.where(inside, x, 0)] == rank[np.where(inside, y, 0)])
            length += same.astype(np.int64) << level
        return length

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words just before ``a`` equal those just before ``b``."""
        length = np.zeros_like(a)
        for level in range(len(self.ranks) - 1, -1, -1):
            rank, x, y = self.ranks[level], a - length - (1 << level), b - length - (1 << level)
            inside = (x >= 0) & (y >= 0)
            same = inside & (rank[np.where(inside, x, 0)] == rank[np.where(inside, y, 0)])
            length += same.astype(np.int64) << level
        return length


class WaveletTree:
    """Positions in suffix order, to count and pick those of a range by size."""

    def __init__(self, values: np.ndarray):
        self.bits = max(int(values.max(initial=0)).bit_length(), 1)
        self.zeros = []
        for bit in range(self.bits - 1, -1, -1):
            zero = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(zero)]))
            values = np.concatenate([values[zero], values[~zero]])

    def smaller(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values of the places ``low`` to ``high`` are smaller than ``bound``."""
        found, beyond = np.zeros_like(low), bound >> self.bits > 0
        all_of_them = high - low
        for level, zeros in enumerate(self.zeros):
            one = (bound >> (self.bits - 1 - level)) & 1 == 1
            low_zero, high_zero = zeros[low], zeros[high]
            found += np.where(one, high_zero - low_zero, 0)
            low = np.where(one, zeros[-1] + low - low_zero, low_zero)
            high = np.where(one, zeros[-1] + high - high_zero, high_zero)
        return np.where(beyond, all_of_them, found)

    def pick(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with ``rank`` smaller ones among the places ``low`` to ``high``."""
        value = np.zeros_like(low)
        for level, zeros in enumerate(self.zeros):
            low_zero, high_zero = zeros[low], zeros[high]
            one = rank >= high_zero - low_zero
            rank = np.where(one, rank - (high_zero - low_zero), rank)
            value += one.astype(np.int64) << (self.bits - 1 - level)
            low = np.where(one, zeros[-1] + low - low_zero, low_zero)
            high = np.where(one, zeros[-1] + high - high_zero, high_zero)
        return value


def _candidates(stretches: Stretches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods that a run may have there, from the occurrences of each dyadic block beside it."""
    if len(stretches.ranks) <= FIRST_LEVEL:
        return
    n = stretches.n
    sizes = np.bincount(stretches.ranks[FIRST_LEVEL], minlength=n)
    repeated = sizes[stretches.ranks[FIRST_LEVEL]] > 1
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[stretches.ranks[-1]] = np.arange(n)
    # Only suffixes that begin with a repeated block are ever asked for.
    kept = repeated[suffixes]
    place = np.concatenate([[0], np.cumsum(kept)])
    tree = WaveletTree(suffixes[kept])
    for level in range(FIRST_LEVEL, len(stretches.ranks)):
        rank, size = stretches.ranks[level], 1 << level
        blocks = np.arange(0, n, size)
        counts = np.bincount(rank, minlength=n)
        blocks = blocks[counts[rank[blocks]] > 1]
        low, high = place[rank[blocks]], place[rank[blocks] + counts[rank[blocks]]]
        for start, end in [(1, size), (size, 2 * size)] if level == FIRST_LEVEL else [(size, 2 * size)]:
            before = tree.smaller(low, high, blocks + start)
            inside = tree.smaller(low, high, blocks + end) - before
            one = inside > 0
            at, first = blocks[one], tree.pick(low[one], high[one], before[one])
            yield at, first - at
            two = inside[one] > 1
            at, first = at[two], first[two]
            second = tree.pick(low[one][two], high[one][two], before[one][two] + 1)
            yield at, second - at
            step = second - first
            yield at, step
            # Both blocks lie in stretches of period ``step``; these begin, or end, one period apart.
            for ends in (stretches.common(at, at + step) - stretches.common(first, first + step),
                         stretches.common_before(first, first + step) - stretches.common_before(at, at + step)):
                yield at, first - at - ends


def runs_of(words: np.ndarray) -> np.ndarray:
    """``start, length, period`` of each run in numbered words, by start, then period.

    A run is a stretch of smallest period q that no word beside it continues, of at least
    ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods.  The last word must be unique."""
    stretches = Stretches(words)
    found = []
    for at, period in _candidates(stretches):
        usable = (period > 0) & (at + period < len(words))
        at, period = at[usable], period[usable]
        before = stretches.common_before(at, at + period)
        length = before + stretches.common(at, at + period) + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.column_stack([at - before, length, period])[long])
    runs = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a run's period spans the same stretch; the smallest one counts.
    new = np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]) if len(runs) else slice(0)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that any run holds after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [word for word, covered in zip(words, np.cumsum(change)) if not covered]


def _searched(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text and what is left of it."""
    split = [text.split() for text in texts]
    numbers: dict[bytes, int] = {}
    parts = []
    for words in split:
        numbers.clear()
        parts.append(np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), dtype=np.int64, count=len(words)))
    # The same word gets another number in each text, and each text ends with a word of its own.
    base = 0
    for i, part in enumerate(parts):
        distinct = int(part.max(initial=-1)) + 1
        parts[i] = np.append(part, distinct) + base
        base += distinct + 1
    starts = np.cumsum([0, *map(len, parts)])
    runs = runs_of(np.concatenate(parts))
    bounds = np.searchsorted(runs[:, 0], starts)
    for words, start, low, high in zip(split, starts, bounds[:-1], bounds[1:]):
        own = runs[low:high] - [start, 0, 0]
        yield own, b" ".join(collapse(words, own))


def find_runs(table: DataFrame, text_column: str = "text") -> DataFrame:
    """``table`` with ``runs`` and ``collapsed``, which replace columns of those names.

    ``runs`` lists start (word number from 0), length and period of every periodic run of the
    whole text, by start, then period.  ``collapsed`` is the text with each run cut to its first
    period and single spaces between words.  Words are separated by ASCII white space.  Texts that
    are null, empty or blank have no runs and an empty ``collapsed``.  Each row is treated by itself."""
    table = table.drop("runs", "collapsed")
    schema = table.select("*", F.lit(None).cast(f"array<{RUN}>").alias("runs"), F.lit("").alias("collapsed")).schema
    column = next(i for i, name in enumerate(table.columns) if name.lower() == text_column.lower())
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(column).cast(pa.large_string()).cast(pa.large_binary())
            start = held = 0
            for end, size in enumerate(pc.binary_length(sizes).to_pylist(), 1):
                held += (size or 0) // 6
                if held >= WORDS_AT_ONCE or end == batch.num_rows:
                    part = batch.slice(start, end - start)
                    found = list(_searched([text or b"" for text in sizes.slice(start, end - start).to_pylist()]))
                    runs = pa.array([[dict(zip(("start", "length", "period"), run)) for run in own.tolist()] for own, _ in found], run_type)
                    texts = pa.array([text for _, text in found], pa.string())
                    yield pa.RecordBatch.from_arrays([*part.columns, runs, texts], names=schema.names)
                    start, held = end, 0

    return table.mapInArrow(search, schema)


def most_repeated(runs: Column) -> Column:
    """The run of the most periods, compared exactly; of equals the first, then that of the smallest period."""
    def order(a: Column, b: Column) -> Column:
        more = a["length"] * b["period"] - b["length"] * a["period"]
        return F.when(more != 0, -F.signum(more)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(
            F.signum(a["period"] - b["period"])).cast("int")
    return F.try_element_at(F.array_sort(runs, order), F.lit(1))
