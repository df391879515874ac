"""Periodic runs: stretches of words that repeat one after another, found through window minima on several scales."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tarmac.llm.tables import Columns, map_rows

#: Shortest run that counts, in words. A run also holds its period at least twice.
LEAST_WORDS = 12
#: Periods below this are found by comparing all words at that distance.
SHORT_PERIODS = 32

_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_SCHEMA = StructType([
    StructField("doc_id", LongType()), StructField("runs", ArrayType(_RUN)), StructField("kept", StringType()),
])

_MIX = np.uint64(0x9E3779B97F4A7C15)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each text's words, and the text with each run cut to its first period.

    A run is a stretch of consecutive words in which words ``period`` apart are
    equal, for the smallest such period, and which no neighbouring word extends.
    It has at least ``LEAST_WORDS`` words and twice its period.  Words are
    separated by ASCII white space and compared byte for byte.  All runs are
    found, nested and overlapping ones too.  Null and empty texts have none.
    Repeated rows are kept.

    Returns doc_id, runs (start, length and period in words, by start, then
    period) and kept: the words outside the repeated parts, joined by spaces.
    """

    def build():
        def run(rows: Columns) -> Columns:
            texts = [(text or b"").split() for text in rows["text"]]
            found = runs_of(texts)
            kept = [b" ".join(_unrepeated(words, runs)).decode() for words, runs in zip(texts, found, strict=True)]
            named = [[dict(zip(_RUN.names, run, strict=True)) for run in runs] for runs in found]
            return {"doc_id": rows["doc_id"], "runs": named, "kept": kept}

        return run

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return map_rows(texts, build, _SCHEMA)


def _unrepeated(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at : max(at, start)]
        at = max(at, end)
    return kept + words[at:]


def runs_of(texts: list[list[bytes]], short_periods: int = SHORT_PERIODS) -> list[list[tuple[int, int, int]]]:
    """All runs (start, length, period) of each text's words, by start, then period.

    The texts are laid end to end, the longest first, with a word of its own
    after each.  So all are searched at once, and each scale looks only at the
    texts long enough for its periods.  ``short_periods`` is a power of two from 8.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    numbers: dict[bytes, int] = {}
    words = np.empty(sum(map(len, texts)) + len(texts), np.int64)
    ends, at = [], 0
    for place, i in enumerate(order):
        words[at : at + len(texts[i])] = [numbers.setdefault(word, len(numbers)) for word in texts[i]]
        at += len(texts[i]) + 1
        words[at - 1] = -1 - place
        ends.append(at)
    lengths = np.diff([0, *ends]) - 1
    found = list(_short_runs(words[: _held(ends, lengths, LEAST_WORDS)], short_periods))
    grams, size, period = _mixed(words.astype(np.uint64)), 1, short_periods
    while held := _held(ends, lengths, 2 * period):
        grams = grams[:held]
        while size < period // 4:
            grams = _mixed(grams[:-size] * np.uint64(3) + _mixed(grams[size:]))
            size *= 2
        for distance, low, high in _repeats(grams, size, period):
            found += _extended(words, distance, low, high)
        period *= 2
    return _by_text(found, order, ends)


def _held(ends: list[int], lengths: np.ndarray, least: int) -> int:
    """Where the texts of at least so many words end."""
    count = int(np.searchsorted(-lengths, -least, side="right"))
    return ends[count - 1] if count else 0


def _by_text(found: list[tuple[int, int, int]], order: list[int], ends: list[int]) -> list[list[tuple[int, int, int]]]:
    """Runs in the words of their own text; of equal stretches, the one with the smallest period."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in order]
    if found:
        start, end, period = np.array(found).T
        first = np.lexsort((period, end, start))
        new = np.append(True, (start[first[1:]] != start[first[:-1]]) | (end[first[1:]] != end[first[:-1]]))
        text = np.searchsorted(ends, start, side="right")
        for at in first[new].tolist():
            offset = ends[text[at] - 1] if text[at] else 0
            runs[order[text[at]]].append((int(start[at]) - offset, int(end[at] - start[at]), int(period[at])))
    return [sorted(some, key=lambda run: (run[0], run[2])) for some in runs]


def _short_runs(words: np.ndarray, below: int) -> Iterator[tuple[int, int, int]]:
    """Stretches (start, end, period) of short periods: words at each distance are compared directly."""
    for period in range(1, min(below, len(words))):
        equal = np.flatnonzero(words[:-period] == words[period:])
        if not len(equal):
            continue
        breaks = np.flatnonzero(np.diff(equal) > 1)
        starts, ends = equal[np.append(0, breaks + 1)], equal[np.append(breaks, -1)] + 1 + period
        long = ends - starts >= max(LEAST_WORDS, 2 * period)
        yield from zip(starts[long].tolist(), ends[long].tolist(), [period] * int(long.sum()), strict=True)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def _repeats(grams: np.ndarray, size: int, period: int) -> Iterator[tuple[int, int, int]]:
    """Stretches (distance, low, high) whose words probably repeat at a distance of ``period`` to twice that.

    ``grams`` are hashes of the ``size`` words from each place on, ``size`` being a
    quarter of ``period``.  Places that hold the least hash of a window that
    starts or ends there are compared.  Inside a run such places come again one
    period later, and no more than ``size`` words apart.  So stretches that
    touch are joined, and those too short to fill half a period are left out.
    """
    window = size // 2
    least = grams
    for step in (1 << i for i in range(window.bit_length() - 1)):
        least = np.minimum(least[:-step], least[step:])
    chosen = np.zeros(len(grams), bool)
    chosen[: len(least)] = grams[: len(least)] == least
    chosen[window - 1 :] |= grams[window - 1 :] == least
    places = np.flatnonzero(chosen)
    places = places[np.argsort(grams[places], kind="stable")]
    stretches = np.concatenate(list(_pairs(places, grams[places], size, period)), axis=1)
    distance, low, high = stretches[:, np.lexsort((stretches[1], stretches[0]))]
    if not len(low):
        return
    reach = np.maximum.accumulate(high + distance * (2 * len(grams))) - distance * (2 * len(grams))
    new = np.append(True, (distance[1:] != distance[:-1]) | (low[1:] > reach[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(low)) - 1
    for i, j in zip(first.tolist(), last.tolist(), strict=True):
        if reach[j] - low[i] >= distance[i] - period // 2:
            yield int(distance[i]), int(low[i]), int(reach[j])


def _pairs(places: np.ndarray, grams: np.ndarray, size: int, period: int) -> Iterator[np.ndarray]:
    """(distance, low, high) of equal grams whose distance is from ``period`` to twice that.

    A gram that overlaps itself comes in a chain of equal steps, which is as long
    as a run of a short period.  Two chains share one stretch for each distance
    between their places, so they are matched as a whole and not place by place.
    """
    yield np.empty((3, 0), np.int64)
    steps = np.where(grams[1:] == grams[:-1], np.diff(places), 0)
    steps[steps > size] = 0
    begins = np.flatnonzero((steps > 0) & (steps != np.append(0, steps[:-1])))
    ends = np.flatnonzero((steps > 0) & (steps != np.append(steps[1:], 0))) + 1
    alone = np.flatnonzero((np.append(0, steps) == 0) & (np.append(steps, 0) == 0))
    first, last = np.append(alone, begins), np.append(alone, ends)
    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    step, gram = np.append(np.zeros(len(alone), np.int64), steps[begins])[order], grams[first]
    first, last = places[first], places[last]
    one, apart = np.arange(len(first)), 1
    while len(one := one[one + apart < len(first)]):
        two = one + apart
        near = (gram[one] == gram[two]) & (first[two] - last[one] < 2 * period)
        one, two, apart = one[near], two[near], apart + 1
        uneven = (step[one] != step[two]) & (step[one] > 0) & (step[two] > 0)
        yield _stretches(first[one[~uneven]], last[one[~uneven]], first[two[~uneven]], last[two[~uneven]],
                         np.maximum(step[one], step[two])[~uneven], size, period)
        for i, j in zip(one[uneven].tolist(), two[uneven].tolist(), strict=True):
            single = np.arange(first[i], last[i] + 1, step[i])
            single = single[single > first[j] - 2 * period]
            yield _stretches(single, single, first[j], last[j], step[j], size, period)


def _stretches(first, last, next_first, next_last, step, size: int, period: int) -> np.ndarray:
    """The stretch that chains from ``first`` to ``last`` share with the next ones, for each distance between them."""
    step, nearest = np.maximum(step, 1), next_first - last
    farthest = np.minimum(next_last - first, 2 * period - 1)
    skipped = np.maximum(0, -((nearest - period) // step))
    counts = np.maximum(0, (farthest - nearest) // step - skipped + 1)
    row = np.repeat(np.arange(len(first)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    first, last, next_first, next_last, step, nearest = (
        np.broadcast_to(values, len(counts))[row] for values in (first, last, next_first, next_last, step, nearest))
    distance = nearest + (skipped[row] + nth) * step
    low, high = np.maximum(first, next_first - distance), np.minimum(last, next_last - distance) + size
    return np.stack([distance, low, high])


def _extended(words: np.ndarray, period: int, low: int, high: int) -> Iterator[tuple[int, int, int]]:
    """The runs (start, end, period) around a stretch, as far as the words themselves are equal."""
    while low < high:
        end = low + _equal_words(words[low:], words[low + period :])
        start = low - _equal_words(words[:low][::-1], words[: low + period][::-1])
        if end - start >= period:
            yield start, end + period, period
        low = end + 1


def _equal_words(one: np.ndarray, other: np.ndarray) -> int:
    """How many words two arrays have in common from their beginnings on."""
    total, at, piece = min(len(one), len(other)), 0, 64
    while at < total:
        end = min(at + piece, total)
        different = one[at:end] != other[at:end]
        if different.any():
            return at + int(different.argmax())
        at, piece = end, 2 * piece
    return total
