"""Periodic runs: stretches of a document that repeat a few words over and over.

A run is a stretch of words that repeats with some period, four times at least, and
cannot be extended. Scraped pages and model output hold them where a template or a
decoder got stuck; cutting each run back to its first period keeps what was said once.

Any run of period ``p`` covers a point of a grid whose width is about ``3 p``, so it is
enough to compare the words at the grid points of every period: a harmonic number of
places, not a quadratic one. How far the text agrees with itself from such a place is a
longest common extension. It is answered from a sample of the suffixes, those at the
positions of a difference cover: any two places reach sampled ones together after a few
words, which are compared one by one; from there on, the answer is the smallest common
prefix between the two in the sorted sample, found in a sparse table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4
CHUNK_WORDS = 1 << 19       # words of a batch that are searched together

# Every difference modulo 31 occurs once between two of these six.
COVER_PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])

RUNS = pa.schema([
    ("doc_id", pa.int64()),
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("text", pa.large_string())])
RUNS_SQL = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"


def matching_words(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int = 1) -> np.ndarray:
    """How many words from ``a`` and ``b`` on agree one by one, up to ``most`` of each pair."""
    found = np.zeros(len(a), np.int64)
    active = np.flatnonzero(most > 0)
    while len(active):
        at = found[active] * step
        active = active[words[a[active] + at] == words[b[active] + at]]
        found[active] += 1
        active = active[found[active] < most[active]]
    return found


class CommonExtensions:
    """Longest common extensions of any two places of ``words``, whose last word is unique."""

    def __init__(self, words: np.ndarray):
        self.words, v = words, COVER_PERIOD
        places = np.arange(len(words))
        self.number = np.full(v, -1)                     # a sampled place's number within its period
        self.number[COVER] = np.arange(len(COVER))
        sampled = places[self.number[places % v] >= 0]
        # For each difference, the member of the cover that the difference leads to another one.
        self.meet = np.zeros(v, np.int64)
        self.meet[(COVER[None, :] - COVER[:, None]) % v] = COVER[:, None]

        padded = np.concatenate([words, np.zeros(v, words.dtype)])
        blocks = np.ascontiguousarray(sliding_window_view(padded, v)[sampled].astype(">u4"))
        rank = np.unique(blocks.view(f"S{4 * v}").ravel(), return_inverse=True)[1]
        levels, width = [rank], len(COVER)               # the next block of a sample lies so many samples on
        while rank.max(initial=-1) + 1 < len(rank):
            later = np.concatenate([rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64)])
            rank = np.unique(rank * (len(rank) + 1) + later, return_inverse=True)[1]
            levels.append(rank)
            width *= 2
        self.rank = rank

        order = np.argsort(rank)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for level, ranks in reversed(list(enumerate(levels))):
            inside = np.flatnonzero(np.maximum(a, b) < len(rank))
            same = inside[ranks[a[inside]] == ranks[b[inside]]]
            common[same] += v << level
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        first, second = sampled[order[:-1]] + common, sampled[order[1:]] + common
        common += matching_words(padded, first, second, np.full(len(first), v))
        self.table = [common]                            # minima over 1, 2, 4, ... neighbours
        while 2 << (len(self.table) - 1) <= len(common):
            half, last = 1 << (len(self.table) - 1), self.table[-1]
            self.table.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        v = COVER_PERIOD
        near = (self.meet[(b - a) % v] - a) % v
        found = matching_words(self.words, a, b, near)
        far = np.flatnonzero(found == near)
        place = np.stack([a[far] + near[far], b[far] + near[far]])
        inside = place.max(axis=0, initial=0) < len(self.words)
        far, place = far[inside], place[:, inside]
        low, high = np.sort(self.rank[place // v * len(COVER) + self.number[place % v]], axis=0)
        size = np.frexp(high - low)[1] - 1               # the largest power of two that fits between
        for level in np.unique(size):
            mine = size == level
            row = self.table[level]
            found[far[mine]] += np.minimum(row[low[mine]], row[high[mine] - (1 << int(level))])
        return found


def _grid_matches(words: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid points whose word recurs one period later, with that period. Documents come longest first."""
    places, periods = [], []
    for period in range(1, int(lengths.max(initial=0)) // LEAST_PERIODS + 1):
        least = max(LEAST_WORDS, LEAST_PERIODS * period)
        fitting = np.searchsorted(-lengths, -least, side="right")
        if not fitting:
            break
        end, step = ends[fitting - 1], least - period
        found = np.flatnonzero(words[:end - period:step] == words[period:end:step]) * step
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(places), np.concatenate(periods)


def find_runs(documents: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each document, given as numbers from 1, as rows (start, length, period) in order."""
    runs = [np.empty((0, 3), np.int64)] * len(documents)
    order = sorted(range(len(documents)), key=lambda i: -len(documents[i]))

    def joined(chosen: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # A number of its own stands before each document and after the last.
        lengths = np.array([len(documents[i]) for i in chosen], np.int64)
        starts = np.cumsum(lengths + 1) - lengths
        words = np.empty(lengths.sum() + len(chosen) + 1, np.int64)
        own = 1 + max(int(documents[i].max(initial=0)) for i in chosen)
        words[np.append(starts - 1, len(words) - 1)] = own + np.arange(len(chosen) + 1)
        for i, start in zip(chosen, starts):
            words[start:start + len(documents[i])] = documents[i]
        return words, starts, lengths

    if not order:
        return runs
    # Most grid points agree by chance, and a few words tell.
    words, starts, lengths = joined(order)
    place, period = _grid_matches(words, starts + lengths, lengths)
    few = np.full(len(place), COVER_PERIOD)
    after = matching_words(words, place, place + period, few)
    before = matching_words(words, place - 1, place + period - 1, few, step=-1)
    needed = np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period
    likely = (after + before >= needed) | (after == few) | (before == few)
    place, period = place[likely], period[likely]
    if not len(place):
        return runs

    # The sorted sample is only built for documents that may have runs.
    document = np.searchsorted(starts, place, side="right") - 1
    kept, document_now = np.unique(document, return_inverse=True)
    place = place - starts[document]
    words, starts, _ = joined([order[d] for d in kept])
    place = place + starts[document_now]
    after = CommonExtensions(words)(place, place + period)
    last = len(words) - 1
    before = CommonExtensions(words[::-1].copy())(last - place + 1, last - place - period + 1)
    start, length = place - before, before + period + after
    long_enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    # Multiples of the smallest period describe the same stretch.
    found = np.unique(np.stack([start, length, period], axis=1)[long_enough], axis=0)
    first = np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[:len(found)]
    found = found[first]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    document = np.searchsorted(starts, found[:, 0], side="right") - 1
    found[:, 0] -= starts[document]
    for d, rows in zip(*_split(document, found)):
        runs[order[kept[d]]] = rows
    return runs


def _split(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows by key; keys are sorted."""
    names, firsts = np.unique(keys, return_index=True)
    return names, np.split(rows, firsts[1:]) if len(names) else []


def collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The words without those of a run after its first period, joined by spaces."""
    if not len(runs):
        return b" ".join(words).decode()
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]).decode()


def _searched(ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
    numbers = defaultdict(count(1).__next__)
    runs = find_runs([np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts])
    rows = np.concatenate([np.empty((0, 3), np.int64), *runs])
    structs = pa.StructArray.from_arrays([pa.array(column) for column in rows.T], fields=list(RUNS.field("runs").type.value_type))
    offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(offsets, structs),
         pa.array(map(collapse, texts, runs), pa.large_string())], schema=RUNS)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) its ``runs`` and its ``text`` without the repeats.

    ``runs`` holds (start, length, period) in words, by start, then period. Words are what
    stands between spaces, tabs and line breaks; the text that is left joins them by single
    spaces. A null or blank text has no runs and becomes empty. A text of any length is
    searched whole, in time nearly proportional to it. Other columns are ignored, and equal
    rows are treated alike.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = (text.as_py() or "").encode().split()
                ids.append(doc_id)
                texts.append(words)
                held += len(words)
                if held >= CHUNK_WORDS:
                    yield _searched(ids, texts)
                    ids, texts, held = [], [], 0
            yield _searched(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, RUNS_SQL)


def describe_runs(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the text left.

    The strongest run has the most periods; among equals it is the first, then the shortest.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-(r.length / r.period)).alias("order"), r.start.alias("start"), r.period.alias("period"),
        r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
        F.expr("(1000 * _best.length) div _best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
