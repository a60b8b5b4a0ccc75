"""Near-duplicate documents by weighted MinHash (BagMinHash).

A document is the multiset of its five-word shingles. Its signature comes from Poisson
processes: every shingle with count ``w`` owns the weight range ``(0, w]``, split into
the discrete pieces ``(0, 1], (1, 2], (2, 4], (4, 8], ...``. Each piece throws points at
a rate equal to its length, in order of time, each on a random place of the signature
and a random unit of weight; points beyond ``w`` are thinned out. The signature keeps
the earliest point of each place, so two documents agree at a place with probability
equal to the weighted Jaccard similarity of their multisets. A shingle stops as soon as
its next point comes later than all places of its document, so the work per document is
about its shingles plus ``places * log(places)`` points, not their product.

Bands of signature places then propose pairs, and the multisets themselves decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blazeline.llm.common import broadcast_if_small, materialize, read_table
from blazeline.llm.components import components_in_blocks

WIDTH = 5
SIMILARITY = 0.8
BANDS, BAND_PLACES = 20, 7  # find 99 of 100 pairs at the least similarity, and 1 of 30 at half of it
SPOKES_PER_TEXT = 500       # texts that are compared with one copy of another
CHUNK_SHINGLES = 1 << 19

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: nearby inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _stream(number: int) -> np.uint64:
    """An offset that gives every numbered stream of draws its own seeds."""
    return np.uint64(number * int(_GOLDEN) % 2**64)


def shingle_hashes(text: str) -> np.ndarray:
    """Hashes of all five-word windows; a shorter text with a word is one window."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    known: dict[str, int] = {}
    codes = np.fromiter((known[w] if w in known else known.setdefault(w, _word_hash(w)) for w in words),
                        np.uint64, len(words))
    count = max(1, len(words) - WIDTH + 1)
    out = np.zeros(count, np.uint64)
    for k in range(min(WIDTH, len(words))):
        out = _mix(out * _GOLDEN + codes[k:k + count])
    return out


def _word_hash(word: str) -> int:
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(word)


def signatures(documents: list[np.ndarray], places: int = BANDS * BAND_PLACES) -> np.ndarray:
    """One row of ``places`` hashes per document, given its shingle hashes with repeats."""
    best = np.full((len(documents), places), np.inf)
    mark = np.zeros((len(documents), places), np.uint64)
    seeds, owners, lengths, lows, weights = [], [], [], [], []
    for i, shingles in enumerate(documents):
        distinct, counts = np.unique(shingles, return_counts=True)
        low, length = 0, 1
        while len(distinct):
            seeds.append(_mix(distinct + _stream(low)))
            owners.append(np.full(len(distinct), i))
            lengths.append(np.full(len(distinct), float(length)))
            lows.append(np.full(len(distinct), low))
            weights.append(counts)
            low, length = low + length, max(1, low + length)
            more = counts > low
            distinct, counts = distinct[more], counts[more]
    if not seeds:
        return mark
    seed, owner, length, low, weight = map(np.concatenate, (seeds, owners, lengths, lows, weights))
    time = np.zeros(len(seed))
    flat_best, flat_mark = best.reshape(-1), mark.reshape(-1)
    step = 0
    while len(seed):
        step += 1
        draw = _mix(seed + _stream(step))
        uniform = ((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53
        time = time - np.log(uniform) / length
        spot = _mix(draw ^ _GOLDEN)
        place = ((spot & np.uint64(0xFFFFFFFF)) % np.uint64(places)).astype(np.int64)
        unit = ((spot >> np.uint64(32)).astype(np.float64) / 2.0**32 * length).astype(np.int64)
        cell = owner * places + place
        hit = (low + unit < weight) & (time < flat_best[cell])
        if hit.any():
            cells, times, draws = cell[hit], time[hit], draw[hit]
            order = np.lexsort((draws, -times))  # the earliest of a cell is written last
            flat_best[cells[order]] = times[order]
            flat_mark[cells[order]] = draws[order]
        going = time < best.max(axis=1)[owner]
        seed, owner, length, low, weight, time = (x[going] for x in (seed, owner, length, low, weight, time))
    return mark


def _band_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(block, id)``: the hash of every band of each document with a word."""
    def emit(ids: list[int], shingles: list[np.ndarray]) -> pa.RecordBatch:
        rows = signatures(shingles).reshape(len(ids), BANDS, BAND_PLACES)
        block = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(ids), BANDS)).copy()
        for k in range(BAND_PLACES):
            block = _mix(block * _GOLDEN + rows[:, :, k])
        return pa.RecordBatch.from_arrays(
            [pa.array(block.reshape(-1).view(np.int64)), pa.array(np.repeat(np.array(ids, np.int64), BANDS))],
            names=["block", "id"])

    ids, held, size = [], [], 0
    for batch in batches:
        for i, text in zip(batch["id"].to_pylist(), batch["text"]):
            shingles = shingle_hashes(text.as_py())
            if len(shingles):
                ids.append(i)
                held.append(shingles)
                size += len(shingles)
            if size > CHUNK_SHINGLES:
                yield emit(ids, held)
                ids, held, size = [], [], 0
    if ids:
        yield emit(ids, held)


def overlap(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two multisets."""
    common = sum((a & b).values())
    return common / (sum(a.values()) + sum(b.values()) - common)


def _similar_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Linked pairs, from rows in which each hub's text comes ahead of those to compare with it."""
    counted = Counter()
    for batch in batches:
        hubs, spokes = [], []
        for hub, spoke, text in zip(batch["hub"].to_pylist(), batch["spoke"].to_pylist(), batch["text"]):
            shingles = Counter(shingle_hashes(text.as_py()).tolist())
            if spoke is None:
                counted = shingles
            elif overlap(counted, shingles) >= SIMILARITY:
                hubs.append(hub)
                spokes.append(spoke)
        yield pa.RecordBatch.from_arrays([pa.array(hubs, pa.int64()), pa.array(spokes, pa.int64())], names=["a", "b"])


def similar_pairs(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs(a, b)`` whose texts overlap enough.

    Of each pair, the id that occurs in more of them is the hub. Its text is sent once for
    every few hundred others, not once for each.
    """
    pairs = materialize(pairs, "candidate-pairs")
    met = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n"))
    met = materialize(met, "candidate-counts")
    for side in ("a", "b"):
        pairs = pairs.join(broadcast_if_small(met.select(F.col("id").alias(side), F.col("n").alias(f"_{side}"))), side)
    first = F.struct("_a", "a") >= F.struct("_b", "b")
    dealt = pairs.select(F.when(first, F.col("a")).otherwise(F.col("b")).alias("hub"),
                         F.when(first, F.col("b")).otherwise(F.col("a")).alias("spoke"), F.greatest("_a", "_b").alias("n"))
    return _stars(texts, dealt).mapInArrow(_similar_batches, "a long, b long")


def _stars(texts: DataFrame, spokes: DataFrame) -> DataFrame:
    """Texts of ``spokes(hub, spoke, n, ...)`` behind the text of their hub, whose ``spoke`` is null.

    A hub with many spokes, of which ``n`` tells the number, is dealt over several parts.
    """
    part = F.pmod(F.xxhash64("spoke"), F.ceil(F.col("n") / SPOKES_PER_TEXT))
    dealt = materialize(spokes.withColumn("part", part).drop("n"), "candidate-stars")
    heads = dealt.select("hub", "part").distinct()
    rows = texts.join(broadcast_if_small(dealt), F.col("id") == F.col("spoke")).drop("id").unionByName(
        texts.join(broadcast_if_small(heads), F.col("id") == F.col("hub")).drop("id"), allowMissingColumns=True)
    return rows.repartition("hub", "part").sortWithinPartitions("hub", "part", "spoke")


def numbered(shingles: np.ndarray) -> np.ndarray:
    """Shingles with each repeat made a value of its own, so that multisets become sets; sorted."""
    ordered = np.sort(shingles)
    repeat = np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
    return np.sort(_mix(ordered + repeat.astype(np.uint64) * _GOLDEN))


def rare_prefix(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The first of the ``numbered`` shingles, those that are not in ``common`` ahead of the others.

    Two texts that are similar enough share one of these, whatever ``common`` is.
    """
    ordered = shingles[np.argsort(np.isin(shingles, common), kind="stable")]
    return ordered[:int(len(ordered) * (1 - SIMILARITY) + 1 + 1e-6)]


def _prefix_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle in the prefix of each spoke, with its place there.

    ``size`` is the number of shingles in the text, and ``own`` of those that its hub lacks.
    """
    common = np.empty(0, np.uint64)
    for batch in batches:
        rows, found, sizes, own = [], [np.empty(0, np.uint64)], [], []
        for row, (spoke, text) in enumerate(zip(batch["spoke"].to_pylist(), batch["text"])):
            shingles = numbered(shingle_hashes(text.as_py()))
            if spoke is None:
                common = shingles
            else:
                rows.append(row)
                found.append(rare_prefix(shingles, common))
                sizes.append(len(shingles))
                own.append(len(shingles) - int(np.isin(shingles, common).sum()))
        counts = [len(prefix) for prefix in found[1:]]
        keys = batch.select(["hub", "spoke", "component", "strays"]).take(pa.array(np.repeat(np.array(rows, np.int64), counts)))
        place = np.concatenate([np.arange(n) for n in [0, *counts]]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [*keys.columns, pa.array(np.concatenate(found).view(np.int64)), pa.array(place),
             *(pa.array(np.repeat(np.array(numbers, np.int32), counts)) for numbers in (sizes, own))],
            names=["hub", "id", "component", "strays", "shingle", "place", "size", "own"])


def pairs_in_crowds(texts: DataFrame, crowds: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of different components in a crowd that may be similar; none that is gets lost.

    Most texts of a crowd share what its hub says, so their own shingles come first. Two texts
    meet at a shingle of both prefixes if those from there on suffice for the least similarity,
    and so do those that the hub has and lacks, each taken from the text with fewer of them.
    A text too far from the hub has so many of its own that it only meets others that share them.
    """
    sizes = crowds.groupBy("hub").agg(F.count("*").alias("n"))
    spokes = crowds.join(sizes, "hub").withColumnRenamed("id", "spoke")
    prefixes = materialize(_stars(texts, spokes).mapInArrow(
        _prefix_batches, "hub long, id long, component long, strays boolean, shingle long, place int, size int, own int"), "crowd-prefixes")
    one, other = prefixes.where("strays").alias("one"), prefixes.alias("other")

    def fewer(number: str) -> Column:
        return F.least(*[F.expr(number.format(side)) for side in ("one", "other")])

    most = F.least(fewer("{0}.size - {0}.place"), fewer("{0}.own") + fewer("{0}.size - {0}.own"))
    enough = most * (1 + SIMILARITY) >= (F.col("one.size") + F.col("other.size")) * SIMILARITY - 1e-6
    return (one.join(other, (F.col("one.hub") == F.col("other.hub")) & (F.col("one.shingle") == F.col("other.shingle"))
                     & (F.col("one.component") != F.col("other.component"))
                     & (~F.col("other.strays") | (F.col("one.id") < F.col("other.id"))) & enough)
            .select(F.col("one.id").alias("a"), F.col("other.id").alias("b")))


def near_duplicate_texts(texts: DataFrame) -> DataFrame:
    """``(id, component)`` of the distinct ``texts(id, text)`` that have a near duplicate."""
    bands = materialize(texts.mapInArrow(_band_batches, "block long, id long"), "signature-bands")
    return components_in_blocks(bands, lambda pairs: similar_pairs(texts, pairs), meet=lambda crowds: pairs_in_crowds(texts, crowds))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` without the text, each row with its group.

    Adds ``group_id``, the smallest ``doc_id`` of the texts reachable by links of
    similarity 0.8 or more, ``kept``, true for that document, and ``row_key``, which names
    the document by id and text. Equal texts are one text from the start. All null and
    empty texts are equal; a null id comes last.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", row_key().alias("row_key"), F.xxhash64(text).alias("id"))
    texts = materialize(docs.select(F.xxhash64(text).alias("id"), text.alias("text")).dropDuplicates(["id"]),
                        "distinct-texts")
    groups = near_duplicate_texts(texts)
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    named = keyed.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    heads = named.groupBy("component").agg(F.min(place).alias("head"))
    return named.join(heads, "component").select(
        "doc_id", F.col("head.doc_id").alias("group_id"), (F.col("head.row_key") == F.col("row_key")).alias("kept"), "row_key")


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stand for their groups, with their columns; repeated rows once."""
    kept = materialize(group_near_duplicates(docs).where("kept").select("row_key").distinct(), "kept-documents")
    return (docs.select(F.struct(*docs.columns).alias("_row"), row_key().alias("_key"))
            .join(broadcast_if_small(kept), F.col("_key") == F.col("row_key"), "left_semi")
            .dropDuplicates(["_key"]).select("_row.*"))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return group_near_duplicates(docs).drop("row_key")
