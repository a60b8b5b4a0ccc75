"""Backoff scores of documents, computed in blocks that exchange packed n-gram counts.

A block holds the tokens of some documents, up to about one and a half million. It sends each of its
different n-grams once, however often they occur, and gets back how often all training
documents have them. With these counts a block scores its own tokens. Only the backoff
weights of contexts need a second exchange.

N-grams travel as sorted 64-bit hashes, a few bytes each. They are dealt to buckets by
range of hashes, so frequent words and contexts burden no bucket more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from blazeline.config import Scratch

BLOCK_TOKENS = 1_500_000
BUCKET_TOKENS = 2_000_000
RELIABLE = 5                # counts above this are taken as they are
STATS = RELIABLE + 3        # n-grams seen once, twice ... RELIABLE + 1 times, their occurrences, and all n-grams

COUNTS = "k int, bucket int, block long, keys binary, counts binary"
ANSWERS = "k int, bucket int, block long, counts binary, stats array<long>"
WEIGHTS = "block long, docs binary, scores binary"


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, with the first bytes of all numbers side by side, then the second."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).reshape(n)


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def discounts(n: dict[int, int]) -> list[float]:
    """Good-Turing counts for n-grams seen 1 to ``RELIABLE`` times, of which there are ``n[count]``.

    Empty where counts of counts don't give proper discounts, as in tiny texts.
    """
    top = (RELIABLE + 1) * n.get(RELIABLE + 1, 0) / (n.get(1) or 1)
    values = []
    for r in range(1, RELIABLE + 1):
        turing = (r + 1) * n.get(r + 1, 0) / n[r] if n.get(r) else 0.0
        values.append((turing - r * top) / (1 - top) if top < 1 else 0.0)
    return values if all(0 < v < r for r, v in enumerate(values, 1)) else []


def _discounted(counts: np.ndarray, table: list[float]) -> np.ndarray:
    if not table:
        return counts - 0.5
    return np.where(counts > RELIABLE, counts, np.array([0.0, *table])[np.minimum(counts, RELIABLE)])


def _sums(index: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(index, values, n).astype(np.float64, copy=False)  # whole numbers if there are no values


def _hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    x = context * np.uint64(0x9E3779B97F4A7C15) + word
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather documents into blocks. Tokens are stored as ranks of their words by frequency."""
    first = TaskContext.get().partitionId() << 32
    texts: list[np.ndarray] = []
    heads: list[pa.RecordBatch] = []
    n_blocks = 0

    def block() -> pa.RecordBatch:
        words, index, counts = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
        rank = np.empty(len(words), np.uint32)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(words), dtype=np.uint32)
        docs = pa.Table.from_batches(heads).combine_chunks()
        whole = pa.array([0, len(texts)], pa.int32())
        lists = [pa.ListArray.from_arrays(whole, docs[c].combine_chunks()) for c in ("doc_id", "held_out")]
        packed = [pack(np.array([len(t) for t in texts])), pack_sorted(words), pack(counts), pack(rank[index])]
        return pa.RecordBatch.from_arrays(
            [pa.array([first + n_blocks]), pa.array([len(index)]), *lists, *[pa.array([p], pa.binary()) for p in packed]],
            ["block", "size", "doc_ids", "held_out", "lengths", "words", "frequencies", "tokens"])

    size = 0
    for batch in batches:
        start = 0
        for i, words in enumerate(batch["words"], 1):
            texts.append(words.values.to_numpy().view(np.uint64))
            size += len(texts[-1])
            if size >= BLOCK_TOKENS or i == len(batch):
                heads.append(batch.select(["doc_id", "held_out"]).slice(start, i - start))
                start = i
            if size >= BLOCK_TOKENS:
                yield block()
                texts, heads, size, n_blocks = [], [], 0, n_blocks + 1
    if texts:
        yield block()


class Block:
    """The tokens of one row of blocks, with the n-grams that end at each of them."""

    def __init__(self, row: dict):
        words, frequencies = unpack_sorted(row["words"]), unpack(row["frequencies"], np.int64)
        self.words = words[np.argsort(-frequencies, kind="stable")][unpack(row["tokens"], np.uint32)]
        lengths = unpack(row["lengths"], np.int64)
        self.doc = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        self.place = (np.arange(len(self.words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
        self.train = ~np.array(row["held_out"], bool)[self.doc]
        self.lengths = lengths

    def contexts(self, order: int) -> Iterator[np.ndarray | None]:
        """For each context length, the hash of the words before each token; None for no words.

        Before the first word stand end tokens, as if another document had just ended.
        """
        end, context = self.words[-1], None
        yield context
        for k in range(1, order):
            before = np.where(self.place >= k, np.roll(self.words, k), end)
            context = before if k == 1 else _hash(context, before)
            yield context

    def ngrams(self, context: np.ndarray | None) -> np.ndarray:
        return self.words if context is None else _hash(context, self.words)


def _by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Parts of sorted ``keys`` that fall into each of ``buckets`` equal ranges."""
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    return ((b, slice(lo, hi)) for b, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if lo < hi)


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * len(schema), schema)], schema=schema)


def count_ngrams(blocks: DataFrame, order: int, buckets: int) -> DataFrame:
    """For each block and bucket, how often training has the block's n-grams, in the order of their hashes."""
    sent = pa.schema([("k", pa.int32()), ("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
    answered = pa.schema([("k", pa.int32()), ("bucket", pa.int32()), ("block", pa.int64()), ("counts", pa.binary()),
                          ("stats", pa.list_(pa.int64()))])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row)
                for k, context in enumerate(block.contexts(order)):
                    keys, index = np.unique(block.ngrams(context), return_inverse=True)
                    counts = np.bincount(index[block.train], minlength=len(keys))
                    yield from _rows([(k, b, row["block"], pack_sorted(keys[part]), pack(counts[part]))
                                      for b, part in _by_bucket(keys, buckets)], sent).to_batches()

    def add(sent_here: pa.Table) -> pa.Table:
        parts = [unpack_sorted(x.as_py()) for x in sent_here["keys"]]
        _, index = np.unique(np.concatenate(parts), return_inverse=True)
        totals = np.bincount(index, np.concatenate([unpack(x.as_py(), np.int64) for x in sent_here["counts"]])).astype(np.int64)
        few = np.bincount(np.minimum(totals, RELIABLE + 2), minlength=RELIABLE + 2)[1:RELIABLE + 2]
        stats = [[*few.tolist(), int(totals.sum()), int(np.count_nonzero(totals))]] + [None] * (len(parts) - 1)
        answers = [pack(totals[i]) for i in np.split(index, np.cumsum([len(p) for p in parts])[:-1])]
        return pa.Table.from_arrays([*[sent_here[c] for c in ("k", "bucket", "block")], pa.array(answers, pa.binary()),
                                     pa.array(stats, pa.list_(pa.int64()))], schema=answered)

    return blocks.select("block", "held_out", "lengths", "words", "frequencies", "tokens").mapInArrow(send, COUNTS).groupBy(
        "k", "bucket").applyInArrow(add, ANSWERS)


def score_blocks(docs: DataFrame, order: int) -> DataFrame:
    """Scores of ``docs(doc_id, held_out, words)``, where ``words`` are hashes and end with the end token's.

    Returns one row per row of ``docs``, as :func:`blazeline.llm.katz.score_documents` does.
    """
    scratch = Scratch(docs.sparkSession, "ngram-blocks")
    id_field = StructField("doc_id", docs.schema["doc_id"].dataType)
    block_type = (StructType().add("block", "long").add("size", "long").add("doc_ids", ArrayType(id_field.dataType))
                  .add("held_out", ArrayType(BooleanType())).add("lengths", "binary").add("words", "binary")
                  .add("frequencies", "binary").add("tokens", "binary"))
    blocks = scratch.write(docs.select("doc_id", "held_out", "words").mapInArrow(_cut_blocks, block_type))
    buckets = -(-(blocks.agg(F.sum("size")).first()[0] or 0) // BUCKET_TOKENS) or 1
    answers = scratch.write(count_ngrams(blocks, order, buckets))

    stats = {r.k: r[1:] for r in answers.groupBy("k").agg(*[F.sum(F.get("stats", F.lit(i))) for i in range(STATS)]).collect()}
    tables = [discounts(dict(enumerate(stats.get(k, [0] * STATS)[:RELIABLE + 1], 1))) for k in range(order)]
    *few, total, distinct = stats.get(0, [0] * STATS)
    taken = sum(n * (r - v) for r, (n, v) in enumerate(zip(few, tables[0]), 1)) if tables[0] else distinct / 2
    unseen = max(taken / total, 1e-12) if total else 1.0

    def score(block_row: pa.Table, counted: pa.Table) -> pa.Table:
        row = block_row.drop_columns("doc_ids").to_pylist()[0]
        block = Block(row)
        known = {(k, b): c for k, b, c in zip(*[counted[c].to_pylist() for c in ("k", "bucket", "counts")])}
        n_docs = len(block.lengths)
        first = block.place == 0
        sent, p, before = [], np.full(len(block.words), unseen), None
        for k, context in enumerate(block.contexts(order)):
            index = np.unique(block.ngrams(context), return_inverse=True)[1]
            seen = np.concatenate([unpack(known[k, b], np.int64) for b in range(buckets) if (k, b) in known])[index]
            del index
            if k:  # a context was seen as often as the n-gram that ends with it, or as documents began
                within = np.where(first, n_trained, np.roll(before, 1))
            else:
                within, n_trained = np.full(len(seen), total), seen[-1]
                n_known = np.bincount(block.doc[seen > 0], minlength=n_docs)
                base = np.bincount(block.doc, np.log10((seen + 0.5) / (total + 0.5 * (distinct + 1))), n_docs)
            longer = np.where(seen > 0, _discounted(seen, tables[k]) / np.maximum(within, 1), p)
            if k:
                asks = (seen == 0) & (within > 0)
                keys, index = np.unique(context[block.train | asks], return_inverse=True)
                place = np.full(len(seen), -1, np.int32)
                place[block.train | asks] = index
                # An n-gram's share comes from each of its occurrences in training, in equal parts.
                own, times = place[block.train], seen[block.train]
                used = _sums(own, longer[block.train] / times, len(keys))
                lower = _sums(own, p[block.train] / times, len(keys))
                asked, asking = place[asks], block.doc[asks]
                by_key = np.argsort(asked, kind="stable")
                asked, asking = asked[by_key], asking[by_key]
                for b, part in _by_bucket(keys, buckets):
                    here = slice(*np.searchsorted(asked, [part.start, part.stop]))
                    sent.append((row["block"], k, b, pack_sorted(keys[part]), pack(used[part]), pack(lower[part]),
                                 pack(asked[here] - np.int32(part.start)), pack(asking[here])))
            p, before = longer, seen
        scored = pa.table({
            "block": np.full(n_docs, row["block"]), "doc": np.arange(n_docs, dtype=np.int32),
            "doc_id": block_row["doc_ids"].combine_chunks().flatten(), "held_out": pa.array(row["held_out"], pa.bool_()),
            "n_tokens": block.lengths, "n_known": n_known, "base_score": base, "score": np.bincount(block.doc, np.log10(p), n_docs)})
        exchange = pa.schema([("block", pa.int64()), ("k", pa.int32()), ("bucket", pa.int32()),
                              *[(c, pa.binary()) for c in ("keys", "used", "lower", "asked", "asking")]])
        return pa.concat_tables([scored, _rows(sent, exchange)], promote_options="default")

    def weigh(sent_here: pa.Table) -> pa.Table:
        columns = {c: [x.as_py() for x in sent_here[c]] for c in ("keys", "used", "lower", "asked", "asking")}
        parts = [unpack_sorted(x) for x in columns["keys"]]
        _, index = np.unique(np.concatenate(parts), return_inverse=True)
        left, free = [1 - np.bincount(index, np.concatenate([unpack(x, np.float64) for x in columns[c]])) for c in ("used", "lower")]
        weights = np.log10(np.where(free > 1e-12, np.maximum(left, 1e-12) / np.maximum(free, 1e-12), 1.0))
        found = []
        for block, at, asked, asking in zip(sent_here["block"].to_pylist(), np.split(index, np.cumsum([len(p) for p in parts])[:-1]),
                                            columns["asked"], columns["asking"]):
            doc, own = np.unique(unpack(asking, np.int32), return_inverse=True)
            found.append((block, pack(doc), pack(_sums(own, weights[at[unpack(asked, np.int32)]], len(doc)))))
        return _rows(found, pa.schema([("block", pa.int64()), ("docs", pa.binary()), ("scores", pa.binary())]))

    def add_weights(scored: pa.Table, weighed: pa.Table) -> pa.Table:
        more = np.zeros(len(scored))
        for docs_here, scores in zip(weighed["docs"], weighed["scores"]):
            more[unpack(docs_here.as_py(), np.int32)] += unpack(scores.as_py(), np.float64)
        score = scored["score"].to_numpy() + more[scored["doc"].to_numpy()]
        return scored.select(result_type.names[:-1]).append_column("score", pa.array(score))

    result_type = (StructType().add(id_field).add("held_out", "boolean").add("n_tokens", "long").add("n_known", "long")
                   .add("base_score", "double").add("score", "double"))
    part_type = StructType([*StructType().add("block", "long").add("doc", "integer"), *result_type])
    for name, kind in [("k", "integer"), ("bucket", "integer"), *[(c, "binary") for c in ("keys", "used", "lower", "asked", "asking")]]:
        part_type.add(name, kind)
    parts = scratch.write(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, part_type))
    scratch.remove(answers)
    scratch.remove(blocks)
    scored = parts.where("k is null").select("block", "doc", *result_type.names)
    weighed = (parts.where("k is not null").select("block", "k", "bucket", "keys", "used", "lower", "asked", "asking")
               .groupBy("k", "bucket").applyInArrow(weigh, WEIGHTS))
    return (scored.groupBy("block").cogroup(weighed.groupBy("block")).applyInArrow(add_weights, result_type)
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))
