"""Harmonic packing of documents into training sequences.

A piece of a document belongs to class ``k`` when ``k`` such pieces fill a sequence,
that is when its length is about ``capacity / k``. Every sequence of class ``k`` holds
exactly ``k`` pieces, so each worker fills its own sequences without knowing anything
about the others. A document whose length lies badly between two classes is cut: the
largest class length that fits comes off, and the rest is classed again.

What a worker has left over at its end, less than one sequence for each class, is
packed in a second step, where pieces are simply laid end to end and cut at the
sequence boundary.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from blazeline.llm.common import materialize, read_table

CAPACITY = 4096
ID_BYTES = 4                # pieces travel with their ids as little-endian 32-bit numbers
END_TOKEN = (2).to_bytes(ID_BYTES, "little")
TOLERANCE = 1 / 16          # share of a sequence that its class may leave empty
LEFTOVER_PIECES = 1000      # pieces that one task of the second step gets, about
CACHED_WORDS = 400_000
BATCH_TOKENS = 1 << 18
LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ("ids", pa.binary())])
PIECES_SQL = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
              "`offset` long, ids binary")


class WordTokenizer(dict):
    """Token ids of words as bytes, kept for the words seen so far.

    Only for vocabularies whose tokens never cross white space, so a text's ids are
    those of its space-separated words in order. The memory is emptied when full.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # The model spells letters as bytes; the tokenizer itself says how.
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): "".join(part for part, _ in spell(c)) for c in "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþßÿ"}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        stem = text.rstrip(".,!")
        if LATIN_WORD.fullmatch(text):  # a single word for the model: no need to look for parts
            ids = [t.id for t in self.tokenizer.model.tokenize(text.lower().translate(self.spelling))]
        elif stem != text and LATIN_WORD.fullmatch(stem):
            return self[stem.encode()] + self[text[len(stem):].encode()]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = np.array(ids, "<i4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One per Python worker, which runs many tasks."""
    return WordTokenizer(path)


def cut(length: int, capacity: int = CAPACITY, tolerance: float = TOLERANCE) -> Iterator[tuple[int, int]]:
    """Cut a document into pieces of (length, class) that fill their classes well."""
    while length > 0:
        k = capacity // length
        if k and k * length >= (1 - tolerance) * capacity:
            yield length, k
            return
        piece = capacity // (k + 1)
        yield piece, capacity // piece
        length -= piece


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in PIECES]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)


def _in_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    tokens = 0
    for row in rows:
        held.append(row)
        tokens += len(row[-1]) // ID_BYTES + 16
        if tokens > BATCH_TOKENS:
            yield _batch(held)
            held, tokens = [], 0
    yield _batch(held)


def place_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of every document of ``docs`` (``doc_id``, ``text``), with its ids as bytes.

    ``start`` is the piece's place in its document, ``offset`` its place in sequence
    ``sequence_id``; offsets are gapless from 0. A null text is an empty one, which
    still has its end token. Equal rows are packed as often as they occur.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        worker = TaskContext.get().partitionId() << 40
        bins: dict[int, list[tuple]] = {}

        def rows() -> Iterator[tuple]:
            full = 0
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    ids = tokenizer.encode(text.as_py() or "") + END_TOKEN
                    total, start = len(ids) // ID_BYTES, 0
                    for length, k in cut(total, capacity):
                        waiting = bins.setdefault(k, [])
                        waiting.append((doc_id, start, length, total, ids[start * ID_BYTES:(start + length) * ID_BYTES]))
                        start += length
                        if len(waiting) == k:
                            offset = 0
                            for *head, piece in waiting:
                                yield *head, worker + full, offset, piece
                                offset += len(piece) // ID_BYTES
                            full += 1
                            waiting.clear()
            for waiting in bins.values():
                for *head, piece in waiting:
                    yield *head, None, None, piece

        yield from _in_batches(rows())

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = (TaskContext.get().partitionId() << 40) + (1 << 39)

        def rows() -> Iterator[tuple]:
            sequence = offset = 0
            for batch in batches:
                columns = [batch[c].to_pylist() for c in ("doc_id", "start", "length", "doc_tokens", "ids")]
                for doc_id, start, length, total, ids in zip(*columns):
                    while length:
                        n = min(length, capacity - offset)
                        yield doc_id, start, n, total, worker + sequence, offset, ids[:n * ID_BYTES]
                        ids, start, length, offset = ids[n * ID_BYTES:], start + n, length - n, offset + n
                        if offset == capacity:
                            sequence, offset = sequence + 1, 0

        yield from _in_batches(rows())

    pieces = materialize(docs.select("doc_id", "text").mapInArrow(fill, PIECES_SQL), "packed-pieces")
    left = pieces.where("sequence_id is null")
    tasks = -(-left.count() // LEFTOVER_PIECES) or 1
    dealt = left.repartition(tasks, F.xxhash64("doc_id", "start")).sortWithinPartitions("doc_id", "start")
    chained = dealt.mapInArrow(chain, PIECES_SQL)
    return pieces.where("sequence_id is not null").unionByName(chained)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The rows of :func:`place_pieces`, with the ids as an array of numbers."""
    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x.as_py(), "<i4") for x in batch["ids"]]
            yield batch.drop_columns("ids").append_column("ids", pa.array(ids, pa.list_(pa.int32())))

    return place_pieces(docs, tokenizer_path, capacity).mapInArrow(spell_out, PIECES_SQL.replace("binary", "array<int>"))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the ids of each piece, bytes or numbers, by their CRC-32 as little-endian 32-bit numbers."""
    ids = F.col("ids")
    if pieces.schema["ids"].dataType != BinaryType():
        # Hexadecimal digits start with the highest byte, so each number's bytes are turned round.
        digits = F.transform(ids, lambda i: F.lpad(F.hex(i.cast("long")), 8, "0"))
        ids = F.unhex(F.array_join(F.transform(digits, lambda d: F.concat(*[F.substring(d, k, 2) for k in (7, 5, 3, 1)])), ""))
    return pieces.withColumn("ids_crc32", F.crc32(ids)).drop("ids")


def pack_corpus(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens, one row per piece.

    ``tokenizer_dir`` holds the vocabulary file and defaults to ``TOKENIZER_DIR``.
    """
    return pack_table(read_table(spark, root, "documents"), tokenizer_dir)


def pack_table(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return with_checksums(place_pieces(docs, path)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
