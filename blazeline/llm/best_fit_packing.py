"""Best-fit packing of whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut. What remains is bin packing, and since
lengths are small whole numbers, a packing is a short list of fillings, each used for
many sequences. Every task packs its documents in blocks:

1. Best fit, longest piece first, gives a first packing.
2. If a lower bound says that fewer sequences might do, bin completion searches for them:
   the longest piece left is completed by every filling that no other one dominates,
   and a branch ends once it wastes more room than a better packing can afford.

Sequences that stay emptier than others are opened again and packed together with those
of other blocks in a second step, so the number of blocks hardly costs sequences.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blazeline.llm.common import materialize, read_table

CAPACITY = 1024
END_TOKEN = 2
ID_BYTES = 4
BLOCK_TOKENS = 1 << 22      # tokens that are packed together
SEARCH_STEPS = 20_000       # pieces tried by one search; the best packing found so far then stands
BRANCH_STEPS = 200          # pieces tried for one sequence
EMPTY_SHARE = 1 / 128       # sequences that waste more are packed again with those of other blocks

# How the vocabulary splits text into words before it looks for tokens.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])
PIECES_SQL = ("doc_id long, piece int, start long, length long, sequence_id long, `offset` long, "
              "ids binary")


@functools.cache
def byte_tokenizer(path: str):
    """The byte-level vocabulary of a rank file, once per Python worker."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


def fewest_sequences(counts: list[int], capacity: int) -> int:
    """A lower bound for pieces of which there are ``counts[length]``.

    For each ``least``, pieces too long to share a sequence with one of that length stand
    alone, other long ones take one each, and the rest fills what room these leave.
    """
    number = np.cumsum([0, *counts])
    total = np.cumsum([0, *(length * n for length, n in enumerate(counts))])
    half = capacity // 2
    best = -(-total[-1] // capacity)
    for least in range(1, half + 1):
        long = number[-1] - number[half + 1]
        shared = slice(half + 1, capacity - least + 1)
        room = (number[shared.stop] - number[shared.start]) * capacity - (total[shared.stop] - total[shared.start])
        rest = total[half + 1] - total[least] - room
        best = max(best, long + max(0, -(-rest // capacity)))
    return int(best)


def best_fit(counts: list[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Put each piece, longest first, where it leaves the least room."""
    rooms = defaultdict(list)
    open_rooms = 0                                       # bit r is set if a sequence has room r
    for length in range(capacity, 0, -1):
        for _ in range(counts[length]):
            fitting = open_rooms >> length
            room = length - 1 + (fitting & -fitting).bit_length() if fitting else capacity
            filling = rooms[room].pop() if fitting else ()
            if fitting and not rooms[room]:
                open_rooms ^= 1 << room
            rooms[room - length].append((*filling, length))
            open_rooms |= 1 << (room - length)
    used = defaultdict(int)
    for fillings in rooms.values():
        for filling in fillings:
            used[filling] += 1
    return list(used.items())


class BinCompletion:
    """Search for a packing into fewer sequences than a known one."""

    def __init__(self, counts: list[int], capacity: int, known: list[tuple[tuple[int, ...], int]]):
        self.counts, self.capacity, self.steps = list(counts), capacity, SEARCH_STEPS
        self.available = sum(1 << length for length, n in enumerate(counts) if n)
        self.total = sum(length * n for length, n in enumerate(counts))
        self.bound = fewest_sequences(counts, capacity)
        self.best, self.fewest = known, sum(times for _, times in known)

    def _take(self, filling: tuple[int, ...], times: int) -> None:
        for length in filling:
            self.counts[length] -= times
            bit = 1 << length
            self.available = self.available | bit if self.counts[length] else self.available & ~bit

    def _dominated(self, filling: list[int], room: int) -> bool:
        """Whether, within the room left, a longer piece could replace one piece or one could replace two."""
        def any_of(least: int) -> bool:
            return bool(self.available >> least & ((2 << room) - 1))

        return (room > 0 and any(self.available >> (a + 1) & ((1 << room) - 1) for a in filling)
                or any(any_of(a + b) for i, a in enumerate(filling) for b in filling[i + 1:]))

    def fillings(self, wasted: int) -> Iterator[tuple[tuple[int, ...], int]]:
        """Undominated fillings around the longest piece left, those that waste the least first.

        Each comes with a number of sequences: as many as the pieces allow, later only one.
        """
        spare = (self.fewest - 1) * self.capacity - self.total - wasted
        stop = self.steps - BRANCH_STEPS
        found = []

        def complete(chosen: list[int], room: int) -> None:
            if not self.available & ((2 << room) - 1):   # nothing fits any more
                if room <= spare and not self._dominated(chosen[1:], room):
                    found.append((room, tuple(chosen)))
                return
            fitting = self.available & ((2 << min(room, chosen[-1])) - 1)
            while fitting and self.steps > stop:
                length = fitting.bit_length() - 1
                fitting ^= 1 << length
                add(chosen, length, room)

        def add(chosen: list[int], length: int, room: int) -> None:
            self.steps -= 1
            self._take((length,), 1)
            complete([*chosen, length], room - length)
            self._take((length,), -1)

        if spare >= 0:
            add([], self.available.bit_length() - 1, self.capacity)
        found = [(filling, min(self.counts[x] // filling.count(x) for x in set(filling))) for _, filling in sorted(found)]
        return iter(found + [(filling, 1) for filling, times in found if times > 1])

    def search(self) -> list[tuple[tuple[int, ...], int]]:
        """The best packing found: what a sequence holds, and how many of them there are."""
        path: list[tuple[tuple[int, ...], int]] = []
        used = wasted = 0
        branches = [self.fillings(0)]
        while branches and self.fewest > self.bound and self.steps > 0:
            step, sign = next(branches[-1], None), 1
            if step is None:                             # all tried: undo what led here
                branches.pop()
                if not path:
                    break
                step, sign = path.pop(), -1
            else:
                path.append(step)
            filling, times = step
            self._take(filling, sign * times)
            used += sign * times
            wasted += sign * times * (self.capacity - sum(filling))
            if sign > 0:
                if not self.available and used < self.fewest:
                    self.fewest, self.best = used, list(path)
                branches.append(self.fillings(wasted) if self.available else iter(()))
        return self.best


def pack_lengths(counts: list[int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Fillings, with their number of sequences, that hold ``counts[length]`` pieces of each length."""
    packed = best_fit(counts, capacity)
    if sum(times for _, times in packed) <= fewest_sequences(counts, capacity):
        return packed
    # Full sequences waste nothing, so the others are searched first, without them.
    full = [f for f in packed if sum(f[0]) == capacity]
    loose = [f for f in packed if sum(f[0]) < capacity]
    left = [0] * (capacity + 1)
    for filling, times in loose:
        for length in filling:
            left[length] += times
    better = full + BinCompletion(left, capacity, loose).search()
    return BinCompletion(counts, capacity, better).search()


class Block:
    """Pieces of some documents, packed together."""

    def __init__(self, capacity: int):
        self.capacity, self.tokens = capacity, 0
        self.pieces: dict[int, list[tuple]] = defaultdict(list)

    def add(self, doc_id: int, piece: int, start: int, ids: bytes) -> None:
        length = len(ids) // ID_BYTES
        self.pieces[length].append((doc_id, piece, start, length, ids))
        self.tokens += length

    def sequences(self) -> Iterator[list[tuple]]:
        """The pieces of one sequence after the other."""
        counts = [len(self.pieces.get(length, ())) for length in range(self.capacity + 1)]
        for filling, times in pack_lengths(counts, self.capacity):
            for _ in range(times):
                yield [self.pieces[length].pop() for length in filling]
        self.tokens = 0


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in PIECES]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)


def _placed(block: Block, numbers: Iterator[int], most_empty: float) -> Iterator[pa.RecordBatch]:
    """All pieces of a block; those of sequences with more room than ``most_empty`` get no sequence."""
    rows, held = [], 0
    for pieces in block.sequences():
        room = block.capacity - sum(length for *_, length, _ in pieces)
        number, offset = (next(numbers), 0) if room <= most_empty else (None, None)
        for *head, length, ids in pieces:
            rows.append((*head, length, number, offset, ids))
            offset = None if number is None else offset + length
            held += length
        if held >= BLOCK_TOKENS // 16:
            yield _batch(rows)
            rows, held = [], 0
    yield _batch(rows)


def pack_whole_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of every document of ``docs`` (``doc_id``, ``text``), with its token ids.

    ``ids`` holds them as little-endian 32-bit numbers. A document with its end token is one
    piece if it fits a sequence. Longer ones are cut into full pieces, of which only the first
    may be shorter. ``start`` is the piece's place in its document, ``offset`` its place in
    sequence ``sequence_id``, gapless from 0. A null text is an empty one, which still has its
    end token. Equal rows are packed as often as they occur; other columns are ignored.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(ranks_path)
        numbers = itertools.count(TaskContext.get().partitionId() << 40)
        block = Block(capacity)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokenizer.encode_to_numpy(text.as_py() or "", allowed_special="all")
                ids = np.append(ids, END_TOKEN).astype("<u4")
                cuts = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(cuts):
                    start = max(0, end - capacity)
                    block.add(doc_id, piece, start, ids[start:end].tobytes())
                if block.tokens >= BLOCK_TOKENS:
                    yield from _placed(block, numbers, capacity * EMPTY_SHARE)
        yield from _placed(block, numbers, capacity * EMPTY_SHARE)

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = itertools.count((TaskContext.get().partitionId() << 40) + (1 << 39))
        block = Block(capacity)
        for batch in batches:
            for row in zip(*[batch[c].to_pylist() for c in ("doc_id", "piece", "start", "ids")]):
                block.add(*row)
            if block.tokens >= BLOCK_TOKENS:
                yield from _placed(block, numbers, capacity)
        yield from _placed(block, numbers, capacity)

    pieces = materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                         .mapInArrow(first, PIECES_SQL), "whole-pieces")
    loose = pieces.where("sequence_id is null")
    tokens = loose.agg(F.sum("length")).first()[0] or 0
    tasks = -(-tokens // BLOCK_TOKENS) or 1
    dealt = loose.repartition(tasks, F.xxhash64("doc_id", "piece")).sortWithinPartitions("doc_id", "piece")
    return pieces.where("sequence_id is not null").unionByName(dealt.mapInArrow(second, PIECES_SQL))


def pack_corpus(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of 1024 tokens as can be found, one row per piece.

    ``tokenizer_dir`` holds the vocabulary file and defaults to ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_whole_documents(read_table(spark, root, "documents"), path).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
