import itertools
import os
import random

import numpy as np
from tokenizers import Tokenizer

from blazeline.llm import best_fit_packing as bf

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def fewest(pieces, capacity):
    """The true optimum, by trying to place each piece everywhere."""
    best = len(pieces)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for k in {room: k for k, room in enumerate(rooms) if room >= pieces[i]}.values():
            place(i + 1, [*rooms[:k], rooms[k] - pieces[i], *rooms[k + 1:]])
        place(i + 1, [*rooms, capacity - pieces[i]])

    place(0, [])
    return best


def test_completion_finds_the_optimum_where_best_fit_fails():
    rng, improved = random.Random(2), 0
    for _ in range(150):
        capacity = rng.choice([20, 50, 100])
        pieces = sorted((rng.randrange(capacity // 6, capacity * 2 // 3) for _ in range(rng.randrange(1, 12))), reverse=True)
        counts = np.bincount(pieces, minlength=capacity + 1).tolist()
        packed = bf.pack_lengths(counts, capacity)
        used = list(itertools.chain.from_iterable(filling * times for filling, times in packed))
        assert sorted(used, reverse=True) == pieces and all(sum(f) <= capacity for f, _ in packed)
        best = fewest(pieces, capacity)
        assert bf.fewest_sequences(counts, capacity) <= best == sum(times for _, times in packed)
        improved += best < sum(times for _, times in bf.best_fit(counts, capacity))
    assert improved


def test_every_token_lies_in_one_place(spark):
    # Made-up texts: odd characters, a special token spelled out, and documents longer than a sequence.
    texts = ["été " * (i * 7 % 900) + f"{i} \n\n  Ω漢字 <|endoftext|>'s" for i in range(120)] + [None, "", "a" * 9000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 2)],
                                 "doc_id long, text string, length int")
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    found = bf.pack_whole_documents(docs.repartition(5), path).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces, total = {}, 0
    for p in found:
        assert 4 * p.length == len(p.ids)
        total += p.length
        pieces.setdefault((p.doc_id, p.piece), p)
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = [pieces[doc_id, k] for k in range(-(-len(ids) // bf.CAPACITY))]
        assert [p.start for p in own] == list(itertools.accumulate([0, *[p.length for p in own[:-1]]]))
        assert np.frombuffer(b''.join(p.ids for p in own), '<u4').tolist() == ids and all(p.length == bf.CAPACITY for p in own[1:])
    rooms = {}
    for p in sorted(found, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == rooms.get(p.sequence_id, 0)
        rooms[p.sequence_id] = p.offset + p.length
    assert max(rooms.values()) <= bf.CAPACITY and len(rooms) <= -(-total // bf.CAPACITY) + 2
    assert len(found) == len(pieces) + sum(p.doc_id == 0 for p in pieces.values())


def test_empty_texts_and_tables(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    [row] = bf.pack_whole_documents(docs, path).collect()
    assert row.ids == b"\x02\0\0\0" and row.length == 1
    assert bf.pack_whole_documents(docs.limit(0), path).count() == 0
