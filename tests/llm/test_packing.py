import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from blazeline.llm import packing

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("length", [1, 2, 255, 257, 1000, 2049, 3000, 4095, 4096, 4097, 12345])
def test_cuts_fit_their_classes(length):
    pieces = list(packing.cut(length))
    assert sum(n for n, _ in pieces) == length
    assert all(0 < n * k <= packing.CAPACITY and n * k >= 0.93 * packing.CAPACITY for n, k in pieces)


def documents(spark):
    texts = [f"word{i} l'été, it's {i} times " * (i * 5 % 700) for i in range(150)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(200, None), (201, ""), (202, "a\x1cb \x1d"),
            (203, "ÉTÉ! Straße,, n\u0303. ##x. can't! ÿ\u00a0Ω. a1, İs"), (5, texts[5])]
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, offset int")


def test_every_token_lies_in_one_piece_and_sequences_are_gapless(spark):
    docs = documents(spark)
    pieces = packing.pack_documents(docs.repartition(3), VOCABULARY).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = sorted([r.doc_id, *tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
                      for r in docs.where("doc_id <> 5").collect())
    ids = {}
    for p in sorted((p for p in pieces if p.doc_id != 5), key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids.setdefault(p.doc_id, [])) and p.length == len(p.ids)
        ids[p.doc_id] += p.ids
    assert sorted([k, *v] for k, v in ids.items()) == expected

    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= packing.CAPACITY
    assert sum(sequences.values()) > 0.9 * packing.CAPACITY * len(sequences)
    twice = [p for p in pieces if p.doc_id == 5]
    assert sum(p.length for p in twice) == 2 * twice[0].doc_tokens


def test_checksums_and_empty_table(spark):
    docs = documents(spark)
    [row] = packing.with_checksums(packing.pack_documents(docs.where("doc_id = 200"), VOCABULARY)).collect()
    assert row.ids_crc32 == zlib.crc32(np.array([2], "<u4").tobytes()) and row.doc_tokens == 1
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0
