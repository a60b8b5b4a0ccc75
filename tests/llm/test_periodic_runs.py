import hashlib
import random

import numpy as np
import pytest

from blazeline.llm import periodic_runs as pr


def brute_force(words):
    """All maximal stretches by trying every period on every word."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                length = i + p - start
                if length >= max(6, 4 * p):
                    found.setdefault((start, length), p)
                start = i + 1
    return sorted((s, p, n) for (s, n), p in found.items())


def some_words(rng):
    words = [rng.randrange(1, rng.choice([2, 3, 60])) if rng.random() < 0.9 else 7 for _ in range(rng.randrange(120))]
    for _ in range(rng.randrange(3)):
        part = [rng.randrange(1, 5) for _ in range(rng.randrange(1, 60))]
        words += part * rng.randrange(2, 9) + part[:rng.randrange(len(part))]
        words += [rng.randrange(1, 9) for _ in range(rng.randrange(5))]
    return words


def test_cover_has_every_difference():
    assert {(a - b) % pr.COVER_PERIOD for a in pr.COVER for b in pr.COVER} == set(range(pr.COVER_PERIOD))


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    documents = [some_words(rng) for _ in range(60)] + [[], [1] * 5, [1] * 6, [1] * 5000]
    runs = pr.find_runs([np.array(d, np.int64) for d in documents])
    for words, found in zip(documents, runs):
        assert [(s, p, n) for s, n, p in found.tolist()] == brute_force(words)


def test_common_extensions_equal_word_by_word_comparison():
    rng = np.random.default_rng(3)
    words = np.append(np.tile(rng.integers(1, 3, 90), 9), [7, *rng.integers(1, 3, 300), 9])
    extend = pr.CommonExtensions(words)
    a, b = rng.integers(0, len(words) - 1, (2, 4000))
    a, b = a[a != b], b[a != b]
    n = len(words) - np.maximum(a, b)
    assert (extend(a, b) == pr.matching_words(words, a, b, n)).all()


def test_documents_keep_what_was_said_once(spark):
    # Made-up texts, one stuck in a loop.
    stuck = "so we begin " + "and so on " * 5 + "until the end"
    rows = [(1, stuck, 0), (1, stuck, 1), (2, None, 0), (3, " \t\n", 0), (4, "no repeats  here\n", 0), (5, "a " * 6, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = pr.find_periodic_runs(docs)
    texts = sorted((r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in found.collect())
    once = (1, "so we begin and so on until the end", [(3, 15, 3)])
    assert texts == [once, once, (2, "", []), (3, "", []), (4, "no repeats here", []), (5, "a", [(0, 6, 1)])]
    row = pr.describe_runs(found).where("doc_id = 1").first()
    assert tuple(row)[1:6] == (1, 3, 15, 3, 5000)
    assert row.runs_sha256 == hashlib.sha256(b"3,15,3\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(once[1].encode()).hexdigest()
    blank = pr.describe_runs(found).where("doc_id = 2").first()
    assert blank.n_runs == 0 and blank.start is None and blank.runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert pr.describe_runs(pr.find_periodic_runs(docs.limit(0))).count() == 0
