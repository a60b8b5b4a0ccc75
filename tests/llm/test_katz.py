import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blazeline.config import checkpoint_root
from blazeline.llm import katz, ngram_blocks


def documents(spark):
    # Invented texts from a small chain of words, so that contexts tell something.
    rng = random.Random(2)
    rows = []
    for i in range(400):
        word, words = rng.randrange(40), []
        for _ in range(rng.randrange(60)):
            word = (word * 3 + rng.choice((1, 1, 1, 2, 5))) % 40 if rng.random() < 0.9 else rng.randrange(3000)
            words.append(f"W{word}")
        rows.append((i, rng.choice(" \t\n").join(words)))
    rows += [(1000, None), (1001, ""), (1002, " É a\x1cB "), (7, rows[7][1]), (None, "w1 w2")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0D]+", lowered), "\n"]


def test_counts_and_base_scores_match_a_direct_count(spark):
    docs = documents(spark)
    rows = docs.collect()
    held_out = lambda r: r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 1
    seen = Counter(w for r in rows if not held_out(r) for w in words(r.text))
    total = sum(seen.values())
    expected = sorted((str(r.doc_id), held_out(r), len(words(r.text)), sum(w in seen for w in words(r.text)), total,
                       round(sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words(r.text)), 6))
                      for r in rows)
    got = katz.score_documents(docs).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    unknown = [r for r in got if r.held_out]
    assert sum(r.score for r in unknown) > 0.9 * sum(r.base_score for r in unknown)  # a better guess for held-out text


def backoff_scores(rows, order):
    """Scores by a direct count of all n-grams, one token at a time."""
    held_out = lambda r: r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 1
    def ngrams(text):
        before = ["\n"] * (order - 1)
        for w in words(text):
            yield [(tuple(before[len(before) - k:]), w) for k in range(order)]
            before = [*before, w][1:] if order > 1 else []
    counts = [Counter() for _ in range(order)]
    for r in rows:
        for grams in [] if held_out(r) else ngrams(r.text):
            for k, gram in enumerate(grams):
                counts[k][gram] += 1
    totals, discounted = [Counter() for _ in range(order)], []
    for k, seen in enumerate(counts):
        n = Counter(seen.values())
        top = 6 * n[6] / n[1]
        turing = {r: ((r + 1) * n[r + 1] / n[r] - r * top) / (1 - top) if n[r] and top < 1 else 0 for r in range(1, 6)}
        proper = all(0 < v < r for r, v in turing.items())
        discounted.append({g: turing.get(c, c) if proper else c - 0.5 for g, c in seen.items()})
        for (context, _), c in seen.items():
            totals[k][context] += c
    p_seen = lambda k, gram: discounted[k][gram] / totals[k][gram[0]]
    unseen = 1 - sum(p_seen(0, g) for g in counts[0])
    left, free = [Counter() for _ in range(order)], [Counter() for _ in range(order)]
    for k in range(1, order):
        for context, w in counts[k]:
            left[k][context] += p_seen(k, (context, w))
            free[k][context] += p_seen(k - 1, (context[1:], w))

    def p(grams):
        value = p_seen(0, grams[0]) if grams[0] in counts[0] else unseen
        for k in range(1, order):
            context = grams[k][0]
            if grams[k] in counts[k]:
                value = p_seen(k, grams[k])
            elif context in totals[k] and 1 - free[k][context] > 1e-12:
                value *= max(1 - left[k][context], 1e-12) / (1 - free[k][context])
        return value

    return [(str(r.doc_id), round(sum(math.log10(p(grams)) for grams in ngrams(r.text)), 6)) for r in rows]


@pytest.mark.parametrize("order, bucket_tokens", [(1, 5000), (2, 1000), (2, 2_000_000), (3, 3000)])
def test_scores_match_a_direct_backoff_model(spark, monkeypatch, order, bucket_tokens):
    monkeypatch.setattr(ngram_blocks, "BUCKET_TOKENS", bucket_tokens)
    docs = documents(spark)
    got = [(str(r.doc_id), round(r.score, 6)) for r in katz.score_documents(docs, order).collect()]
    expected = sorted(backoff_scores(docs.collect(), order))
    assert [i for i, _ in sorted(got)] == [i for i, _ in expected]
    assert [s for _, s in sorted(got)] == pytest.approx([s for _, s in expected], abs=2e-6)


def test_tables_written_while_scoring_take_less_than_a_byte_for_each_token(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(1000))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    folder = os.path.join(checkpoint_root(spark).removeprefix("file:"), "blazeline")
    size = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)
    before = size()
    assert katz.score_documents(docs).count() == 200
    assert size() - before < 200_000  # as many tokens


@pytest.mark.parametrize("order", [2, 3])
def test_probabilities_after_any_context_sum_to_one(spark, order):
    docs = documents(spark).select(F.col("doc_id").alias("key"), F.lit(True).alias("train"), "text")
    tokens = katz.spread_tokens(docs, order)
    model = katz.train_model(tokens, order)
    contexts = tokens.select(*[f"c{k}" for k in range(order)]).distinct().orderBy(F.xxhash64(f"c{order - 1}")).limit(30)
    every = model[0][0].select("w").unionByName(spark.range(1).select(F.lit(12345).cast("long").alias("w")))
    sums = katz.token_probabilities(contexts.join(every), model).groupBy(*contexts.columns).agg(F.sum("p").alias("s")).collect()
    assert sums and all(abs(r.s - 1) < 1e-6 for r in sums)


def test_empty_table(spark):
    assert katz.score_documents(documents(spark).limit(0)).count() == 0
