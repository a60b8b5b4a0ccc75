import itertools
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from blazeline.llm import components, near_dedup


def brute_components(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_random_links(spark):
    rng = random.Random(3)
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + [(i, i + 1) for i in range(200, 230)]
    got = {r.id: r.component for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    linked = [(a, b) for a, b in links if a != b]
    ids = {i for pair in linked for i in pair}
    assert got == brute_components(ids, linked)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_blocks_lose_no_link(spark):
    # Made-up ids on a line: neighbours within 3 are linked, so chains pass through few centres.
    rng = random.Random(5)
    ids = sorted(rng.sample(range(2000), 500))
    blocks = [(i // 40, i) for i in ids] + [(1000 + (i + 20) // 40, i) for i in ids]
    links = [(a, b) for a, b in itertools.combinations(ids, 2)
             if b - a <= 3 and (a // 40 == b // 40 or (a + 20) // 40 == (b + 20) // 40)]
    got = components.components_in_blocks(
        spark.createDataFrame(blocks, "block long, id long"), lambda p: p.where(F.col("b") - F.col("a") <= 3))
    assert {r.id: r.component for r in got.collect()} == {
        i: c for i, c in brute_components(ids, links).items() if any(i in pair for pair in links)}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 60).astype(np.uint64)
    a, b = rng.integers(0, 9, 60), rng.integers(0, 9, 60)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    one, two = near_dedup.signatures([np.repeat(items, a), np.repeat(items, b)], places=20_000)
    assert abs((one == two).mean() - expected) < 0.015


def documents():
    # Invented texts: groups of near copies with a few words changed, and odd rows.
    rng = random.Random(7)
    rows = []
    for group in range(12):
        words = [f"g{group}w{rng.randrange(500)}" for _ in range(150)]
        for copy in range(6):
            changed = list(words)
            for _ in range(copy % 4):
                changed[rng.randrange(150)] = f"new{rng.random()}"
            rows.append((len(rows), " ".join(changed)))
    return rows + [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "one  two"), (905, "one two six")]


def test_groups_match_all_pairs(spark):
    rows = documents()
    counts = {i: Counter(near_dedup.shingle_hashes(t).tolist()) for i, t in rows if t and t.strip()}
    links = [(a, b) for a, b in itertools.combinations(counts, 2)
             if near_dedup.overlap(counts[a], counts[b]) >= near_dedup.SIMILARITY]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_dedup.group_near_duplicates(docs).collect()
    expected = brute_components([i for i, _ in rows], links)
    blank = {900: 900, 901: 900, 902: 902}
    assert near_dedup.keep_one_of_each_group(docs.unionByName(docs)).count() == sum(r.kept for r in got)
    assert {r.doc_id: r.group_id for r in got} == expected | blank
    assert all(r.kept == (r.doc_id == r.group_id) for r in got)
    assert near_dedup.group_near_duplicates(docs.limit(0)).count() == 0


def test_similar_texts_share_a_shingle_of_their_prefixes():
    rng = np.random.default_rng(2)
    for _ in range(300):
        one = rng.integers(0, 60, 80).astype(np.uint64)
        other = np.concatenate([one[rng.integers(0, 12):], rng.integers(0, 60, rng.integers(0, 9)).astype(np.uint64)])
        common = near_dedup.numbered(rng.choice(one, 50))
        if near_dedup.overlap(Counter(one.tolist()), Counter(other.tolist())) >= near_dedup.SIMILARITY:
            prefixes = [near_dedup.rare_prefix(near_dedup.numbered(x), common) for x in (one, other)]
            assert len(np.intersect1d(*prefixes))


def test_crowds_of_texts_apart_form_few_pairs(spark, monkeypatch):
    # Invented texts: versions of one, each with other words replaced; some have a closer copy.
    rng = random.Random(9)
    base = [f"w{rng.randrange(900)}" for _ in range(150)]
    texts = [" ".join(base)]
    for i in range(400):
        words = list(base)
        for spot in rng.sample(range(0, 150, 5), 3 + i % 6):
            words[spot] = f"new{rng.random()}"
        texts.append(" ".join(words))
        if i % 10 == 9:
            texts.append(" ".join([*words[:-1], "end"]))
    counts = [Counter(near_dedup.shingle_hashes(text).tolist()) for text in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if near_dedup.overlap(counts[a], counts[b]) >= near_dedup.SIMILARITY]
    compared, verify = [], near_dedup.similar_pairs

    def count_pairs(texts, pairs):
        compared.append(pairs.count())
        return verify(texts, pairs)

    monkeypatch.setattr(near_dedup, "similar_pairs", count_pairs)
    got = near_dedup.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in got} == brute_components(range(len(texts)), links)
    assert sum(compared) < 20 * len(texts), compared
