import random

import corpus_pipeline
from blazeline.llm.common import materialize


def test_stages_keep_columns_and_take_effect(spark):
    # Invented texts: a plain corpus with a near copy, an exact copy and a text of symbols.
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(120)) for _ in range(240)]
    rows = [(i, t, "en", "a" if i % 3 else None, len(t), 1) for i, t in enumerate(texts)]
    rows += [(500, texts[4].replace(" ", " near ", 1), "en", "a", 1, 1), (501, texts[5], "en", "a", 1, 1),
             (502, texts[6].replace(" ", " ### "), "en", "a", 1, 1), (503, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, epoch int")
    names = [name for name, _ in corpus_pipeline.STAGES]
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, materialize(stage(spark, docs, None), "test-stage")
        assert name == names[-1] or docs.columns == before.columns
        seen[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert seen["quality rules"] == {*range(240), 500, 501}
    assert 501 not in seen["line dedup"] and set(range(240)) <= seen["line dedup"]
    assert seen["near dedup"] == set(range(240))
    assert seen["packing"] == seen["source mixing"] <= set(range(240))
