import numpy as np

from blazeline.llm import embedding_dedup


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 24))
    vectors = [(base[i % 40] + rng.standard_normal(24) * 0.22).astype("float32").tolist() for i in range(400)]
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)] + [(1000 + i, vectors[5], 2) for i in range(30)]
    odd = [(2000, None, 1), (2001, [0.0] * 24, 1), (2002, [None] * 24, 1), (2003, [float("nan")] * 24, 1),
           (2004, vectors[5], None), (2005, [], 1), (2006, [1.0, 2.0], 1), (2007, [float("inf")] * 24, 1)]
    schema = "vec_id long, embedding array<float>, label int"
    got = {r.vec_id: r for r in embedding_dedup.group_vectors(spark.createDataFrame(rows + odd, schema)).collect()}

    matrix = np.array([r[1] for r in rows], dtype=np.float64)
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    near = (matrix @ matrix.T >= embedding_dedup.COSINE) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    found = sum(got[r[0]].n_links for r in rows)
    assert 0.97 * near.sum() <= found <= near.sum() > 500
    assert all(got[r[0]].n_links == 0 and got[r[0]].kept for r in odd)
    assert len({got[i].component_id for i in (5, *range(1000, 1030))}) == 1
    assert embedding_dedup.group_vectors(spark.createDataFrame([], schema)).count() == 0
