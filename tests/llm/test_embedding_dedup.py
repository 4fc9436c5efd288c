import math
from itertools import count, repeat

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadworthy.llm import embedding_dedup
from roadworthy.llm.embedding_dedup import IndexSettings, find_near_duplicate_vectors
from roadworthy.llm.product_quantizer import ProductQuantizer, l2_normalize
from tests.compare import assert_same_rows
from tests.llm.corpora import reference_connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors_with_neighbours(dim, seed=9):
    """Generate random vectors, chains of neighbours, a dense cluster and exact duplicates.

    Cosine similarities within the chains fall on both sides of the 0.98 threshold.
    """
    rng = np.random.default_rng(seed)
    vectors = list(l2_normalize(rng.normal(size=(150, dim))))
    for _ in range(300):
        noise = l2_normalize(rng.normal(size=(1, dim))) * rng.uniform(0.15, 0.25)
        vectors.extend(l2_normalize(vectors[rng.integers(len(vectors))] + noise))
    vectors.extend(vectors[0] + rng.normal(size=(200, dim)) * 0.13 / math.sqrt(dim))
    vectors = np.array(vectors) * rng.uniform(0.1, 10, (len(vectors), 1))
    return np.vstack([vectors, vectors[[200] * 30]]).astype(np.float32)


def test_probing_and_shortlisting_have_full_recall_and_prune_most_pairs():
    points = l2_normalize(vectors_with_neighbours(64)[:450].astype(float))
    sample = l2_normalize(np.random.default_rng(0).normal(size=(900, 64)))
    quantizer = ProductQuantizer.fit(sample, 40)
    list_ids, probed = quantizer.assign(points, 0.2)
    is_near = np.linalg.norm(points[:, None] - points, axis=2) <= 0.2
    assert (is_near & (list_ids[:, None] != list_ids)).any()
    assert (probed[:, list_ids] | probed[:, list_ids].T)[
        is_near
    ].all() and probed.mean() < 0.25

    codes, errors = quantizer.encode(points, list_ids)
    for list_id in np.unique(list_ids):
        mask = list_ids == list_id
        shortlist = (
            quantizer.distances(points, list_id, codes[mask])
            <= 0.2 + errors[mask, None]
        )
        assert shortlist[is_near[mask]].all() and shortlist.mean() < 0.1


@pytest.mark.parametrize(
    ("width", "index"),
    [
        (64, IndexSettings()),
        (7, IndexSettings(sample_components=700, lists=40, tile_rows=32)),
    ],
)
def test_links_and_components_match_brute_force(spark, at_scale, width, index):
    vectors = vectors_with_neighbours(width)
    labels = np.arange(len(vectors)) % 5 // 4
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = reference_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]

    df = spark.createDataFrame(zip(count(), vectors.tolist(), labels.tolist()), SCHEMA)
    assert sorted(find_near_duplicate_vectors(df, index=index).collect()) == expected


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    original_cosines = embedding_dedup._cosines

    def cosines_with_pair_limit(left, right):
        assert len(left) * len(right) < 50_000
        return original_cosines(left, right)

    monkeypatch.setattr(embedding_dedup, "_cosines", cosines_with_pair_limit)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 32))
    vectors[:2000] = vectors[0] + 0.03 * vectors[2000:4000]
    df = spark.createDataFrame(zip(count(), vectors.tolist(), repeat(0)), SCHEMA)
    expected = [
        (n, 1999, 0, n == 0) if n < 2000 else (n, 0, n, True) for n in range(6000)
    ]
    assert_same_rows(find_near_duplicate_vectors(df), expected)


def test_edge_case_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(12, [1.0, 0.0], None), (13, [1.0, 0.0], None), (14, [1.0, 0.0], 2)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(20, [1.0, 0.0], 1), (20, [1.0, -0.0], 1)]
    rows += [(None, [3e38, 1.0], 1), (21, [1e-40, 0.0], 1)]
    rows += [
        (30, [0.0] * 4999 + [1.0], 1),
        (31, [0.0] * 4999 + [2.0], 1),
        (32, [1.0, 0.0, 0.0], 1),
    ]
    colliding_cols = dict.fromkeys(
        ["id", "node", "vector", "kept", "n_links"], F.lit("mine")
    )
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA).withColumns(colliding_cols)
    )
    linked = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    higher_dim = [(30, 1, 30, True), (31, 1, 30, False), (32, 0, 32, True)]
    assert_same_rows(result_df, singletons + linked + higher_dim)


def test_cosine_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [3.0, 4.0], 0)], SCHEMA)
    assert_same_rows(
        find_near_duplicate_vectors(df, 0.6), [(1, 1, 1, True), (2, 1, 1, False)]
    )


def test_empty_input(spark):
    result_df = find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA))
    assert (result_df.columns, result_df.count()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        0,
    )
