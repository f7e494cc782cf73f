import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from daybook.llm import queries, sql
from daybook.llm.impact_search import ImpactIndex, quantise, top_k
from tests.compare import assert_matches_sql

MAX_LONG = 2**63 - 1


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            i: sum(map(int.__mul__, vectors[query_id], v)) for i, v in vectors.items()
        }
        scores = {
            i: max(-MAX_LONG, min(score, MAX_LONG)) for i, score in scores.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        results += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return sorted(results)


def search(spark, rows, **options):
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    vectors_df = vectors_df.selectExpr("*", "1 AS id", "2 AS shard", "3 AS score")
    queries_df = vectors_df.filter("vec_id % 10 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return sorted(top_k(vectors_df, queries_df, skip_own_id=True, **options).collect())


@given(arrays(np.int64, (90, 5), elements=st.integers(-300, 300)), st.integers(1, 3))
def test_index_returns_exact_top_k_with_ties(vectors, k):
    scores = vectors @ vectors[0]
    top_ids = np.argsort(-scores, kind="stable")[:k]
    actual = ImpactIndex(np.arange(90), vectors).search(vectors[0], k)
    assert np.array_equal(actual, [top_ids, scores[top_ids]])


def test_scan_terminates_early_and_prunes_candidates():
    vectors = np.random.default_rng(0).normal(0, 128, (5000, 64)).astype(np.int64)
    index = ImpactIndex(np.arange(5000), vectors)
    for query in vectors[:50]:
        candidates, postings_read = index.possible_members(query, 10)
        assert set(np.argsort(-vectors @ query)[:10]) <= set(candidates)
        assert len(candidates) <= 320 and postings_read < 0.9 * vectors.size


def test_sharded_search_matches_brute_force_on_edge_cases(spark, many_partitions):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-9, 9, (200, 6)).tolist())
    )
    vectors |= {n: vectors[0] for n in range(200, 300)}
    vectors |= {300: [0] * 6, 310: [], 320: [5, -5], 330: [1] * 9, -10: [10**8, 0, 0]}
    vectors |= {340: [2**55 + 1, 3], 350: [2**40, -(2**40)], 360: [-(2**61)] * 6}
    invalid_rows = [(None, [9] * 6), (400, None), (410, [1, None]), (1, [-99])]
    rows = [*vectors.items(), (0, vectors[0]), *invalid_rows]
    actual = search(spark, rows, k=7, shard_components=600, queries_per_block=12)
    assert actual == brute_force_top_k(vectors, [i for i in vectors if i % 10 == 0], 7)


@pytest.mark.parametrize("ids", [[], [1, 2], [0], [0, 1]])
def test_few_or_no_candidates(spark, ids):
    vectors = {n: [n - 1, 2] for n in ids}
    assert search(spark, list(vectors.items())) == brute_force_top_k(
        vectors, {0} & set(ids), 10
    )


def test_quantise_floors_values_and_returns_null_for_non_finite_or_overflow(spark):
    values = [0.5, -0.0001, float("nan"), float("-inf"), None, 3e38]
    df = spark.createDataFrame([(values,), (None,)], "embedding array<float>")
    assert df.select(quantise("embedding")).collect() == [
        ([512, -1, *[None] * 4],),
        (None,),
    ]


def test_query_matches_sql(spark, medium_data):
    result_df = queries.nearest_embeddings(spark, medium_data)
    assert_matches_sql(result_df, sql.NEAREST_EMBEDDINGS, medium_data)
