"""Compare generic operators with brute-force results, using many partitions and skewed keys."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.operators.components import connected_components
from daybook.operators.copies import count_row_occurrences
from daybook.operators.dedupe import keep_first, keep_last
from daybook.operators.joins import prefilter_by_join_key
from daybook.operators.quantiles import weighted_quantiles
from daybook.operators.ranking import top_ranked_per_month, top_ranked, with_rank
from daybook.operators.regression import fit_plane
from tests import brute_force
from tests.build import NAN, make_df
from tests.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

SCORES_SCHEMA = "g int, id int, score decimal(28,2)"


@pytest.fixture
def scores() -> list[tuple]:
    """Return scores in three groups, one with a null key. A third tie; group 1 has null scores."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([1, 2, None]),
            n,
            Decimal(rng.randint(-60, 60) if n % 3 else 7) / 100,
        )
        for n in range(300)
    ]
    return rows + [(1, 300, None), (1, 301, None), (2, 302, Decimal(10**25))]


def expected_ranks(rows: list[tuple], dense: bool = False) -> list[tuple]:
    def sort_key(score):
        return Decimal("Infinity") if score is None else score

    result = []
    for group, row_id, score in rows:
        higher_scores = [
            other
            for g, _, other in rows
            if g == group and sort_key(other) > sort_key(score)
        ]
        result.append(
            (
                group,
                row_id,
                score,
                1 + len(set(higher_scores) if dense else higher_scores),
            )
        )
    return result


@pytest.mark.parametrize("dense", [False, True])
def test_ranks_continue_across_slices(spark, scores, dense):
    result_df = with_rank(
        make_df(spark, SCORES_SCHEMA, scores),
        ["g"],
        "score",
        "r",
        dense,
        values_per_slice=9,
    )
    assert_same_rows(collect_rows(result_df), expected_ranks(scores, dense))


def test_top_ranked_keeps_ties_at_cutoff(spark, scores):
    result_df = top_ranked(
        make_df(spark, SCORES_SCHEMA, scores), ["g"], "score", "r", k=35
    )
    assert_same_rows(
        collect_rows(result_df), [row for row in expected_ranks(scores) if row[3] <= 35]
    )


def test_top_ranked_per_month_returns_rank_one_rows(spark, scores):
    monthly_df = make_df(spark, SCORES_SCHEMA, scores).selectExpr(
        "*", "2020 + g AS year", "sign(g) AS month"
    )
    result_df = top_ranked_per_month(monthly_df, "score").drop("year", "month")
    assert_same_rows(
        collect_rows(result_df),
        [row[:3] for row in expected_ranks(scores) if row[3] == 1],
    )


def test_deduplication_keeps_whole_rows_and_groups_null_keys(spark):
    df = make_df(
        spark,
        "k int, t int, v string",
        [(1, 2, None), (1, 1, "a"), (1, None, "b"), (None, 5, "c"), (None, 4, None)],
    )
    assert_same_rows(
        collect_rows(keep_first(df, ["k"], ["t"])), [(1, None, "b"), (None, 4, None)]
    )
    assert_same_rows(
        collect_rows(keep_last(df, ["k"], ["t"])), [(1, 2, None), (None, 5, "c")]
    )


def test_weighted_quantiles_match_quantiles_of_repeated_values(spark):
    rng = random.Random(2)
    groups = {
        0: [(rng.gauss(0, 50), rng.randint(1, 40)) for _ in range(400)],
        1: [(7 + rng.random() / 1000, rng.randint(1, 5)) for _ in range(400)],
        2: [(-1.0, 1), (0.0, 1000), (1e300, 1)],
        None: [(3.5, 2)],
    }
    rows = [
        (g, value, weight) for g, samples in groups.items() for value, weight in samples
    ]
    quantiles = {"low": 0.05, "middle": 0.5, "high": 0.9, "top": 1.0}
    result_df = weighted_quantiles(
        make_df(spark, "g int, value double, weight bigint", rows), ["g"], quantiles
    )
    expected = []
    for g, samples in groups.items():
        values = np.repeat(*zip(*samples))
        exact_quantiles = np.quantile(
            values, list(quantiles.values()), method="inverted_cdf"
        )
        expected.append((g, len(values), *exact_quantiles.tolist()))
    assert_same_rows(collect_rows(result_df), expected)


def test_prefilter_keeps_matches_for_null_keys_and_mixed_key_types(spark):
    left_df = make_df(spark, "k bigint", [(None,), *zip(range(1000))])
    right_df = make_df(spark, "k int", [(None,), (7,), (7,), (5000,)])
    assert collect_rows(prefilter_by_join_key(left_df, right_df, ["k"])) == [
        (None,),
        (7,),
    ]


def test_fit_plane_matches_least_squares_and_is_null_when_rank_deficient(spark):
    rng = np.random.default_rng(3)
    u = rng.normal(1000, 1, 200)
    v = rng.normal(0, 5, 200)
    y = 3 + 2 * u - v + rng.normal(0, 1, 200)
    rows = [("noisy", *point) for point in zip(y, u, v)]
    rows += [("noisy", None, 1.0, 1.0), ("noisy", 1.0, NAN, 1.0)]
    rows += [("collinear", float(n * n), n / 10, 0.3 * n + 1) for n in range(20)]
    rows += [("constant", float(n), 0.1, float(n % 7)) for n in range(20)]
    points_df = make_df(
        spark, "g string, y double, u double, v double", rows
    ).repartition(5)
    fits = {
        g: rest
        for g, *rest in collect_rows(fit_plane(points_df, ["g"], *map(F.col, "yuv")))
    }

    coefficients, (rss,), *_ = np.linalg.lstsq(np.column_stack([np.ones(200), u, v]), y)
    assert fits["noisy"] == pytest.approx(
        [200, *coefficients, (rss / 200) ** 0.5], abs=1e-7
    )
    assert fits["collinear"] == fits["constant"] == [20, None, None, None, None]


@pytest.mark.parametrize(
    ("node_type", "edges_per_task"), [("bigint", 60), ("string", 10_000)]
)
def test_connected_components_on_chain_star_and_random_edges(
    spark, node_type, edges_per_task
):
    rng = random.Random(4)
    chain = rng.sample(range(-(2**62), 2**62, 2**40), 300)
    edges = list(zip(chain, chain[1:])) + [(1, leaf) for leaf in range(2, 150)]
    edges += [(rng.randrange(200, 300), rng.randrange(300, 400)) for _ in range(80)] * 2
    if node_type == "string":
        edges = [(str(a), str(b)) for a, b in edges]

    edges_df = make_df(spark, f"a {node_type}, b {node_type}", edges)
    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(connected_components(edges_df, edges_per_task)):
        nodes_by_component[component].append(node)

    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("rows_per_task", [100, 400, 10_000])
def test_count_row_occurrences_is_exact(spark, rows_per_task):
    rng = random.Random(2)
    numbers = [None, *range(6)]
    strings = [None, "", "a", "A", "a "]
    rows = [(*rng.choices(numbers, k=2), rng.choice(strings)) for _ in range(400)]
    # Spark's hash functions skip nulls, so the rare row collides with the hot key.
    rows += [(9, None, "a")] * 600 + [(None, 9, "a")] + [(None, None, None)] * 200
    counts_df = count_row_occurrences(
        make_df(spark, "a int, b int, c string", rows), rows_per_task
    )
    assert Counter(map(tuple, counts_df.collect())) == {
        (*row, count): 1 for row, count in Counter(rows).items()
    }


@pytest.mark.parametrize("size", [4_000, 20_000])
def test_count_row_occurrences_bounds_partition_size_as_input_grows(spark, size):
    partition_counts_df = (
        count_row_occurrences(spark.range(size), 1_000)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == size
    assert max(partition_sizes) < 1_200
