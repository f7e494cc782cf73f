import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from daybook.llm import mixing, queries, recipe
from daybook.llm.mixing import MarginalTarget, rake, text_profile, with_sampling_plan
from tests.llm.corpus import make_documents_df, with_doc_ids

SCHEMA = "doc_id long, text string, source string, lang string, topic int, n_tokens long, cell int"
MARGINS = [
    MarginalTarget("source", {"web": 0.4, "books": 0.35}),
    MarginalTarget("lang", {"en": 0.5, "de": 0.5}),
    MarginalTarget("topic", exponent=0),
]


def generate_skewed_rows(count: int) -> list[tuple]:
    rng, rows = random.Random(1), []
    for doc_id in range(count):
        (source,) = rng.choices(["web", "books", "news", None], [12, 4, 3, 1])
        (lang,) = rng.choices(["en", "de", "xx"], [8 if source == "web" else 3, 3, 1])
        (topic,) = rng.choices([0, 1, None], [3, 2, 2])
        rows.append((doc_id, None, source, lang, topic, rng.randint(1, 200), 7))
    return rows


def shares(rows: list, group_col: str, weight_col: str) -> dict:
    token_counts = Counter()
    for row in rows:
        token_counts[row[group_col]] += row.n_tokens * row[weight_col]
    return {
        value: n_tokens / token_counts.total()
        for value, n_tokens in token_counts.items()
    }


def test_raking_matches_both_marginals_and_preserves_odds_ratio():
    token_counts = np.array([600.0, 100, 100, 200])
    groups = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    probabilities = rake(
        token_counts, groups, np.array([[0.5, 0.5], [0.3, 0.7]]), token_share=0.1
    )
    sampled = (token_counts * probabilities).reshape(2, 2)
    assert [*sampled.sum(1), *sampled.sum(0)] == pytest.approx(
        [50, 50, 30, 70], rel=1e-4
    )
    assert sampled[0, 0] * sampled[1, 1] / (
        sampled[0, 1] * sampled[1, 0]
    ) == pytest.approx(12)


def test_undersized_group_is_fully_sampled_and_limits_sample_size():
    probabilities = rake(
        np.array([900.0, 100]), [np.array([0, 1])], [np.array([0.5, 0.5])], 0.9
    )
    assert probabilities == pytest.approx([1 / 9, 1])


def test_uniform_targets_are_capped_at_available_tokens():
    targets = MarginalTarget("source", exponent=0).targets(
        np.array([0.0, 10, 390, 600]), token_share=0.5
    )
    assert 500 * targets == pytest.approx([0, 10, 245, 245])


def test_conflicting_targets_prioritise_first_marginal(caplog):
    groups = np.array([0, 1])
    targets = [np.array([0.5, 0.5]), np.array([0.9, 0.1])]
    assert rake(
        np.array([500.0, 500]), [groups, groups], targets, 0.2
    ) == pytest.approx([0.2, 0.2])
    assert "no sample meets all targets" in caplog.text


@pytest.mark.parametrize(
    ("weight", "error"), [("keep_probability", 1e-4), ("sampled", 0.03)]
)
def test_sample_matches_all_three_marginals(spark, many_partitions, weight, error):
    docs_df = spark.createDataFrame(generate_skewed_rows(12_000), SCHEMA)
    rows = with_sampling_plan(docs_df, MARGINS, token_share=0.3).collect()
    source_shares, lang_shares, topic_shares = (
        shares(rows, margin.column, weight) for margin in MARGINS
    )
    assert (source_shares["web"], source_shares["books"]) == pytest.approx(
        (0.4, 0.35), abs=error
    )
    assert lang_shares == pytest.approx({"en": 0.5, "de": 0.5, "xx": 0}, abs=error)
    assert topic_shares == pytest.approx(dict.fromkeys([0, 1, None], 1 / 3), abs=error)
    sampled_share = sum(row.n_tokens * row[weight] for row in rows) / sum(
        row.n_tokens for row in rows
    )
    assert sampled_share == pytest.approx(0.3, abs=error)
    assert all(row.cell == 7 and 0 <= row.keep_probability <= 1 for row in rows)


@pytest.mark.parametrize("count", [200, 1000])
def test_high_cardinality_sources_get_individual_targets(spark, count):
    small_sources = [None, *(f"site{n}" for n in range(count - 2))]
    token_counts = dict.fromkeys(small_sources, 100) | {"hot": 50 * len(small_sources)}
    rows = [
        (n, None, source, "en", 0, token_counts[source], 7)
        for n, source in enumerate(token_counts)
    ]
    actual = with_sampling_plan(
        spark.createDataFrame(rows, SCHEMA), recipe.MARGINS, 0.5
    ).collect()
    rate = (
        0.5
        * sum(token_counts.values())
        / sum(n_tokens**0.5 for n_tokens in token_counts.values())
    )
    expected = {
        source: rate / n_tokens**0.5 for source, n_tokens in token_counts.items()
    }
    assert {row.source: row.keep_probability for row in actual} == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("margins", "token_share"),
    [
        (recipe.MARGINS, 0.2),
        ([MarginalTarget("source", exponent=0)], 0.6),
        ([MarginalTarget("lang", {"en": 0.3, "de": 0.6, "absent": 0.1})], 0.9),
    ],
    ids=["three margins", "sources run out", "given shares"],
)
def test_distributed_plan_matches_in_memory_plan(
    spark, many_partitions, monkeypatch, margins, token_share
):
    sources = ["hot"] * 150 + [None, "", *(f"site{n}" for n in range(298))]
    cells = product(enumerate(sources), ["en", "de", None], [0, None])
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            None,
            source,
            lang,
            topic,
            rng.randint(20, 40) * (1 + source_index % 7),
            7,
        )
        for doc_id, ((source_index, source), lang, topic) in enumerate(cells)
    ]
    docs_df = spark.createDataFrame([*rows, (-1, None, "empty", "en", 0, 0, 7)], SCHEMA)
    expected = (
        with_sampling_plan(docs_df, margins, token_share).orderBy("doc_id").collect()
    )

    monkeypatch.delattr(mixing, "_plan_in_memory")
    actual = (
        with_sampling_plan(docs_df, margins, token_share, plan_bytes=0)
        .orderBy("doc_id")
        .collect()
    )

    for row, expected_row in zip(actual, expected, strict=True):
        expected_probability = pytest.approx(expected_row.keep_probability, rel=1e-9)
        assert row.asDict() == expected_row.asDict() | {
            "keep_probability": expected_probability
        }


def test_sample_depends_on_seed_but_not_on_partitioning_or_duplicates(spark):
    docs_df = spark.createDataFrame(generate_skewed_rows(300), SCHEMA)

    def get_sampled_ids(df, seed):
        plan_df = with_sampling_plan(df, MARGINS, 0.3, seed=seed)
        return {row.doc_id for row in plan_df.filter("sampled").collect()}

    assert (
        get_sampled_ids(docs_df, 0)
        == get_sampled_ids(docs_df.union(docs_df).repartition(5), 0)
        != get_sampled_ids(docs_df, 1)
    )


@pytest.mark.parametrize("rows", [[], [(None,) * 7, (1, "", "web", "en", 0, -5, 7)]])
def test_samples_nothing_without_tokens(spark, rows):
    actual = with_sampling_plan(
        spark.createDataFrame(rows, SCHEMA), MARGINS, 0.5
    ).collect()
    assert [(row.keep_probability, row.sampled) for row in actual] == [
        (0.0, False)
    ] * len(rows)


def test_distributed_plan_samples_nothing_without_tokens(spark):
    docs_df = spark.createDataFrame(
        [(None,) * 7, (1, "", "web", "en", 0, -5, 7)], SCHEMA
    )
    actual = with_sampling_plan(docs_df, MARGINS, 0.5, plan_bytes=0).collect()
    assert [(row.keep_probability, row.sampled) for row in actual] == [(0.0, False)] * 2


def test_profile_counts_tokens_and_assigns_topic_by_keyword(spark):
    texts = [
        "harbour",
        "The HARBOUR, the harbour; a vessel",
        "a vessel " + "harbour " * 50_000,
    ]
    docs_df = make_documents_df(spark, with_doc_ids([*texts, "to be", "", None]))
    profiles = [
        profile for (profile,) in docs_df.select(text_profile(topics=1000)).collect()
    ]
    assert [profile.n_tokens for profile in profiles] == [1, 6, 50_002, 2, 0, 0]
    assert profiles[0].topic in range(1000)
    assert [profile.topic for profile in profiles] == [profiles[0].topic] * 3 + [
        None
    ] * 3


def test_query_flattens_language_distribution(spark, medium_data):
    rows = (
        queries.source_mixture(spark, medium_data).selectExpr("*", "1 AS all").collect()
    )
    smoothed_weights = {
        lang: share**0.7 for lang, share in shares(rows, "lang", "all").items()
    }
    expected = {
        lang: weight / sum(smoothed_weights.values())
        for lang, weight in smoothed_weights.items()
    }
    assert len(rows) == 1000
    assert sum(r.n_tokens * (r.keep_probability - 0.5) for r in rows) == pytest.approx(
        0, abs=1
    )
    assert shares(rows, "lang", "keep_probability") == pytest.approx(expected, abs=1e-4)
