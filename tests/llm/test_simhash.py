import re
import string

import numpy as np
import pytest
import xxhash

from daybook.llm import queries
from daybook.llm.simhash import find_near_duplicate_groups, remove_near_duplicates
from daybook.llm.vantage import (
    ShardTree,
    band_masks,
    find_pairs_within_radius,
    find_spanning_edges,
)
from tests.compare import query_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    with_doc_ids,
    generate_text,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_close_pairs(points: np.ndarray, radius: int) -> set[tuple[int, int]]:
    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= radius)
    return set(zip(points[a].tolist(), points[b].tolist()))


def propagate_min_labels(labels: dict[int, int], pairs) -> dict[int, int]:
    while mismatched_pairs := [(a, b) for a, b in pairs if labels[a] != labels[b]]:
        for a, b in mismatched_pairs:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_groups(rows: list[tuple[int, str | None]]) -> list[tuple[int, int, int]]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    min_doc_ids = {
        fingerprint: doc_id
        for doc_id, fingerprint in sorted(fingerprints.items(), reverse=True)
    }
    min_doc_ids = propagate_min_labels(
        min_doc_ids, brute_force_close_pairs(np.array(list(min_doc_ids), np.uint64), 4)
    )
    return sorted(
        (doc_id, fingerprints[doc_id], min_doc_ids[fingerprints[doc_id]])
        for doc_id, _ in rows
    )


def generate_clustered_points() -> np.ndarray:
    """Generate random walks of up to six bit flips per step, plus a dense Hamming ball with a third of the points."""
    rng = np.random.default_rng(3)

    def random_bit_masks(*shape: int, bits: int = 64) -> np.ndarray:
        return np.bitwise_or.reduce(
            np.uint64(1) << rng.integers(0, bits, shape, np.uint64), -1
        )

    starts = rng.integers(0, 1 << 64, (4, 40, 1), np.uint64)
    walks = [
        starts[n] ^ np.bitwise_xor.accumulate(random_bit_masks(40, 10, n + 3), 1)
        for n in range(4)
    ]
    return np.unique(np.append(walks, random_bit_masks(1200, 4, bits=16)))


@pytest.mark.parametrize("radius", [0, 1, 4, 9])
@pytest.mark.parametrize("banded", [False, True])
def test_sharded_radius_search_matches_brute_force(radius, banded):
    points = generate_clustered_points()
    actual = set()
    for band in band_masks(radius + 1 if banded else 1):
        shard_ids, routed_points, is_primary = ShardTree.grow(
            points[::7], 10, band
        ).route(points, radius)
        assert len(set(shard_ids)) > 20 and sorted(routed_points[is_primary]) == sorted(
            points
        )
        for in_shard in (shard_ids == shard_id for shard_id in set(shard_ids)):
            for a, b in find_pairs_within_radius(
                routed_points[in_shard & is_primary], routed_points[in_shard], radius
            ):
                actual |= {*zip(a.tolist(), b.tolist()), *zip(b.tolist(), a.tolist())}
    assert actual == brute_force_close_pairs(points, radius)


def test_banding_avoids_replication_in_deep_trees():
    points = np.random.default_rng(0).integers(0, 1 << 64, 8000, np.uint64)
    assert ShardTree.grow(points, 30).visits(points, 4).sum() > 20 * len(points)
    assert ShardTree.grow(points, 30, band_masks(5)[0]).visits(points, 4).sum() == 0


@pytest.mark.parametrize("shard_size", [200, 100], ids=["one tree", "a tree per band"])
def test_edges_span_components_without_listing_all_pairs(
    spark, many_partitions, shard_size
):
    points = generate_clustered_points()
    fingerprints_df = spark.createDataFrame(
        zip(points.view(np.int64).tolist()), "fingerprint long"
    )
    signed_edges = find_spanning_edges(
        fingerprints_df, len(points), 4, shard_size
    ).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in signed_edges]
    pairs = brute_force_close_pairs(points, 4)
    initial_labels = {point: point for point in points.tolist()}
    assert propagate_min_labels(dict(initial_labels), edges) == propagate_min_labels(
        dict(initial_labels), pairs
    )
    assert len(edges) < len(pairs) / 10


def test_groups_match_brute_force_on_edge_case_rows(spark, many_partitions):
    base = generate_text(1, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\x0bB",
        "É",
        "é",
        "a b c d e",
        "go " * 70_000,
        base,
        base.upper(),
    ]
    rows = with_doc_ids(
        texts + [f"{base} {generate_text(n, 4 * n)}" for n in range(20)]
    )
    actual = find_near_duplicate_groups(
        make_documents_df(spark, rows + rows[:3])
    ).collect()
    assert sorted((i, f % 2**64, c) for i, f, c in actual) == reference_groups(
        rows + rows[:3]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 900) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, f"{text_a} x"),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_d),
    ]
    docs_df = make_documents_df(spark, [*rows, (8, None), (9, "")])
    actual = remove_near_duplicates(docs_df).collect()
    assert len(actual) == 5 and actual[0].__fields__ == docs_df.columns
    expected = {(5, text_a), (5, text_b), (None, text_c), (None, text_d), (8, None)}
    assert {row[:2] for row in actual} == expected
    assert_extra_columns_preserved(actual)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_data):
    expected = reference_groups(
        query_rows("SELECT doc_id, text FROM documents", small_data)
    )
    actual = sorted(queries.simhash_groups(spark, small_data).collect())
    assert actual == [
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in expected
    ]
