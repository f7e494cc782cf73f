import re
from collections import Counter

import numpy as np
import pytest

from daybook.llm import queries
from daybook.llm.decontamination import (
    HammingIndex,
    MatchRules,
    remove_contaminated,
    with_leaks,
)
from tests.compare import query_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    with_doc_ids,
    generate_text,
)

BENCHMARK_ITEMS = [
    (n, generate_text(900 + n, num_words))
    for n, num_words in enumerate([5, 14, 30, 30, 80, 150])
]
EDGE_CASE_ITEMS = [
    BENCHMARK_ITEMS[1],
    (20, None),
    (21, ""),
    (22, "ba de"),
    (23, "la la " * 10),
]


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        "zzz" if i in positions else word for i, word in enumerate(text.split())
    )


def extract_leaked_text(row) -> list[tuple[int, str]]:
    return [(leak.item_id, row.text[leak.start : leak.end]) for leak in row.leaks]


def best_similarity(text: str | None, item: str | None) -> float:
    def compute_shingle_weights(words: list[str]) -> Counter:
        counts = Counter(
            zip(*(words[offset:] for offset in range(min(5, len(item_words)))))
        )
        return Counter(
            {shingle: n * len("".join(shingle)) for shingle, n in counts.items()}
        )

    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    starts = range(max(len(doc_words) - len(item_words), 0) + 1)
    item_weights = compute_shingle_weights(item_words)
    window_weights = (
        compute_shingle_weights(doc_words[start : start + len(item_words)])
        for start in starts
    )
    return max(
        (weights & item_weights).total() / max((weights | item_weights).total(), 1)
        for weights in window_weights
    )


@pytest.mark.parametrize("radius", [0, 7, 8, 23])
def test_hamming_index_returns_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 1 << 64, 300, np.uint64)
    flip_masks = (
        np.packbits(rng.random((300, 64)) < radius / 64, axis=1).view(np.uint64).ravel()
    )
    expected = np.nonzero(
        np.bitwise_count((fingerprints ^ flip_masks)[:, None] ^ fingerprints) <= radius
    )
    assert len(expected[0]) > 100
    assert np.array_equal(
        HammingIndex(fingerprints, radius).search(fingerprints ^ flip_masks), expected
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 700], ids=["one index", "in parts"])
def test_leaks_match_brute_force(spark, index_bytes):
    variants = [text for _, text in BENCHMARK_ITEMS] + [
        replace_words(text, 20) for _, text in BENCHMARK_ITEMS
    ]
    variants += [replace_words(text, 0, 40, 60) for _, text in BENCHMARK_ITEMS] + [
        "la " * 60
    ]
    texts = [
        f"{generate_text(n, n * 3)} {text}\n{generate_text(-n, n % 5)}"
        for n, text in enumerate(variants)
    ]
    texts += [
        BENCHMARK_ITEMS[2][1].upper().replace(" ", "!! "),
        BENCHMARK_ITEMS[4][1].rsplit(" ", 3)[0],
    ]
    texts += [
        f"{BENCHMARK_ITEMS[1][1]}. {BENCHMARK_ITEMS[3][1]}",
        generate_text(5, 300),
        *EDGE_CASE_TEXTS,
    ]
    # Split one item across two consecutive documents.
    texts += [BENCHMARK_ITEMS[4][1][:200], BENCHMARK_ITEMS[4][1][200:]]
    rows = with_doc_ids(texts) * 2 + [(None, BENCHMARK_ITEMS[2][1])]

    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    actual = with_leaks(
        make_documents_df(spark, rows), benchmark_df, index_bytes=index_bytes
    ).collect()

    assert len(actual) == len(rows)
    assert_extra_columns_preserved(actual)
    assert any(leak.similarity < 1 for row in actual for leak in row.leaks)
    for row in actual:
        scores = {
            item_id: best_similarity(row.text, item)
            for item_id, item in BENCHMARK_ITEMS + EDGE_CASE_ITEMS
        }
        assert [leak[:2] for leak in row.leaks] == [
            (i, s) for i, s in scores.items() if s >= 0.8
        ]


def test_locates_leak_at_end_of_long_text(spark):
    _, item = BENCHMARK_ITEMS[2]
    text = f"{generate_text(1, 100_000)} é {item}."
    (row,) = with_leaks(
        make_documents_df(spark, [(1, text)]), make_benchmark_df(spark, [(None, item)])
    ).collect()
    assert [(leak.item_id, text[leak.start : leak.end]) for leak in row.leaks] == [
        (None, item)
    ]


@pytest.mark.parametrize("index_bytes", [1 << 20, 40], ids=["one index", "in parts"])
def test_detects_items_shorter_than_shingle_size(spark, index_bytes):
    # All benchmark items and texts are synthetic.
    items = with_doc_ids(
        ["Zorblax", "blue quill", "Blue, quill!", "who is Vex", "name the old moon"]
    )
    expected = {
        "zorblax": [(0, "zorblax")],
        "a BLUE-quill, then a blue quill": [(1, "BLUE-quill"), (2, "BLUE-quill")],
        "So who is Vex? Name the old moon": [
            (3, "who is Vex"),
            (4, "Name the old moon"),
        ],
        "zorblaxes name the new moon blue": [],
        "quill is who Vex": [],
    }
    docs_df, items = make_documents_df(spark, with_doc_ids(list(expected))).coalesce(
        1
    ), make_benchmark_df(spark, items)
    actual = with_leaks(docs_df, items, index_bytes=index_bytes).collect()
    assert {row.text: extract_leaked_text(row) for row in actual} == expected
    assert {leak.similarity for row in actual for leak in row.leaks} == {1.0}
    assert [row.doc_id for row in remove_contaminated(docs_df, items).collect()] == [
        3,
        4,
    ]


def test_detects_items_in_text_without_spaces(spark):
    # Synthetic Chinese, Japanese and Thai questions.
    long_item = "如果一个港口每天有三艘蓝色的船离开那么七天之后一共有多少艘船离开了这里"
    near_duplicate = f"{long_item[:-1]}儿"
    items = with_doc_ids(
        [
            f"{long_item}？",
            "青いボートはどこですか",
            "เรือสีฟ้าอยู่ที่ไหน",
            "灯塔",
            "GPU是什么",
        ]
    )
    expected = {
        f"请问{long_item}谢谢": [(0, long_item)],
        # Two windows miss one shingle each, and the earlier one is reported.
        f"请问{near_duplicate}谢谢": [(0, f"问{long_item[:-1]}")],
        "ところで青いボートはどこですかと聞いた": [(1, "青いボートはどこですか")],
        "เขาถามว่าเรือสีฟ้าอยู่ที่ไหนครับ": [(2, "เรือสีฟ้าอยู่ที่ไหน")],
        "那座灯塔里的gpu是什么型号": [(3, "灯塔"), (4, "gpu是什么")],
        "塔灯里的eGPU是什么": [],
    }
    result_df = with_leaks(
        make_documents_df(spark, with_doc_ids(list(expected))),
        make_benchmark_df(spark, items),
    )
    assert {
        row.text: extract_leaked_text(row) for row in result_df.collect()
    } == expected


def test_radius_limits_candidates(spark):
    docs_df = make_documents_df(
        spark,
        with_doc_ids(
            [BENCHMARK_ITEMS[5][1], replace_words(BENCHMARK_ITEMS[5][1], 40, 90)]
        ),
    )
    actual = with_leaks(
        docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS), MatchRules(radius=0)
    ).collect()
    assert [len(row.leaks) for row in actual] == [1, 0]


def test_remove_contaminated_preserves_clean_rows(spark):
    docs_df = make_documents_df(
        spark, with_doc_ids([BENCHMARK_ITEMS[2][1], generate_text(1, 50), None])
    )
    docs_df = docs_df.withColumnRenamed("count", "leaks")
    assert (
        remove_contaminated(
            docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == docs_df.collect()[1:]
    )
    assert (
        remove_contaminated(docs_df, make_benchmark_df(spark, [])).collect()
        == docs_df.collect()
    )
    assert (
        remove_contaminated(
            docs_df.limit(0), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, medium_data):
    reference_sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    actual = queries.benchmark_leaks(spark, medium_data).collect()
    assert len(actual) == 1000 and all(
        row.contaminated == bool(row.item_ids) for row in actual
    )
    flagged = {(row.doc_id, item_id) for row in actual for item_id in row.item_ids}
    assert flagged == set(query_rows(reference_sql, medium_data))
