import hashlib
import random
from collections import defaultdict
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daybook.llm import queries, sql
from daybook.llm.substring_dedup import remove_repeated_passages
from daybook.llm.suffix_dedup import (
    longest_previous_factors,
    remove_repeated_bytes,
    build_suffix_array,
)
from tests.compare import assert_matches_sql, query_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    with_doc_ids,
    generate_text,
)


def compute_duplicate_masks(
    sequences: dict, window_size: int, is_duplicate
) -> dict[int, list[bool]]:
    """Return a token mask per document, marking windows where ``is_duplicate(position, occurrences)`` is true."""
    occurrences_by_ngram = defaultdict(list)
    for doc_id, tokens in sorted(sequences.items()):
        for start in range(len(tokens) - window_size + 1):
            occurrences_by_ngram[tokens[start : start + window_size]].append(
                (doc_id, start)
            )
    masks = {doc_id: [False] * len(tokens) for doc_id, tokens in sequences.items()}
    for occurrences in occurrences_by_ngram.values():
        for doc_id, start in occurrences:
            if is_duplicate((doc_id, start), occurrences):
                masks[doc_id][start : start + window_size] = [True] * window_size
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(indices)
        for is_masked, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    ]
    return [(indices[0], indices[-1] + 1) for indices in runs]


def drop_masked_tokens(tokens, mask: list[bool]) -> list:
    return [token for token, is_masked in zip(tokens, mask) if not is_masked]


def generate_texts_with_repeats(seed: int) -> list[str | None]:
    """Generate exact and near duplicates, a widely shared passage, periodic text and random repeats."""
    rng = random.Random(seed)
    shared_passage = generate_text(seed, 30)
    texts = [
        f"{generate_text(n, n % 9)} {shared_passage} {generate_text(-n, n % 7)}"
        for n in range(100, 120)
    ]
    texts += [
        " ".join(rng.choices(["a", "é"], k=rng.randint(0, 90))) for _ in range(20)
    ]
    texts += [
        "ha " * 300,
        "ha\t" * 40,
        generate_text(7, 40) * 3,
        generate_text(8, 6000),
        generate_text(8, 5000),
    ]
    texts += [text.replace("de ", "X\n", 2) for text in rng.sample(texts, 8)] + [
        shared_passage
    ] * 9
    texts += EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return texts


@given(
    st.binary(min_size=1, max_size=40).map(
        lambda data: bytes(b % 3 * 127 for b in data)
    )
)
def test_longest_previous_factors_match_brute_force(data):
    depth = min(6, len(data))
    starts = np.arange(len(data) - depth + 1)
    ngrams = [data[start : start + depth] for start in starts]
    expected = [
        max(
            (len(commonprefix([ngram, previous])) for previous in ngrams[:position]),
            default=0,
        )
        for position, ngram in enumerate(ngrams)
    ]
    suffix_array, lcp = build_suffix_array(np.frombuffer(data, np.uint8), starts, depth)
    assert [ngrams[position] for position in suffix_array] == sorted(ngrams)
    assert longest_previous_factors(suffix_array, lcp).tolist() == expected


@pytest.mark.parametrize(
    ("min_bytes", "keep_first", "pieces_per_part"),
    [(40, True, 256), (40, True, 2), (24, False, 2), (1, True, 50)],
)
def test_repeated_bytes_match_brute_force(
    spark, many_partitions, min_bytes, keep_first, pieces_per_part
):
    rows = with_doc_ids(generate_texts_with_repeats(min_bytes))
    doc_bytes = {doc_id: (text or "").encode() for doc_id, text in rows}
    masks = compute_duplicate_masks(
        doc_bytes,
        min_bytes,
        lambda position, occurrences: (
            position != occurrences[0] if keep_first else len(occurrences) > 1
        ),
    )

    docs_df = make_documents_df(spark, rows + rows[:30])
    actual = remove_repeated_bytes(
        docs_df, min_bytes, keep_first, pieces_per_part
    ).collect()

    assert len(actual) == len(rows) + 30
    assert_extra_columns_preserved(actual)
    for row in actual:
        assert row.removed_spans == mask_to_spans(masks[row.doc_id])
        assert row.kept_bytes == bytes(
            drop_masked_tokens(doc_bytes[row.doc_id], masks[row.doc_id])
        )
        assert (row.n_bytes, row.n_removed) == (
            len(doc_bytes[row.doc_id]),
            sum(masks[row.doc_id]),
        )


@pytest.mark.parametrize(
    ("min_words", "pieces_per_part"), [(13, 256), (13, 2), (8, 5), (1, 50)]
)
def test_repeated_passages_match_brute_force(
    spark, many_partitions, min_words, pieces_per_part
):
    rows = with_doc_ids(generate_texts_with_repeats(min_words))
    doc_words = {doc_id: tuple((text or "").encode().split()) for doc_id, text in rows}
    masks = compute_duplicate_masks(
        doc_words,
        min_words,
        lambda position, occurrences: position[0] > occurrences[0][0],
    )

    docs_df = make_documents_df(spark, rows + rows[:30])
    actual = remove_repeated_passages(docs_df, min_words, pieces_per_part).collect()

    assert len(actual) == len(rows) + 30
    assert_extra_columns_preserved(actual)
    for row in actual:
        assert row.removed_spans == mask_to_spans(masks[row.doc_id])
        assert row.kept_text.encode() == b" ".join(
            drop_masked_tokens(doc_words[row.doc_id], masks[row.doc_id])
        )
        assert (row.n_words, row.n_removed) == (
            len(doc_words[row.doc_id]),
            sum(masks[row.doc_id]),
        )


def test_removes_self_overlapping_repeats(spark):
    rows = [
        (period, (generate_text(period, 30)[:period] * 99)[: 100 + period])
        for period in range(9, 60)
    ]
    actual = remove_repeated_bytes(
        make_documents_df(spark, rows), min_bytes=100
    ).collect()
    assert all(row.removed_spans == [(row.doc_id, row.n_bytes)] for row in actual)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_null_ids_rank_last_and_texts_sharing_an_id_are_not_merged(spark, remove):
    first, second, third = (generate_text(seed, 120) for seed in range(3))
    rows = [(None, first), (None, third), (1, first), (1, second), (2, second)]
    has_removals = {
        (r.doc_id, r.text): r.n_removed > 0
        for r in remove(make_documents_df(spark, rows)).collect()
    }
    assert [has_removals[row] for row in rows] == [True, False, False, False, True]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no text"])
def test_empty_input_has_no_removed_spans(spark, remove, texts):
    actual = remove(make_documents_df(spark, with_doc_ids(texts))).collect()
    assert [(row.n_removed, row.removed_spans) for row in actual] == [(0, [])] * len(
        texts
    )


def test_byte_query_matches_brute_force(spark, small_data):
    doc_bytes = dict(
        query_rows("SELECT doc_id, encode(text) FROM documents", small_data)
    )
    masks = compute_duplicate_masks(
        doc_bytes, 400, lambda position, occurrences: len(occurrences) > 1
    )
    digests = {
        i: hashlib.sha256(bytes(drop_masked_tokens(doc_bytes[i], masks[i]))).hexdigest()
        for i in doc_bytes
    }
    expected = [
        (i, len(doc_bytes[i]), sum(masks[i]), len(mask_to_spans(masks[i])), digests[i])
        for i in doc_bytes
    ]
    assert sorted(queries.repeated_byte_removal(spark, small_data).collect()) == sorted(
        expected
    )


def test_passage_query_matches_sql(spark, medium_data):
    result_df = queries.repeated_passage_removal(spark, medium_data)
    assert_matches_sql(result_df, sql.REPEATED_PASSAGE_REMOVAL, medium_data)
