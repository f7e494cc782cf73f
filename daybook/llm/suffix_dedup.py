"""Exact substring deduplication using suffix arrays and longest previous factor (LPF) arrays.

The LPF of a position is the longest substring that starts both there and at an earlier position.
In suffix order, the earlier occurrence is at the previous or next smaller position (Crochemore and
Ilie, "Computing longest previous factor in linear time", 2008). An LPF that reaches the minimum
length identifies a duplicate.

The suffix array of the full corpus is never materialized. ``repeats`` co-locates all suffixes that
could share a prefix of the minimum length, and each task sorts its own suffixes to that depth.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm import repeats
from daybook.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges
from daybook.llm.documents import bind_once
from daybook.llm.repeats import FIRST_COPY, LATER_COPY, UNMATCHED
from daybook.llm.text import Tokens, encode_utf8


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    pieces_per_part: int = repeats.SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by offset in the UTF-8 text. They may overlap or be
    in the same document, but never cross document boundaries. With ``keep_first=False``, the first
    occurrence is removed too.

    Adds ``n_bytes``, ``removed_spans`` (zero-based, end-exclusive byte offsets), ``n_removed`` and
    ``kept_bytes``, which is binary because a span can split a multi-byte character. Nothing is
    removed from null, empty or short texts, and duplicate rows do not match each other. See the
    package docstring for other edge cases.
    """
    spans = repeats.find_repeated_spans(docs, SuffixMatcher(min_bytes), pieces_per_part)
    if keep_first:
        spans = spans.filter(F.col("state") == LATER_COPY)
    return repeats.with_removed_spans(docs, spans).withColumns(
        {
            "n_bytes": F.octet_length(encode_utf8("text")).cast("long"),
            "kept_bytes": bind_once(encode_utf8("text"), _remove_byte_spans),
        }
    )


def _remove_byte_spans(data: Column) -> Column:
    gaps = repeats.uncovered_spans(
        F.col("removed_spans"), F.lit(0), F.octet_length(data)
    )
    parts = F.transform(
        gaps, lambda gap: data.substr(gap["start"] + 1, gap["end"] - gap["start"])
    )
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


class SuffixMatcher(repeats.Matcher):
    """Suffix array matcher that treats each byte as a token."""

    def anchor_lengths(self) -> list[int]:
        return sorted(
            {self.window - int(self.window * slack) for slack in (0.75, 0.06, 0)}
        )

    def tokenise(self, texts: list[bytes]) -> tuple[bytes, Tokens]:
        data = b"".join(texts)
        positions = np.arange(len(data) + 1, dtype=np.int32)
        offsets = sizes_to_offsets([len(text) for text in texts])
        return data, Tokens(
            np.frombuffer(data, np.uint8), positions[:-1], positions[1:], offsets
        )

    def classify(self, segments: pa.RecordBatch, anchor_length: int) -> np.ndarray:
        # Identical segments have identical suffixes, so only sort the first occurrence of each.
        encoded = segments["content"].dictionary_encode()
        content_ids = encoded.indices.to_numpy()
        window_counts = segments["windows"].to_numpy()
        _, first_indices, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        _, tokens = self.tokenise(encoded.dictionary.to_pylist())
        starts = concat_ranges(tokens.offsets[:-1], window_counts[first_indices])

        suffixes, lcp = build_suffix_array(tokens.hashes, starts, self.window)
        duplicate_ranks = np.flatnonzero(lcp == self.window)
        first_states = np.repeat(
            np.where(counts > 1, FIRST_COPY, UNMATCHED), window_counts[first_indices]
        )
        first_states[suffixes[duplicate_ranks]] = first_states[
            suffixes[duplicate_ranks - 1]
        ] = FIRST_COPY
        first_states[longest_previous_factors(suffixes, lcp) == self.window] = (
            LATER_COPY
        )

        is_first = np.isin(np.arange(len(segments)), first_indices)
        states = np.full(window_counts.sum(), LATER_COPY)
        states[is_first[segment_ids(window_counts)]] = first_states
        return states


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns the suffix array, as indices into ``starts``, and the LCP array, which holds the length
    of the longest common prefix of each suffix and its predecessor.
    """
    prefixes = sliding_window_view(data, depth)
    suffixes = np.argsort(prefixes[starts].view(f"V{depth}").ravel(), kind="stable")
    sorted_prefixes = prefixes[starts[suffixes]]
    mismatches = np.ones((len(starts), depth + 1), bool)
    np.not_equal(sorted_prefixes[1:], sorted_prefixes[:-1], out=mismatches[1:, :depth])
    return suffixes, mismatches.argmax(axis=1)


def longest_previous_factors(suffixes: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the LPF array: for each position, its maximum LCP with any earlier position."""
    previous_lcp = _lcp_with_previous_smaller(suffixes, lcp)
    next_lcp = _lcp_with_previous_smaller(suffixes[::-1], np.roll(lcp[::-1], 1))[::-1]
    lpf = np.empty_like(lcp)
    lpf[suffixes] = np.maximum(previous_lcp, next_lcp)
    return lpf


def _lcp_with_previous_smaller(suffixes: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Compute each rank's LCP with the previous smaller position, using pointer jumping."""
    min_lcp = lcp.copy()
    active = np.arange(len(suffixes))
    predecessor = active - 1
    while len(active):
        is_larger = suffixes[predecessor[active]] > suffixes[active]
        active = active[is_larger & (min_lcp[active] > 0)]
        skipped = predecessor[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        predecessor[active] = predecessor[skipped]
    return min_lcp
