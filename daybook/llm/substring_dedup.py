"""Remove passages that appear in an earlier document, using seed-and-extend matching.

``repeats`` joins documents on winnowed word n-grams, which serve as seeds. Each occurrence of a
seed is extended word by word in both directions against the seed's earliest occurrence, and a match
that reaches the minimum length is a duplicate. When an occurrence diverges from the earliest one,
the mismatched word is added to its seed and it is compared with the earliest occurrence of that
longer seed. This finds every duplicate without an all-pairs comparison. Matches from neighbouring
seeds are then merged into maximal spans.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm import repeats
from daybook.llm.arrays import (
    run_start_mask,
    ngram_hashes,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from daybook.llm.documents import bind_once, temp_column_name
from daybook.llm.repeats import LATER_COPY, UNMATCHED
from daybook.llm.text import Symbols, Tokens

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTE_CODES = np.array(
    [0 if bytes([b]).isspace() else b + 1 for b in range(256)], np.uint64
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    pieces_per_part: int = repeats.SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also appears under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Repeats within one id are kept.

    Adds ``n_words``, ``removed_spans`` (zero-based word offsets, end exclusive), ``n_removed`` and
    ``kept_text`` (the remaining words joined by single spaces). A null or empty text has no words,
    and duplicate rows do not match each other. See the package docstring for other edge cases.
    """
    spans = repeats.find_repeated_spans(docs, SeedMatcher(min_words), pieces_per_part)
    words_column = temp_column_name(docs, "words")
    return (
        repeats.with_removed_spans(docs, spans)
        .withColumn(
            words_column,
            F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0),
        )
        .withColumn("n_words", F.size(words_column).cast("long"))
        .withColumn("kept_text", bind_once(F.col(words_column), _remove_word_spans))
        .drop(words_column)
    )


def _remove_word_spans(words: Column) -> Column:
    gaps = repeats.uncovered_spans(F.col("removed_spans"), F.lit(0), F.size(words))
    word_slices = F.transform(
        gaps, lambda gap: F.slice(words, gap["start"] + 1, gap["end"] - gap["start"])
    )
    return F.array_join(F.flatten(word_slices), " ")


@dataclass(frozen=True)
class _Seeds:
    """Seed occurrences, each with a group id, a starting word position and extension bounds."""

    group: np.ndarray
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> "_Seeds":
        return _Seeds(self.group[rows], self.at[rows], self.low[rows], self.high[rows])


class SeedMatcher(repeats.Matcher):
    """A seed-and-extend matcher over word tokens."""

    def anchor_lengths(self) -> list[int]:
        return sorted({max(self.window // 2, 1), self.window})

    def tokenise(self, texts: list[bytes]) -> tuple[bytes, Tokens]:
        data = b" %b " % b"  ".join(texts)
        codes = _BYTE_CODES.take(np.frombuffer(data, np.uint8))
        return (
            data,
            Symbols(codes, sizes_to_offsets([len(text) + 2 for text in texts])).words(),
        )

    def classify(self, pieces: pa.RecordBatch, anchor_length: int) -> np.ndarray:
        data, tokens = self.tokenise(pieces["content"].to_pylist())
        words = _encode_words(data, tokens)
        segment_idx = segment_ids(np.diff(tokens.offsets))
        anchors, doc_ids = (
            pieces[name].to_numpy()[segment_idx] for name in ("anchor", "doc")
        )

        ngrams = ngram_hashes(tokens.hashes, anchor_length).view(np.int64)
        positions = np.flatnonzero(ngrams == anchors[: len(ngrams)])
        positions = positions[
            segment_idx[positions] == segment_idx[positions + anchor_length - 1]
        ]
        low = np.maximum(
            positions + anchor_length - self.window,
            tokens.offsets[segment_idx[positions]],
        )
        high = np.minimum(
            positions + self.window, tokens.offsets[segment_idx[positions] + 1]
        )
        seeds = _Seeds(anchors[positions], positions, low, high)

        state = np.full(len(words), UNMATCHED)
        while len(seeds.at):
            seeds, earliest = _pair_with_earliest(seeds)
            begin, end = _extend_matches(words, seeds, earliest)
            is_repeat = (end - begin >= self.window) & (
                doc_ids[earliest.at] < doc_ids[seeds.at]
            )
            state[
                concat_ranges(
                    begin[is_repeat], (end - begin)[is_repeat] - self.window + 1
                )
            ] = LATER_COPY
            seeds = self._lengthen(words, seeds, begin, end)
        return state[concat_ranges(tokens.offsets[:-1], pieces["windows"].to_numpy())]

    def _lengthen(
        self, words: np.ndarray, seeds: _Seeds, begin: np.ndarray, end: np.ndarray
    ) -> _Seeds:
        """Regroup windows not contained in a match by the mismatch before it, or else after it."""
        candidates = seeds[np.tile(np.arange(len(begin)), 2)]
        mismatch_idx = np.concatenate([begin - 1, end])
        low = np.concatenate([seeds.low, np.maximum(begin, end - self.window + 1)])
        high = np.concatenate(
            [np.minimum(seeds.high, begin - 1 + self.window), seeds.high]
        )
        rows = np.flatnonzero(high - low >= self.window)
        key_columns = (
            candidates.group[rows],
            (mismatch_idx - candidates.at)[rows],
            words[mismatch_idx[rows]],
        )
        order = np.lexsort(key_columns)
        group_ids = np.cumsum(
            run_start_mask(*(column[order] for column in key_columns))
        )
        rows = rows[order]
        return _Seeds(group_ids, candidates.at[rows], low[rows], high[rows])


def _encode_words(data: bytes, tokens: Tokens) -> np.ndarray:
    """Dictionary-encode the words so that two words share an id if and only if they are equal."""
    offsets = np.column_stack([tokens.begin, tokens.end]).ravel()
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words_and_gaps.dictionary_encode().indices.to_numpy()[::2]


def _pair_with_earliest(seeds: _Seeds) -> tuple[_Seeds, _Seeds]:
    """Pair each later occurrence with the earliest occurrence in its group."""
    seeds = seeds[np.lexsort([seeds.at, seeds.group])]
    is_first = run_start_mask(seeds.group)
    return (
        seeds[~is_first],
        seeds[np.flatnonzero(is_first)[np.cumsum(is_first)[~is_first] - 1]],
    )


def _extend_matches(
    words: np.ndarray, seeds: _Seeds, references: _Seeds
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the longest match around each pair, on the ``seeds`` side."""
    max_left = np.minimum(seeds.at - seeds.low, references.at - references.low)
    max_right = np.minimum(seeds.high - seeds.at, references.high - references.at)
    left_lengths = _count_matching_words(
        words, seeds.at - 1, references.at - 1, max_left, step=-1
    )
    right_lengths = _count_matching_words(
        words, seeds.at, references.at, max_right, step=1
    )
    return seeds.at - left_lengths, seeds.at + right_lengths


def _count_matching_words(
    words: np.ndarray,
    starts: np.ndarray,
    reference_starts: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    match_lengths = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))
    for distance in range(max_lengths.max(initial=0)):
        active = active[max_lengths[active] > distance]
        offset = step * distance
        active = active[
            words[starts[active] + offset] == words[reference_starts[active] + offset]
        ]
        match_lengths[active] += 1
    return match_lengths
