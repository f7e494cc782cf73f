"""Find duplicate fixed-length windows in a corpus by co-locating only the candidate matches.

A window's *anchor* is its minimum-hash n-gram (Schleimer, Wilkerson and Aiken, "Winnowing",
SIGMOD 2003), so equal windows have equal anchors. Consecutive windows of a document that share an
anchor form a *segment* (one row of ``pieces``). The first pass shuffles only the anchors. Segments
whose anchor recurs are then extracted and shuffled by anchor, and a ``Matcher`` compares their
content. Hashes only select candidates, so collisions cannot cause false matches.

To handle skew, a hot anchor is salted into buckets of bounded size (the ``part`` column). Each
bucket resolves its own duplicates and passes the remaining windows to the next round, resegmented
with longer, more selective anchors. In the last round the anchor is the whole window, and every
bucket also receives the window's first and last occurrence, which resolves all remaining windows.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.llm.arrays import (
    run_start_mask,
    ngram_hashes,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    sliding_reduce,
)
from daybook.llm.documents import (
    DOC_KEY,
    join_doc_attributes,
    doc_key_columns,
    bind_once,
)
from daybook.llm.text import Tokens, iter_batch_slices, encode_utf8
from daybook.schemas import BIGINT, BOOLEAN, INT, extend_schema, struct
from daybook.workspace import stage, stage_with_metrics

SEGMENTS_PER_BUCKET = 256

# Match state of a window: no known duplicate, only later duplicates, or an earlier duplicate.
UNMATCHED, FIRST_COPY, LATER_COPY = 0, 1, 2

SPANS_TYPE = ArrayType(struct(start=INT, end=INT))

_POSITION_KEY = (*DOC_KEY, "start")
_SEGMENT_METADATA_SCHEMA = struct(
    doc=BIGINT, version=BIGINT, start=INT, windows=INT, anchor=BIGINT
)
_ANCHOR_SCAN_SCHEMA = extend_schema(_SEGMENT_METADATA_SCHEMA, turn=INT, recurs=BOOLEAN)
_SEGMENT_SCHEMA = extend_schema(_SEGMENT_METADATA_SCHEMA, content=BinaryType())
_MATCH_RESULT_SCHEMA = extend_schema(_SEGMENT_SCHEMA, state=INT)
_WINDOWS_PER_BATCH = 1 << 15
_MAX_POSITION = (1 << 31) - 1

_SHUFFLE_CONFIG_KEYS = (
    # Delete shuffle files as soon as a step finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    # The anchor scan depends on row order. Rerun downstream stages if a retry's output differs.
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)


@dataclass(frozen=True)
class Matcher(ABC):
    """A strategy for finding duplicate windows of ``window`` tokens."""

    window: int

    @abstractmethod
    def anchor_lengths(self) -> list[int]:
        """Return the anchor lengths to try in ascending order, ending with ``window``."""

    @abstractmethod
    def tokenise(self, texts: list[bytes]) -> tuple[bytes, Tokens]:
        """Return the concatenated texts and their tokens, with byte offsets into that buffer."""

    @abstractmethod
    def classify(self, pieces: pa.RecordBatch, anchor_length: int) -> np.ndarray:
        """Return each window's match state within ``pieces``, which must be in corpus order."""


def find_repeated_spans(
    docs: DataFrame, matcher: Matcher, segments_per_bucket: int = SEGMENTS_PER_BUCKET
) -> DataFrame:
    """Return unmerged runs of repeated windows as ``DOC_KEY``, ``start``, ``end`` and ``state``."""
    texts = docs.select(*doc_key_columns(), encode_utf8("text").alias("content"))
    results = []
    with _override_shuffle_config(docs.sparkSession):
        segments, hot_anchors = _find_candidate_segments(
            texts, matcher, segments_per_bucket
        )
        for length, next_length in pairwise([*matcher.anchor_lengths(), None]):
            partitioned = _partition_by_anchor(
                segments, hot_anchors, with_extremes=next_length is None
            )
            result, metrics = stage_with_metrics(
                partitioned.mapInArrow(
                    partial(_resolve_matches, matcher, length, next_length),
                    _MATCH_RESULT_SCHEMA,
                ),
                unsettled=F.count("anchor"),
            )
            results.append(result)
            if not metrics["unsettled"]:
                break
            segments = result.where(F.col("anchor").isNotNull()).select(
                *_SEGMENT_SCHEMA.names
            )
            hot_anchors = _find_hot_anchors(segments, segments_per_bucket)
    end = F.col("start") + F.col("windows") + (matcher.window - 1)
    repeated = reduce(DataFrame.union, results).where(F.col("state") != UNMATCHED)
    return repeated.select(*_POSITION_KEY, end.alias("end"), "state")


def with_removed_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``removed_spans`` (the merged ``spans``) and ``n_removed`` (their total length)."""
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    merged = spans_by_doc.select(
        *DOC_KEY, _merge_spans(F.col("spans")).alias("removed_spans")
    )
    removed_spans = F.coalesce("removed_spans", F.array().cast(SPANS_TYPE))
    num_removed = F.aggregate(
        removed_spans, F.lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return join_doc_attributes(docs, merged).withColumns(
        {"removed_spans": removed_spans, "n_removed": num_removed.cast("long")}
    )


def uncovered_spans(spans: Column, start: Column, end: Column) -> Column:
    """Return the gaps between ``start`` and ``end`` not covered by ``spans``, which may be unsorted.

    A position is uncovered if as many spans have ended before it as have started.
    """
    gap_starts = F.concat(F.array(start), F.sort_array(spans["end"]))
    gap_ends = F.concat(F.sort_array(spans["start"]), F.array(end))
    return F.filter(
        F.arrays_zip(gap_starts, gap_ends).cast(SPANS_TYPE),
        lambda gap: gap["start"] < gap["end"],
    )


def _merge_spans(spans: Column) -> Column:
    lower, upper = F.lit(-1), F.lit(_MAX_POSITION)
    return bind_once(
        uncovered_spans(spans, lower, upper),
        lambda gaps: uncovered_spans(gaps, lower, upper),
    )


@contextmanager
def _override_shuffle_config(spark: SparkSession) -> Iterator[None]:
    original_config = {name: spark.conf.get(name) for name in _SHUFFLE_CONFIG_KEYS}
    for name in original_config:
        spark.conf.set(name, "true")
    try:
        yield
    finally:
        for name, value in original_config.items():
            spark.conf.set(name, value)


def _find_candidate_segments(
    texts: DataFrame, matcher: Matcher, segments_per_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return the segments whose first-round anchor recurs, and the hot anchors among them."""
    batches_with_anchor = F.count("*").over(Window.partitionBy("anchor", "turn"))
    segment_metadata = stage(
        texts.mapInArrow(partial(_scan_anchors, matcher), _ANCHOR_SCAN_SCHEMA)
        .withColumn("recurs", F.col("recurs") | (batches_with_anchor > 1))
        .where("recurs")
        .select(*_SEGMENT_METADATA_SCHEMA.names)
    )
    candidates_by_doc = segment_metadata.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "windows", "anchor")).alias("wanted")
    )
    candidate_texts = texts.dropDuplicates(DOC_KEY).join(
        candidates_by_doc, list(DOC_KEY)
    )
    segments = candidate_texts.mapInArrow(
        partial(_extract_candidate_segments, matcher), _SEGMENT_SCHEMA
    )
    # Stage the segments so the text shuffle is cleaned up before the segment shuffle starts.
    return stage(segments), _find_hot_anchors(segment_metadata, segments_per_bucket)


def _find_hot_anchors(pieces: DataFrame, segments_per_bucket: int) -> DataFrame:
    """Return the anchors that need more than one bucket, with their bucket counts.

    The result is staged so that Spark knows its size and broadcasts it only if it is small.
    """
    num_buckets = F.ceil(F.count("*") / segments_per_bucket).alias("parts")
    return stage(
        pieces.groupBy("anchor")
        .agg(num_buckets)
        .where(F.col("parts") > 1)
        .hint("rebalance")
    )


def _partition_by_anchor(
    pieces: DataFrame, hot_anchors: DataFrame, with_extremes: bool
) -> DataFrame:
    """Repartition and sort by ``anchor`` and the salt ``part``; ``parts`` is 1 if unsalted."""
    salted = pieces.join(hot_anchors, "anchor", "left").fillna(1, "parts")
    salted = salted.withColumn("part", F.pmod(F.xxhash64(*_POSITION_KEY), "parts"))
    if with_extremes:
        position = F.struct(*_POSITION_KEY)
        extremes = (
            pieces.join(hot_anchors, "anchor")
            .groupBy("anchor", "parts", "windows", "content")
            .agg(F.array(F.min(position), F.max(position)).alias("extremes"))
            .select("*", F.inline("extremes"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        )
        salted = salted.unionByName(extremes.drop("extremes"))
    return salted.repartition("anchor", "part").sortWithinPartitions("anchor", "part")


def _scan_anchors(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield metadata for each segment. ``turn`` is its row number per anchor within the batch.

    Segments are compared across batches by anchor and ``turn``, so even a hot anchor contributes
    at most one row per batch to each group.
    """
    for batch in batches:
        slice_results = []
        for batch_slice in iter_batch_slices(batch["content"]):
            _, tokens = matcher.tokenise(batch["content"][batch_slice].to_pylist())
            text_ids, *metadata = _winnow(
                tokens, matcher.window, matcher.anchor_lengths()[0]
            )
            slice_results.append((text_ids + batch_slice.start, *metadata))
        text_ids, starts, window_counts, anchors = map(
            np.concatenate, zip(*slice_results)
        )
        order = np.argsort(anchors)
        _, counts = find_runs(anchors[order])
        row_numbers = np.empty(len(order), np.int32)
        recurs = np.empty(len(order), bool)
        row_numbers[order], recurs[order] = concat_ranges(0, counts), np.repeat(
            counts > 1, counts
        )
        yield _build_record_batch(
            _ANCHOR_SCAN_SCHEMA,
            batch,
            text_ids,
            starts,
            window_counts,
            anchors,
            row_numbers,
            recurs,
        )


def _winnow(tokens: Tokens, window: int, anchor_length: int) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start token, window count (at most ``window``) and anchor."""
    ngrams = ngram_hashes(tokens.hashes, anchor_length)
    anchors = sliding_reduce(ngrams, window - anchor_length + 1, np.minimum)
    limits = np.maximum(tokens.offsets[1:] - window + 1, tokens.offsets[:-1])
    boundaries = np.sort(
        np.concatenate(
            [np.flatnonzero(run_start_mask(anchors)), tokens.offsets, limits]
        )
    )
    # In periodic text the anchor stays the same after its first n-gram leaves the window.
    # Split there so the anchor is detected as recurring.
    exits = np.flatnonzero(ngrams[: len(anchors)] == anchors)
    first_exits = exits[
        run_start_mask(np.searchsorted(boundaries, exits, side="right"))
    ]
    boundaries = np.sort(np.append(boundaries, first_exits + 1))

    run_lengths = np.diff(boundaries)
    segments_per_run = -(-run_lengths // window)
    run_ids = segment_ids(segments_per_run)
    offsets = concat_ranges(0, segments_per_run) * window
    starts = boundaries[run_ids] + offsets
    window_counts = np.minimum(run_lengths[run_ids] - offsets, window)
    text_ids = np.searchsorted(tokens.offsets, starts, side="right") - 1
    in_bounds = starts < limits[text_ids]
    text_ids = text_ids[in_bounds]
    starts = starts[in_bounds]
    return (
        text_ids,
        starts - tokens.offsets[text_ids],
        window_counts[in_bounds],
        anchors[starts].view(np.int64),
    )


def _extract_token_ranges(
    data: bytes,
    tokens: Tokens,
    text_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> list[bytes]:
    first_tokens = tokens.offsets[text_ids] + starts
    byte_ranges = zip(
        tokens.begin[first_tokens].tolist(),
        tokens.end[first_tokens + lengths - 1].tolist(),
    )
    return [data[begin:end] for begin, end in byte_ranges]


def _extract_candidate_segments(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["content"], 1 << 19):
            docs = batch[batch_slice]
            data, tokens = matcher.tokenise(docs["content"].to_pylist())
            text_ids = segment_ids(docs["wanted"].value_lengths().to_numpy())
            starts, window_counts, anchors = (
                c.to_numpy() for c in docs["wanted"].flatten().flatten()
            )
            content = _extract_token_ranges(
                data, tokens, text_ids, starts, window_counts + matcher.window - 1
            )
            yield _build_record_batch(
                _SEGMENT_SCHEMA, docs, text_ids, starts, window_counts, anchors, content
            )


def _resolve_matches(
    matcher: Matcher,
    length: int,
    next_length: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows, plus new segments for unresolved windows of hot anchors."""
    for segments in map(_sort_and_deduplicate, _rebatch_by_bucket(batches)):
        window_counts = segments["windows"].to_numpy()
        starts = segments["start"].to_numpy()
        segment_idx = segment_ids(window_counts)
        offsets = concat_ranges(0, window_counts)
        state = matcher.classify(segments, length)

        run_starts, run_lengths = find_runs(segment_idx, state)
        is_repeat = state[run_starts] != UNMATCHED
        first_idx = run_starts[is_repeat]
        nulls = pa.nulls(is_repeat.sum())
        positions = starts[segment_idx[first_idx]] + offsets[first_idx]
        yield _build_record_batch(
            _MATCH_RESULT_SCHEMA,
            segments,
            segment_idx[first_idx],
            positions,
            run_lengths[is_repeat],
            nulls,
            nulls,
            state[first_idx],
        )

        is_unresolved = (state != LATER_COPY) & (segments["parts"].to_numpy() > 1)[
            segment_idx
        ]
        if next_length and is_unresolved.any():
            run_starts, run_lengths = find_runs(segment_idx, is_unresolved)
            first_idx = run_starts[is_unresolved[run_starts]]
            counts = run_lengths[is_unresolved[run_starts]]
            yield _resegment(
                matcher,
                next_length,
                segments.take(segment_idx[first_idx]),
                offsets[first_idx],
                counts,
            )


def _resegment(
    matcher: Matcher,
    length: int,
    pieces: pa.RecordBatch,
    offsets: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Resegment ``counts`` windows from ``offsets`` in each segment, using anchors of ``length``."""
    trailing_tokens = matcher.window - 1
    data, tokens = matcher.tokenise(pieces["content"].to_pylist())
    substrings = _extract_token_ranges(
        data, tokens, np.arange(len(pieces)), offsets, counts + trailing_tokens
    )
    data, tokens = matcher.tokenise(substrings)
    text_ids, starts, window_counts, anchors = _winnow(tokens, matcher.window, length)
    content = _extract_token_ranges(
        data, tokens, text_ids, starts, window_counts + trailing_tokens
    )
    positions = (pieces["start"].to_numpy() + offsets)[text_ids] + starts
    return _build_record_batch(
        _MATCH_RESULT_SCHEMA,
        pieces,
        text_ids,
        positions,
        window_counts,
        anchors,
        content,
        [UNMATCHED] * len(positions),
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted segments to about ``_WINDOWS_PER_BATCH`` windows without splitting a bucket."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        bucket_starts, _ = find_runs(
            buffer["anchor"].to_numpy(), buffer["part"].to_numpy()
        )
        window_offsets = sizes_to_offsets(buffer["windows"].to_numpy())[bucket_starts]
        boundaries = bucket_starts[run_start_mask(window_offsets // _WINDOWS_PER_BATCH)]
        yield from (buffer[start:end] for start, end in pairwise(boundaries))
        buffer = buffer[boundaries[-1] :]
    if buffer is not None:
        yield buffer


def _sort_and_deduplicate(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Sort and deduplicate segments by position to prevent self-matches."""
    key_columns = [pieces[name].to_numpy() for name in _POSITION_KEY]
    order = np.lexsort(key_columns[::-1])
    return pieces.take(
        order[run_start_mask(*(column[order] for column in key_columns))]
    )


def _build_record_batch(
    schema: StructType, source: pa.RecordBatch, row_idx: np.ndarray, *extra_columns
) -> pa.RecordBatch:
    """Build a batch from the ``DOC_KEY`` of the given ``source`` rows, then ``extra_columns``."""
    columns = [
        *(source[name].take(row_idx) for name in DOC_KEY),
        *map(pa.array, extra_columns),
    ]
    return pa.record_batch(columns, names=schema.names).cast(to_arrow_schema(schema))
