"""Detect verbatim or lightly edited benchmark items in documents.

Each document window with the same length as an item gets a weighted SimHash of its word shingles.
A multi-index over blocks of the item fingerprints returns all items of that length within a Hamming
radius (Norouzi, Punjani and Fleet, CVPR 2012). Candidates are verified with the exact weighted
Jaccard similarity of the unhashed shingles. Shingles are weighted by character count because long
words are more informative than short ones.

A window's similarity to any item is bounded by the fraction of its weight that occurs anywhere in
the benchmark. This bound prunes windows before fingerprinting without affecting the results.

An item shorter than the shingle size is treated as a single shingle. Its similarity to a window is
1 or 0, so it is looked up by hash and verified by comparing words. In scripts written without
spaces, each character counts as a word.
"""

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_type

from daybook.llm.arrays import ngram_hashes, sizes_to_offsets, concat_ranges
from daybook.llm.documents import DOC_KEY, join_doc_attributes, doc_key_columns
from daybook.llm.text import (
    Symbols,
    Tokens,
    apply_to_texts,
    encode_utf8,
    word_character,
)
from daybook.schemas import BIGINT, DOUBLE, INT, struct
from daybook.workspace import stage

LEAKS_TYPE = ArrayType(struct(item_id=BIGINT, similarity=DOUBLE, start=INT, end=INT))

_NUM_BLOCKS = 8
_FILTER_BITS = 22
_WINDOW_STARTS_PER_BATCH = 1024

# Unicode character name prefixes for scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    "BALINESE",
    "BOPOMOFO",
    "BUGINESE",
    "CJK",
    "HALFWIDTH KATAKANA",
    "HENTAIGANA",
    "HIRAGANA",
    "IDEOGRAPHIC",
    "JAVANESE",
    "KATAKANA",
    "KHMER",
    "LAO ",
    "MYANMAR",
    "NEW TAI LUE",
    "TAI ",
    "THAI",
    "YI ",
)


@dataclass(frozen=True)
class MatchRules:
    """Match thresholds: Hamming distance at most ``radius``, similarity at least ``min_similarity``.

    At similarity 0.8, fingerprints differ by 10 bits on average, and by more than 23 bits in about
    1 in 200,000 cases.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 23


def _is_unspaced(character: str) -> bool:
    return unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)


def _tokenise_words(texts: list[bytes]) -> tuple[Symbols, Tokens]:
    """Tokenise texts into lowercase symbols and words, treating punctuation as a delimiter."""
    symbols = Symbols.decode(texts).translate(word_character)
    in_word = symbols.codes != 0
    in_spaced_word = in_word & (symbols.translate(_is_unspaced).codes == 0)
    boundary = ~(in_spaced_word[:-1] & in_spaced_word[1:])
    before_first = np.flatnonzero(boundary & in_word[1:])
    last = np.flatnonzero(boundary & in_word[:-1])
    return symbols, symbols.tokens(before_first, last)


class Shingles:
    """Shingles of ``length`` consecutive words for a batch of texts."""

    def __init__(self, symbols: Symbols, words: Tokens, length: int):
        self.symbols = symbols
        self.words = words
        self.length = length
        self.counts = np.maximum(np.diff(self.words.offsets) - length + 1, 0)
        self.offsets = sizes_to_offsets(self.counts)
        self.first_word = concat_ranges(self.words.offsets[:-1], self.counts)
        self.hashes = ngram_hashes(self.words.hashes, length)[self.first_word]
        char_offsets = sizes_to_offsets(self.words.end - self.words.begin)
        self.weights = (
            char_offsets[self.first_word + length] - char_offsets[self.first_word]
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the SimHash of each shingle range from prefix sums of weighted bit votes."""
        low, high = starts.min(), ends.max()
        bits = np.unpackbits(self.hashes[low:high].view(np.uint8)).reshape(-1, 64)
        votes = np.zeros((high - low + 1, 64), np.int32)
        np.cumsum(
            (2 * bits.view(np.int8) - 1) * self.weights[low:high, None],
            0,
            out=votes[1:],
        )
        return np.packbits(votes[ends - low] > votes[starts - low]).view(np.uint64)

    def spelling(self, start: int, end: int) -> tuple[bytes, ...]:
        """Return the unhashed words in a shingle range."""
        word_slice = slice(
            self.first_word[start], self.first_word[end - 1] + self.length
        )
        spans = zip(
            self.words.begin[word_slice].tolist(), self.words.end[word_slice].tolist()
        )
        return tuple(self.symbols.codes[begin:stop].tobytes() for begin, stop in spans)

    def weighted_set(self, start: int, end: int) -> Counter:
        """Map each unhashed shingle in a range to its weight multiplied by its count."""
        words = self.spelling(start, end)
        shingle_weights = Counter()
        for i, weight in enumerate(self.weights[start:end].tolist()):
            shingle_weights[words[i : i + self.length]] += weight
        return shingle_weights

    def characters(self, text_idx: int, start: int, end: int) -> tuple[int, int]:
        """Return the start and end character offsets of a shingle range within its text."""
        text_start = self.symbols.offsets[text_idx] + 1
        first = self.first_word[start]
        last = self.first_word[end - 1] + self.length - 1
        return self.words.begin[first] - text_start, self.words.end[last] - text_start


class HammingIndex:
    """Multi-index for Hamming radius search over fingerprints split into eight one-byte blocks.

    Two fingerprints within ``radius`` differ by at most ``radius // 8`` bits in some block. Each
    block has a lookup table from byte value to a bitset of the entries within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        blocks = fingerprints.view(np.uint8).reshape(-1, _NUM_BLOCKS).T
        distances = np.bitwise_count(
            blocks[:, None, :] ^ np.arange(256, dtype=np.uint8)[:, None]
        )
        self.tables = np.packbits(distances <= radius // _NUM_BLOCKS, axis=2)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of all pairs within the radius."""
        blocks = queries.view(np.uint8).reshape(-1, _NUM_BLOCKS).T
        hits = reduce(
            np.bitwise_or, (table[block] for table, block in zip(self.tables, blocks))
        )
        query_idx, entry_idx = np.nonzero(np.unpackbits(hits, axis=1))
        in_radius = (
            np.bitwise_count(queries[query_idx] ^ self.fingerprints[entry_idx])
            <= self.radius
        )
        return query_idx[in_radius], entry_idx[in_radius]


class PhraseIndex:
    """Exact-match index of single-shingle items, looked up by hash and verified by their words."""

    def __init__(self, items: Shingles):
        item_indices = np.flatnonzero(items.counts == 1)
        starts = items.offsets[item_indices]
        self.length = items.length
        self.hashes = np.unique(items.hashes[starts])
        self.by_words: dict[tuple[bytes, ...], list[int]] = {}
        for item_idx, start in zip(item_indices.tolist(), starts.tolist()):
            self.by_words.setdefault(items.spelling(start, start + 1), []).append(
                item_idx
            )

    def search(
        self, symbols: Symbols, words: Tokens
    ) -> Iterator[tuple[int, int, tuple[int, int]]]:
        """Yield the text index, item index and character span of each match, in text order."""
        windows = Shingles(symbols, words, self.length)
        nearest = self.hashes.take(
            np.searchsorted(self.hashes, windows.hashes), mode="clip"
        )
        starts = np.flatnonzero(nearest == windows.hashes)
        text_indices = np.searchsorted(windows.offsets, starts, side="right") - 1
        for text_idx, start in zip(text_indices.tolist(), starts.tolist()):
            for item_idx in self.by_words.get(windows.spelling(start, start + 1), ()):
                yield text_idx, item_idx, windows.characters(text_idx, start, start + 1)


class BenchmarkIndex:
    """Index of benchmark items, with one ``HammingIndex`` per distinct shingle count.

    Items shorter than a shingle use one ``PhraseIndex`` per distinct word count.
    """

    def __init__(
        self, item_ids: list[int | None], texts: list[bytes], rules: MatchRules
    ):
        self.item_ids, self.rules = item_ids, rules
        symbols, words = _tokenise_words(texts)
        self.items = items = Shingles(symbols, words, rules.shingle_words)
        self.phrases = [
            PhraseIndex(Shingles(symbols, words, length))
            for length in np.unique(np.diff(words.offsets)).tolist()
            if 0 < length < rules.shingle_words
        ]
        self.item_weights = np.diff(sizes_to_offsets(items.weights)[items.offsets])
        self.maybe_known = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe_known[items.hashes >> (64 - _FILTER_BITS)] = True
        self.by_size = {}
        for size in np.unique(items.counts[items.counts > 0]).tolist():
            item_indices = np.flatnonzero(items.counts == size)
            fingerprints = [
                items.fingerprints(pos, pos + size)
                for pos in items.offsets[item_indices, None]
            ]
            self.by_size[size] = item_indices, HammingIndex(
                np.concatenate(fingerprints), rules.radius
            )

    def leaks(self, text: Column | str = "text") -> Column:
        return apply_to_texts(self._leaks, text, LEAKS_TYPE, slice_bytes=1 << 18)

    def _leaks(self, texts: list[bytes]) -> pa.Array:
        symbols, words = _tokenise_words(texts)
        shingles = Shingles(symbols, words, self.rules.shingle_words)
        best: list[dict[int, tuple]] = [{} for _ in texts]
        for index in self.phrases:
            for text_idx, item_idx, span in index.search(symbols, words):
                best[text_idx].setdefault(
                    item_idx, (self.item_ids[item_idx], 1.0, *span)
                )
        candidates = sorted(self._candidates(shingles), key=lambda c: (-c[0], c[3]))
        for upper_bound, text_idx, item_idx, start, end in candidates:
            if (
                item_idx in best[text_idx]
                and upper_bound <= best[text_idx][item_idx][1]
            ):
                continue
            window_set = shingles.weighted_set(start, end)
            item_set = self.items.weighted_set(
                *self.items.offsets[item_idx : item_idx + 2]
            )
            similarity = (window_set & item_set).total() / (
                window_set | item_set
            ).total()
            no_improvement = (
                item_idx in best[text_idx] and similarity <= best[text_idx][item_idx][1]
            )
            if similarity >= self.rules.min_similarity and not no_improvement:
                span = shingles.characters(text_idx, start, end)
                best[text_idx][item_idx] = (self.item_ids[item_idx], similarity, *span)
        return pa.array(
            [list(matches.values()) for matches in best], to_arrow_type(LEAKS_TYPE)
        )

    def _candidates(
        self, shingles: Shingles
    ) -> Iterator[tuple[float, int, int, int, int]]:
        """Yield each candidate's similarity upper bound, text and item index, and shingle range."""
        in_filter = self.maybe_known[
            (shingles.hashes >> (64 - _FILTER_BITS)).view(np.int64)
        ]
        cum_weight = sizes_to_offsets(shingles.weights)
        cum_hit_weight = sizes_to_offsets(shingles.weights * in_filter)
        cum_margin = cum_hit_weight - (self.rules.min_similarity - 1e-6) * cum_weight
        for size, (item_indices, index) in self.by_size.items():
            for text_idx, start, end in _find_candidate_windows(
                shingles, cum_margin, size
            ):
                window, entry = index.search(shingles.fingerprints(start, end))
                text_idx, item_idx, start, end = (
                    text_idx[window],
                    item_indices[entry],
                    start[window],
                    end[window],
                )
                window_weight = cum_weight[end] - cum_weight[start]
                item_weight = self.item_weights[item_idx]
                max_overlap = np.minimum(
                    cum_hit_weight[end] - cum_hit_weight[start], item_weight
                )
                upper_bound = max_overlap / (window_weight + item_weight - max_overlap)
                mask = upper_bound >= self.rules.min_similarity
                yield from zip(
                    *(
                        arr[mask].tolist()
                        for arr in (upper_bound, text_idx, item_idx, start, end)
                    )
                )


def _find_candidate_windows(
    shingles: Shingles, cum_margin: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text index, start and end of windows with no net decrease in ``cum_margin``.

    Nearby windows are batched together. A text shorter than ``size`` is a single window.
    """
    offsets = shingles.offsets
    short_mask = (
        (shingles.counts > 0)
        & (shingles.counts < size)
        & (np.diff(cum_margin[offsets]) >= 0)
    )
    start = np.flatnonzero(cum_margin[size:] >= cum_margin[:-size])
    start = start[
        start + size <= offsets[np.searchsorted(offsets, start, side="right")]
    ]
    start = np.sort(np.append(start, offsets[:-1][short_mask]))
    text_idx = np.searchsorted(offsets, start, side="right") - 1
    end = np.minimum(start + size, offsets[text_idx + 1])
    cursor = 0
    while cursor < len(start):
        batch = slice(
            cursor, np.searchsorted(start, start[cursor] + _WINDOW_STARTS_PER_BATCH)
        )
        yield text_idx[batch], start[batch], end[batch]
        cursor = batch.stop


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    index_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``leaks``: each item's best ``similarity`` and character span, sorted by ``item_id``.

    ``benchmark`` has columns ``item_id`` and ``text``. An item shorter than a shingle matches
    wherever its words appear consecutively, however common they are. Items and texts that are null
    or have no words never match, duplicate items count once, and an empty benchmark yields no
    leaks. If an item appears verbatim more than once, the first occurrence is reported. See
    ``daybook.llm`` for other edge cases.

    A benchmark of up to ``index_bytes`` is shipped with the tasks, so documents are not shuffled. A
    larger one is split into shards of about that size, with one scan per shard and the same result.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), encode_utf8("text").alias("text")
    ).distinct()
    (total_bytes,) = items.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    num_shards = max(math.ceil(total_bytes / index_bytes), 1)

    def find_leaks(shard: int) -> Column:
        shard_df = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        columns = shard_df.toArrow().to_pydict()
        return BenchmarkIndex(columns["item_id"], columns["text"], rules).leaks()

    if num_shards == 1:
        return docs.withColumn("leaks", F.sort_array(find_leaks(0)))
    match_dfs = (
        docs.select(*doc_key_columns(), F.explode(find_leaks(n)).alias("leak"))
        for n in range(num_shards)
    )
    matches_by_doc = reduce(DataFrame.union, map(stage, match_dfs)).groupBy(*DOC_KEY)
    leaks = matches_by_doc.agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
    return join_doc_attributes(docs, leaks).withColumn(
        "leaks", F.coalesce("leaks", F.array().cast(LEAKS_TYPE))
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop rows in which ``with_leaks`` finds a benchmark item, leaving the rest unchanged."""
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        with_leaks(nested_df, benchmark, rules)
        .where(F.size("leaks") == 0)
        .select("row.*")
    )
