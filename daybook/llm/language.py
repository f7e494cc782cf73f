"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram binds its letters by multiplying
their vectors, each rotated by its position, and a text bundles its trigrams by summing their
vectors (Joshi, Halseth and Kanerva, "Language geometry using random indexing", 2016). A language's
prototype is the bundle of all its training text, and a text is assigned the language whose
prototype has the highest cosine similarity. Trigrams are weighted by the square root of their
count, so that a few frequent ones do not dominate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import splitmix64, segment_ids
from daybook.llm.text import Symbols, apply_to_texts, iter_batch_slices, encode_utf8
from daybook.schemas import BIGINT, DOUBLE, STRING, struct
from daybook.workspace import stage_and_count

UNDETERMINED = "und"
PREDICTION_SCHEMA = struct(lang=STRING, score=DOUBLE)

_CODE_POINT_BITS = 21
_NGRAMS_PER_BATCH = 512
_PARTS_PER_LANGUAGE = 16
# Texts are processed in slices to amortise the cost of binding their trigrams.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class RandomVectorSpace:
    """Random vectors of ``dimensions`` components, which any task can derive from ``seed``."""

    dimensions: int = 2048
    seed: int = 1

    def letter_vectors(self, letters: np.ndarray) -> np.ndarray:
        word_offsets = np.arange(-(-self.dimensions // 64), dtype=np.uint64)
        hashes = splitmix64(
            splitmix64(letters + (self.seed << _CODE_POINT_BITS))[:, None]
            + word_offsets
        )
        bits = np.unpackbits(hashes.view(np.uint8), axis=1, count=self.dimensions)
        return bits.view(np.int8) * 2 - 1

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the vector for each packed trigram."""
        vectors = np.ones((len(trigrams), self.dimensions), np.int8)
        for shift in range(3):
            codes = (trigrams >> (shift * _CODE_POINT_BITS)) & (
                (1 << _CODE_POINT_BITS) - 1
            )
            letters, letter_ids = np.unique(codes, return_inverse=True)
            vectors *= np.roll(self.letter_vectors(letters), shift, axis=1)[letter_ids]
        return vectors

    def bundle(self, trigram_counts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return one profile vector for each pair of distinct trigrams and their counts."""
        profile_ids = segment_ids([len(trigrams) for trigrams, _ in trigram_counts])
        trigrams, counts = map(np.concatenate, zip(*trigram_counts))
        order = np.argsort(trigrams)
        vocabulary, trigram_ids = np.unique(trigrams[order], return_inverse=True)
        profile_ids = profile_ids[order]
        weights = np.sqrt(counts[order])

        profiles = np.zeros((len(trigram_counts), self.dimensions), np.float32)
        for start in range(0, len(vocabulary), _NGRAMS_PER_BATCH):
            vectors = self.bind(vocabulary[start : start + _NGRAMS_PER_BATCH]).astype(
                np.float32
            )
            batch = slice(
                *np.searchsorted(trigram_ids, [start, start + _NGRAMS_PER_BATCH])
            )
            batch_weights = np.zeros((len(trigram_counts), len(vectors)), np.float32)
            batch_weights[profile_ids[batch], trigram_ids[batch] - start] = weights[
                batch
            ]
            profiles += batch_weights @ vectors
        return profiles.astype(np.float64)


@dataclass(frozen=True)
class LanguageModel:
    space: RandomVectorSpace
    languages: list[str]
    prototypes: np.ndarray

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the predicted ``lang`` and ``score``, cosine similarity floored at 0.

        Ties are broken alphabetically by language. A text that is null or has no letters is
        ``UNDETERMINED`` with score 0, as is every text if the model has no languages. Texts are
        never truncated. The expression reads only ``text`` and sets no output alias, and identical
        texts get the same language.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
            )
        return apply_to_texts(self._guesses, text, PREDICTION_SCHEMA, _SLICE_BYTES)

    def _guesses(self, texts: list[bytes]) -> pa.Array:
        trigram_counts = [
            np.unique(trigrams, return_counts=True)
            for trigrams in letter_trigrams(texts)
        ]
        similarities = (
            _normalise_rows(self.space.bundle(trigram_counts)) @ self.prototypes.T
        )
        predictions = [
            self.languages[nearest] if len(trigrams) else UNDETERMINED
            for nearest, (trigrams, _) in zip(
                similarities.argmax(axis=1), trigram_counts
            )
        ]
        return pa.StructArray.from_arrays(
            [predictions, similarities.max(axis=1).clip(0, 1)], PREDICTION_SCHEMA.names
        )


def letter_trigrams(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Yield each text's packed lower-case trigrams, centred on each letter. Non-letters are 0."""
    letters = Symbols.decode(texts).translate(
        lambda c: ord(c.lower()[0]) if c.isalpha() else 0
    )
    for codes in letters.per_text():
        packed = (
            codes[:-2] << 2 * _CODE_POINT_BITS
            | codes[1:-1] << _CODE_POINT_BITS
            | codes[2:]
        )
        yield packed[codes[1:-1] != 0]


def train_language_model(
    docs: DataFrame,
    space: RandomVectorSpace = RandomVectorSpace(),
    max_languages: int = 2_000,
) -> LanguageModel:
    """Train a prototype per language from rows with a non-null ``lang`` and at least one letter.

    Rows are not deduplicated. The prototypes are serialised with every task, so more than
    ``max_languages`` languages raises ``ValueError``.
    """

    def build_partial_profile(
        key: tuple[pa.Scalar, ...], trigram_counts: pa.Table
    ) -> pa.Table:
        trigrams = trigram_counts["trigram"].to_numpy().view(np.uint64)
        (profile,) = space.bundle([(trigrams, trigram_counts["count"].to_numpy())])
        indices = np.arange(space.dimensions)
        return pa.table(
            {"lang": pa.repeat(key[0], len(indices)), "place": indices, "sum": profile}
        )

    components, row_count = stage_and_count(
        docs.filter(F.col("lang").isNotNull())
        .select(F.col("lang").cast("string"), encode_utf8("text").alias("text"))
        .mapInArrow(_count_trigrams, struct(lang=STRING, trigram=BIGINT, count=BIGINT))
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .withColumn("part", F.pmod(F.xxhash64("trigram"), F.lit(_PARTS_PER_LANGUAGE)))
        .groupBy("lang", "part")
        .applyInArrow(
            build_partial_profile, struct(lang=STRING, place=BIGINT, sum=DOUBLE)
        )
        .groupBy("lang", "place")
        .agg(F.sum("sum").alias("sum"))
    )
    if row_count > max_languages * space.dimensions:
        raise ValueError(
            f"lang has {row_count // space.dimensions} values, more than max_languages"
        )
    table = components.toArrow().sort_by(
        [("lang", "ascending"), ("place", "ascending")]
    )
    prototypes = table["sum"].to_numpy().reshape(-1, space.dimensions)
    return LanguageModel(
        space, table["lang"].unique().to_pylist(), _normalise_rows(prototypes)
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for lang_index, lang in enumerate(languages.dictionary):
            texts = batch["text"].filter(languages.indices.to_numpy() == lang_index)
            for batch_slice in iter_batch_slices(texts, _SLICE_BYTES):
                all_trigrams = np.concatenate(
                    list(letter_trigrams(texts[batch_slice].to_pylist()))
                )
                trigrams, counts = np.unique(
                    all_trigrams.view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "trigram": trigrams,
                        "count": counts,
                    }
                )


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
