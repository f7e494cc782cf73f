"""Linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

Each feature is an n-gram's log-count ratio times its sublinear term frequency (TF). The scaling
regularises discriminative n-grams less than the others (Wang and Manning, "Baselines and bigrams",
ACL 2012). Sublinear TF, ``1 + log(count)``, distinguishes sustained abuse from an incidental
match. It is not normalised by text length, so padding does not dilute a slur. The ratios use
document frequencies, so an n-gram found in nearly every text carries no signal, however often it
repeats. Scoring takes a single scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType
from pyspark.sql.pandas.types import to_arrow_type

from daybook.llm.arrays import GOLDEN_RATIO_64, run_start_mask, segment_ids, sigmoid
from daybook.llm.learning import labelled_sample, log_loss, minimise
from daybook.llm.text import (
    Symbols,
    apply_to_texts,
    iter_batch_slices,
    encode_utf8,
    visible_character,
)
from daybook.schemas import BIGINT, DOUBLE, INT, struct
from daybook.workspace import stage_with_metrics

_CODE_POINTS_PER_BATCH = 1 << 16
_FEATURES_SCHEMA = struct(entries=ArrayType(INT), strengths=ArrayType(FloatType()))


@dataclass(frozen=True)
class CharacterNGrams:
    """Lowercase n-grams of ``shortest`` to ``longest`` characters, hashed to ``bits`` bits.

    An n-gram may start or end with whitespace but never spans multiple words.
    """

    shortest: int = 3
    longest: int = 7
    bits: int = 20

    def buckets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield the hash buckets of each text's n-grams, possibly with duplicates."""
        for codes in _normalise_characters(texts):
            if len(codes) <= _CODE_POINTS_PER_BATCH:
                yield self._hash(codes)
                continue
            seen = np.zeros(1 << self.bits, bool)
            for block in self._blocks(codes):
                seen[block] = True
            yield np.flatnonzero(seen)

    def features(
        self, texts: list[bytes], vocabulary: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse vector per text: ``vocabulary`` indices and their sublinear TF values."""
        vocab_index = np.full(
            1 << self.bits, len(vocabulary), np.min_scalar_type(len(vocabulary))
        )
        vocab_index[vocabulary] = np.arange(len(vocabulary))
        for codes in _normalise_characters(texts):
            index_blocks = (vocab_index[block] for block in self._blocks(codes))
            counts = sum(
                np.bincount(block, minlength=len(vocabulary) + 1)
                for block in index_blocks
            )
            indices = np.flatnonzero(counts[:-1])
            yield indices, 1 + np.log(counts[indices])

    def _blocks(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the hash buckets of one text's n-grams in bounded-size blocks."""
        for start in range(0, len(codes), _CODE_POINTS_PER_BATCH):
            yield self._hash(
                codes[start : start + _CODE_POINTS_PER_BATCH + self.longest]
            )

    def _hash(self, codes: np.ndarray) -> np.ndarray:
        """Hash the n-grams that start within the first ``_CODE_POINTS_PER_BATCH`` code points."""
        hashes = np.ones(len(codes) + 1, np.uint64)
        buckets = []
        is_valid = np.arange(len(codes) + 1) < _CODE_POINTS_PER_BATCH
        for length in range(1, self.longest + 1):
            hashes = (hashes[:-1] + codes[length - 1 :]) * GOLDEN_RATIO_64
            is_valid = is_valid[:-1] & (length < 3 or codes[length - 2 : -1] != 0)
            if length >= self.shortest:
                buckets.append(hashes[is_valid] >> (64 - self.bits))
        return np.concatenate(buckets).view(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    grams: CharacterNGrams
    vocabulary: np.ndarray
    log_count_ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 (toxic), computed on the text without truncation.

        The result is an unaliased column that depends only on ``text``, so identical texts get
        identical scores. Null or empty texts have no n-grams and are scored on the bias alone.
        """
        return apply_to_texts(self._scores, text, DOUBLE)

    def _scores(self, texts: list[bytes]) -> pa.Array:
        coefficients = self.log_count_ratios * self.weights
        features = self.grams.features(texts, self.vocabulary)
        dot_products = [
            coefficients[indices] @ term_freqs for indices, term_freqs in features
        ]
        return pa.array(sigmoid(np.array(dot_products) + self.bias))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    ngrams: CharacterNGrams = CharacterNGrams(),
    vocabulary_size: int = 4096,
    l1: float = 0.3,
    l2: float = 1.0,
    max_examples: int = 40_000,
    max_bytes: int = 160 << 20,
) -> ToxicityModel:
    """Train on a ``labelled_sample`` of at most ``max_examples`` texts and ``max_bytes`` bytes.

    Selects the ``vocabulary_size`` n-grams whose document frequencies differ most significantly
    between classes. ``l1`` and ``l2`` are the logistic regression's regularisation strengths. With
    no labelled data, the model scores every text 0.5.
    """
    sample = labelled_sample(docs, labels, max_examples, max_bytes)
    vocabulary, ratios = _log_count_ratios(sample, ngrams, vocabulary_size)

    def encode(texts: list[bytes]) -> pa.Array:
        return pa.array(
            list(ngrams.features(texts, vocabulary)), to_arrow_type(_FEATURES_SCHEMA)
        )

    encoded = sample.withColumn(
        "features", apply_to_texts(encode, "text", _FEATURES_SCHEMA)
    )
    examples = encoded.select("draw", "label", "features.*").toArrow().sort_by("draw")
    fitted = _fit_logistic_regression(examples, ratios, l1, l2)
    return ToxicityModel(
        ngrams, vocabulary, ratios, weights=fitted[:-1], bias=float(fitted[-1])
    )


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring strictly below ``threshold``, or all rows if the vocabulary is empty.

    Retained rows are returned unchanged, including duplicates and rows containing nulls.
    """
    return docs.where(model.score() < threshold) if len(model.vocabulary) else docs


def _normalise_characters(texts: list[bytes]) -> list[np.ndarray]:
    return Symbols.decode(texts).translate(visible_character).per_text()


def _log_count_ratios(
    sample: DataFrame, ngrams: CharacterNGrams, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``top_k`` most discriminative buckets and their smoothed log-count ratios.

    Both arrays are in ascending bucket order.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << ngrams.bits), np.int32)
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                columns = batch[row_slice].to_pydict()
                for label, buckets in zip(
                    columns["label"], ngrams.buckets(columns["text"])
                ):
                    # NumPy increments a repeated index only once, giving document frequencies.
                    counts[label][buckets] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    counts, totals = stage_with_metrics(
        sample.select(encode_utf8("text").alias("text"), "label")
        .mapInArrow(count_doc_freqs, struct(bucket=BIGINT, clean=INT, toxic=INT))
        .groupBy("bucket")
        .agg(*((F.sum(name) + 1).alias(name) for name in ("clean", "toxic"))),
        clean=F.sum("clean"),
        toxic=F.sum("toxic"),
    )
    ratio = F.log(
        (F.col("toxic") / totals["toxic"]) / (F.col("clean") / totals["clean"])
    )
    standard_error = F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))
    top_buckets = counts.orderBy(F.desc(F.abs(ratio) / standard_error), "bucket").limit(
        top_k
    )
    selected = (
        top_buckets.select("bucket", ratio.alias("ratio")).toArrow().sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _fit_logistic_regression(
    examples: pa.Table, ratios: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Fit a logistic regression on the scaled features and return the weights, then the bias.

    Each weight is parameterised as a square, so it cannot flip the sign of its ratio. This also
    makes the L1 penalty smooth. That penalty keeps incidental n-grams from accumulating in long
    texts.
    """
    labels = examples["label"].to_numpy()
    index_lists = examples["entries"].combine_chunks()
    row_ids = segment_ids(index_lists.value_lengths().to_numpy())
    feature_ids = index_lists.flatten().to_numpy().astype(np.intp)
    term_freqs = examples["strengths"].combine_chunks().flatten().to_numpy()

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights = parameters[:-1]
        bias = parameters[-1]
        weights = sqrt_weights**2
        logits = (
            np.bincount(
                row_ids, (weights * ratios)[feature_ids] * term_freqs, len(labels)
            )
            + bias
        )
        errors = sigmoid(logits) - labels
        coefficient_grad = np.bincount(
            feature_ids, errors[row_ids] * term_freqs, len(ratios)
        )
        weight_grad = ratios * coefficient_grad + l1 + l2 * weights
        loss = (
            log_loss(logits, labels) + l1 * weights.sum() + l2 / 2 * (weights @ weights)
        )
        return loss, np.append(2 * sqrt_weights * weight_grad, errors.sum())

    fitted = minimise(objective, np.append(np.full(len(ratios), 0.05), 0.0), steps=100)
    return np.append(fitted[:-1] ** 2, fitted[-1])
