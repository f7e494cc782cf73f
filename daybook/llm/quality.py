"""Document quality scoring with attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the bag level. A small network encodes each
passage, a gated attention layer weights the passages, and a logistic unit scores their weighted
mean (Ilse, Tomczak and Welling, ICML 2018). All three are trained jointly, so the model learns
which passages determine the label. Scoring takes a single scan with no shuffle.
"""

import math
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, FloatType

from daybook.llm.arrays import (
    run_start_mask,
    ngram_hashes,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    sigmoid,
)
from daybook.llm.learning import labelled_sample, log_loss, minimise
from daybook.llm.text import Symbols, apply_to_texts, word_character
from daybook.schemas import DOUBLE, struct

PASSAGE_CHARACTERS = 500

_NUM_CHARACTER_CLASSES = 8
_WORD_BUCKETS = 64
_WORD_LENGTH_BUCKETS = 16
NUM_FEATURES = _NUM_CHARACTER_CLASSES**2 + _WORD_BUCKETS + _WORD_LENGTH_BUCKETS + 4

ASSESSMENT_SCHEMA = struct(score=DOUBLE, attention=ArrayType(DOUBLE))


def extract_passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of ``NUM_FEATURES`` features per passage and the passage count per text.

    Each text is split evenly into passages of at most ``PASSAGE_CHARACTERS``; an empty text has
    one passage. The features cover character-class bigrams, hashed word frequencies, word lengths
    and repetition.
    """
    symbols = Symbols.decode(texts)
    text_lengths = np.diff(symbols.offsets)
    bag_sizes = -(-text_lengths // PASSAGE_CHARACTERS)
    text_ids = segment_ids(bag_sizes)
    starts = (
        symbols.offsets[text_ids]
        + concat_ranges(0, bag_sizes) * text_lengths[text_ids] // bag_sizes[text_ids]
    )
    passage_lengths = np.diff(starts, append=symbols.offsets[-1])
    char_passage_ids = segment_ids(passage_lengths)

    def sqrt_frequencies(
        passage_ids: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        flat_idx = passage_ids * num_bins + values.astype(np.intp)
        counts = np.bincount(flat_idx, minlength=len(starts) * num_bins).reshape(
            -1, num_bins
        )
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    char_classes = symbols.translate(_classify_character).codes
    words = symbols.translate(word_character).words()
    word_passage_ids = char_passage_ids[words.begin]
    in_same_text = text_ids[word_passage_ids[:-2]] == text_ids[word_passage_ids[2:]]
    trigram_passage_ids = word_passage_ids[2:][in_same_text]
    trigrams = ngram_hashes(words.hashes, 3)[in_same_text]
    features = [
        sqrt_frequencies(
            char_passage_ids,
            char_classes * _NUM_CHARACTER_CLASSES + np.roll(char_classes, -1),
            _NUM_CHARACTER_CLASSES**2,
        ),
        sqrt_frequencies(word_passage_ids, words.hashes % _WORD_BUCKETS, _WORD_BUCKETS),
        sqrt_frequencies(
            word_passage_ids,
            np.minimum(words.end - words.begin, _WORD_LENGTH_BUCKETS) - 1,
            _WORD_LENGTH_BUCKETS,
        ),
        sqrt_frequencies(
            word_passage_ids, ~run_start_mask(word_passage_ids, words.hashes), 2
        )[:, 1:],
        sqrt_frequencies(
            word_passage_ids, _duplicate_mask(words.hashes, word_passage_ids), 2
        )[:, 1:],
        sqrt_frequencies(
            trigram_passage_ids,
            _duplicate_mask(trigrams, text_ids[trigram_passage_ids]),
            2,
        )[:, 1:],
        (passage_lengths / PASSAGE_CHARACTERS)[:, None],
    ]
    return np.hstack(features, dtype=np.float32), bag_sizes


def _classify_character(character: str) -> int:
    """Classify as space, newline, uppercase, other letter, digit, ``.,;:``, other punctuation or symbol."""
    if character.isspace():
        return int(character == "\n")
    if character.isalpha():
        return 2 if character.isupper() else 3
    if character.isdigit():
        return 4
    if character in ".,;:":
        return 5
    return 6 if unicodedata.category(character).startswith("P") else 7


def _duplicate_mask(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[
        np.unique(hashes + group_ids.astype(np.uint64), return_index=True)[1]
    ] = False
    return is_duplicate


class AttentionNetwork:
    """A forward pass over a batch of bags that caches its activations for backpropagation."""

    ENCODING, ATTENTION = 16, 8
    SHAPES = (
        (NUM_FEATURES, ENCODING),
        (ENCODING,),
        (ENCODING, ATTENTION),
        (ENCODING, ATTENTION),
        (ATTENTION,),
        (ENCODING,),
        (1,),
    )
    PARAMETERS = sum(map(math.prod, SHAPES))

    def __init__(
        self, parameters: np.ndarray, passages: np.ndarray, bag_sizes: np.ndarray
    ):
        split_points = np.cumsum([math.prod(shape) for shape in self.SHAPES])[:-1]
        layers = map(
            np.reshape,
            np.split(parameters.astype(passages.dtype), split_points),
            self.SHAPES,
        )
        (
            encoder_weights,
            encoder_bias,
            self.to_signal,
            self.to_gate,
            self.to_relevance,
            self.head,
            head_bias,
        ) = layers
        self.passages = passages
        self.bag = segment_ids(bag_sizes)
        self.firsts = sizes_to_offsets(bag_sizes)[:-1]

        self.encoded = np.tanh(passages @ encoder_weights + encoder_bias)
        self.signal = np.tanh(self.encoded @ self.to_signal)
        self.gate = sigmoid(self.encoded @ self.to_gate)
        attention_logits = (self.signal * self.gate) @ self.to_relevance
        exp_logits = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, self.firsts)[self.bag]
        )
        self.attention = exp_logits / np.add.reduceat(exp_logits, self.firsts)[self.bag]
        self.pooled = np.add.reduceat(
            self.attention[:, None] * self.encoded, self.firsts
        )
        self.logits = self.pooled @ self.head + head_bias

    def gradient(self, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed log loss, in the same layout as the parameters."""
        errors = (sigmoid(self.logits) - labels).astype(self.passages.dtype)
        weighted_errors = errors[self.bag] * self.attention
        d_attention_logits = weighted_errors * (
            (self.encoded - self.pooled[self.bag]) @ self.head
        )
        d_gated = np.outer(d_attention_logits, self.to_relevance) * self.gate
        d_signal = d_gated * (1 - self.signal**2)
        d_gate = d_gated * self.signal * (1 - self.gate)
        d_encoded = np.outer(weighted_errors, self.head)
        d_encoded += d_signal @ self.to_signal.T + d_gate @ self.to_gate.T
        d_encoded *= 1 - self.encoded**2
        gradients = (
            self.passages.T @ d_encoded,
            d_encoded.sum(axis=0),
            self.encoded.T @ d_signal,
            self.encoded.T @ d_gate,
            d_attention_logits @ (self.signal * self.gate),
            errors @ self.pooled,
            errors.sum(),
        )
        return np.concatenate([np.ravel(grad) for grad in gradients], dtype=np.float64)


@dataclass(frozen=True)
class QualityModel:
    feature_means: np.ndarray
    parameters: np.ndarray

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of ``score`` (the probability of label 1) and per-passage ``attention``.

        Long texts are not truncated, and a null or empty text is treated as one empty passage.
        No other column is read and no column name is reserved. Identical texts get the same score.
        """
        return apply_to_texts(self._assessments, text, ASSESSMENT_SCHEMA)

    def _assessments(self, texts: list[bytes]) -> pa.Array:
        features, bag_sizes = extract_passage_features(texts)
        centred = (features - self.feature_means).astype(np.float64)
        network = AttentionNetwork(self.parameters, centred, bag_sizes)
        attention = pa.ListArray.from_arrays(
            sizes_to_offsets(bag_sizes), network.attention
        )
        return pa.StructArray.from_arrays(
            [sigmoid(network.logits), attention], ASSESSMENT_SCHEMA.names
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    l2_penalty: float = 0.3,
    steps: int = 80,
    max_examples: int = 8_000,
    max_bytes: int = 32 << 20,
) -> QualityModel:
    """Train on a ``labelled_sample`` capped at ``max_examples`` texts and ``max_bytes``.

    ``l2_penalty`` is the regularisation strength for all parameters. If there are no labelled
    texts, the model scores every text 0.5.
    """

    def featurise(texts: list[bytes]) -> pa.Array:
        features, bag_sizes = extract_passage_features(texts)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(bag_sizes) * NUM_FEATURES, features.ravel()
        )

    sample = labelled_sample(docs, labels, max_examples, max_bytes)
    bag = apply_to_texts(featurise, "text", ArrayType(FloatType())).alias("bag")
    examples = sample.select("draw", "label", bag).toArrow().sort_by("draw")
    if not examples.num_rows:
        return QualityModel(
            np.zeros(NUM_FEATURES, np.float32), np.zeros(AttentionNetwork.PARAMETERS)
        )

    bags = examples["bag"].combine_chunks()
    targets = examples["label"].to_numpy()
    bag_sizes = bags.value_lengths().to_numpy() // NUM_FEATURES
    features = bags.flatten().to_numpy().reshape(-1, NUM_FEATURES)
    means = features.mean(axis=0)
    centred = features - means

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        network = AttentionNetwork(parameters, centred, bag_sizes)
        loss = log_loss(network.logits.astype(np.float64), targets)
        weight_decay = l2_penalty * parameters
        return (
            loss + (weight_decay @ parameters) / 2,
            network.gradient(targets) + weight_decay,
        )

    initial_parameters = np.random.default_rng(0).normal(
        scale=0.2, size=AttentionNetwork.PARAMETERS
    )
    return QualityModel(means, minimise(objective, initial_parameters, steps))
