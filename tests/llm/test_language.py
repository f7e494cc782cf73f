import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm import queries
from daybook.llm.language import (
    RandomVectorSpace,
    letter_trigrams,
    train_language_model,
)
from tests.compare import query_rows
from tests.llm.corpus import make_documents_df, with_doc_ids, generate_text

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "forward": "tra ple kis",
    "backward": "art elp sik",
    "cyrillic": "да ны ко",
}


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (lang, generate_text(n, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(9)
    ]
    rows += [(None, "zzz qqq"), ("mute", None), ("mute", "12 !"), rows[0]]
    return spark.createDataFrame(rows, "lang string, text string").withColumn(
        "count", F.lit(0)
    )


def test_profile_is_weighted_sum_of_bound_letter_vectors():
    space = RandomVectorSpace(dimensions=200)
    text = generate_text(1, 900, " ".join("abcdefghijklé"))
    code_points = [0 if letter == " " else ord(letter) for letter in f" {text} "]
    expected = np.zeros(200)
    for trigram, count in Counter(
        zip(code_points, code_points[1:], code_points[2:])
    ).items():
        first, middle, last = space.letter_vectors(np.array(trigram, np.uint64))
        expected += (
            bool(trigram[1])
            * count**0.5
            * np.roll(first, 2)
            * np.roll(middle, 1)
            * last
        )
    (trigrams,) = letter_trigrams([text.upper().encode()])
    (profile,) = space.bundle([np.unique(trigrams, return_counts=True)])
    assert profile == pytest.approx(expected, abs=1e-3)


def test_identifies_unseen_and_edge_case_texts(spark, training):
    model = train_language_model(training)
    mostly_backward = generate_text(1, 300, SYLLABLES["forward"]) + generate_text(
        2, 90_000, SYLLABLES["backward"]
    )
    texts = [generate_text(99, 8, syllables) for syllables in SYLLABLES.values()] + [
        mostly_backward
    ]
    docs_df = make_documents_df(spark, with_doc_ids([*texts, None, "", "12 !? 😀"]))
    predictions = [
        prediction for (prediction,) in docs_df.select(model.identify()).collect()
    ]
    assert model.languages == sorted(SYLLABLES)
    assert [prediction.lang for prediction in predictions[:4]] == [
        *SYLLABLES,
        "backward",
    ]
    assert all(0.5 < prediction.score <= 1 for prediction in predictions[:4])
    assert predictions[4:] == [("und", 0.0)] * 3


def test_breaks_ties_alphabetically(spark):
    tied_df = spark.createDataFrame(
        [("b", "same"), ("a", "same")], "lang string, text string"
    )
    assert tied_df.select(train_language_model(tied_df).identify().lang).collect() == [
        ("a",),
        ("a",),
    ]


def test_empty_training_set_and_max_languages_limit(training):
    empty_model = train_language_model(training.limit(0))
    assert training.select(empty_model.identify()).distinct().collect() == [
        (("und", 0.0),)
    ]
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(training, max_languages=2)


def test_held_out_accuracy(spark, medium_data):
    labels = dict(query_rows("SELECT doc_id, lang FROM documents", medium_data))
    predictions = queries.language_predictions(spark, medium_data).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
