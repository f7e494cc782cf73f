"""The standard corpus recipe: table locations, training splits and the sampling mixture."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.documents import temp_column_name
from daybook.llm.mixing import MarginalTarget, text_profile, with_sampling_plan
from daybook.llm.toxicity import ToxicityModel, train_toxicity_model
from daybook.sources.datasets import dataset_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

# Sample half of the tokens, downweighting large sources the most and large topics the least.
TOKEN_SHARE = 0.5
MARGINS = (
    MarginalTarget("source", exponent=0.5),
    MarginalTarget("lang", exponent=0.7),
    MarginalTarget("topic", exponent=0.8),
)

SURROGATE_KEY_SETTING = "spark.daybook.surrogates.secret"
_DEMO_KEY = "daybook trial key"

logger = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the ``doc_id`` string hashes to ``fold`` under CRC-32. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_label_holdout() -> Column:
    return in_fold(0, 5)


def is_language_holdout() -> Column:
    return in_fold(2, 4)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read one column of the ``labels`` table, excluding documents held out for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~is_label_holdout())
    return labels.select("doc_id", F.col(label_column).alias("label"))


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    docs = read_table(spark, data_dir, "documents")
    return train_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret for PII surrogates, or warn and use a public, demo-only key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set, so surrogates use a public key", SURROGATE_KEY_SETTING
        )
    return key or _DEMO_KEY


def plan_mixture(docs: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` from the text, then ``keep_probability`` and ``sampled``."""
    profile_column = temp_column_name(docs, "profile")
    fields = {name: F.col(profile_column)[name] for name in ("n_tokens", "topic")}
    profiled = (
        docs.withColumn(profile_column, text_profile())
        .withColumns(fields)
        .drop(profile_column)
    )
    return with_sampling_plan(profiled, MARGINS, TOKEN_SHARE)
