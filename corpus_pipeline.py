"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the Spark session, the previous stage's output and the dataset directory. Its
output is materialised as Parquet before the next stage reads it, so losing an executor only
recomputes part of one stage. Nulls, empty texts, duplicate rows and extra columns are handled as
described in ``daybook.llm``. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import recipe
from daybook.llm.decontamination import remove_contaminated
from daybook.llm.documents import temp_column_name
from daybook.llm.pii import replace_personal_data
from daybook.llm.simhash import remove_near_duplicates
from daybook.llm.toxicity import remove_toxic
from daybook.workspace import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled data in ``sf_dir``."""
    return remove_toxic(
        docs, recipe.build_toxicity_model(spark, sf_dir), recipe.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return remove_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return remove_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` where the text changed."""
    count_col = temp_column_name(docs, "n_replaced")
    masked_df = replace_personal_data(
        docs, recipe.get_surrogate_key(spark), count_column=count_col
    )
    n_chars = F.when(F.col(count_col) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).drop(count_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mix, adding ``n_tokens``, ``topic`` and ``keep_probability``."""
    return recipe.plan_mixture(docs).filter("sampled").drop("sampled")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", hide_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the documents that are drawn")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("daybook corpus").getOrCreate()
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
