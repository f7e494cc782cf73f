"""Queries that run each corpus operator on a full table, given a session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import recipe
from daybook.llm.decontamination import with_leaks
from daybook.llm.impact_search import quantise, top_k
from daybook.llm.language import train_language_model
from daybook.llm.pii import replace_personal_data
from daybook.llm.quality import train_quality_model
from daybook.llm.recipe import read_table
from daybook.llm.simhash import find_near_duplicate_groups
from daybook.llm.substring_dedup import remove_repeated_passages
from daybook.llm.suffix_dedup import remove_repeated_bytes


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, recipe.read_training_labels(spark, data_dir, "quality")
    )
    return _build_predictions(docs, model.assess()["score"], recipe.QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = recipe.build_toxicity_model(spark, data_dir)
    return _build_predictions(docs, model.score(), recipe.TOXICITY_THRESHOLD)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with surrogate values."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, recipe.get_surrogate_key(spark))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing repeated 400-byte strings, including first copies."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_bytes(docs, min_bytes=400, keep_first=False).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 13-word sequences found in an earlier document."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs, min_words=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = recipe.is_language_holdout()
    model = train_language_model(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.identify().alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding").alias("vector"))
    queries = vectors.filter(F.col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k(vectors, queries, k=10, skip_own_id=True)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_leaks(docs, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.col("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and sampled flag under the standard mixture."""
    return recipe.plan_mixture(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "keep_probability", "sampled"
    )


def _build_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", recipe.is_label_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
