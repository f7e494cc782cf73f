"""DataFrame helpers shared by the operators, such as joining results back to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from daybook.workspace import stage

DOC_KEY = ("doc", "version")
MAX_ID = (1 << 63) - 1


def doc_key_columns(
    id_col: str = "doc_id", text_col: str = "text"
) -> tuple[Column, Column]:
    """Return the key columns: ``doc`` (the id, nulls last) and ``version`` (a hash of the text)."""
    return (
        F.coalesce(F.col(id_col).cast("long"), F.lit(MAX_ID)).alias("doc"),
        F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("version"),
    )


def join_doc_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``attributes``, which must have at most one row per ``DOC_KEY``.

    The attributes grow with the corpus, so they are never broadcast. They are staged first so that
    adaptive query execution can split partitions skewed by a hot document key.
    """
    attribute_cols = [name for name in attributes.columns if name not in DOC_KEY]
    doc, version = doc_key_columns("docs.doc_id", "docs.text")
    join_condition = (doc == F.col("facts.doc")) & (version == F.col("facts.version"))
    staged_df = stage(attributes).hint("merge").alias("facts")
    joined_df = (
        docs.drop(*attribute_cols).alias("docs").join(staged_df, join_condition, "left")
    )
    return joined_df.select("docs.*", *(f"facts.{name}" for name in attribute_cols))


def temp_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def group_by_task(df: DataFrame, num_tasks: int) -> GroupedData:
    """Group by ``task``, an integer below ``num_tasks``, with one partition per group.

    Spark would otherwise size partitions by bytes and coalesce small but compute-heavy groups.
    """
    return df.repartitionById(num_tasks, F.col("task")).groupBy("task")
