"""Helpers for materialising intermediate results in a folder shared by all executors.

The folder is the session's ``spark.checkpoint.dir``. Data written there survives executor loss,
so a job can reread the files instead of recomputing the full lineage.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/daybook/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet and return a DataFrame that reads the files back."""
    folder = new_folder(rows.sparkSession, "stage")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stage_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and evaluate ``aggregates`` over them in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return stage(rows.observe(observation, *metrics)), observation.get


def stage_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``rows`` and count them in the same pass."""
    staged_df, metrics = stage_with_metrics(rows, rows_written=F.count("*"))
    return staged_df, metrics["rows_written"]


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``stage``, this preserves partitions and their row order."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()
