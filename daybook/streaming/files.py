"""Read datasets as Parquet file streams."""

import math

from pyspark.sql import DataFrame, SparkSession

from daybook.schemas import DATASET_SCHEMAS
from daybook.sources.datasets import dataset_path, read_dataset
from daybook.sources.files import HadoopFileSystem
from daybook.workspace import new_folder

BYTES_PER_BATCH = 4 << 30
ROWS_PER_REPLAY_FILE = 100_000

# By default Spark silently skips a file that is a week older than the newest one it has seen.
_ANY_AGE = "36500d"


def watch_folder(
    spark: SparkSession,
    folder: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    max_file_age: str = _ANY_AGE,
) -> DataFrame:
    """Stream existing and new files from ``folder`` using the named dataset's schema.

    Each micro-batch reads up to ``bytes_per_batch``, but always at least one file. Spark tracks
    every file within ``max_file_age`` of the newest and skips older ones, so a long-running stream
    should set an age, such as ``"90d"``, that no late-arriving file exceeds.
    """
    reader = spark.readStream.schema(DATASET_SCHEMAS[name]).option(
        "maxFileAge", max_file_age
    )
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(folder)


def replay_dataset(
    spark: SparkSession, data_dir: str, name: str, batches: int = 3
) -> DataFrame:
    """Replay a stored dataset as a stream of about ``batches`` micro-batches, as in a backfill.

    Files are read in place. A micro-batch reads whole files, so a dataset with too few files is
    first copied into smaller ones with the same rows. Large datasets use additional micro-batches
    to keep each within ``BYTES_PER_BATCH``.
    """
    source_dir = dataset_path(data_dir, name)
    df = read_dataset(spark, data_dir, name)
    if len(df.inputFiles()) < batches:
        rows_per_batch = max(1, math.ceil(df.count() / batches))
        rows_per_file = math.ceil(
            rows_per_batch / math.ceil(rows_per_batch / ROWS_PER_REPLAY_FILE)
        )
        source_dir = new_folder(spark, f"replay-{name}")
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(source_dir)
    target_batch_bytes = math.ceil(
        HadoopFileSystem(spark, source_dir).size(source_dir) / batches
    )
    return watch_folder(
        spark, source_dir, name, min(target_batch_bytes, BYTES_PER_BATCH)
    )
