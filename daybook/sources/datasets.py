"""Input datasets, each stored as a ``<name>.parquet`` file or directory in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from daybook.schemas import DATASET_SCHEMAS


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema to avoid a schema inference job."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        dataset_path(data_dir, name)
    )
