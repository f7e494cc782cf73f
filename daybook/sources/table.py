"""Common interface for load targets: directories, catalog tables and database tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from daybook.errors import LoadError, TableMissingError, require_equal_counts


class Table(ABC):
    """A table with a declared schema and an optional primary key."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.key = tuple(key)

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    def ensure(self) -> None:
        """Create the table if it is missing, and raise if it still does not exist afterwards."""
        if self.exists():
            return
        self._create()
        if not self.exists():
            raise TableMissingError(f"{self.name} was not created")

    def replace(self, df: DataFrame, expected_rows: int | None = None) -> int:
        """Overwrite the table with ``df``, creating it if needed, and return the row count.

        The declared schema and key are preserved. A null or duplicate key, or a row count other
        than ``expected_rows``, raises ``LoadError`` before existing data is modified. It is also
        raised if the stored row count differs from the input row count after the write.
        """
        self.ensure()
        return self._replace(self._conform(df), expected_rows)

    @abstractmethod
    def _create(self) -> None:
        """Create the empty table."""

    @abstractmethod
    def _replace(self, df: DataFrame, expected_rows: int | None) -> int:
        """Implement ``replace`` for an existing table and a ``df`` that matches its schema."""

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )

    def _checked_count(self, df: DataFrame, expected_rows: int | None) -> int:
        """Count the rows in ``df``, checking for null and duplicate keys in the same pass."""
        row_count, key_count = _count_rows_and_keys(df, self.key)
        if row_count != key_count:
            raise LoadError(
                f"{self.name}: {row_count - key_count} rows have a null or repeated key {self.key}"
            )
        if expected_rows is not None:
            require_equal_counts(self.name, expected_rows, row_count)
        return row_count


def _count_rows_and_keys(df: DataFrame, key: Sequence[str]) -> tuple[int, int]:
    """Return the row count and the number of distinct keys that contain no nulls.

    If the last key column is a date, the dates are shuffled as bitmaps of up to 64 days per row.
    """
    if not key or not isinstance(df.schema[key[-1]].dataType, DateType):
        return df.agg(
            F.count("*"), F.count_distinct(*key) if key else F.count("*")
        ).first()
    epoch_day = F.unix_date(key[-1])
    key_not_null = F.least(F.lit(True), *map(F.isnotnull, key))
    day_bit = F.when(
        key_not_null,
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(epoch_day, 64)),
    )
    bucket_counts = df.groupBy(*key[:-1], F.shiftright(epoch_day, 6)).agg(
        F.count("*").alias("_rows"), F.bit_count(F.bit_or(day_bit)).alias("_keys")
    )
    return bucket_counts.agg(
        *(F.zeroifnull(F.sum(name)) for name in ("_rows", "_keys"))
    ).first()


def write_and_count(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Call ``write`` on ``df`` and return the input row count, without evaluating ``df`` twice."""
    observation = Observation()
    write(df.observe(observation, F.count("*").alias("sent")))
    return observation.get["sent"]
