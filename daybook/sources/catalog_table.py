"""Parquet tables registered in the Spark catalog so they can be queried by name in SQL."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from daybook.errors import require_equal_counts
from daybook.sources.table import Table
from daybook.workspace import new_folder, checkpoint_rows


class CatalogTable(Table):
    """A catalog table identified by ``name``, optionally qualified with a database.

    Spark's overwrite is not atomic: an interrupted job can leave the table empty until it is rerun.
    """

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def folder(self) -> str:
        """Return the table's storage location, a plain Parquet directory."""
        details = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": self.name}
        )
        return json.loads(details.first()[0])["location"]

    def _create(self) -> None:
        # Write one file per task so that file names sort in partition order.
        self.spark.catalog.createTable(
            self.name, source="parquet", schema=self.schema, maxRecordsPerFile="0"
        )

    def _replace(self, rows: DataFrame, expected_rows: int | None) -> int:
        checkpointed = checkpoint_rows(rows)
        row_count = self._checked_count(checkpointed, expected_rows)
        # insertInto preserves the table definition, but matches columns by position.
        checkpointed.select(*self.read().columns).write.insertInto(
            self.name, overwrite=True
        )
        require_equal_counts(self.name, row_count, self.read().count())
        return row_count


def publish_in_catalog(rows: DataFrame, name: str) -> CatalogTable:
    """Overwrite and return the table ``name``, with the schema of ``rows`` and no primary key."""
    table = CatalogTable(rows.sparkSession, name, rows.schema)
    table.replace(rows)
    return table


def create_unique_namespace(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named namespace that stores its tables in the shared directory."""
    name = f"{prefix}_{uuid.uuid4().hex}"
    sql_args = {"name": name, "folder": new_folder(spark, prefix)}
    spark.sql("CREATE NAMESPACE IDENTIFIER(:name) LOCATION :folder", sql_args)
    return name
