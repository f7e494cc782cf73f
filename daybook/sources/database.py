"""JDBC access to relational databases, using standard SQL that targets PostgreSQL and Derby."""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from daybook.errors import require_equal_counts
from daybook.schemas import DOUBLE, STRING
from daybook.sources.table import Table
from daybook.workspace import stage

ROWS_PER_TRIP = 10_000
SETTINGS_PREFIX = "spark.daybook.jdbc."

_DERBY_DROPPED = "08006"
_DERBY_LARGE_PAGES = (
    "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.storage.pageSize', '32768')"
)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. Pass credentials in ``properties``, never in the URL.

    ``readers`` and ``writers`` limit a job's concurrent connections. With ``swap_by_rename``, a
    load writes each row once instead of twice, but preserves only the table's columns and primary
    key, not its grants or other indexes.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    readers: int = 8
    writers: int = 8
    swap_by_rename: bool = False


class Transaction:
    """A JDBC transaction for running SQL in the database. Not used for bulk data transfer."""

    def __init__(self, connection: JavaObject):
        self._connection = connection

    def execute(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""
        with closing(self._connection.createStatement()) as statement:
            return statement.executeLargeUpdate(sql)

    def summary(self, sql: str) -> list[list[str | None]]:
        """Fetch all rows of a small aggregate result, with values as strings."""
        with closing(self._connection.createStatement()) as statement:
            result, rows = statement.executeQuery(sql), []
            column_count = result.getMetaData().getColumnCount()
            while result.next():
                rows.append([result.getString(i + 1) for i in range(column_count)])
            return rows

    def first_row(self, sql: str) -> list[str | None]:
        """Fetch the result of a single-row aggregate query, with values as strings."""
        return self.summary(sql)[0]

    def row_count(self, table: str) -> int:
        return int(self.first_row(f"SELECT COUNT(*) FROM {quote_table(table)}")[0])

    def has_table(self, table: str) -> bool:
        schema, _, name = table.rpartition(".")
        target = (schema or self._connection.getSchema(), name)
        with closing(
            self._connection.getMetaData().getTables(None, *target, None)
        ) as matches:
            # getTables treats "_" as a wildcard, so it can return other tables as well.
            while matches.next():
                if (
                    matches.getString("TABLE_SCHEM"),
                    matches.getString("TABLE_NAME"),
                ) == target:
                    return True
        return False


@contextmanager
def transaction(spark: SparkSession, database: Database) -> Iterator[Transaction]:
    """Open a transaction that commits on success and rolls back if the block raises."""
    if driver := database.properties.get("driver"):
        # DriverManager cannot see a driver from --jars or --packages until Spark wraps its class.
        spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
            driver
        )
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    with closing(connection):
        connection.setAutoCommit(False)
        try:
            yield Transaction(connection)
        except BaseException:
            connection.rollback()
            raise
        connection.commit()


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured in the session, falling back to an ``embedded_database``.

    The config keys under ``SETTINGS_PREFIX`` are ``url``, ``readers``, ``writers``, and any JDBC
    properties such as ``user``, ``password`` and ``driver``.
    """
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if not settings:
        with embedded_database(spark) as database:
            yield database
        return
    if "url" not in settings:
        raise ValueError(f"{SETTINGS_PREFIX}url is not set")
    limits = {
        name: int(settings.pop(name))
        for name in settings.keys() & {"readers", "writers"}
    }
    yield Database(settings.pop("url"), settings, **limits)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory database using Spark's bundled Derby, and drop it on exit.

    The database is visible only to this process, so it requires a local session.
    """
    jvm = spark._jvm
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    # Prevent Derby from leaving a log file in the working directory.
    jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    with transaction(spark, Database(f"{url};create=true")) as txn:
        txn.execute(_DERBY_LARGE_PAGES)
    try:
        yield Database(url, readers=4, writers=4, swap_by_rename=True)
    finally:
        try:
            jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports even a successful drop as an exception.
            if error.java_exception.getSQLState() != _DERBY_DROPPED:
                raise


def quote(identifier: str) -> str:
    """Quote a SQL identifier, preserving its case."""
    return '"' + identifier.replace('"', '""') + '"'


def quote_table(table: str) -> str:
    """Quote a table name of the form ``table`` or ``schema.table``."""
    return ".".join(map(quote, table.split(".")))


def _column_list(names: Sequence[str]) -> str:
    return ", ".join(map(quote, names))


def read_table(
    spark: SparkSession, database: Database, table: str, split_by: str | None = None
) -> DataFrame:
    """Read a table, optionally range-partitioned on the numeric or date column ``split_by``.

    To handle skew, hot keys (values, including null, with more rows than the per-reader average)
    are excluded from the ranges. Their rows are bucketed across dedicated readers using a modulo
    of the table's integer columns. Each row is read exactly once, provided that the table does not
    change during the read.
    """
    source = quote_table(table)
    options = {"fetchsize": str(ROWS_PER_TRIP), **database.properties}
    full_scan = spark.read.jdbc(database.url, source, properties=options)
    if not split_by or database.readers == 1:
        return full_scan
    column = quote(split_by)
    with transaction(spark, database) as txn:
        total_rows = txn.row_count(table)
        hot_key_counts = txn.summary(
            f"SELECT {column}, COUNT(*) FROM {source}"
            f" GROUP BY {column} HAVING COUNT(*) > {total_rows // database.readers}"
        )
        is_hot_key = _in_predicate(
            full_scan.schema[split_by], [value for value, _ in hot_key_counts]
        )
        range_subquery = f"(SELECT * FROM {source} WHERE NOT {is_hot_key}) ordinary"
        lower, upper = txn.first_row(
            f"SELECT MIN({column}), MAX({column}) FROM {range_subquery}"
        )

    hot_fraction = sum(int(count) for _, count in hot_key_counts) / max(total_rows, 1)
    hot_readers = min(math.ceil(hot_fraction * database.readers), database.readers - 1)
    range_options = {
        "partitionColumn": column,
        "lowerBound": lower,
        "upperBound": upper,
    }
    range_options = (
        {}
        if lower is None
        else range_options | {"numPartitions": str(database.readers - hot_readers)}
    )
    rows = spark.read.jdbc(
        database.url, range_subquery, properties=options | range_options
    )
    if not hot_key_counts:
        return rows
    predicates = [
        f"{is_hot_key} AND {_bucket_expression(full_scan.schema, hot_readers)} = {n}"
        for n in range(hot_readers)
    ]
    return rows.union(
        spark.read.jdbc(database.url, source, predicates=predicates, properties=options)
    )


def _in_predicate(column: StructField, values: Sequence[str | None]) -> str:
    """Build a null-safe IN predicate for a numeric or date column; it is always true or false."""
    name = quote(column.name)
    quote_char = "" if isinstance(column.dataType, NumericType) else "'"
    conditions = [
        f"{name} IS NOT NULL AND {name} = {quote_char}{value}{quote_char}"
        for value in values
        if value
    ]
    if None in values:
        conditions.append(f"{name} IS NULL")
    return f"({' OR '.join(conditions) or '1 = 0'})"


def _bucket_expression(schema: StructType, num_buckets: int) -> str:
    """Build SQL that maps a row's integer columns to a bucket from 0 to ``num_buckets - 1``."""
    integer_columns = (
        quote(field.name)
        for field in schema
        if isinstance(field.dataType, IntegralType)
    )
    terms = (
        f"ABS(MOD(COALESCE({name}, 0), {num_buckets}))" for name in integer_columns
    )
    return f"MOD({' + '.join(terms) or 0}, {num_buckets})"


def append_rows(rows: DataFrame, database: Database, table: str) -> None:
    """Insert ``rows``, creating the table if needed. Task retries may insert duplicates."""
    options = {"batchsize": str(ROWS_PER_TRIP), "numPartitions": str(database.writers)}
    rows.write.jdbc(
        database.url, quote_table(table), "append", options | dict(database.properties)
    )


class DatabaseTable(Table):
    """A relational table that preserves its declared types and primary key on overwrite.

    Executors write to a staging table, then a single transaction swaps in the rows and validates
    the row count. Readers see either the old or the new data, and a failed load leaves the old
    data intact.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: StructType,
        key: Sequence[str],
        split_by: str | None = None,
    ):
        if not key:
            raise ValueError("a database table needs a primary key")
        super().__init__(spark, name, schema, key)
        self.database = database
        self._split_by = split_by

    def exists(self) -> bool:
        with transaction(self.spark, self.database) as txn:
            return txn.has_table(self.name)

    def read(self) -> DataFrame:
        return self._conform(
            read_table(self.spark, self.database, self.name, self._split_by)
        )

    def _create(self) -> None:
        self._create_table(self.name, f"PRIMARY KEY ({_column_list(self.key)})")

    def _replace(self, rows: DataFrame, expected_rows: int | None) -> int:
        # Stage the rows so that the writer limit does not reduce upstream parallelism. Sorting by
        # key makes them cheaper for the database to index.
        rows = stage(rows.sortWithinPartitions(*self.key))
        row_count = self._checked_count(rows, expected_rows)
        schema, dot, _ = self.name.rpartition(".")
        staging_table = f"{schema}{dot}staging_{uuid.uuid4().hex}"
        self._create_table(staging_table)
        try:
            append_rows(rows, self.database, staging_table)
            self._swap_in(staging_table, row_count)
        finally:
            with transaction(self.spark, self.database) as txn:
                if txn.has_table(staging_table):
                    txn.execute(f"DROP TABLE {quote_table(staging_table)}")
        return row_count

    def _swap_in(self, staging_table: str, row_count: int) -> None:
        with transaction(self.spark, self.database) as txn:
            # If an executor is lost just after committing, the retried task inserts duplicates.
            has_duplicates = txn.row_count(staging_table) > row_count
            if self.database.swap_by_rename and not has_duplicates:
                self._rename_in(txn, quote_table(staging_table))
            else:
                self._copy_in(txn, quote_table(staging_table), has_duplicates)
            require_equal_counts(self.name, row_count, txn.row_count(self.name))

    def _rename_in(self, txn: Transaction, source: str) -> None:
        name = quote(self.name.rpartition(".")[2])
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self._is_derby()
            else "ALTER TABLE {} RENAME TO {}"
        )
        txn.execute(f"ALTER TABLE {source} ADD PRIMARY KEY ({_column_list(self.key)})")
        txn.execute(f"DROP TABLE {quote_table(self.name)}")
        txn.execute(rename_sql.format(source, name))

    def _copy_in(self, txn: Transaction, source: str, has_duplicates: bool) -> None:
        columns = _column_list(self.schema.names)
        key = _column_list(self.key)
        select_sql = f"SELECT {columns} FROM {source}"
        if has_duplicates:
            txn.execute(
                f"ALTER TABLE {source} ADD sent_as BIGINT GENERATED ALWAYS AS IDENTITY"
            )
            select_sql += (
                f" WHERE sent_as IN (SELECT MIN(sent_as) FROM {source} GROUP BY {key})"
            )
        txn.execute(f"DELETE FROM {quote_table(self.name)}")
        txn.execute(f"INSERT INTO {quote_table(self.name)} ({columns}) {select_sql}")

    def _is_derby(self) -> bool:
        return self.database.url.startswith("jdbc:derby:")

    def _create_table(self, table: str, *constraints: str) -> None:
        definitions = [*map(self._column_definition, self.schema), *constraints]
        with transaction(self.spark, self.database) as txn:
            txn.execute(f"CREATE TABLE {quote_table(table)} ({', '.join(definitions)})")

    def _column_definition(self, column: StructField) -> str:
        text_type = "CLOB" if self._is_derby() else "TEXT"
        sql_types = {DOUBLE: "DOUBLE PRECISION", STRING: text_type}
        sql_type = sql_types.get(column.dataType, column.dataType.simpleString())
        return f"{quote(column.name)} {sql_type}" + (
            " NOT NULL" if column.name in self.key else ""
        )
