"""A Parquet table with atomic commits, so an interrupted job cannot leave it partially written.

Spark's overwrite mode deletes the old files before the new ones are committed, and cannot read
from the path it overwrites. Instead, every write goes to a new directory, is validated there, and
only then becomes visible through a small commit file::

    <path>/data/<write>/part=202408/*.parquet
    <path>/commits/0000000007.json      the active directories and the job's progress markers

A table supports one writer at a time. Nothing is deleted unless ``expire`` is called, so readers
see a consistent snapshot.
"""

import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.errors import LoadError, TableMissingError, require_equal_counts
from daybook.operators.dedupe import keep_last
from daybook.sources.files import HadoopFileSystem
from daybook.sources.table import Table, write_and_count
from daybook.workspace import stage_with_metrics

ROWS_PER_UPSERT_TASK = 5_000_000
SMALL_FOLDER_BYTES = 32 << 20

_COMMIT_GLOB = "commits/*.json"
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class _Commit:
    version: int
    columns: str
    layout: str
    folders: list[str]
    progress: dict[str, int]


def _read_latest_commit(fs: HadoopFileSystem, path: str) -> _Commit:
    commit_path = fs.last_match(f"{path}/{_COMMIT_GLOB}")
    if commit_path is None:
        raise TableMissingError(f"there is no table in {path}")
    return _Commit(**json.loads(fs.read_text(commit_path)))


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2] or _DEFAULT_PARTITION


def _parse_write_dir(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[0]


class ParquetTable(Table):
    """A Parquet table stored under ``path``.

    ``partition_by`` is an integer expression with bounded cardinality, such as a month. A merge
    reads and rewrites only the affected partitions. ``layout`` identifies any settings of that
    expression; a writer whose layout differs from the table's is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        partition_by: Column | None = None,
        layout: str = "",
    ):
        super().__init__(spark, path, schema, key)
        self.path = path
        self._partition_by = partition_by
        self._layout = layout
        self._files = HadoopFileSystem(spark, path)
        self._written: set[str] = set()

    def exists(self) -> bool:
        return self._files.last_match(f"{self.path}/{_COMMIT_GLOB}") is not None

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows."""
        return not self.exists() or self.read().isEmpty()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self._scan(self.folders(partitions))

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the plain Parquet directories in the current snapshot."""
        active_dirs = self._current().folders
        if partitions is not None:
            active_dirs = [
                folder
                for folder in active_dirs
                if _parse_partition_value(folder) in partitions
            ]
        return self._paths(active_dirs)

    def partitions(self) -> set[str]:
        """Return the partition values in the current snapshot."""
        return set(map(_parse_partition_value, self._current().folders))

    def progress(self) -> dict[str, int]:
        """Return the progress markers committed with the data."""
        return self._current().progress if self.exists() else {}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``."""
        if self._partition_by is None:
            return {_DEFAULT_PARTITION}
        return {
            str(value)
            for (value,) in df.select(self._partition_by).distinct().collect()
        }

    def append(self, df: DataFrame, progress: Mapping[str, int] | None = None) -> int:
        """Append ``df`` without reading existing data, and return the number of rows written.

        The caller must ensure that the keys are not already in the table.
        """
        base = self._base_for_write()
        new_dirs, row_count = self._write(self._conform(df))
        self._commit(
            base.version + 1,
            base.folders + new_dirs,
            base.progress | dict(progress or {}),
        )
        return row_count

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        progress: Mapping[str, int] | None = None,
    ) -> set[str]:
        """Apply ``combine`` to the union of existing rows and ``changes``, and write the result.

        Returns the rewritten partitions. ``progress`` is committed atomically with the data, so
        a rerun can tell what has already been processed.
        """
        base = self._base_for_write()
        changes = self._conform(changes)
        affected_partitions = set()
        if base.folders:
            if not (affected_partitions := self.partitions_of(changes)):
                return affected_partitions
            changes = self.read(affected_partitions).union(changes)
        new_dirs, _ = self._write(self._conform(combine(changes)))
        self._commit_partitions(
            base, affected_partitions, new_dirs, dict(progress or {})
        )
        return affected_partitions | set(map(_parse_partition_value, new_dirs))

    def upsert(self, changes: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert into a keyed, partitioned table, keeping the latest row per key by ``order_by``.

        The changes are deduplicated by key and materialized once. The affected partitions are
        shuffled only once: repartitioning for the write also co-locates rows with the same key.
        """
        base = self._base_for_write()
        changes, metrics = stage_with_metrics(
            keep_last(self._conform(changes), self.key, order_by),
            touched=F.collect_set(self._partition_by),
        )
        if not (affected_partitions := set(map(str, metrics["touched"]))):
            return
        df = (
            self.read(affected_partitions)
            .union(changes)
            .withColumn(_PARTITION_COLUMN, self._partition_by)
        )
        (max_partition_rows,) = (
            df.groupBy(_PARTITION_COLUMN).count().agg(F.max("count")).first()
        )
        bucket = F.pmod(
            F.xxhash64(*self.key),
            F.lit(math.ceil(max_partition_rows / ROWS_PER_UPSERT_TASK)),
        )
        key_window = Window.partitionBy(_PARTITION_COLUMN, "_share", *self.key).orderBy(
            *map(F.desc, order_by)
        )
        new_dirs, _ = self._write_gathered(
            df.withColumn("_share", bucket)
            .repartition(_PARTITION_COLUMN, "_share")
            .withColumn("_rank", F.row_number().over(key_window))
            .filter(F.col("_rank") == 1)
            .drop("_share", "_rank")
        )
        self._commit_partitions(base, affected_partitions, new_dirs, progress={})

    def replace_partitions(self, df: DataFrame, partitions: set[str]) -> None:
        """Overwrite ``partitions`` with ``df``, leaving other partitions unchanged."""
        base = self._base_for_write()
        new_dirs, _ = self._write(self._conform(df))
        self._commit_partitions(base, partitions, new_dirs, progress={})

    def compact(self, threshold_bytes: int = SMALL_FOLDER_BYTES) -> set[str]:
        """Compact small directories in partitions that have several, and return those partitions.

        Raises ``LoadError`` and leaves the table unchanged if the row count would change.
        """
        base = self._base_for_write()
        small_dirs = [
            f
            for f in base.folders
            if self._files.size(f"{self.path}/{f}") < threshold_bytes
        ]
        fragmented = {
            name
            for name, count in Counter(map(_parse_partition_value, small_dirs)).items()
            if count > 1
        }
        if dirs_to_compact := {
            folder
            for folder in small_dirs
            if _parse_partition_value(folder) in fragmented
        }:
            df = self._scan(self._paths(dirs_to_compact))
            new_dirs, _ = self._write(df, expected_rows=df.count())
            self._commit(
                base.version + 1,
                [*set(base.folders) - dirs_to_compact, *new_dirs],
                base.progress,
            )
        return fragmented

    def expire(self) -> None:
        """Delete superseded directories written by this instance. Their readers must have finished.

        Data written by previous runs is never deleted here; use ``superseded`` to list it.
        """
        active_dirs = set(self._current().folders)
        active_write_dirs = set(map(_parse_write_dir, active_dirs))
        for folder in self._written - active_dirs:
            stale_dir = (
                folder
                if _parse_write_dir(folder) in active_write_dirs
                else _parse_write_dir(folder)
            )
            self._files.remove(f"{self.path}/{stale_dir}")
        self._written &= active_dirs

    def superseded(self) -> list[str]:
        """List the data directories, from any run, that the current commit does not reference."""
        pattern = (
            "data/*" if self._partition_by is None else f"data/*/{_PARTITION_COLUMN}=*"
        )
        data_paths = self._files.matches(f"{self.path}/{pattern}")
        folders = {f"data/{path.rpartition('/data/')[2]}" for path in data_paths}
        return self._paths(folders - set(self._current().folders))

    def _create(self) -> None:
        self._commit(0, folders=[], progress={})

    def _replace(self, df: DataFrame, expected_rows: int | None) -> int:
        base = self._base_for_write()
        new_dirs, row_count = self._write(df, expected_rows)
        self._commit(base.version + 1, new_dirs, progress={})
        return row_count

    def _write(
        self, df: DataFrame, expected_rows: int | None = None
    ) -> tuple[list[str], int]:
        """Write and validate a new directory. Return its partition directories and row count."""
        if self._partition_by is not None:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df.withColumn(_PARTITION_COLUMN, self._partition_by).hint(
                "rebalance", _PARTITION_COLUMN
            )
        return self._write_gathered(df, expected_rows)

    def _write_gathered(
        self, df: DataFrame, expected_rows: int | None = None
    ) -> tuple[list[str], int]:
        write_dir = f"data/{uuid.uuid4().hex}"
        path = f"{self.path}/{write_dir}"
        if self._partition_by is None:
            row_count = write_and_count(
                df, lambda observed_df: observed_df.write.parquet(path)
            )
            new_dirs = [write_dir]
        else:
            observation = Observation()
            row_count = write_and_count(
                df.observe(
                    observation, F.collect_set(_PARTITION_COLUMN).alias("partitions")
                ),
                lambda observed_df: observed_df.write.parquet(
                    path, partitionBy=_PARTITION_COLUMN
                ),
            )
            new_dirs = [
                f"{write_dir}/{_PARTITION_COLUMN}={value}"
                for value in observation.get["partitions"]
            ]
        self._written.update(new_dirs)
        written_df = self._scan(self._paths(new_dirs))
        require_equal_counts(
            self.name, row_count, self._checked_count(written_df, expected_rows)
        )
        return new_dirs, row_count

    def _paths(self, folders: Collection[str]) -> list[str]:
        return [f"{self.path}/{folder}" for folder in sorted(folders)]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            null_exprs = (f"NULL AS `{name}`" for name in self.schema.names)
            return self._conform(self.spark.range(0).limit(0).selectExpr(*null_exprs))
        # Recursive lookup disables partition discovery from directory names.
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _current(self) -> _Commit:
        return _read_latest_commit(self._files, self.path)

    def _base_for_write(self) -> _Commit:
        self.ensure()
        base = self._current()
        if base.columns != self.schema.simpleString():
            raise LoadError(
                f"{self.name} was created with other columns: {base.columns}"
            )
        if base.layout != self._layout:
            raise LoadError(
                f"{self.name} was created with another layout: {base.layout}"
            )
        return base

    def _commit_partitions(
        self,
        base: _Commit,
        replaced_partitions: set[str],
        new_dirs: list[str],
        progress: dict[str, int],
    ) -> None:
        retained_dirs = [
            folder
            for folder in base.folders
            if _parse_partition_value(folder) not in replaced_partitions
        ]
        if conflicts := set(map(_parse_partition_value, new_dirs)) & set(
            map(_parse_partition_value, retained_dirs)
        ):
            raise LoadError(
                f"{self.name}: rows fall into partitions that are to stay: {conflicts}"
            )
        self._commit(
            base.version + 1, retained_dirs + new_dirs, base.progress | progress
        )

    def _commit(
        self, version: int, folders: list[str], progress: dict[str, int]
    ) -> None:
        columns = self.schema.simpleString()
        commit = _Commit(version, columns, self._layout, sorted(folders), progress)
        commit_json = json.dumps(asdict(commit), indent=1, sort_keys=True)
        self._files.create_text(f"{self.path}/commits/{version:010d}.json", commit_json)


def publish(df: DataFrame, path: str) -> ParquetTable:
    """Overwrite the unkeyed table at ``path`` with ``df`` and return it. The schemas must match."""
    table = ParquetTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at ``path`` using the schema recorded in its latest commit."""
    columns = _read_latest_commit(HadoopFileSystem(spark, path), path).columns
    return ParquetTable(spark, path, StructType.fromDDL(columns)).read()
