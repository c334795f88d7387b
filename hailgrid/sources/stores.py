"""Parquet tables with atomic commits, so interrupted or retried jobs never expose partial writes.

All tables write to a hidden staging directory and commit by renaming it. Like Spark's streaming
checkpoints, they require a file system with atomic renames and a single writer at a time.
"""

import time
from collections import deque
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when
from pyspark.sql.types import StructType

from hailgrid.filesystem import Folder, ScratchDirectory


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*nulls).limit(0)


class _NumberedPartitions:
    """Partition directories named `<label>=<number>`, each committed atomically."""

    label: str
    partition_by: str | None = None

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)

    def numbers(self, after: int | None = None) -> list[int]:
        prefix = f"{self.label}="
        names = self._folder.names()
        numbers = (
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )
        return sorted(number for number in numbers if after is None or number > after)

    def latest(self) -> int | None:
        return max(self.numbers(), default=None)

    def _subfolder(self, number: int) -> Folder:
        return self._folder.child(f"{self.label}={number}")

    def _read(self, numbers: Sequence[int]) -> DataFrame:
        if not numbers:
            return create_empty_df(self.spark, self.schema)
        paths = [f"{self.path}/{self.label}={number}" for number in numbers]
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(self.schema.names)
        )

    def _publish(self, number: int, df: DataFrame) -> ScratchDirectory:
        df = df.select(*self.schema.names)
        if df.schema.simpleString() != self.schema.simpleString():
            raise TypeError(
                f"{self.path} holds {self.schema.simpleString()}, not {df.schema.simpleString()}"
            )
        staging_dir = ScratchDirectory(self._folder, "_draft")
        df.write.parquet(staging_dir.path, partitionBy=self.partition_by)
        staging_dir.publish_as(self._subfolder(number))
        return staging_dir


class Journal(_NumberedPartitions):
    """An append-only table of numbered parts. Appending an existing part is a no-op."""

    label = "part"

    def has(self, part: int) -> bool:
        return self._subfolder(part).exists()

    def append(self, part: int, df: DataFrame) -> None:
        if not self.has(part):
            self._publish(part, df)

    def read(self, parts: Sequence[int] | None = None) -> DataFrame:
        return self._read(self.numbers() if parts is None else parts)

    def stream(self) -> DataFrame:
        """Read the journal as a stream of existing and newly appended parts."""
        self._folder.create()
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path)


class SnapshotTable(_NumberedPartitions):
    """A versioned table. Each write commits a new snapshot, so readers see a complete version.

    On write, an instance deletes the versions it wrote that were superseded at least
    `retain_seconds` ago. Pre-existing versions are never deleted.
    """

    label = "version"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str | None = None,
        retain_seconds: float = 6 * 3600,
    ):
        super().__init__(spark, path, schema)
        self.partition_by = partition_by
        self._retain_seconds = retain_seconds
        self._current: ScratchDirectory | None = None
        self._outdated: deque[tuple[float, ScratchDirectory]] = deque()

    def read(self) -> DataFrame:
        """Read the latest version, which stays readable for `retain_seconds` once superseded."""
        return self._read(self.numbers()[-1:])

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Commit `df` as `version` (default: the next). Skip if it or a later version exists."""
        latest = self.latest()
        if version is None:
            version = 0 if latest is None else latest + 1
        elif latest is not None and version <= latest:
            return
        previous, self._current, now = (
            self._current,
            self._publish(version, df),
            time.monotonic(),
        )
        if previous:
            self._outdated.append((now, previous))
        while self._outdated and self._outdated[0][0] + self._retain_seconds <= now:
            self._outdated.popleft()[1].remove()

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Insert `updates`, replacing existing rows with the same keys. `updates` is read twice."""
        unchanged = self.read().join(updates.select(*keys), list(keys), "left_anti")
        self.replace(unchanged.unionByName(updates.select(*self.schema.names)))

    def upsert_and_report(self, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert, then return the table with a `change` column: 'inserted', 'updated' or 'kept'.

        Columns of `updates` outside the table schema are passed through, and null on 'kept' rows.
        """
        existing_keys = self.read().select(*keys, lit(True).alias("_stored"))
        self.upsert(updates, keys)
        extra_columns = [
            column for column in updates.columns if column not in self.schema.names
        ]
        incoming = updates.select(*keys, *extra_columns, lit(True).alias("_delivered"))
        change = (
            when(isnull("_delivered"), "kept")
            .when(isnull("_stored"), "inserted")
            .otherwise("updated")
        )
        return (
            self.read()
            .join(incoming.join(existing_keys, list(keys), "left"), list(keys), "left")
            .select(*self.schema.names, *extra_columns, change.alias("change"))
        )


class MergingTable:
    """A merge-on-read table stored as a snapshot plus a journal of subsequent changes.

    An append writes only the new rows. `merge_fn` reduces any union of changes to the table's
    contents, and must be idempotent and associative. The journal is compacted into a new snapshot
    every `compact_every` revisions to limit the number of parts a read has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_every: int = 100,
    ):
        self._changes = Journal(spark, f"{path}/changes", schema)
        self._snapshot = SnapshotTable(spark, f"{path}/snapshot", schema)
        self._merge = merge_fn
        self._compact_every = compact_every
        self._unused = 0

    def has(self, revision: int) -> bool:
        return self._changes.has(revision)

    def next_revision(self) -> int:
        self._unused = self._unused or self._changes.latest() or 0
        while self.has(self._unused):
            self._unused += 1
        return self._unused

    def add(self, revision: int, merged: DataFrame) -> None:
        """Append pre-merged rows. Revisions must increase, and each is written only once."""
        self._changes.append(revision, merged)
        if (revision + 1) % self._compact_every == 0:
            self._snapshot.replace(self.read(), version=revision)

    def read(self) -> DataFrame:
        snapshot_version = self._snapshot.latest()
        revisions = self._changes.numbers(after=snapshot_version)
        changes = self._changes.read(revisions)
        if len(revisions) <= 1 and snapshot_version is None:
            return changes
        return self._merge(changes.union(self._snapshot.read()))


class Changelog:
    """A keyed `MergingTable` that keeps the latest revision for each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 100,
    ):
        storage_schema = StructType(list(schema)).add("revision", "long")
        self._table = MergingTable(
            spark, path, storage_schema, self._newest_rows, compact_every
        )
        self._columns, self._keys = schema.names, keys

    def has(self, revision: int) -> bool:
        return self._table.has(revision)

    def update(self, revision: int, updates: DataFrame) -> None:
        """Upsert `updates` by key at the given revision."""
        self._table.add(
            revision, updates.withColumn("revision", lit(revision).cast("long"))
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*self._columns)

    def _newest_rows(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in self._keys))
        latest = df.groupBy(*self._keys).agg(max_by(values, "revision").alias("newest"))
        return latest.select(*self._keys, "newest.*")


class PartitionedJournal:
    """A journal partitioned by an integer period column, so reads can prune other periods."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, period_column: str
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema, self._period = schema, period_column

    def append(self, part: int, df: DataFrame) -> list[int]:
        """Append a part, skipping periods that already have it. Return all periods in `df`."""
        staging_dir = ScratchDirectory(self._folder, "_draft")
        rebalanced = df.withColumn("_period", col(self._period)).hint(
            "rebalance", "_period"
        )
        rebalanced.write.parquet(staging_dir.path, partitionBy="_period")
        periods = [
            int(name.partition("=")[2]) for name in staging_dir.names() if "=" in name
        ]
        for period in periods:
            journal = self._folder.child(str(period))
            if not journal.child(f"part={part}").exists():
                journal.create()
                staging_dir.publish_child_as(
                    f"_period={period}", journal.child(f"part={part}")
                )
        staging_dir.remove()
        return periods

    def read(
        self, periods: Iterable[int], part_filter: Callable[[int], bool]
    ) -> DataFrame:
        """Read the parts that match `part_filter` from the given periods."""
        journals = (self._folder.child(str(period)) for period in periods)
        paths = [
            f"{journal.path}/{name}"
            for journal in journals
            for name in journal.names()
            if part_filter(int(name.removeprefix("part=")))
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)
