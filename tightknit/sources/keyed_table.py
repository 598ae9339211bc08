"""Merge-on-read upserts and deletes on plain Parquet.

Each commit writes only its changed rows to a new directory, which becomes visible once its success
marker exists. Partial writes are never read, nothing is overwritten, and readers take the latest
row per key. Periodic snapshots let readers skip older directories. Only one writer per table is
supported.

Each directory is sorted by the leading key column across its files, so point lookups can use
Parquet statistics to skip irrelevant pages.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from itertools import batched
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    get,
    isnull,
    lit,
    octet_length,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from tightknit.functions.columns import total
from tightknit.plans.lookups import fits_broadcast
from tightknit.plans.scratch import materialize, scratch_scope
from tightknit.plans.sieve import BloomFilter
from tightknit.sources.files import list_completed_folders, write_table

_CHANGES, _SNAPSHOT = "changes", "snapshot"
# Push down up to this many keys as IN predicates. Larger key sets use a range predicate.
_MAX_PUSHDOWN_KEYS = 200
# Spark pushes longer IN lists down to Parquet only as a min/max range.
_KEYS_PER_IN_LIST = 10


class KeyedTable:
    """A versioned Parquet table with one row per ``key``. Commits are numbered from 1.

    Every ``snapshot_every`` commits, a snapshot is written if the delta commits have at least as
    many files as their base directory. This keeps a commit's amortized cost roughly proportional
    to its size.
    """

    # Number of sort orders. Each stores a copy of the rows, sorted by a different key column.
    _ORDERS = 1

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 8,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._stored_schema = StructType.fromDDL(
            f"{schema}, deleted boolean, _commit int, _by int"
        )
        self.schema = StructType(self._stored_schema.fields[:-3])
        self._snapshot_every = snapshot_every
        self._folders: dict[str, dict[int, str]] = {_CHANGES: {}, _SNAPSHOT: {}}
        self._discover("*")

    @property
    def version(self) -> int:
        """The latest commit version, or 0 if there are no commits."""
        version = max(self._folders[_CHANGES], default=0)
        while self._discover(f"*-{version + 1:09d}-*"):
            version += 1
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        paths = self._history(version)
        df = self._scan(paths[:1])
        if delta_paths := paths[1:]:
            changes = self._scan(delta_paths)
            latest = self._newest(changes) if len(delta_paths) > 1 else changes
            df = df.join(changes, self.key, "anti").unionByName(latest)
        return self._present(df)

    def lookup(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return rows whose key or key prefix appears in the materialized DataFrame ``keys``.

        A sufficiently small key set filters the scan, avoiding a shuffle of the table. If the
        leading key column increases over time, the key range also prunes older files.
        """
        history = self._scan(self._history(version))
        join_keys = [name for name in self.key if name in keys.columns]
        matched = _KeyFilter(keys.select(*join_keys)).selected(history, *join_keys)
        return self._present(self._newest(matched))

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by one commit, including the ``deleted`` flag."""
        if not 1 <= version <= self.version:
            raise ValueError(f"{self.path} has no version {version}")
        return self._scan([self._folders[_CHANGES][version]]).drop("_commit")

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Add a ``stored`` struct with each key's current row, or null. Keys must be unique."""
        if self.version == 0:
            return df.withColumn("stored", lit(None).cast(self.schema))
        batch = materialize(df)
        stored = self.lookup(batch).select(*self.key, struct("*").alias("stored"))
        return batch.join(stored, self.key, "left")

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. Keys must be unique."""
        return self.with_stored(df).filter(col("stored").isNull()).drop("stored")

    def commit(self, df: DataFrame, deleted: Column | None = None) -> None:
        """Upsert rows, or delete their keys where ``deleted`` is true. Keys must be unique."""
        version = self.version + 1
        self._write(_CHANGES, version, df, lit(False) if deleted is None else deleted)
        if version % self._snapshot_every == 0:
            base, *delta_paths = self._history(version)
            if len(self._scan(delta_paths).inputFiles()) >= len(
                self._scan([base]).inputFiles()
            ):
                self._write(_SNAPSHOT, version, self.read(), lit(False))

    def put(self, df: DataFrame) -> None:
        """Deduplicate and upsert without a table lookup. Rows sharing a key must be identical."""
        self.commit(df.select(*self.schema.names).distinct())

    def insert_missing(self, df: DataFrame) -> None:
        """Like :meth:`put`, but commit only rows with new keys."""
        self.commit(self.missing(df.select(*self.schema.names).distinct()))

    def keep_least(self, df: DataFrame, value_col: str) -> None:
        """Upsert rows that have a new key or a lower ``value_col``. Keys must be unique."""
        should_upsert = col("stored").isNull() | (
            col(value_col) < col("stored")[value_col]
        )
        self.commit(self.with_stored(df).filter(should_upsert))

    def catch_up(
        self, source: "KeyedTable", apply_version: Callable[[int], None]
    ) -> None:
        """Call ``apply_version`` for each ``source`` version not yet applied to this table.

        ``apply_version`` must commit exactly once. This keeps both tables' versions aligned, so a
        run interrupted between their commits is completed by the next run.
        """
        for version in range(self.version + 1, source.version + 1):
            with scratch_scope(self.spark):
                apply_version(version)

    def _discover(self, pattern: str) -> bool:
        """Register matching completed directories and return whether a new commit was found."""
        previous_count = len(self._folders[_CHANGES])
        for name in list_completed_folders(self.spark, self.path, pattern):
            kind, version, _ = name.split("-")
            self._folders[kind][int(version)] = f"{self.path}/{name}"
        return len(self._folders[_CHANGES]) > previous_count

    def _history(self, version: int | None) -> list[str]:
        """Return the paths that make up a version: its latest snapshot and subsequent commits."""
        latest_version = self.version
        version = latest_version if version is None else version
        if not 0 <= version <= latest_version:
            raise ValueError(f"{self.path} has no version {version}")
        changes = self._folders[_CHANGES]
        snapshots = self._folders[_SNAPSHOT]
        base_version = max((v for v in snapshots if v <= version), default=0)
        delta_paths = [changes[v] for v in range(base_version + 1, version + 1)]
        return [snapshots[base_version], *delta_paths] if base_version else delta_paths

    def _scan(self, paths: Sequence[str], by: int = 0) -> DataFrame:
        df = self.spark.read.schema(self._stored_schema).parquet(*paths)
        # Directories without ``_by`` store one copy of each row, used for every sort order.
        return df.filter((col("_by") == by) | isnull("_by")).drop("_by")

    def _newest(self, df: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_commit"))
        )
        return (
            df.withColumn("_recency", row_num)
            .filter(col("_recency") == 1)
            .drop("_recency")
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("deleted")).select(*self.schema.names)

    def _write(self, kind: str, version: int, df: DataFrame, deleted: Column) -> None:
        output_path = f"{self.path}/{kind}-{version:09d}-{uuid4().hex}"
        versioned = df.withColumns({"deleted": deleted, "_commit": lit(version)})
        replicated = versioned.withColumn(
            "_by", explode(lit(list(range(self._ORDERS))))
        )
        sort_cols = ["_by", get(array(*self.key[: self._ORDERS]), "_by"), *self.key]
        partitioned = replicated.to(self._stored_schema).repartitionByRange(*sort_cols)
        write_table(partitioned.sortWithinPartitions(*sort_cols), output_path)
        self._folders[kind][version] = output_path


class EdgeTable(KeyedTable):
    """A table of edges ``a, b``, sorted by each endpoint for fast lookups by vertex."""

    _ORDERS = 2

    def __init__(self, spark: SparkSession, path: str, *attributes: str):
        super().__init__(
            spark, path, ", ".join(["a bigint, b bigint", *attributes]), ("a", "b")
        )

    def around_changes(self, version: int) -> DataFrame:
        """Return a commit's upserted and deleted edges, plus adjacent edges as of that version.

        Rows include ``changed`` and ``deleted`` flags. Most of the table is not shuffled unless the
        commit is too large for a Bloom filter, and is not read at all if the commit is small.
        """
        base, *delta_paths = [
            *self._history(version - 1),
            self._folders[_CHANGES][version],
        ]
        endpoints = self.changes(version).select(explode(array("a", "b")).alias("end"))
        key_filter = _KeyFilter(materialize(endpoints.distinct()))

        def scan_incident_edges(paths: Sequence[str]) -> DataFrame:
            b_only = key_filter.rejected(
                key_filter.selected(self._scan(paths, by=1), "b"), "a"
            )
            return key_filter.selected(self._scan(paths), "a").unionByName(b_only)

        df = self._scan([base])
        if delta_paths:
            delta_edges = materialize(self._newest(scan_incident_edges(delta_paths)))
            base_edges = (
                scan_incident_edges([base])
                if key_filter.is_small
                else key_filter.at_either_end(df)
            )
            unchanged = _KeyFilter(delta_edges.select("a", "b")).rejected(
                base_edges, "a", "b"
            )
            df = unchanged.unionByName(delta_edges)
        flagged = df.withColumn("changed", col("_commit") == version).drop("_commit")
        return flagged.filter(col("changed") | ~col("deleted"))


class _KeyFilter:
    """Filters scans by materialized keys, using a broadcast join or a Bloom filter plus a join."""

    def __init__(self, keys: DataFrame):
        leading_col = keys.columns[0]
        string_sizes = (
            octet_length(name) for name, dtype in keys.dtypes if dtype == "string"
        )
        count, string_bytes, *self._range = keys.agg(
            F.count("*"),
            total(sum(string_sizes, lit(0))),
            F.min(leading_col),
            F.max(leading_col),
        ).first()
        self.is_small = fits_broadcast(keys, count, string_bytes)
        self._count = count
        self._keys = broadcast(keys) if self.is_small else keys
        key_rows = (
            keys.select(leading_col).collect()
            if 0 < count <= _MAX_PUSHDOWN_KEYS
            else []
        )
        self._sought = list(
            batched(sorted({row[0] for row in key_rows}), _KEYS_PER_IN_LIST)
        )

    def selected(self, df: DataFrame, *key: str) -> DataFrame:
        """Return rows whose ``key`` columns match the key set (semi join)."""
        in_filters = [col(key[0]).isin(*values) for values in self._sought]
        predicate = (
            reduce(or_, in_filters) if in_filters else col(key[0]).between(*self._range)
        )
        pruned = df.filter(predicate)
        candidates = self._sieve.passed(pruned, *key) if self._sieve else pruned
        return candidates.join(self._keys.toDF(*key), list(key), "semi")

    def rejected(self, df: DataFrame, *key: str) -> DataFrame:
        """Return rows whose ``key`` columns do not match the key set (anti join)."""
        if not self._sieve:
            return df.join(self._keys.toDF(*key), list(key), "anti")
        unmatched = self._sieve.passed(df, *key).join(
            self._keys.toDF(*key), list(key), "anti"
        )
        return unmatched.unionByName(self._sieve.stopped(df, *key))

    def at_either_end(self, edges: DataFrame) -> DataFrame:
        """Return the materialized ``edges`` with ``a`` or ``b`` in the key set, shuffling only ids.

        The Bloom filter yields few false positives, and excluding them makes the result exact.
        """
        endpoints = edges.select(explode(array("a", "b")).alias("end"))
        hits = self._sieve.passed(endpoints, "end").distinct()
        false_positives = _KeyFilter(
            materialize(hits.join(self._keys.toDF("end"), "end", "anti"))
        )

        def filter_by(df: DataFrame, endpoint_col: str) -> DataFrame:
            return false_positives.rejected(
                self._sieve.passed(df, endpoint_col), endpoint_col
            )

        unmatched_a = self._sieve.stopped(edges, "a").unionByName(
            false_positives.selected(edges, "a")
        )
        return materialize(
            filter_by(edges, "a").unionByName(filter_by(unmatched_a, "b"))
        )

    @cached_property
    def _sieve(self) -> BloomFilter | None:
        return None if self.is_small else BloomFilter(self._keys, self._count)
