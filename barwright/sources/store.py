"""Versioned Parquet tables that stay readable if a job fails mid-write.

Each write goes to a new ``_version=N`` directory and is committed only once the manifest lists it.
Data files are never modified or deleted, so readers see a consistent snapshot from either before
or after a write. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StructField, StructType

from barwright.errors import MissingDataError
from barwright.functions.columns import aggregate, quoted
from barwright.functions.dates import interval_start
from barwright.operators.joins import prepare_lookup_table
from barwright.operators.keys import repartition_by_key, get_latest_records
from barwright.sources.files import Folder, Manifest
from barwright.sources.layout import (
    MINUTE,
    MONTH,
    TimeSpan,
    apply_write_layout,
    collect_time_spans,
    build_span_predicate,
)

VERSION_COLUMN = "_version"

# Stored next to the data, because an empty partitioned write leaves no files to infer it from.
_SCHEMA_FILE = "_schema.json"

# Number of similarly sized upserts that triggers a compaction. This keeps the version count low,
# and each row is rewritten only once every time the table's write count grows by this factor.
FOLDED_AT_ONCE = 16


class Version(NamedTuple):
    """A committed write that supersedes earlier versions numbered ``replaces_from`` or higher."""

    number: int
    replaces_from: int

    @property
    def span(self) -> int:
        """The number of writes this version covers."""
        return self.number - self.replaces_from + 1


class VersionLog:
    """Tracks the versions of a dataset stored in a directory. Version numbers start at 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._manifest = Manifest(spark, f"{path}/_manifest")

    def path(self, number: int) -> str:
        """Return the directory of the given version."""
        return f"{self._folder.path}/{VERSION_COLUMN}={number}"

    def unused_number(self) -> int:
        """Return the next version number, skipping any taken by uncommitted writes."""
        number = max((version.number for version in self.live()), default=0) + 1
        while self._folder.exists(f"{VERSION_COLUMN}={number}"):
            number += 1
        return number

    def publish(self, number: int, replaces_from: int = 0) -> None:
        """Commit a fully written version. By default it supersedes all earlier versions."""
        retained = (
            version for version in self.live() if version.number < replaces_from
        )
        self._manifest.write([*retained, Version(number, replaces_from)])

    def live(self) -> list[Version]:
        """Return the committed versions that have not been superseded, oldest first."""
        return [Version(*entry) for entry in self._manifest.read() or []]

    def superseded(self) -> list[str]:
        """Return the directories new readers will never open, for a retention policy to expire."""
        live_numbers = {version.number for version in self.live()}
        older_numbers = (
            number
            for number in self._written()
            if number < max(live_numbers, default=0)
        )
        return [
            self.path(number) for number in older_numbers if number not in live_numbers
        ]

    def _written(self) -> list[int]:
        name_parts = (name.partition("=") for name in self._folder.names())
        return sorted(
            int(number) for prefix, _, number in name_parts if prefix == VERSION_COLUMN
        )


class Table:
    """A versioned Parquet table with one row per key.

    Args:
        keys: The primary key columns. Filters on them are pushed down to the file scan.
        precedence: Ordering columns for deduplication. The row with the highest values wins,
            regardless of write order; ties must be exact duplicates. If empty, the last write wins.
        by_time: Whether to partition and cluster the files by ``ts``, which must then be one of
            the keys. This requires shuffling full rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        by_time: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.by_time = by_time
        self.versions = VersionLog(spark, path)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions.live())

    def read(self, spans: Sequence[TimeSpan] | None = None) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame.

        For a time-partitioned table, pass ``spans`` from ``collect_time_spans`` to prune the scan.
        """
        live_versions = self.versions.live()
        if not live_versions:
            raise MissingDataError(f"No finished table is stored at {self.path}.")
        return self._merged(
            live_versions, "true" if spans is None else build_span_predicate(spans)
        )

    def read_seldom_revised(self) -> DataFrame:
        """Return the same rows as ``read``, optimized for tables that are mostly appended to.

        Eagerly aggregates only the key columns to find updated keys, then removes their stale rows
        with an anti join. Keys must be unique within each write.
        """
        live_versions = self.versions.live()
        if len(live_versions) < 2 or self.precedence:
            return self.read()
        df = self._scan([version.number for version in live_versions])
        key_versions = repartition_by_key(
            df.select(*self.keys, VERSION_COLUMN), self.keys
        )
        key_stats = aggregate(
            key_versions,
            self.keys,
            {"_writes": "count(*)", "_last": f"max({VERSION_COLUMN})"},
        )
        key_aliases = (f"{quoted(key)} AS _key_{i}" for i, key in enumerate(self.keys))
        updated_keys = prepare_lookup_table(
            key_stats.filter("_writes > 1").selectExpr(*key_aliases, "_last")
        )
        key_conditions = [
            df[key].eqNullSafe(updated_keys[f"_key_{i}"])
            for i, key in enumerate(self.keys)
        ]
        is_stale = [*key_conditions, df[VERSION_COLUMN] < updated_keys["_last"]]
        return self._in_order(df.join(updated_keys, is_stale, "left_anti"))

    def read_near(
        self, changes_df: DataFrame, seconds: int, *group_cols: str
    ) -> DataFrame:
        """Return the rows that match a row of ``changes_df`` on time bucket and ``group_cols``.

        Buckets are ``seconds`` long. The table must be time-partitioned; files and Parquet pages
        outside the affected time ranges are skipped.
        """
        bucket_expr = f"{interval_start('ts', seconds)} AS _start"
        affected_buckets = prepare_lookup_table(
            changes_df.selectExpr(*group_cols, bucket_expr).distinct()
        )
        df = self.read(
            collect_time_spans(affected_buckets, "_start", seconds)
        ).selectExpr("*", bucket_expr)
        return self._in_order(
            df.join(affected_buckets, [*group_cols, "_start"], "left_semi")
        )

    def write_draft(self, df: DataFrame) -> int:
        """Write an uncommitted version and return its version number."""
        number = self.versions.unused_number()
        writer = (
            apply_write_layout(df, self.keys).write.partitionBy(MONTH)
            if self.by_time
            else df.write
        )
        # Prices and indicators have high cardinality, so dictionary encoding only adds overhead.
        double_cols = (name for name, dtype in df.dtypes if dtype == "double")
        encoding_options = {
            f"parquet.enable.dictionary#{name}": False for name in double_cols
        }
        writer.options(**encoding_options).parquet(
            self.versions.path(number), compression="zstd"
        )
        Folder(self.spark, self.versions.path(number)).write_text(
            _SCHEMA_FILE, df.schema.json()
        )
        self._schema = df.schema
        return number

    def read_version(self, number: int) -> DataFrame:
        """Read a single version, for example to validate a draft before committing it."""
        return self._in_order(self._scan([number]))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the written rows."""
        number = self.write_draft(df)
        self.versions.publish(number)
        return self.read_version(number)

    def replace_unless_empty(self, df: DataFrame) -> DataFrame:
        """Like ``replace``, but an empty ``df`` is returned without being committed."""
        number = self.write_draft(df)
        written_df = self.read_version(number)
        if not written_df.isEmpty():
            self.versions.publish(number)
        return written_df

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert or update rows by key and return the written rows. This is idempotent."""
        number = self.write_draft(df)
        self.versions.publish(number, replaces_from=number)
        self._fold_upserts()
        return self.read_version(number)

    def compact(self) -> None:
        """Rewrite the table as a single version so that reads no longer need a merge."""
        self.replace(self.read())

    def _fold_upserts(self) -> None:
        deltas = [version for version in self.versions.live() if version.replaces_from]
        deltas = deltas[-FOLDED_AT_ONCE:]
        if len(deltas) == FOLDED_AT_ONCE and deltas[0].span < 2 * deltas[-1].span:
            self.versions.publish(
                self.write_draft(self._merged(deltas)), deltas[0].replaces_from
            )
            self._fold_upserts()

    def _merged(
        self, versions: Sequence[Version], condition: str = "true"
    ) -> DataFrame:
        def scan_versions(subset: Sequence[Version]) -> DataFrame:
            return self._scan([version.number for version in subset]).filter(condition)

        has_base_snapshot = not versions[0].replaces_from
        if has_base_snapshot and len(versions) == 1:
            merged_df = scan_versions(versions)
        elif has_base_snapshot and not self.precedence:
            # Deduplicate only the deltas; the large base snapshot just needs an anti join.
            delta_df = scan_versions(versions[1:])
            unchanged_df = scan_versions(versions[:1]).join(
                delta_df, self.keys, "left_anti"
            )
            merged_df = unchanged_df.unionByName(
                get_latest_records(delta_df, self.keys, [VERSION_COLUMN])
            )
        else:
            merged_df = get_latest_records(
                scan_versions(versions), self.keys, self.precedence or [VERSION_COLUMN]
            )
        return self._in_order(merged_df)

    def _scan(self, version_numbers: Sequence[int]) -> DataFrame:
        paths = [self.versions.path(number) for number in version_numbers]
        if self._schema is None:
            schema_json = Folder(self.spark, paths[-1]).read_text(_SCHEMA_FILE)
            self._schema = StructType.fromJson(json.loads(schema_json))
        layout_types = {MINUTE: LongType(), MONTH: DateType()} if self.by_time else {}
        internal_fields = [
            StructField(*field)
            for field in {**layout_types, VERSION_COLUMN: LongType()}.items()
        ]
        reader = self.spark.read.schema(
            StructType([*self._schema.fields, *internal_fields])
        )
        return reader.option("basePath", self.path).parquet(*paths)

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*map(quoted, self._schema.names))
