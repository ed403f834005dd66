"""A folder of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place deletes the old data before writing the new, and is not atomic across
tables. So every write goes to a new folder, and ``publish`` commits a small release manifest that
lists the current folders of each table. A job that fails before publishing has no visible effect.

A table that is not in the manifest falls back to ``<root>/<name>.parquet``, so a plain folder of
Parquet tables can be opened too.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Container, Mapping
from functools import partial
from itertools import count
from string import Template
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    struct,
    url_decode,
    when,
    xxhash64,
)

from yieldline.functions.dates import month_label
from yieldline.schema import MODEL_TABLES, Table
from yieldline.session import run_concurrently
from yieldline.sources.files import Files
from yieldline.sources.scratch import materialize, create_scratch_folder, scratch_scope

NUM_BUCKETS = 16

# Appends trigger compaction above this many folders in a partition or an unpartitioned table.
MAX_FOLDERS = 32


def partition_expr(table: Table) -> Column:
    """Return the expression for a row's partition value (month or bucket)."""
    if table.month_of:
        return month_label(table.month_of)
    return pmod(xxhash64(table.bucket_of), NUM_BUCKETS).cast("string")


def collect_partition_values(table: Table, rows: DataFrame) -> set[str]:
    """Collect the distinct partition values (months or buckets) of ``rows``."""
    return {
        value for (value,) in rows.select(partition_expr(table)).distinct().collect()
    }


class Warehouse:
    """The latest published snapshot of the tables under ``root``, plus unpublished local changes.

    Only a single writer is supported: the later of two concurrent writers fails in ``publish``.
    """

    def __init__(
        self, spark: SparkSession, root: str, load_id: str | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.load_id = load_id or uuid4().hex[:8]
        self._files = Files(spark, self.root)
        self._number = self._latest_release()
        manifest = json.loads(self._read_release())
        self._tables: dict[str, list[str]] = manifest.get("tables", {})
        self._marks: dict[str, dict[str, int]] = manifest.get("marks", {})
        self._statistics: dict[str, dict[str, int]] = manifest.get("statistics", {})
        self.views: dict[str, str] = manifest.get("views", {})
        self._to_measure: set[Table] = set()

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self._tables or bool(self._folders(table))

    def read(self, table: Table, partitions: Container[str] | None = None) -> DataFrame:
        """Read the table with its declared schema.

        Months or buckets outside ``partitions`` are pruned before file listing. This is only an
        optimisation: the caller must still filter the rows, since a plain table is unpartitioned.
        """
        if not self.has(table):
            raise FileNotFoundError(f"{self.root} has no table {table.name}")
        return self.read_or_empty(table, partitions)

    def read_or_empty(
        self, table: Table, partitions: Container[str] | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self._scan(table, self._folders(table, partitions))

    def statistics(self, table: Table) -> dict[str, int]:
        """Return a sorted table's ``rows``, ``bytes`` and ``last_id``, cached in the manifest."""
        folders = self._folders(table)
        self._record_statistics(
            table, [f for f in folders if f not in self._statistics]
        )
        folder_stats = [self._statistics[folder] for folder in folders]
        last_id = max(
            (stats["last_id"] for stats in folder_stats if stats["rows"]), default=None
        )
        sizes = {
            name: sum(stats[name] for stats in folder_stats)
            for name in ("rows", "bytes")
        }
        return sizes | {"last_id": last_id}

    def version(self, *tables: Table) -> str:
        """Return a short fingerprint that changes whenever the tables' files change."""
        state = [
            (folder, self._files.size_and_age(f"{self.root}/{folder}"))
            for table in tables
            for folder in self._folders(table)
        ]
        return hashlib.sha256(json.dumps([self.root, state]).encode()).hexdigest()[:16]

    def marks(self, table: Table) -> dict[str, int]:
        """Return the progress markers published with a table, which jobs use for idempotency."""
        return self._marks.setdefault(table.name, {})

    def replace(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite each table and clear its markers."""
        self.rewrite(table_dfs)
        for table in table_dfs:
            self.marks(table).clear()

    def rewrite(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite each table with a corrected or compacted copy, keeping its markers."""
        for table, folders in self._write_all(table_dfs).items():
            self._tables[table.name] = folders

    def append(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Append rows to each table, compacting the smaller half of folders if over the limit."""
        for table, folders in self._write_all(table_dfs).items():
            self._tables[table.name] = self._compacted(
                table, self._folders(table) + folders
            )

    def upsert(
        self, table: Table, changes: DataFrame, delete_when: Column | None = None
    ) -> None:
        """Insert, update or delete rows by key, rewriting only the affected month partitions."""
        with scratch_scope(self.spark):
            changes = materialize(changes)
            months = collect_partition_values(table, changes)
            affected = self._folders(table, months) if months else []
            unaffected = [
                folder for folder in self._folders(table) if folder not in affected
            ]
            unchanged = self._scan(table, affected).join(
                changes, list(table.key), "left_anti"
            )
            upserts = changes if delete_when is None else changes.filter(~delete_when)
            merged = unchanged.unionByName(upserts.select(*table.columns))
            self._tables[table.name] = unaffected + (
                self._write(table, merged) if months else []
            )

    def share(self, views: Mapping[str, str]) -> None:
        """Register catalog views that every ``publish``, from any job, repoints to its release.

        ``views`` maps qualified view names to SQL queries, with ``$name`` for a model table.
        """
        self.views.update(views)

    def new_location(self, name: str) -> str:
        """Allocate a path to replace ``name``, for an externally written artifact like a model."""
        self._tables[name] = [self._new_folder(name)]
        return self.location(name)

    def location(self, name: str) -> str:
        """Return the current path of a ``new_location`` artifact or a table from a single write."""
        folder = next(iter(self._tables[name]), self._new_folder(name))
        return "/".join([self._files.absolute(self.root), *folder.split("/")[:2]])

    def recover(self, table: Table) -> bool:
        """Reuse a completed write from an interrupted attempt with this ``load_id``, if any."""
        for name in self._files.names(f"{self.root}/{table.name}"):
            folder = f"{table.name}/{name}"
            is_same_load = name.rpartition("-")[0] == self.load_id
            if is_same_load and self._files.exists(f"{self.root}/{folder}/_SUCCESS"):
                self._tables[table.name] = self._leaves(table, folder)
                self.marks(table).clear()
                return True
        return False

    def publish(self) -> None:
        """Atomically commit pending changes, for readers that open the warehouse afterwards."""
        while self._to_measure:
            self.statistics(self._to_measure.pop())
        active = {folder for folders in self._tables.values() for folder in folders}
        manifest = {
            "tables": self._tables,
            "marks": self._marks,
            "statistics": {
                f: stats for f, stats in self._statistics.items() if f in active
            },
            "views": self.views,
        }
        temp_path = f"{self.root}/_releases/{uuid4().hex}.draft"
        self._files.write_text(temp_path, json.dumps(manifest, indent=1))
        self._files.move(temp_path, self._release(self._number + 1))
        self._number += 1
        self._point_views()

    def unused_folders(self) -> list[str]:
        """List folders orphaned by earlier releases and interrupted jobs, for retention cleanup."""
        unused = []
        for name, active in self._tables.items():
            for write_dir in self._files.names(f"{self.root}/{name}"):
                folder = f"{name}/{write_dir}"
                partitions = self._divisions(folder)
                partly_used = not set(partitions).isdisjoint(active)
                unused += sorted(
                    set(partitions if partly_used else [folder]) - set(active)
                )
        return [f"{self.root}/{folder}" for folder in unused]

    def _release(self, number: int) -> str:
        return f"{self.root}/_releases/{number:012d}.json"

    def _read_release(self) -> str:
        return (
            self._files.read_text(self._release(self._number)) if self._number else "{}"
        )

    def _latest_release(self) -> int:
        """Binary search the consecutive release numbers, or list them if the first was deleted."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._release(number))

        if is_missing(1):
            latest_name = self._files.last_name(f"{self.root}/_releases/*.json") or "0"
            return int(latest_name.removesuffix(".json"))
        upper_bound = next(filter(is_missing, (2**power for power in count(1))))
        return (
            bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_missing)
            - 1
        )

    def _point_views(self) -> None:
        for view, query in self.views.items():
            query = Template(query).substitute(
                {t.name: self._as_sql(t) for t in MODEL_TABLES}
            )
            command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {view.rpartition('.')[0]}")
            self.spark.sql(f"{command} VIEW {view} AS {query}")

    def _as_sql(self, table: Table) -> str:
        if folders := self._folders(table):
            return (
                f"parquet.`{self._files.absolute(self.root)}/{{{','.join(folders)}}}`"
            )
        return f"(SELECT {', '.join(_typed_nulls(table))} LIMIT 0)"

    def _folders(
        self, table: Table, partitions: Container[str] | None = None
    ) -> list[str]:
        if table.name not in self._tables:
            fallback = f"{table.name}.parquet"
            return [fallback] if self._files.exists(f"{self.root}/{fallback}") else []
        return [
            folder
            for folder in self._tables[table.name]
            if partitions is None
            or "=" not in folder
            or folder.partition("=")[2] in partitions
        ]

    def _compacted(self, table: Table, folders: list[str]) -> list[str]:
        by_partition = defaultdict(list)
        for folder in folders:
            by_partition[folder.partition("=")[2]].append(folder)
        fragmented = (dirs for dirs in by_partition.values() if len(dirs) > MAX_FOLDERS)
        to_compact = [
            f
            for dirs in fragmented
            for f in sorted(dirs, key=self._bytes)[: len(dirs) // 2 + 1]
        ]
        compacted = (
            self._write(table, self._scan(table, to_compact)) if to_compact else []
        )
        return [folder for folder in folders if folder not in to_compact] + compacted

    def _bytes(self, folder: str) -> int:
        return self._files.size_and_age(f"{self.root}/{folder}")[0]

    def _record_statistics(self, table: Table, folders: list[str]) -> None:
        if not folders:
            return
        # Aggregate by file first, so that each path is decoded and matched once, not per row.
        files = self._scan(table, folders).groupBy(
            col("_metadata.file_path").alias("path")
        )
        files = files.agg(
            F.count("*").alias("rows"), F.max(table.key[0]).alias("last_id")
        )
        path = url_decode(F.replace("path", lit("+"), lit("%2B")))
        folder = coalesce(*(when(path.contains(f"/{f}"), f) for f in folders)).alias(
            "folder"
        )
        agg_exprs = F.sum("rows").alias("rows"), F.max("last_id").alias("last_id")
        totals = files.groupBy(folder).agg(struct(*agg_exprs)).collect()
        by_folder = dict.fromkeys(folders, {"rows": 0}) | {
            f: stats.asDict() for f, stats in totals
        }
        self._statistics |= {
            f: stats | {"bytes": self._bytes(f)} for f, stats in by_folder.items()
        }

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        if paths:
            return self.spark.read.schema(table.ddl).parquet(*paths)
        return self.spark.range(1).limit(0).selectExpr(*_typed_nulls(table))

    def _write_all(
        self, table_dfs: Mapping[Table, DataFrame]
    ) -> dict[Table, list[str]]:
        writes = (partial(self._write, table, df) for table, df in table_dfs.items())
        return dict(zip(table_dfs, run_concurrently(self.spark, *writes)))

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        folder = self._new_folder(table.name)
        rows = rows.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in table.columns.items()
            )
        )
        partition_cols = (
            ["month"] if table.month_of else ["bucket"] if table.bucket_of else []
        )
        if partition_cols:
            rows = rows.withColumn(*partition_cols, partition_expr(table)).hint(
                "rebalance", *partition_cols
            )
            rows = rows.sortWithinPartitions(*partition_cols, *table.sorted_by)
        rows.write.parquet(f"{self.root}/{folder}", partitionBy=partition_cols or None)
        return self._leaves(table, folder)

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.load_id}-{uuid4().hex}"

    def _leaves(self, table: Table, folder: str) -> list[str]:
        """Return the leaf folders that a completed write adds to its table."""
        if table.sorted_by:
            self._to_measure.add(table)
        return (
            self._divisions(folder) if table.month_of or table.bucket_of else [folder]
        )

    def _divisions(self, folder: str) -> list[str]:
        return [
            f"{folder}/{n}"
            for n in self._files.names(f"{self.root}/{folder}")
            if "=" in n
        ]


def _typed_nulls(table: Table) -> list[str]:
    return [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in table.columns.items()
    ]


def open_target(spark: SparkSession, target: str | None) -> Warehouse:
    """Open a job's target warehouse, defaulting to a temporary, application-scoped one."""
    return Warehouse(spark, target or create_scratch_folder(spark, "target"))
