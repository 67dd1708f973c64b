"""Parquet table storage with atomic multi-table commits.

Overwriting a Parquet folder leaves readers with partial data if the job fails, and cannot update two tables atomically.
Instead, every write goes to a new folder, and a small release manifest lists the folders that make up each table:

    <root>/data/<table>/<id>[/part=<partition>]/part-*.parquet
    <root>/_releases/<number>.json

Readers use the latest release. This module never deletes data; use `superseded_folders` to apply a retention policy.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from copy import deepcopy
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from thermoline.operators.relational import Tables
from thermoline.session import map_concurrently
from thermoline.sources.files import Folder

# The partition column, and the default partition for rows written without that column.
PARTITION_COLUMN = "part"
UNPARTITIONED = "all"

# Stored tables are long-lived, so use stronger compression than Spark's default unless the session sets a codec.
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_DEFAULT_CODEC = "zstd"


class TableStore:
    """The latest published tables under `root`, plus this instance's uncommitted changes.

    Changes become visible to other readers only after `publish`. A store supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        self._release = self._latest_release()
        manifest = (
            json.loads(self._root.read_text(_release_file(self._release)))
            if self._release
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def partitions(self, name: str) -> dict[str, list[str]]:
        """Return the table's data paths, keyed by partition."""
        if name not in self:
            raise KeyError(f"{self._root.path} holds no table {name}.")
        return {
            part: [self._root / folder for folder in folders]
            for part, folders in self._tables[name]["parts"].items()
        }

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table's current rows as a plain Parquet scan, optionally pruned to `partitions`."""
        selected_paths = [
            paths
            for part, paths in self.partitions(name).items()
            if partitions is None or part in partitions
        ]
        return self._scan(
            StructType.fromJson(self._tables[name]["schema"]), sum(selected_paths, [])
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the rows as stored."""
        return self.append(
            name, df, replacing=self.partitions(name) if name in self else ()
        )

    def replace_all(self, tables: Tables) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        return map_concurrently(
            self.spark, tables, lambda name: self.replace(name, tables[name])
        )

    def append(
        self, name: str, df: DataFrame, replacing: Collection[str] = ()
    ) -> DataFrame:
        """Append `df`, overwriting the partitions in `replacing`, and return the new rows as stored.

        The output is partitioned by `PARTITION_COLUMN` if `df` has that column.
        """
        return self._record(
            name, df.drop(PARTITION_COLUMN).schema, self._write(name, df), replacing
        )

    def split(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> dict[str, DataFrame]:
        """Route each row to its `target_table` in a single pass. `columns_by_table` defines the output tables.

        Returns the rows written to each table.
        """
        folders = self._write("split", df.withColumn(PARTITION_COLUMN, target_table))
        written_dfs = {}
        for name, columns in columns_by_table.items():
            new_folders = {UNPARTITIONED: folders[name]} if name in folders else {}
            replacing = self.partitions(name) if name in self and not append else ()
            written_dfs[name] = self._record(
                name,
                StructType([df.schema[column] for column in columns]),
                new_folders,
                replacing,
            )
        return written_dfs

    def snapshot(self, name: str, snapshot_name: str) -> None:
        """Snapshot the table's current state as `snapshot_name`. No data is copied."""
        self._tables[snapshot_name] = deepcopy(self._tables[name])

    def adopt(self, source_store: "TableStore", names: Collection[str]) -> None:
        """Copy the given tables' metadata from another instance with the same root. No data is copied."""
        if source_store._root.path != self._root.path:
            raise ValueError(
                f"The tables of {source_store._root.path} cannot be published under {self._root.path}."
            )
        self._tables |= {name: deepcopy(source_store._tables[name]) for name in names}

    def publish(self, **notes) -> None:
        """Commit all pending changes atomically. `notes` are saved in the manifest and carry over to later releases."""
        self.notes |= notes
        manifest_json = json.dumps({"tables": self._tables, "notes": self.notes})
        self._root.create_text(
            _release_file(self._release + 1),
            manifest_json,
            f"_releases/{uuid4().hex}.draft",
        )
        self._release += 1

    def superseded_folders(self) -> list[str]:
        """List the data folders that no table references. They are safe to delete once no job reads or writes them."""
        active_paths = {
            path
            for name in self._tables
            for paths in self.partitions(name).values()
            for path in paths
        }
        active_write_paths = {
            path.rsplit(f"/{PARTITION_COLUMN}=", 1)[0] for path in active_paths
        }
        write_paths = {self._root / folder for folder in self._root.find("data/*/*")}
        partition_paths = {
            self._root / folder
            for folder in self._root.find(f"data/*/*/{PARTITION_COLUMN}=*")
        }
        unused_partition_paths = {
            path
            for path in partition_paths - active_paths
            if path.rsplit("/", 1)[0] in active_write_paths
        }
        return sorted(write_paths - active_write_paths | unused_partition_paths)

    def _write(self, prefix: str, df: DataFrame) -> dict[str, str]:
        folder = f"data/{prefix}/{uuid4().hex}"
        writer = df.write.option(
            "compression", self.spark.conf.get(_CODEC_SETTING, _DEFAULT_CODEC)
        )
        if PARTITION_COLUMN not in df.columns:
            writer.parquet(self._root / folder)
            return {UNPARTITIONED: folder}
        writer.partitionBy(PARTITION_COLUMN).parquet(self._root / folder)
        return {
            path.rsplit("=", 1)[1]: path
            for path in self._root.find(f"{folder}/{PARTITION_COLUMN}=*")
        }

    def _record(
        self,
        name: str,
        schema: StructType,
        new_folders: dict[str, str],
        replacing: Collection[str],
    ) -> DataFrame:
        existing_partitions = self._tables[name]["parts"] if name in self else {}
        partitions = {
            part: folders
            for part, folders in existing_partitions.items()
            if part not in replacing
        }
        partitions |= {
            part: [*partitions.get(part, []), folder]
            for part, folder in new_folders.items()
        }
        self._tables[name] = {"schema": schema.jsonValue(), "parts": partitions}
        return self._scan(
            schema, [self._root / folder for folder in new_folders.values()]
        )

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _latest_release(self) -> int:
        """Return the latest release number, or 0 if there is none.

        Releases are numbered consecutively from 1, so an exponential search avoids listing them all.
        """
        upper_bound = 1
        while self._root.has(_release_file(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._root.has(_release_file(number)),
        )


def _release_file(number: int) -> str:
    return f"_releases/{number:08d}.json"
