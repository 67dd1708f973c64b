"""Incrementally updated tables. Each batch reads and overwrites only the partitions it affects."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.operators.relational import join_null_safe
from thermoline.schemas import DATE, TIMESTAMP
from thermoline.sources.scratch import materialize
from thermoline.sources.store import PARTITION_COLUMN, UNPARTITIONED, TableStore

# Both settings are read from the session config on first write and then persisted in the store.
DAYS_SETTING = "spark.thermoline.partition.days"
BUCKETS_SETTING = "spark.thermoline.partition.buckets"
_DEFAULTS = {DAYS_SETTING: "7", BUCKETS_SETTING: "8"}

# A partition is compacted once it exceeds this many appends.
MAX_APPENDS = 16

_UNDATED = "undated"


@dataclass(frozen=True)
class Partitioned:
    """The table `name`, partitioned on the column `by` and sorted by `key` within each partition.

    Date and timestamp columns are partitioned into fixed-length date ranges; other columns into hash buckets.
    """

    name: str
    by: str
    key: tuple[str, ...]

    def around(self, store: TableStore, df: DataFrame) -> DataFrame:
        """Read the stored partitions that the rows of `df` map to."""
        return store.read(self.name, self._touched(store, df))

    def since(self, store: TableStore, df: DataFrame) -> DataFrame:
        """Read the earliest date partition that `df` maps to and all later ones. All dates must be non-null."""
        min_partition = min(
            map(int, self._touched(store, df) - {UNPARTITIONED}), default=math.inf
        )
        return store.read(
            self.name,
            [
                part
                for part in store.partitions(self.name)
                if int(part) >= min_partition
            ],
        )

    def append(self, store: TableStore, df: DataFrame) -> DataFrame:
        """Append `df`, compact any partitions that exceed `MAX_APPENDS`, and return the appended rows as stored."""
        appended_df = self._write(store, df)
        if to_compact := {
            part
            for part, paths in store.partitions(self.name).items()
            if len(paths) > MAX_APPENDS
        }:
            self._write(store, store.read(self.name, to_compact), to_compact)
        return appended_df

    def append_unseen(self, store: TableStore, df: DataFrame) -> DataFrame:
        """Deduplicate `df`, then append and return the rows with new keys. Rows sharing a key must be identical."""
        new_df = df.distinct()
        if self.name in store:
            new_df = new_df.join(
                self.around(store, df), list(self.key), "left_anti"
            ).select(*df.columns)
        return self.append(store, new_df)

    def upsert(
        self, store: TableStore, df: DataFrame, withdraw: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `df` by key within the affected partitions and return the upserted rows.

        Also delete the stored rows that `withdraw` identifies by key and `by`. If a row moves to another partition,
        `withdraw` must include its old version.
        """
        if self.name not in store:
            return self._write(store, df)
        df = materialize(df)
        lookup_columns = list(dict.fromkeys([*self.key, self.by]))
        deletes = (
            df.select(lookup_columns)
            if withdraw is None
            else df.select(lookup_columns).union(withdraw.select(lookup_columns))
        )
        self._rewrite(store, self._touched(store, deletes), deletes, df)
        return df

    def remove(self, store: TableStore, df: DataFrame) -> None:
        """Delete the stored rows that match `df` by key. Partitions without a match are not rewritten."""
        if candidate_partitions := self._touched(store, df):
            matched_partitions = self._touched(
                store,
                join_null_safe(
                    store.read(self.name, candidate_partitions),
                    df.select(*self.key),
                    self.key,
                ),
            )
            self._rewrite(store, matched_partitions, df, store.read(self.name, ()))

    def _rewrite(
        self,
        store: TableStore,
        partitions: set[str],
        deletes: DataFrame,
        inserts: DataFrame,
    ) -> None:
        if partitions:
            retained_df = join_null_safe(
                store.read(self.name, partitions),
                deletes.select(*self.key).distinct(),
                self.key,
                "left_anti",
            )
            self._write(store, retained_df.unionByName(inserts), partitions)

    def _write(
        self, store: TableStore, df: DataFrame, replacing: set[str] = frozenset()
    ) -> DataFrame:
        # Rebalance so that small partitions produce a single file and large ones are split across tasks.
        rebalanced_df = df.withColumn(
            PARTITION_COLUMN, self._partition(store, df)
        ).hint("rebalance", PARTITION_COLUMN)
        return store.append(
            self.name,
            rebalanced_df.sortWithinPartitions(PARTITION_COLUMN, *self.key),
            replacing,
        )

    def _touched(self, store: TableStore, df: DataFrame) -> set[str]:
        """Return the partitions that `df` maps to, plus `UNPARTITIONED` unless `df` is empty.

        The collect is bounded by the number of date ranges or hash buckets.
        """
        partitions = {
            part
            for (part,) in df.select(self._partition(store, df)).distinct().collect()
        }
        return partitions and partitions | {UNPARTITIONED}

    def _partition(self, store: TableStore, df: DataFrame) -> Column:
        def resolve_setting(name: str) -> int:
            return store.notes.setdefault(
                name, int(store.spark.conf.get(name, _DEFAULTS[name]))
            )

        if df.schema[self.by].dataType in (DATE, TIMESTAMP):
            return F.expr(
                f"nvl(string(floor(unix_date(to_date({self.by})) / {resolve_setting(DAYS_SETTING)})), '{_UNDATED}')"
            )
        return F.expr(
            f"string(pmod(hash({self.by}), {resolve_setting(BUCKETS_SETTING)}))"
        )
