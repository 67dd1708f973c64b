"""Look up input tables by name."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from thermoline.operators.staging import stage_table
from thermoline.schemas import RAW_TABLES
from thermoline.session import map_concurrently, tune_session
from thermoline.sources.store import TableStore


class Sources(Mapping[str, DataFrame]):
    """The input tables under `root`: either `<name>.parquet` files or folders, or a store populated by a load job.

    Iteration covers the seven raw tables; auxiliary inputs can also be looked up by name.
    """

    def __init__(self, spark: SparkSession, root: str):
        tune_session(spark)
        self.spark = spark
        self._root = str(root).rstrip("/")
        self._store = TableStore(spark, root)
        self._scans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table's declared columns. Raise if one is missing rather than silently reading it as null."""
        if name not in self._scans:
            is_stored = name in self._store
            df = (
                self._store.read(name)
                if is_stored
                else self.spark.read.parquet(f"{self._root}/{name}.parquet")
            )
            self._scans[name] = stage_table(df, name)
        return self._scans[name]

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)

    def verified(self, names: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
        """Open the given tables concurrently so that a job fails fast on a missing column."""
        return map_concurrently(self.spark, names, self.__getitem__)
