"""Update stored aggregates incrementally, without reprocessing earlier input rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.operators.relational import filter_by_keys
from thermoline.sources.partitioned import Partitioned
from thermoline.sources.scratch import materialize
from thermoline.sources.store import TableStore


def upsert_totals(
    store: TableStore, table: Partitioned, updates: DataFrame, **agg_exprs: str
) -> None:
    """Merge `updates` into the stored totals by key. `updates` must have the table's columns and non-null keys.

    `agg_exprs` maps each non-key column to a SQL aggregate, which must work on both new rows and existing totals.
    """
    key_cols = list(table.key)

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(key_cols)
            .agg(*map(F.expr, agg_exprs.values()))
            .toDF(*key_cols, *agg_exprs)
        )

    totals = aggregate_by_key(updates)
    existing_totals = None
    if table.name in store:
        totals = materialize(totals)
        candidates = (
            table.around(store, totals)
            if table.by in key_cols
            else filter_by_keys(store.read(table.name), totals, key_cols[0])
        )
        existing_totals = materialize(candidates.join(totals, key_cols, "left_semi"))
        totals = aggregate_by_key(totals.unionByName(existing_totals))
    table.upsert(store, totals, withdraw=existing_totals)
