"""Register the gold tables in the Spark catalog so that other jobs can query them without thermoline."""

from pyspark.sql import DataFrame, SparkSession

from thermoline.functions.text import sql_string
from thermoline.operators.relational import union_all
from thermoline.plans.build import Target, get_layer_store
from thermoline.plans.models import LAYERS
from thermoline.sources.files import Folder
from thermoline.sources.store import UNPARTITIONED


def register_gold(
    spark: SparkSession, destination: str, target: Target = Target()
) -> str:
    """Point names such as `gold.shipment_conditions` at the target's published tables, and return the namespace.

    They are external tables, so a name moves to a new build in one step and no files are removed. They last as long
    as the session's catalog does.
    """
    namespace = target.namespace("gold")
    destination = Folder(spark, destination).uri
    store = get_layer_store(spark, destination, "gold", target)
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {sql_string(f'{destination}/{namespace}')}"
    )
    for model in LAYERS["gold"]:
        table_name, (path,) = (
            f"{namespace}.{model}",
            store.partitions(model)[UNPARTITIONED],
        )
        if spark.catalog.tableExists(table_name):
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION {sql_string(path)}")
        else:
            schema_ddl = store.read(model).schema.toDDL()
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet LOCATION {sql_string(path)}"
            )
    return namespace


def describe_gold(spark: SparkSession, namespace: str) -> DataFrame:
    """Return one row per column of the registered gold tables, with its data type, row count and non-null count."""

    def describe_table(model: str) -> DataFrame:
        df = spark.table(f"{namespace}.{model}")
        stats_exprs = (
            f"struct('{name}' AS column_name, {position}L AS column_no, '{data_type}' AS data_type,"
            f" count(*) AS n_rows, count({name}) AS n_values)"
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
        column_stats = df.selectExpr(f"array({', '.join(stats_exprs)}) AS columns")
        return column_stats.selectExpr(
            f"'{namespace}' AS namespace", f"'{model}' AS table_name", "inline(columns)"
        )

    return union_all(map(describe_table, LAYERS["gold"]))
