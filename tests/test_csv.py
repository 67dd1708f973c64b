"""Tests for CSV export and ingestion. The malformed files are synthetic."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, frame, record, collect_rows
from thermoline import Sources, TableStore
from thermoline.operators.relational import create_literal_df
from thermoline.plans.csv_load import ingest_csv, ingest_csv_detecting_types
from thermoline.schemas import RAW_SCHEMAS, RAW_TABLES
from thermoline.sources.csv_files import (
    detect_types,
    export_csv,
    read_csv,
    list_superseded_exports,
)
from thermoline.sources.csv_records import MalformedCsvError

ROUTES_HEADER = "route_id,origin,destination,transport_mode,distance_km\n"

TYPE_CASES = [
    (["TRUE", "false", None], "boolean"),
    (["-1", "007", "9223372036854775807"], "integer"),
    (["1", "9223372036854775808"], "float"),
    (["1", "2.5", "1.0E-5"], "float"),
    (["2024-02-29"], "date"),
    (["2023-02-29"], "string"),
    (["2024-02-29 10:00:00", "2024-02-29 10:00:00.123456"], "timestamp"),
    (["2024-02-29", "2024-02-29 10:00:00"], "string"),
    (["1", " 2"], "string"),
    (["1"] * 150 + ["NaN"], "string"),
    (["1"] * 150 + ["0.5"], "float"),
    ([None] * 150 + ["true"], "boolean"),
    ([None], "string"),
]


def collect_with_empty_as_null(df):
    return [
        [None if value == "" else value for value in row] for row in collect_rows(df)
    ]


@pytest.fixture(scope="module")
def exported(spark, awkward, clean, tmp_path_factory):
    """Export the edge-case tables over an earlier export and return the directory."""
    destination = str(tmp_path_factory.mktemp("export"))
    for source in (clean, awkward):
        export_csv(spark, Sources(spark, source), destination)
    return destination


@pytest.fixture
def headers_only(tmp_path):
    for table, schema in RAW_SCHEMAS.items():
        (tmp_path / f"{table}.csv").write_text(",".join(schema.names) + "\n")
    return tmp_path


@pytest.mark.parametrize("load", [ingest_csv, ingest_csv_detecting_types])
def test_ingest_round_trips_export_and_overwrites_existing_tables(
    spark, awkward, exported, tmp_path, load
):
    existing_store = TableStore(spark, str(tmp_path))
    existing_store.replace("routes", Sources(spark, awkward)["routes"])
    existing_store.publish()
    load(spark, exported, str(tmp_path))
    for table in RAW_TABLES:
        loaded_df = TableStore(spark, str(tmp_path)).read(table)
        assert loaded_df.schema == RAW_SCHEMAS[table]
        assert_same_rows(
            collect_rows(loaded_df),
            collect_with_empty_as_null(Sources(spark, awkward)[table]),
        )


@pytest.mark.parametrize(
    "text",
    [
        ROUTES_HEADER.replace("origin,destination", "destination,origin"),
        ROUTES_HEADER + "R1,A,B,truck,far\n",
        ROUTES_HEADER + "R1,A,B\n",
        ROUTES_HEADER + "   \n",
        ROUTES_HEADER + 'R1,"A,B,truck,1.0\n',
        ROUTES_HEADER + "R1,A,B,truck,1.0,more\n",
        ROUTES_HEADER + 'R1,"A"x,B,truck,1.0\n',
    ],
)
def test_malformed_file_fails_ingest_without_publishing(spark, headers_only, text):
    (headers_only / "routes.csv").write_text(text)
    with pytest.raises(
        (MalformedCsvError, Py4JJavaError, PySparkException), match="routes.csv"
    ):
        ingest_csv(spark, str(headers_only), str(headers_only / "raw"))
    assert "products" not in TableStore(spark, str(headers_only / "raw"))


def test_ingest_error_names_missing_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="products"):
        ingest_csv(spark, str(tmp_path), str(tmp_path / "raw"))


@pytest.mark.parametrize("copies", [1, 300])
@pytest.mark.parametrize("origin", ['A,"1"', 'A\n\n \r\n"1"\r'])
def test_parsing_is_consistent_for_small_and_split_files(
    spark, tmp_path, configure, origin, copies
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    escaped = origin.replace('"', '""')
    records = f'M1,"{escaped}",,,,40,F\r\n\n\r\nM2,,,,,4,"C\r"\n'
    header = "\ufeff" + ",".join(RAW_SCHEMAS["sensor_readings"].names)
    Path(tmp_path, "sensor_readings.csv").write_bytes(
        f"{header}\n{records * copies}".encode()
    )
    actual_df = read_csv(spark, str(tmp_path), "sensor_readings").select(
        "reading_id", "leg_id", "temperature_unit"
    )
    assert_same_rows(
        collect_rows(actual_df), [("M1", origin, "F"), ("M2", None, "C\r")] * copies
    )
    assert copies == 1 or actual_df.rdd.getNumPartitions() > 1


def test_export_supersedes_previous_export_only_on_success(spark, clean, tmp_path):
    products_df = frame(
        spark,
        "products",
        [record("products", "P1", "a\rb", 1.0), record("products", "P2", "c\r\n")],
    )
    first_export = export_csv(
        spark, Sources(spark, clean).verified(["products"]), str(tmp_path)
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        export_csv(
            spark,
            {
                "products": products_df,
                "routes": products_df.selectExpr("string(1 / 0)"),
            },
            str(tmp_path),
        )
    assert (
        read_csv(spark, str(tmp_path), "products").count(),
        list_superseded_exports(spark, str(tmp_path)),
    ) == (1, [])
    export_csv(spark, {"products": products_df}, str(tmp_path))
    assert_same_rows(
        collect_rows(read_csv(spark, str(tmp_path), "products")),
        collect_rows(products_df),
    )
    assert first_export in list_superseded_exports(spark, str(tmp_path))


def test_type_inference_considers_all_values(spark):
    rows = [
        [values[i] if i < len(values) else None for values, _ in TYPE_CASES]
        for i in range(151)
    ]
    strings_df = create_literal_df(
        spark, rows, ", ".join(f"c{i} string" for i in range(len(TYPE_CASES)))
    )
    expected = [
        (type_name, len(values) - values.count(None))
        for values, type_name in TYPE_CASES
    ]
    assert [
        (column.type_name, column.n_values) for column in detect_types(strings_df)
    ] == expected
