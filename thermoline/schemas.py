"""Input table schemas. The first column of each table is its primary key.

Every field is nullable, so invalid rows are reported by the data quality checks instead of rejected on read.
Timestamps are UTC values stored as TIMESTAMP_NTZ, which keeps all results independent of the session time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Unknown dimension member, used for shipments with a missing product or route.
UNKNOWN = "UNKNOWN"


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


RAW_SCHEMAS = {
    "products": _build_schema(
        product_id=STRING,
        product_name=STRING,
        safe_temp_min_c=DOUBLE,
        safe_temp_max_c=DOUBLE,
    ),
    "carriers": _build_schema(
        carrier_id=STRING,
        carrier_name=STRING,
        fuel_type=STRING,
        emissions_factor_kg_co2_per_km=DOUBLE,
    ),
    "routes": _build_schema(
        route_id=STRING,
        origin=STRING,
        destination=STRING,
        transport_mode=STRING,
        distance_km=DOUBLE,
    ),
    "shipments": _build_schema(
        shipment_id=STRING,
        product_id=STRING,
        route_id=STRING,
        carrier_id=STRING,
        ship_date=DATE,
    ),
    "shipment_legs": _build_schema(
        leg_id=STRING,
        shipment_id=STRING,
        leg_sequence=BIGINT,
        device_id=STRING,
        planned_distance_km=DOUBLE,
        leg_start_ts=TIMESTAMP,
        leg_end_ts=TIMESTAMP,
        is_final_leg=BOOLEAN,
        has_cold_chain_break=BOOLEAN,
    ),
    "sensor_readings": _build_schema(
        reading_id=STRING,
        leg_id=STRING,
        device_id=STRING,
        reading_ts=TIMESTAMP,
        ingested_at=TIMESTAMP,
        temperature_value=DOUBLE,
        temperature_unit=STRING,
    ),
    "shipment_events": _build_schema(
        event_id=STRING,
        shipment_id=STRING,
        leg_id=STRING,
        event_type=STRING,
        event_ts=TIMESTAMP,
        ingested_at=TIMESTAMP,
    ),
}

# Job-specific inputs; the star schema does not depend on them.
AUXILIARY_SCHEMAS = {
    "landing_lines": _build_schema(
        line_id=BIGINT,
        source_table=STRING,
        file_name=STRING,
        line_no=BIGINT,
        line_text=STRING,
    ),
    "carrier_readings": _build_schema(
        message_id=BIGINT,
        consignment_ref=STRING,
        stage_no=BIGINT,
        logger_serial=STRING,
        measured_epoch_ms=BIGINT,
        temp_tenths=BIGINT,
        temp_scale=STRING,
        received_at=TIMESTAMP,
    ),
    "shipment_values": _build_schema(shipment_id=STRING, declared_value_cents=BIGINT),
    "carrier_feed_lines": _build_schema(
        line_id=BIGINT,
        feed_id=STRING,
        file_name=STRING,
        line_no=BIGINT,
        line_text=STRING,
    ),
    "feed_columns": _build_schema(
        header_name=STRING, column_name=STRING, factor=BIGINT
    ),
}

SCHEMAS = RAW_SCHEMAS | AUXILIARY_SCHEMAS
RAW_TABLES = tuple(RAW_SCHEMAS)


def get_key_column(table: str) -> str:
    """Return the name of an input table's primary key column."""
    return SCHEMAS[table].names[0]
