"""Schema definitions for the grid tables. Timestamps are UTC, stored without a time zone."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()
LONG = LongType()
DOUBLE = DoubleType()
ENERGY = DecimalType(12, 4)


def build_schema(**columns: DataType) -> StructType:
    """Return a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to data types, as accepted by ``build_schema``."""
    return {field.name: field.dataType for field in schema}


NODES = build_schema(
    node_id=STRING,
    node_name=STRING,
    node_type=STRING,
    region=STRING,
    state=STRING,
    capacity_mw=DecimalType(10, 2),
    is_renewable=BOOLEAN,
    commission_year=IntegerType(),
    maintenance_schedule=STRING,
    lat=DecimalType(10, 6),
    lon=DecimalType(10, 6),
)

NOMINAL_VOLTAGES = build_schema(node_type=STRING, nominal_voltage_kv=DecimalType(8, 3))

REGION_CAPACITY = build_schema(region=STRING, total_capacity_mw=DecimalType(12, 2))

MEASURES = build_schema(
    consumption_mwh=ENERGY,
    generation_mwh=ENERGY,
    net_flow_mwh=ENERGY,
    voltage_kv=DecimalType(8, 3),
    frequency_hz=DecimalType(6, 3),
    power_factor=DecimalType(5, 3),
    temperature_c=DecimalType(6, 2),
)

READINGS = build_schema(
    reading_id=STRING,
    node_id=STRING,
    reading_timestamp=TIMESTAMP,
    **get_column_types(MEASURES),
    is_peak_demand=BOOLEAN,
    outage_flag=BOOLEAN,
)

# Sort order for a node's readings; reading_id breaks ties between equal timestamps.
READING_ORDER = ("reading_timestamp", "reading_id")

LANDING = build_schema(
    event_time=TIMESTAMP, **get_column_types(READINGS), region=STRING, node_type=STRING
)

ALERTS = build_schema(
    alert_id=STRING,
    node_id=STRING,
    alert_type=STRING,
    severity=STRING,
    alert_timestamp=TIMESTAMP,
    resolution_timestamp=TIMESTAMP,
    is_resolved=BOOLEAN,
    affected_mw=DecimalType(10, 2),
    resolution_action=STRING,
)

MESSAGES = build_schema(
    message_id=LongType(), event_time=TIMESTAMP, partition_key=STRING, body=STRING
)

LINES = build_schema(file_name=STRING, line_no=LongType(), line_text=STRING)
