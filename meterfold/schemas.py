"""Column groups and schemas of the tables that jobs read and write.

Timestamps are ``timestamp_ntz`` values in UTC, so results do not depend on the session time zone.
"""

from pyspark.sql import DataFrame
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

from meterfold.errors import SchemaMismatch

SERIES_KEY = ("source_id", "channel")
TAG = ("tag_key", "tag_value")
WINDOW_KEY = ("granularity", "window_start", "window_end")
MEASUREMENT_KEY = (*SERIES_KEY, "measured_at")
CONSOLIDATION_KEY = (*TAG, "channel", *WINDOW_KEY)

# Column order differs: measurements have max before min, while rollups have min before max.
MEASURES = ("sum_value", "max_value", "min_value", "reading_count")
ROLLUP_MEASURES = ("sum_value", "min_value", "max_value", "counter")

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SERIES_COLUMNS = {"source_id": STRING, "channel": STRING}
TAG_COLUMNS = {"tag_key": STRING, "tag_value": STRING}
ROLLUP_COLUMNS = {
    "sum_value": DOUBLE,
    "min_value": DOUBLE,
    "max_value": DOUBLE,
    "counter": LONG,
}
MEASUREMENT_COLUMNS = {
    **SERIES_COLUMNS,
    "measured_at": TIMESTAMP_NTZ,
    "sum_value": DOUBLE,
    "max_value": DOUBLE,
    "min_value": DOUBLE,
    "reading_count": LONG,
}

MEASUREMENTS = build_schema(**MEASUREMENT_COLUMNS)
TAGS = build_schema(**SERIES_COLUMNS, **TAG_COLUMNS)
DATED_TAGS = build_schema(
    **SERIES_COLUMNS, **TAG_COLUMNS, valid_from=TIMESTAMP_NTZ, valid_until=TIMESTAMP_NTZ
)
CONSOLIDATIONS = build_schema(
    **dict.fromkeys(CONSOLIDATION_KEY, STRING), **ROLLUP_COLUMNS
)
LINES = build_schema(line_text=STRING)
NUMBERED_LINES = build_schema(line_id=LONG, line_text=STRING)
DELIVERIES = build_schema(
    line_id=LONG, file_name=STRING, received_at=TIMESTAMP_NTZ, line_text=STRING
)
TREE_LISTING = build_schema(folder=STRING, file_name=STRING, line_text=STRING)
REQUESTS = build_schema(
    request_id=LONG,
    granularity=STRING,
    channel=STRING,
    start_text=STRING,
    end_text=STRING,
)

# Converts a timestamp to timestamp_ntz in UTC; a plain cast would use the session time zone.
AS_UTC_SQL = "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros({})"

# SQL templates for lossless conversions, keyed by (source type, target type).
_CONVERSIONS = {
    ("smallint", "bigint"): "CAST({} AS BIGINT)",
    ("int", "bigint"): "CAST({} AS BIGINT)",
    ("float", "double"): "CAST({} AS DOUBLE)",
    ("timestamp", "timestamp_ntz"): AS_UTC_SQL,
}


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select and losslessly cast the schema's columns, or raise an error listing all mismatches."""
    actual_types = dict(df.dtypes)
    columns, mismatches = [], []
    for field in schema:
        actual = actual_types.get(field.name)
        expected = field.dataType.simpleString()
        if actual == expected:
            columns.append(field.name)
        elif (actual, expected) in _CONVERSIONS:
            columns.append(
                f"{_CONVERSIONS[actual, expected].format(field.name)} AS {field.name}"
            )
        else:
            mismatches.append(
                f"{field.name} should be {expected} but is {actual or 'missing'}"
            )
    if mismatches:
        raise SchemaMismatch(f"{source_name}: {'; '.join(mismatches)}")
    return df.selectExpr(*columns)
