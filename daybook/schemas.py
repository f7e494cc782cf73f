"""Column names and declared schemas of the input datasets."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Money uses decimals because ties depend on exact sums: 1.10 + 2.20 must equal 3.30.
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

# The six daily measures, in the order used by API requests and responses.
WEATHER_CODE = "weather_code"
TEMP_MAX = "temperature_2m_max"
TEMP_MIN = "temperature_2m_min"
APPARENT_TEMP_MAX = "apparent_temperature_max"
APPARENT_TEMP_MIN = "apparent_temperature_min"
WIND_SPEED_MAX = "wind_speed_10m_max"
MEASURES = (
    WEATHER_CODE,
    TEMP_MAX,
    TEMP_MIN,
    APPARENT_TEMP_MAX,
    APPARENT_TEMP_MIN,
    WIND_SPEED_MAX,
)
MEASURE_TYPES = {name: INT if name == WEATHER_CODE else DOUBLE for name in MEASURES}

DAY_KEY = ("location_id", "date")
MONTH_KEY = ("year", "month")


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType(schema.fields + struct(**fields).fields)


# Grid point metadata returned by the weather API.
RESPONSE_METADATA = {
    "latitude": DOUBLE,
    "longitude": DOUBLE,
    "elevation": DOUBLE,
    "timezone": STRING,
    "timezone_abbreviation": STRING,
    "utc_offset_seconds": INT,
}

# A time range in epoch seconds (end exclusive) and one array of values per measure.
SERIES_SCHEMA = struct(
    time_start=BIGINT,
    time_end=BIGINT,
    interval_seconds=INT,
    variables=ArrayType(ArrayType(DOUBLE)),
)

RESPONSE_SCHEMA = struct(location_id=BIGINT, **RESPONSE_METADATA, daily=SERIES_SCHEMA)

DAILY_WEATHER_SCHEMA = struct(location_id=BIGINT, date=DATE, **MEASURE_TYPES)

WEATHER_RESPONSES_SCHEMA = struct(
    request_id=BIGINT,
    location_id=BIGINT,
    fetched_at=TIMESTAMP,
    **RESPONSE_METADATA,
    daily=SERIES_SCHEMA
)

AD_METRICS_SCHEMA = struct(
    date=DATE, campaign_id=BIGINT, device=STRING, clicks=BIGINT, cost=MONEY
)

DATASET_SCHEMAS = {
    "locations": struct(
        location_id=BIGINT,
        name=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        timezone=STRING,
    ),
    "weather_requests": struct(
        request_id=BIGINT, location_id=BIGINT, requested_at=TIMESTAMP, months=INT
    ),
    "weather_responses": WEATHER_RESPONSES_SCHEMA,
    "service_replies": struct(location_id=BIGINT, attempt=INT, status=INT, body=STRING),
    "weather_frames": struct(
        row_id=BIGINT,
        location_id=BIGINT,
        date=STRING,
        **dict.fromkeys(MEASURES, DOUBLE)
    ),
    "daily_weather": DAILY_WEATHER_SCHEMA,
    "campaigns": struct(campaign_id=BIGINT, name=STRING, location_id=BIGINT),
    "ad_stats": extend_schema(AD_METRICS_SCHEMA, loaded_at=TIMESTAMP),
    "ad_corrections": struct(
        correction_id=BIGINT,
        issued_at=TIMESTAMP,
        date=DATE,
        campaign_id=BIGINT,
        device=STRING,
        clicks=BIGINT,
        cost=MONEY,
        withdrawn=BOOLEAN,
    ),
}
