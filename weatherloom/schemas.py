"""Explicit schemas for the input and warehouse tables. Schemas are never inferred from files."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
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
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
UTC_TIME = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


READING = schema(
    element=STRING,
    data_value=BIGINT,
    m_flag=STRING,
    q_flag=STRING,
    s_flag=STRING,
    obs_time=STRING,
)

# The CSV fields of a yearly file, in order.
OBSERVATION = schema(schema(station_id=STRING, date=STRING), READING)

RAW_OBSERVATIONS = schema(OBSERVATION, file_year=INT)

RAW_STATIONS = schema(
    station_id=STRING,
    country_code=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    elevation_m=DOUBLE,
    station_name=STRING,
)

OBSERVATION_LINES = schema(file_year=INT, line_no=BIGINT, line=STRING)

STATION_LINES = schema(line_no=BIGINT, line=STRING)

DELIVERY = schema(update_id=BIGINT, received_at=UTC_TIME)

OBSERVATION_UPDATES = schema(DELIVERY, OBSERVATION)

DASHBOARD_FILTERS = schema(
    filter_id=BIGINT,
    countries=ArrayType(STRING),
    continents=ArrayType(STRING),
    start_date=DATE,
    end_date=DATE,
)

MEASUREMENTS = schema(
    schema(country_code=STRING, station_id=STRING, measurement_date=DATE), READING
)

MONTH = schema(measurement_year=INT, measurement_month=INT)

FACT = schema(
    schema(measurement_date=DATE),
    MONTH,
    country_code=STRING,
    country_name=STRING,
    continent=STRING,
    station_id=STRING,
    station_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    elevation_m=DOUBLE,
    element=STRING,
    measurement_value=DOUBLE,
    unit=STRING,
)

SUMMARY_KEY = schema(
    country_code=STRING,
    country_name=STRING,
    continent=STRING,
    measurement_date=DATE,
    element=STRING,
)

SUMMARY = schema(
    SUMMARY_KEY,
    reading_count=BIGINT,
    value_sum=DOUBLE,
    value_min=DOUBLE,
    value_max=DOUBLE,
)

STATION_TOTALS_KEY = schema(
    schema(
        station_id=STRING, country_code=STRING, country_name=STRING, continent=STRING
    ),
    MONTH,
    element=STRING,
)

STATION_TOTALS = schema(
    STATION_TOTALS_KEY,
    reading_count=BIGINT,
    value_sum=DOUBLE,
    square_sum=DOUBLE,
    south=BOOLEAN,
    month_start=DATE,
)

READING_VERSIONS = schema(MEASUREMENTS, DELIVERY, valid_from=DATE, valid_to=DATE)

WEATHER_GRID = schema(
    cell_lat=INT,
    cell_lon=INT,
    measurement_date=DATE,
    element=STRING,
    station_count=BIGINT,
    value_estimate=DOUBLE,
)

TEST_VIOLATIONS = schema(
    source=STRING,
    test=STRING,
    column_name=STRING,
    value=STRING,
    measurement_date=DATE,
    row_count=BIGINT,
)

TEST_RESULTS = schema(
    model=STRING,
    column_name=STRING,
    test=STRING,
    severity=STRING,
    failures=BIGINT,
    status=STRING,
)

STATION_DAY = schema(station_id=STRING, measurement_date=DATE)

CLEAN_READING = schema(STATION_DAY, element=STRING, measurement_value=DOUBLE)

LATEST_READINGS = schema(CLEAN_READING, DELIVERY, unit=STRING, station_bucket=INT)

RECORDS = schema(
    station_id=STRING, element=STRING, measurement_month=INT, record_value=DOUBLE
)

RECORD_ALERTS = schema(schema(update_id=BIGINT), CLEAN_READING, record_value=DOUBLE)

TEMPERATURE_PAIRS = schema(
    STATION_DAY, tmax=DOUBLE, tmin=DOUBLE, tmax_arrived=DATE, tmin_arrived=DATE
)

DELIVERY_QUALITY = schema(
    delivery_date=DATE,
    total_rows=BIGINT,
    missing_values=BIGINT,
    sentinel_values=BIGINT,
    q_flagged_rows=BIGINT,
    bad_date_rows=BIGINT,
    late_rows=BIGINT,
)

SESSIONS = schema(
    station_id=STRING,
    first_seen=UTC_TIME,
    last_seen=UTC_TIME,
    row_count=BIGINT,
    last_day=DATE,
)

# The natural key of a reading.
READING_KEY = ("station_id", "measurement_date", "element")
