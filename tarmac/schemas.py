"""Column layouts of the raw, cleaned, bronze and silver flight tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw flight columns, in file order (31 columns, all text).
RAW_FLIGHT_COLUMNS = [
    "year", "month", "day", "day_of_week", "airline", "flight_number",
    "tail_number", "origin_airport", "destination_airport",
    "scheduled_departure", "departure_time", "departure_delay", "taxi_out",
    "wheels_off", "scheduled_time", "elapsed_time", "air_time", "distance",
    "wheels_on", "taxi_in", "scheduled_arrival", "arrival_time",
    "arrival_delay", "diverted", "cancelled", "cancellation_reason",
    "air_system_delay", "security_delay", "airline_delay",
    "late_aircraft_delay", "weather_delay",
]
RAW_AIRLINE_COLUMNS = ["iata_code", "airline"]
RAW_AIRPORT_COLUMNS = [
    "iata_code", "airport", "city", "state", "country", "latitude", "longitude",
]

# Fields a flight row must carry (non-blank) to be kept.
REQUIRED_FLIGHT_COLUMNS = ["airline", "origin_airport", "destination_airport", "year", "month", "day"]

# Cleaned flight columns that keep text; the two flags become booleans and
# every other raw column becomes an integer.
CLEAN_TEXT_COLUMNS = {"airline", "tail_number", "origin_airport", "destination_airport", "cancellation_reason"}
CLEAN_FLAG_COLUMNS = {"diverted", "cancelled"}
CLEAN_INT_COLUMNS = [
    c for c in RAW_FLIGHT_COLUMNS if c not in CLEAN_TEXT_COLUMNS and c not in CLEAN_FLAG_COLUMNS
]
DELAY_CAUSE_COLUMNS = [
    "air_system_delay", "security_delay", "airline_delay", "late_aircraft_delay", "weather_delay",
]


def raw_schema(columns: list[str]) -> T.StructType:
    """All-text, nullable schema used to load raw files by position."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


# Message-flow (bronze) flight fields: upper-case names and their types.
_BRONZE_INT = {"YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "DIVERTED", "CANCELLED"}
_BRONZE_DOUBLE = {
    "DEPARTURE_DELAY", "TAXI_OUT", "SCHEDULED_TIME", "ELAPSED_TIME", "AIR_TIME",
    "DISTANCE", "TAXI_IN", "ARRIVAL_DELAY", "AIR_SYSTEM_DELAY", "SECURITY_DELAY",
    "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY",
}


def _bronze_type(name: str) -> T.DataType:
    if name in _BRONZE_INT:
        return T.IntegerType()
    if name in _BRONZE_DOUBLE:
        return T.DoubleType()
    return T.StringType()


BRONZE_FLIGHT_SCHEMA = T.StructType(
    [T.StructField(c.upper(), _bronze_type(c.upper()), True) for c in RAW_FLIGHT_COLUMNS]
)
BRONZE_AIRLINE_SCHEMA = T.StructType(
    [T.StructField("IATA_CODE", T.StringType(), True), T.StructField("AIRLINE", T.StringType(), True)]
)
BRONZE_AIRPORT_SCHEMA = T.StructType(
    [
        T.StructField("IATA_CODE", T.StringType(), True),
        T.StructField("AIRPORT", T.StringType(), True),
        T.StructField("CITY", T.StringType(), True),
        T.StructField("STATE", T.StringType(), True),
        T.StructField("COUNTRY", T.StringType(), True),
        T.StructField("LATITUDE", T.DoubleType(), True),
        T.StructField("LONGITUDE", T.DoubleType(), True),
    ]
)
BRONZE_SCHEMAS = {
    "flights": BRONZE_FLIGHT_SCHEMA,
    "airlines": BRONZE_AIRLINE_SCHEMA,
    "airports": BRONZE_AIRPORT_SCHEMA,
}

# Silver adds the carrier name and six origin-airport attributes.
SILVER_AIRLINE_COLUMNS = {"AIRLINE": "AIRLINE_NAME"}
SILVER_AIRPORT_COLUMNS = {
    "AIRPORT": "ORIGIN_AIRPORT_NAME",
    "CITY": "ORIGIN_CITY",
    "STATE": "ORIGIN_STATE",
    "COUNTRY": "ORIGIN_COUNTRY",
    "LATITUDE": "ORIGIN_LATITUDE",
    "LONGITUDE": "ORIGIN_LONGITUDE",
}
SILVER_COLUMNS = (
    [f.name for f in BRONZE_FLIGHT_SCHEMA.fields]
    + list(SILVER_AIRLINE_COLUMNS.values())
    + list(SILVER_AIRPORT_COLUMNS.values())
)
SILVER_REQUIRED_COLUMNS = [c.upper() for c in REQUIRED_FLIGHT_COLUMNS]

# Layout of a topic log: the columns a message-broker source yields.
TOPIC_LOG_SCHEMA = T.StructType(
    [
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("msg_value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition_no", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("sent_at", T.TimestampType(), True),
        T.StructField("time_kind", T.IntegerType(), True),
    ]
)

# Weekday names for day_of_week 1 (Monday) to 7 (Sunday).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
