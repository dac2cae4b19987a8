"""Fixed schemas: the exported CSV columns, typed hits, stored sessions, ledger and steps.

Nothing is ever inferred: every reader and writer in the package uses these.
"""

from __future__ import annotations

from pyspark.sql import types as T

# CSV header name -> column name, for the 18 columns a load reads, in table order.
CSV_COLUMNS: tuple[tuple[str, str], ...] = (
    ("@timestamp", "ts"),
    ("_id", "hit_id"),
    ("url_path", "url_path"),
    ("referer", "referer"),
    ("geoip.ip", "ip_address"),
    ("cookie", "cookie"),
    ("user_agent_string", "user_agent"),
    ("geoip.city_name", "city_name"),
    ("geoip.country_code2", "country_code"),
    ("geoip.country_name", "country_name"),
    ("geoip.continent_code", "continent_code"),
    ("geoip.latitude", "latitude"),
    ("geoip.longitude", "longitude"),
    ("geoip.timezone", "timezone"),
    ("http_method", "http_method"),
    ("response_code", "response_code"),
    ("response_size_bytes", "response_size_bytes"),
    ("response_time_microseconds", "response_time_microseconds"),
)

REQUIRED_CSV_NAMES: tuple[str, ...] = tuple(name for name, _ in CSV_COLUMNS)

# Typed hit columns as loaded (ts through response_time_microseconds).
HIT_FIELDS: tuple[T.StructField, ...] = (
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("hit_id", T.StringType()),
    T.StructField("url_path", T.StringType()),
    T.StructField("referer", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("cookie", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("continent_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("http_method", T.StringType()),
    T.StructField("response_code", T.IntegerType()),
    T.StructField("response_size_bytes", T.LongType()),
    T.StructField("response_time_microseconds", T.LongType()),
)

HIT_TYPES: dict[str, T.DataType] = {f.name: f.dataType for f in HIT_FIELDS}

# Session attributes taken from the first hit (in file order) carrying a value.
ATTRIBUTION_COLUMNS: tuple[str, ...] = (
    "channel",
    "continent_code",
    "country_code",
    "country_name",
    "city_name",
    "latitude",
    "longitude",
    "timezone",
)

# Sessions as computed (one row per file, address and session id), in warehouse column order.
SESSION_COLUMNS: tuple[str, ...] = (
    "source_file",
    "ip_address",
    "session_id",
    "channel",
    "session_start_time",
    "session_end_time",
    "session_duration",
    "first_step",
    "last_step",
    "num_pages_accessed",
    "continent_code",
    "country_code",
    "country_name",
    "city_name",
    "latitude",
    "longitude",
    "timezone",
)

# Stored session table: the surrogate id follows the partition column.
STORED_SESSION_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("id", T.LongType(), False),
        T.StructField("ip_address", T.StringType(), False),
        T.StructField("session_id", T.StringType(), False),
        T.StructField("channel", T.StringType(), False),
        T.StructField("session_start_time", T.TimestampNTZType(), False),
        T.StructField("session_end_time", T.TimestampNTZType(), False),
        T.StructField("session_duration", T.LongType()),
        T.StructField("first_step", T.IntegerType()),
        T.StructField("last_step", T.IntegerType()),
        T.StructField("num_pages_accessed", T.LongType()),
        T.StructField("continent_code", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
    ]
)

STORED_SESSION_COLUMNS: tuple[str, ...] = tuple(STORED_SESSION_SCHEMA.fieldNames())

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("loaded_file", T.StringType(), False),
        T.StructField("loaded_date", T.TimestampNTZType()),
    ]
)

# Lines that a load set aside: what is wrong, the CSV name of the unreadable field, and its text.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("fault", T.StringType(), False),
        T.StructField("field", T.StringType()),
        T.StructField("found", T.StringType()),
    ]
)

STEP_SCHEMA = T.StructType(
    [
        T.StructField("step_number", T.IntegerType(), False),
        T.StructField("step_name", T.StringType(), False),
    ]
)

COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("alpha2", T.StringType(), False),
        T.StructField("alpha3", T.StringType(), False),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("folder", T.StringType(), False),
        T.StructField("is_dir", T.BooleanType(), False),
        T.StructField("modified_at", T.TimestampNTZType(), False),
        T.StructField("header", T.StringType()),
    ]
)
