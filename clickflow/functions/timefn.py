"""Time expressions: parsing exported request times, local time, whole-second durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.config import LOCAL_OFFSET_HOURS

# Text ends in a zone designator: Z, or a numeric offset such as +02:00, +0200 or +02.
_ZONE_SUFFIX = r"(Z|[+-]\d{2}(:?\d{2})?)$"


# A full date and a time of day at least; Spark's casts would complete anything less by themselves.
_DATE_AND_TIME = r"^\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}"


def _time_value(text: Column, formats: tuple[str, ...]) -> Column:
    """The time that trimmed text stands for, or null if it fits no format."""
    as_instant = F.convert_timezone(None, F.lit("UTC"), text.try_cast("timestamp").cast("timestamp_ntz"))
    iso = F.when(text.rlike(_ZONE_SUFFIX), as_instant).otherwise(text.try_cast("timestamp_ntz"))
    candidates = [F.when(text.rlike(_DATE_AND_TIME), iso)]
    for fmt in formats:
        parsed = F.try_to_timestamp(text, F.lit(fmt))
        candidates.append(F.convert_timezone(None, F.lit("UTC"), parsed.cast("timestamp_ntz")))
    return F.coalesce(*candidates).cast("timestamp_ntz")


def event_time_or_null(text: Column, formats: tuple[str, ...] = ()) -> Column:
    """The time that :func:`parse_event_time` gives, or null where that would fail."""
    return _time_value(F.trim(text), formats)


def _checked(text: Column, value: Column) -> Column:
    wrong = F.raise_error(F.concat(F.lit("unparseable request time: "), text))
    return F.when(text.isNotNull() & value.isNull(), wrong).otherwise(value).cast("timestamp_ntz")


def parse_event_time(text: Column, formats: tuple[str, ...] = ()) -> Column:
    """Parse request time text into a timestamp without zone, failing on unparseable text.

    ISO 8601 text with a full date and time (``T`` or space between them, up to six fraction
    digits) is accepted as is. Text with a zone designator is converted to UTC wall-clock time;
    text without one is taken as the server's naive time. ``formats`` adds Spark datetime patterns
    tried in order (patterns with a zone field are converted to UTC as well). Null or empty text
    gives null. A value that fits no format raises an error when the plan runs.
    """
    trimmed = F.nullif(F.trim(text), F.lit(""))
    return _checked(trimmed, _time_value(trimmed, formats))


def with_event_time(
    df: DataFrame, text_col: str, out: str = "ts", formats: tuple[str, ...] = ()
) -> DataFrame:
    """Adds ``out`` parsed from ``text_col`` as :func:`parse_event_time` does, with the trimmed
    text and the parsed value staged as columns so each is computed once per row."""
    staged = df.withColumn("_time_text", F.nullif(F.trim(F.col(text_col)), F.lit("")))
    staged = staged.withColumn("_time_value", _time_value(F.col("_time_text"), formats))
    return staged.withColumn(out, _checked(F.col("_time_text"), F.col("_time_value"))).drop("_time_text", "_time_value")


def local_time(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Server time shifted to the customers' local time by a fixed offset."""
    return F.timestamp_add("HOUR", F.lit(offset_hours), ts)


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, fractions dropped."""
    return F.timestamp_diff("SECOND", start, end).cast("bigint")
