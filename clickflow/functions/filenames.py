"""Column expressions over daily export file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.config import LOG_FILE_PATTERN


def _whole(pattern: str) -> str:
    # ``$`` would also match before a line break at the end.
    return rf"^(?:{pattern})\z"


def is_loadable_name(name: Column, pattern: str = LOG_FILE_PATTERN) -> Column:
    """True when the whole name matches the loadable file pattern (case-sensitive)."""
    return F.coalesce(name.rlike(_whole(pattern)), F.lit(False))


def date_text(name: Column, pattern: str = LOG_FILE_PATTERN) -> Column:
    """The ``YYYY.MM.DD`` part of a loadable name (the pattern's first group); empty text for a
    name that does not match, so ``file_date`` of it is null. One regex evaluation per row."""
    return F.regexp_extract(name, _whole(pattern), 1)


def date_from_text(text: Column) -> Column:
    """``YYYY.MM.DD`` text as a date (dots swapped for dashes, then a plain cast, which is far
    cheaper per row than pattern-based parsing)."""
    return F.translate(text, ".", "-").try_cast("date")


def file_date(name: Column, pattern: str = LOG_FILE_PATTERN) -> Column:
    """The file's date, read from its name as year, month and day."""
    return date_from_text(date_text(name, pattern))


def date_label(name: Column, pattern: str = LOG_FILE_PATTERN) -> Column:
    """The date text followed by a dot, the suffix of fallback session ids."""
    return F.concat(date_text(name, pattern), F.lit("."))
