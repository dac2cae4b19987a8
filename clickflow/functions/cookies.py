"""Session ids from raw Cookie headers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.config import FALLBACK_SESSION_PREFIX, SESSION_COOKIE, SESSION_TOKEN_LENGTH

# Characters a token may hold: Unicode letters, Unicode decimal digits and underscore.
TOKEN_CHARS = r"[\p{L}\p{Nd}_]"


def token_regex(cookie_name: str = SESSION_COOKIE, length: int = SESSION_TOKEN_LENGTH) -> str:
    """Java regex whose group 1 is the first qualifying token after ``<cookie_name>=``."""
    return f"{re.escape(cookie_name)}=({TOKEN_CHARS}{{{length}}})"


def session_token(
    cookie: Column, cookie_name: str = SESSION_COOKIE, length: int = SESSION_TOKEN_LENGTH
) -> Column:
    """First run of at least ``length`` token characters after the exact ``<cookie_name>=``.

    Longer runs are cut to ``length``; shorter runs are skipped in favour of a later
    occurrence. Null when no occurrence qualifies or the cookie is null or empty.

    As a single column expression the regex runs twice on matching rows (the empty-to-null
    step repeats its argument); :func:`with_session_token` stages it so it runs once.
    """
    return F.nullif(token_text(cookie, cookie_name, length), F.lit(""))


def token_text(
    cookie: Column, cookie_name: str = SESSION_COOKIE, length: int = SESSION_TOKEN_LENGTH
) -> Column:
    """The session token, or empty text when the cookie holds none (null for a null cookie)."""
    return F.regexp_extract(cookie, token_regex(cookie_name, length), 1)


def with_session_token(
    df: DataFrame,
    cookie_col: str = "cookie",
    out: str = "session_token",
    cookie_name: str = SESSION_COOKIE,
    length: int = SESSION_TOKEN_LENGTH,
) -> DataFrame:
    """Adds the session token as ``out``, evaluating the regex once per row.

    The extracted text is a column of its own that the next projection reads twice, so the
    optimizer keeps it computed once instead of inlining the regex into both uses.
    """
    staged = df.withColumn("_token_text", token_text(F.col(cookie_col), cookie_name, length))
    return staged.withColumn(
        out, F.when(F.col("_token_text") != F.lit(""), F.col("_token_text"))
    ).drop("_token_text")


def session_id(
    token: Column, date_label: Column, prefix: str = FALLBACK_SESSION_PREFIX
) -> Column:
    """The token, or the pooled id ``<prefix><date label>`` for hits without one."""
    return F.coalesce(token, F.concat(F.lit(prefix), date_label))
