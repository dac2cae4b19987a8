"""Defaults of the clickstream model: file naming, cookie, page rules, steps and report settings.

Every constant here is a default for a parameter of some function; nothing reads it implicitly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Whole-name pattern of a loadable daily export: production environment, tenant "pal",
# zero-padded date, optionally gzip-compressed. Java regex, matched against the full name.
LOG_FILE_PATTERN = r"apache_access-p-pal-(\d{4}\.\d{2}\.\d{2})\.csv(\.gz)?"

# Cookie holding the session token, and the token length the site issues.
SESSION_COOKIE = "JSESSIONID"
SESSION_TOKEN_LENGTH = 32

# Prefix of the pooled session id given to hits without a session token.
FALLBACK_SESSION_PREFIX = "Unknown_"


@dataclass(frozen=True)
class PageRule:
    """One ordered page rule: every substring in ``all_of`` must occur in the URL path."""

    all_of: tuple[str, ...]
    page: str
    step: int


# Page rules in evaluation order; the first rule whose substrings all occur in the path wins.
# Tests are case-sensitive substring tests anywhere in the path; dots are literal.
DEFAULT_PAGE_RULES: tuple[PageRule, ...] = (
    PageRule(("ApplicationStartAction.do",), "CUI-Start", 1),
    PageRule(("AirFareFamiliesForward.do",), "CUI-AirFareFamilies", 2),
    PageRule(("AirFareFamiliesFlexibleForward.do",), "CUI-AirFareFamilies", 2),
    PageRule(("ItinerarySummary.do",), "CUI-ItinerarySummary", 3),
    PageRule(("TravelersDetailsForwardAction.do",), "CUI-TravelersDetails", 4),
    PageRule(("PaymentExternal.do",), "CUI-Payment", 5),
    PageRule(("PaymentForward.do",), "CUI-Payment", 5),
    PageRule(("ConfirmationForward.do",), "CUI-Confirmation", 6),
    PageRule(("palmobile/air-shopping/",), "Mobile-AirFareFamilies", 2),
    PageRule(("palmobile/cart/",), "Mobile-ItinerarySummary", 3),
    PageRule(("palmobile/reservations/", "/payment"), "Mobile-Payment", 5),
    PageRule(("palmobile/reservations/", "/confirmation"), "Mobile-Confirmation", 6),
)

# Page given to a path that no rule matches, and its step.
NO_PAGE = "na"
NO_STEP = 0


@dataclass(frozen=True)
class ChannelRules:
    """How a page (and, for unmatched pages, the path) maps to a sales channel."""

    # (page prefix, channel), tested in order on the page name.
    page_prefixes: tuple[tuple[str, str], ...] = (("CUI-", "CUI"), ("Mobile-", "Mobile"))
    # An unmatched path containing this substring is channel ``marker_channel``; others ``other``.
    marker: str = "palmobile/reservations/"
    marker_channel: str = "na"
    other: str = "Unknown"


DEFAULT_CHANNEL_RULES = ChannelRules()

# The six steps of the booking flow: step number and name.
DEFAULT_BOOKING_STEPS: tuple[tuple[int, str], ...] = (
    (1, "Search"),
    (2, "Selection"),
    (3, "Summary"),
    (4, "Traveler Details"),
    (5, "Payment"),
    (6, "Confirmation"),
)

# A booking is a session whose highest step is the confirmation step.
BOOKING_STEP = 6

# Customers' local time is a fixed number of hours ahead of server time.
LOCAL_OFFSET_HOURS = 13

# The hourly reports divide counts by an assumed reporting period, in days.
REPORT_DAYS = 7

# Continents covered by the geography report.
REPORT_CONTINENTS: tuple[str, ...] = ("AS", "OC")

# Channels drawn as funnels.
FUNNEL_CHANNELS: tuple[str, ...] = ("CUI", "Mobile")

# Inactivity gap that splits cookieless traffic into visits, in minutes.
INACTIVITY_GAP_MINUTES = 30

# Text in the user agent of the site's own uptime monitor; compared case-sensitively.
MONITOR_AGENT = "uptime monitor"

# How long after an abandoned session a booking from the same address counts as its recovery, in days.
RECOVERY_DAYS = 7

# Placeholder texts some exports write for missing values; pass them as
# ``LoadSettings(null_texts=...)`` to read them as null. "NA" is a country/continent code, never
# a null. By default only empty fields are null.
CSV_NULL_TEXTS: tuple[str, ...] = ("", "NaN", "nan", "NULL", "null", "N/A")


@dataclass(frozen=True)
class LoadSettings:
    """Settings of a load run, all defaulted to the site's conventions."""

    file_pattern: str = LOG_FILE_PATTERN
    cookie_name: str = SESSION_COOKIE
    token_length: int = SESSION_TOKEN_LENGTH
    page_rules: tuple[PageRule, ...] = DEFAULT_PAGE_RULES
    channel_rules: ChannelRules = field(default_factory=ChannelRules)
    time_formats: tuple[str, ...] = ()
    wrap_days: bool = False
    null_texts: tuple[str, ...] = ("",)
    # Leaves quoted line breaks to the CSV reader, which then reads each file in one task. Without it they are
    # found and joined by the scan itself, and large files are split.
    multi_line: bool = False
    # Sets damaged lines aside in a table of their own and loads the others, instead of failing.
    quarantine: bool = False
