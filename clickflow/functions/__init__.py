"""Column expressions: file names, cookies, page rules and time."""

from clickflow.functions.cookies import session_id, session_token, token_regex, token_text, with_session_token
from clickflow.functions.filenames import date_from_text, date_label, date_text, file_date, is_loadable_name
from clickflow.functions.pages import channel_of, page_from_index, page_of, rule_index, step_from_index, step_of
from clickflow.functions.timefn import event_time_or_null, local_time, parse_event_time, whole_seconds, with_event_time

__all__ = [
    "channel_of",
    "date_from_text",
    "date_label",
    "date_text",
    "event_time_or_null",
    "file_date",
    "is_loadable_name",
    "local_time",
    "page_from_index",
    "page_of",
    "rule_index",
    "session_id",
    "session_token",
    "step_from_index",
    "step_of",
    "token_regex",
    "token_text",
    "whole_seconds",
    "with_event_time",
    "with_session_token",
]
