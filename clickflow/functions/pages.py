"""Page, booking step and channel of a request, from ordered substring rules on its path."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.config import (
    DEFAULT_CHANNEL_RULES,
    DEFAULT_PAGE_RULES,
    NO_PAGE,
    NO_STEP,
    ChannelRules,
    PageRule,
)


def rule_index(url: Column, rules: tuple[PageRule, ...] = DEFAULT_PAGE_RULES) -> Column:
    """1-based index of the first rule whose substrings all occur in ``url``; 0 if none.

    The substring tests run once per row; page and step are then looked up by index.
    """
    expr = None
    for i, rule in enumerate(rules, start=1):
        cond = reduce(lambda a, b: a & b, [url.contains(s) for s in rule.all_of])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.lit(0) if expr is None else expr.otherwise(F.lit(0))


def page_from_index(idx: Column, rules: tuple[PageRule, ...] = DEFAULT_PAGE_RULES) -> Column:
    pages = F.array(*[F.lit(NO_PAGE)] + [F.lit(r.page) for r in rules])
    return F.get(pages, idx)


def step_from_index(idx: Column, rules: tuple[PageRule, ...] = DEFAULT_PAGE_RULES) -> Column:
    steps = F.array(*[F.lit(NO_STEP)] + [F.lit(r.step) for r in rules])
    return F.get(steps, idx).cast("int")


def page_of(url: Column, rules: tuple[PageRule, ...] = DEFAULT_PAGE_RULES) -> Column:
    """Page name of the first matching rule, or ``na``."""
    return page_from_index(rule_index(url, rules), rules)


def step_of(url: Column, rules: tuple[PageRule, ...] = DEFAULT_PAGE_RULES) -> Column:
    """Booking step of the first matching rule, or 0."""
    return step_from_index(rule_index(url, rules), rules)


def channel_of(
    page: Column, url: Column, channel_rules: ChannelRules = DEFAULT_CHANNEL_RULES
) -> Column:
    """Sales channel: by page prefix, else the marker channel or ``Unknown`` by path."""
    expr = None
    for prefix, channel in channel_rules.page_prefixes:
        cond = page.startswith(prefix)
        expr = F.when(cond, F.lit(channel)) if expr is None else expr.when(cond, F.lit(channel))
    marker = F.coalesce(url.contains(channel_rules.marker), F.lit(False))
    tail = F.when(marker, F.lit(channel_rules.marker_channel)).otherwise(F.lit(channel_rules.other))
    return tail if expr is None else expr.otherwise(tail)
