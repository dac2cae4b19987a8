"""Writes small daily export CSV files for tests (made-up rows, not real traffic)."""

from __future__ import annotations

import csv
import gzip
import os

STANDARD_HEADER = [
    "customer", "env", "@timestamp", "_id", "url_path", "referer", "geoip.ip", "cookie",
    "user_agent_string", "geoip.city_name", "geoip.country_code2", "geoip.country_name",
    "geoip.continent_code", "geoip.latitude", "geoip.longitude", "geoip.timezone",
    "http_method", "response_code", "response_size_bytes", "response_time_microseconds",
]

# The same columns in another order, plus an extra one the load ignores.
REORDERED_HEADER = [
    "@timestamp", "_id", "url_path", "geoip.ip", "cookie", "referer", "user_agent_string",
    "geoip.city_name", "geoip.country_code2", "geoip.country_name", "geoip.continent_code",
    "geoip.latitude", "geoip.longitude", "geoip.timezone", "http_method", "response_code",
    "response_size_bytes", "response_time_microseconds", "customer", "env", "geoip.postal_code",
]

A, B, C, D, E, F = ("A" * 32, "B" * 32, "C" * 32, "D" * 32, "E" * 32, "F" * 32)


def hit(ts, ip, cookie, url, continent="", code="", name="", city="", **extra):
    row = {
        "customer": "pal", "env": "p", "@timestamp": ts, "_id": extra.get("hit_id", f"id-{ts}-{ip}"),
        "url_path": url, "referer": "-", "geoip.ip": ip, "cookie": cookie, "user_agent_string": "test-agent",
        "geoip.city_name": city, "geoip.country_code2": code, "geoip.country_name": name,
        "geoip.continent_code": continent, "geoip.latitude": "14.5", "geoip.longitude": "121.0",
        "geoip.timezone": "Asia/Manila", "http_method": "GET", "response_code": "200",
        "response_size_bytes": "100", "response_time_microseconds": "1000",
    }
    return row


def write_export(folder: str, name: str, rows: list[dict], header: list[str] = STANDARD_HEADER) -> str:
    """Writes one export file (gzip when the name ends in .gz) and returns its path."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    opener = gzip.open if name.endswith(".gz") else open
    with opener(path, "wt", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
        w.writerow(header)
        for r in rows:
            w.writerow([r.get(c, "") for c in header])
    return path


# The golden example: two files, rows in the order shown (made-up test data).
GOLDEN_DAY1 = [
    hit("2019-11-25 10:00:00.900", "10.0.0.1", f"JSESSIONID={A}", "/web/ApplicationStartAction.do", "AS", "PH", "Philippines", ""),
    hit("2019-11-25 10:02:00.000", "10.0.0.1", f'x="1,2"; JSESSIONID={A}; JSESSIONID={B}', "/web/PaymentForward.do", "AS", "PH", "Philippines", "Manila"),
    hit("2019-11-25 10:03:00.100", "10.0.0.1", f"JSESSIONID={A}.node1", "/web/ConfirmationForward.do", "AS", "PH", "Philippines", "Cebu"),
    hit("2019-11-25 11:05:00.000", "10.0.0.2", f"JSESSIONID={B}", "/static/app.js", "OC", "AU", "Australia", "Sydney"),
    hit("2019-11-25 11:00:00.000", "10.0.0.2", f"JSESSIONID={B}", "/palmobile/air-shopping/x", "OC", "AU", "Australia", "Sydney"),
    hit("2019-11-25 12:00:00.000", "10.0.0.3", "lang=en", "/palmobile/cart/1", "NA", "US", "United States", "Austin"),
    hit("2019-11-25 12:10:00.000", "10.0.0.3", "lang=en", "/palmobile/reservations/R1/confirmation", "NA", "US", "United States", "Austin"),
    hit("2019-11-25 13:00:00.000", "", f"JSESSIONID={C}", "/web/ConfirmationForward.do"),
    hit("2019-11-25 14:00:00.000", "10.0.0.4", f"JSESSIONID={C}", "/palmobile/reservations/R2/seats", "AS", "AP", "Asia/Pacific Region", ""),
    hit("2019-11-25 23:59:00.000", "10.0.0.5", f"JSESSIONID={D}", "/web/ApplicationStartAction.do", "AS"),
]
GOLDEN_DAY2 = [
    hit("2019-11-26 00:01:00.000", "10.0.0.5", f"JSESSIONID={D}", "/web/ItinerarySummary.do", "AS"),
    hit("2019-11-26 01:00:00.000", "10.0.0.6", f"JSESSIONID={E}", "/web/TravelersDetailsForwardAction.do", "AS", "PH", "Philippines", "Manila"),
    hit("2019-11-27 01:02:30.000", "10.0.0.6", f"JSESSIONID={E}", "/web/ConfirmationForward.do", "AS", "PH", "Philippines", "Manila"),
    hit("2019-11-26 02:00:00.000", "10.0.0.7", f"JSESSIONID={F}", "/palmobile/air-shopping/x", "AS", "JP", "Japan", "Tokyo"),
    hit("2019-11-26 02:04:59.000", "10.0.0.7", f"JSESSIONID={F}", "/palmobile/air-shopping/y", "AS", "JP", "Japan", "Tokyo"),
]

DAY1 = "apache_access-p-pal-2019.11.25.csv"
DAY2 = "apache_access-p-pal-2019.11.26.csv"


def write_golden(folder: str) -> None:
    write_export(folder, DAY1, GOLDEN_DAY1, STANDARD_HEADER)
    write_export(folder, DAY2, GOLDEN_DAY2, REORDERED_HEADER)
