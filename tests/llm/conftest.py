"""Small tables for the tests of the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text) rows."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", f"s{n % 2}") for n, (i, t) in enumerate(rows)], "doc_id long, text string, lang string, source string")

    return build
