"""Running a vectorised function over every text of a table, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickflow.llm.textblocks import slices

# Gets a few megabytes of rows and returns the new columns.
Work = Callable[[pa.RecordBatch], dict[str, pa.Array]]


def map_texts(docs: DataFrame, text_col: str, start: Callable[[], Work], added: str, max_bytes: int = 4 << 20) -> DataFrame:
    """``docs`` with the columns of the schema text ``added``, computed from whole texts.

    ``start`` runs once in each task and returns the function that does the work, which gets rows
    with about ``max_bytes`` of text at a time. Input columns
    with the name of an added one are replaced; the work can still read them.
    """
    new = T._parse_datatype_string(added)
    kept = [f for f in docs.schema.fields if f.name not in new.names]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for a, b in slices(batch.column(text_col), max_bytes):
                part = batch.slice(a, b - a)
                made = work(part)
                columns = [part.column(n) for n in names] + [made[n] for n in new.names]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *new.names])

    return docs.mapInArrow(run, T.StructType([*kept, *new.fields]))
