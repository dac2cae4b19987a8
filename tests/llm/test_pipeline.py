"""The corpus pipeline on the smallest tables and on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_stages_keep_columns_and_only_remove(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, tables_dir))
        assert docs.columns[: len(before.columns)] == before.columns, name
        assert 0 < docs.count() <= before.count(), name
    assert docs.filter("size(pieces) = 0").count() == 0
    empty = before.limit(0)
    assert all(stage(spark, empty, tables_dir).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_removing_repeats_keeps_the_layout(spark, documents):
    passage = "\n".join(f"w{i}" for i in range(20))
    texts = [f"\tfirst  line\r\n\n    {passage}\n", " \n  clean\ttext \n", f"é  x\n\n  {passage}\n\ty  z\n", passage, "", None]
    docs = documents(list(enumerate(texts))).withColumn("n_chars", F.char_length("text"))
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.remove_repeats(spark, docs, "").collect()}
    want = {0: texts[0], 1: texts[1], 2: "é  x\n\n  y  z\n", 4: "", 5: None}
    assert got == {i: (t, None if t is None else len(t)) for i, t in want.items()}


def test_short_benchmark_items_remove_nothing(spark, documents, scratch):
    item = "one two three four five six seven eight nine ten"
    bench = spark.createDataFrame([(1, "the"), (2, item)], "item_id int, text string")
    bench.write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents([(1, "the cat"), (2, f"the {item}"), (3, item[4:])])
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_documents(spark, docs, scratch).collect()} == {1, 3}


def test_one_row_of_each_group_stays(spark, documents):
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    rows = [(None, a), (4, a), (1, a), (1, a), (1, b), (2, b + " end"), (None, c), (None, c), (3, ""), (3, ""), (None, None)]
    got = corpus_pipeline.keep_one_of_near_copies(spark, documents(rows), "").collect()
    want = [(1, a), (1, b), (None, c), (3, ""), (3, ""), (None, None)]
    assert sorted(map(str, ((r.doc_id, r.text) for r in got))) == sorted(map(str, want))
