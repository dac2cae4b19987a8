"""How document filters interact: what each removes in every order in which they can be applied.

Documents are judged by all filters once and counted by the set of filters they fail. These few
counts answer for every order. A recursive query extends sequences of filters by each filter not
yet in them, and each of its levels gives the figures of one more step.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.stored import stored

_BLANKS = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which filters A to D reject a text; null counts as empty.

    A: under 200 words; B: fewer than half of the words are distinct; C: more than 3 % of the
    characters are capitals A-Z; D: it holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _BLANKS), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def with_masks(docs: DataFrame, id_col: str, text_col: str, failures: Mapping[str, Column], *carried: Column) -> DataFrame:
    """(id, mask) and the carried columns of each document.

    Bit i of the mask says that the document fails the i-th condition. The bit after the last one
    says that its text is the same as that of a document with a smaller id. A document without an
    id has no smaller one, and rows with the same id aren't repeats of each other. Texts are
    compared by their SHA-256 digests.
    """
    mask = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(failures.values())), F.lit(0))
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256))
    rows = stored(docs.select(F.col(id_col).alias("id"), digest.alias("digest"), mask.alias("mask"), *carried))
    # Joined by id as well, many copies of one text don't meet in one task.
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    repeated = F.col("id").isNotNull() & F.col("first").isNull()
    found = rows.join(first, ["digest", "id"], "left")
    return found.withColumn("mask", F.col("mask") + F.when(repeated, 1 << len(failures)).otherwise(0)).drop("digest", "first")


def _sum(field: str, condition: str) -> str:
    """SQL for the sum of a field over the cells that meet a condition on their mask x.mask."""
    return f"aggregate(filter(c.cells, x -> {condition}), 0L, (total, x) -> total + x.{field})"


def filter_orders(judged: DataFrame, letters: str) -> DataFrame:
    """Figures of every step of every order of the filters, for each part of the documents.

    ``judged`` holds (part, mask, good, toxic), one row per document: bit i of ``mask`` says that it
    fails the filter named by the i-th of ``letters``, ``good`` and ``toxic`` are 0 or 1. Returns for
    each part, ``filter_order`` and ``step`` (from 1) counts of documents: ``kept`` after the step;
    ``removed`` by it; ``redundant``, which fail its filter but were removed earlier; ``unique_fails``,
    which fail no other filter; ``good_lost`` and ``toxic_lost`` among the removed; and ``shapley``, what
    the filter removes summed over all orders. A part without documents has no rows.
    """
    cell = judged.groupBy("part", "mask").agg(
        F.count("*").alias("docs"), F.sum("good").cast("long").alias("good"), F.sum("toxic").cast("long").alias("toxic")
    )
    cells = stored(cell.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells")))
    filters = ", ".join(f"named_struct('letter', '{x}', 'bit', {1 << i})" for i, x in enumerate(letters))
    fails, before = "x.mask & f.bit != 0", "x.mask & applied"
    steps = judged.sparkSession.sql(
        f"""
        WITH RECURSIVE steps(part, done, step, letter, applied, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
          SELECT part, '', 0, '', 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {{cells}}
          UNION ALL
          SELECT part, concat(done, f.letter), step + 1, f.letter, applied | f.bit,
            {_sum("docs", "x.mask & (applied | f.bit) = 0")},
            {_sum("docs", f"{fails} AND {before} = 0")},
            {_sum("docs", f"{fails} AND {before} != 0")},
            {_sum("docs", "x.mask = f.bit")},
            {_sum("good", f"{fails} AND {before} = 0")},
            {_sum("toxic", f"{fails} AND {before} = 0")}
          FROM (SELECT part, done, step, applied, explode(filter(array({filters}), x -> x.bit & applied = 0)) AS f FROM steps)
          JOIN {{cells}} AS c USING (part)
        )
        SELECT * FROM steps WHERE step > 0 LIMIT ALL
        """,
        cells=cells,
    )
    steps = stored(steps.drop("applied"))
    # A sequence of some filters is the beginning of several whole orders.
    orders = steps.filter(F.col("step") == len(letters)).select(
        "part", F.col("done").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("length")
    )
    orders = orders.withColumn("done", F.expr("left(filter_order, length)")).drop("length")
    found = orders.join(steps, ["part", "done"]).drop("done")
    worth = found.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return found.join(worth, ["part", "letter"]).drop("letter")


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``filter_orders`` of the filters of ``text_failures`` and E, which rejects repeated texts.

    Parts are the values of ``part_col``, null being the empty text. ``labels`` holds ``doc_id``,
    ``quality`` and ``toxic``; documents without a label are neither good nor toxic, and of several
    labels one that says so is enough. No documents give no rows.
    """
    part = F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")
    rows = with_masks(docs, id_col, text_col, text_failures(F.col(text_col)), part)
    told = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    return filter_orders(rows.join(told, "id", "left").fillna(0, ["good", "toxic"]), "ABCDE")
