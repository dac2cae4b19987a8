"""Language of web pages from several kinds of evidence, combined by Bayes' rule.

The evidence is the text's character pieces, the language declared in the markup, the end of the
host's address, and what the other pages of the host suggest. Each has its own likelihood for
every language, so declarations that are often wrong weigh little. Priors form a hierarchy: all
pages, then the domain, then the host, each smoothed towards the level above it, so that a host
with few pages follows its domain.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm import textblocks as T
from clickflow.llm.maptexts import map_texts
from clickflow.llm.stored import stored

SLOTS = 1 << 15


def _slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slot and row of every run of four letter bytes, a word's edges included."""
    block = T.text_block(column)
    data = T.LOWER[block.data]
    data[~T.LETTERS[data]] = 32
    codes = np.ndarray((len(data) - 7,), np.dtype("<u4"), data, strides=(1,))
    starts = np.arange(max(int(block.bounds[-1]) - 3, 0))
    rows = np.searchsorted(block.bounds, starts, "right") - 1
    inside = starts + 4 <= block.bounds[rows + 1]
    return (T.mix(codes[starts[inside]].astype(np.uint64)) % np.uint64(SLOTS)).astype(np.int64), rows[inside]


def learn_pieces(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Languages and their log-likelihoods by slot, from the character pieces of all labelled texts.

    Tasks add up the counts of their texts, so each sends one row per language.
    """
    labelled = docs.filter(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for a, b in T.slices(batch.column("text")):
                slots, rows = _slots(batch.column("text").slice(a, b - a))
                for lang in set(langs[a:b]):
                    own = np.bincount(slots[(langs[a:b] == lang)[rows]], minlength=SLOTS)
                    totals[lang] = totals.get(lang, 0) + own
        slots = [(lang, int(i), int(n[i])) for lang, n in totals.items() for i in np.flatnonzero(n)]
        columns = list(zip(*slots, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64())],
            ["lang", "slot", "n"],
        )

    counted = labelled.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = counted.toArrow().to_pandas()
    langs = sorted(found["lang"].unique())
    table = np.full((SLOTS, len(langs)), 0.5)
    table[found["slot"], found["lang"].map(langs.index).astype(int)] += found["n"]
    return langs, np.log(table / table.sum(axis=0))


def _sum(arrays: list[Column]) -> Column:
    return reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), arrays)


def page_languages(
    pages: DataFrame, model: tuple[list[str], np.ndarray], url_col: str = "url", html_col: str = "html", strength: float = 5.0
) -> DataFrame:
    """Adds ``language``, the likeliest one, and ``probability`` to every page.

    ``strength`` is how many pages a level of the hierarchy counts for at the level below it. Also
    added are ``declared`` and ``suffix``, the evidence read from markup and address, or null.
    Input columns of these names are replaced. Markup without text leaves the decision to the other
    evidence, and without any the most common language wins. Without a single language in the model,
    language and probability are null.
    """
    langs, table = model
    new = ["language", "probability", "declared", "suffix"]
    names = [c for c in pages.columns if c not in new]
    if not langs:
        return pages.select(*names, *[F.lit(None).cast("double" if n == "probability" else "string").alias(n) for n in new])
    sent = pages.sparkSession.sparkContext.broadcast(table)

    def start():
        def work(rows: pa.RecordBatch) -> dict[str, pa.Array]:
            slots, own = _slots(rows.column("visible"))
            logs = np.zeros((rows.num_rows, len(langs)))
            for k in range(len(langs)):
                logs[:, k] = np.bincount(own, sent.value[slots, k], minlength=rows.num_rows)
            # Neighbouring pieces overlap, so four of them tell about as much as one.
            return {"text_logs": pa.array((logs / 4).tolist(), pa.list_(pa.float64()))}

        return work

    html = F.coalesce(F.col(html_col), F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z]+://([^/:?#]*)", 1))
    page = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("page"),
        F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ").alias("visible"),
        F.nullif(F.lower(F.regexp_extract(html, r"""(?i)<html[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1)), F.lit("")).alias("declared"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.nullif(F.regexp_extract(host, r"\.([^.]+)$", 1), F.lit("")).alias("suffix"),
    )
    page = map_texts(page, "visible", start, "text_logs array<double>").drop("visible")

    def chances(logs: Column) -> Column:
        """Log-probabilities as probabilities that add up to one."""
        powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
        return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))

    page = stored(page.withColumn("own", chances(F.col("text_logs"))))
    sums = [F.sum(F.col("own")[k]).alias(f"n{k}") for k in range(len(langs))]

    def level(keys: list[str], above: DataFrame | None, shared: list[str]) -> DataFrame:
        """Share of each language by key, smoothed towards the level above."""
        counts = page.groupBy(*keys).agg(F.count("*").alias("n"), *sums)
        if above is None:
            shares = [(F.col(f"n{k}") + 1) / (F.col("n") + len(langs)) for k in range(len(langs))]
        else:
            counts = counts.join(above, shared) if shared else counts.crossJoin(F.broadcast(above))
            shares = [(F.col(f"n{k}") + strength * F.col("prior")[k]) / (F.col("n") + strength) for k in range(len(langs))]
        return counts.select(*keys, F.array(*shares).alias("prior"))

    everywhere = level([], None, [])
    hosts = level(["domain", "host"], level(["domain"], everywhere, []), ["domain"])

    def evidence(name: str) -> DataFrame:
        """Log-likelihood of each value of a column under every language."""
        totals = page.filter(F.col(name).isNotNull()).agg(*sums)
        counts = page.filter(F.col(name).isNotNull()).groupBy(name).agg(*[s.alias(f"m{k}") for k, s in enumerate(sums)])
        logs = [F.log((F.col(f"m{k}") + 0.5) / (F.col(f"n{k}") + 10)) for k in range(len(langs))]
        return counts.crossJoin(F.broadcast(totals)).select(name, F.array(*logs).alias(f"{name}_logs"))

    none = F.array(*[F.lit(0.0)] * len(langs))
    # Pages without an address have no host in common; they get the prior of all pages.
    hosts = hosts.filter("host != ''").withColumnRenamed("prior", "host_prior")
    fused = page.join(hosts, ["domain", "host"], "left").crossJoin(F.broadcast(everywhere))
    fused = fused.withColumn("prior", F.coalesce("host_prior", "prior"))
    fused = fused.join(evidence("declared"), "declared", "left").join(evidence("suffix"), "suffix", "left")
    logs = [F.col("text_logs"), F.transform("prior", lambda x: F.log(x)), F.coalesce("declared_logs", none), F.coalesce("suffix_logs", none)]
    fused = fused.withColumn("chances", chances(_sum(logs))).withColumn("probability", F.array_max("chances"))
    language = F.array(*map(F.lit, langs))[F.array_position("chances", F.col("probability")).cast("int") - 1]
    return fused.select(*[F.col("page").getField(c).alias(c) for c in names], language.alias("language"), *new[1:])
