"""Page languages on built pages whose evidence agrees, conflicts or is missing."""

from __future__ import annotations

from clickflow.llm.language import learn_pieces, page_languages

WORDS = {"en": "the house and the river were quiet that morning", "de": "das haus und der fluss waren an diesem morgen still"}


def test_evidence_is_combined(spark):
    model = learn_pieces(spark.createDataFrame([*((k, v) for k, v in WORDS.items()), (None, "x"), ("en", None)], "lang string, text string"))
    assert model[0] == ["de", "en"]
    page = lambda text, lang="": f"<html {lang}><script>the the the</script><p>{text}</p></html>"
    rows = [(f"https://a.site.de/{n}", page(WORDS["de"], 'lang="de"'), "de") for n in range(30)]
    rows += [(f"https://b.site.com/{n}", page(WORDS["en"], "lang='en'"), "en") for n in range(40)]
    # A wrong declaration loses against the text; without text, the host decides.
    rows += [("https://b.site.com/x", page(WORDS["en"] * 3, "lang=de"), "en"), ("https://a.site.de/x", page(""), "de"), ("https://a.site.de/y", None, "de")]
    rows += [(None, page(WORDS["de"]), "de"), ("no address", "", "en"), ("https://b.site.com/x", page(WORDS["en"] * 3, "lang=de"), "en")]
    pages = spark.createDataFrame(rows, "url string, html string, language string").withColumnRenamed("language", "host")
    got = page_languages(pages, model).collect()
    assert len(got) == len(rows)
    assert all(r.language == r.host and 0.5 <= r.probability <= 1 for r in got), [r for r in got if r.language != r.host]


def test_empty_tables(spark):
    pages = spark.createDataFrame([("u", "h")], "url string, html string")
    model = learn_pieces(spark.createDataFrame([], "lang string, text string"))
    assert page_languages(pages, model).first().language is None
    model = learn_pieces(spark.createDataFrame([("en", "a word")], "lang string, text string"))
    assert page_languages(pages.limit(0), model).count() == 0
