"""Tests for language identification. All pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_documents_df
from ticklake.llm.addresses import extract_domain, extract_host, extract_path_section
from ticklake.llm.language_id import LanguageModel, identify_languages
from ticklake.llm.queries import read_table

SCHEMA = "page_id long, url string, html string"
FRENCH_HTML = "<p>le quetion des éenelle et la une eaument dans les</p>"
GERMAN_HTML = "<p>der einung und die schkeit nicht für das lichheit</p>"


@pytest.fixture(scope="module")
def model(spark, recorded) -> LanguageModel:
    return LanguageModel.fit(
        read_table(spark, recorded, "documents").filter("doc_id % 2 = 0")
    )


def run_language_id(spark, model, rows) -> list:
    return identify_languages(make_documents_df(spark, rows, SCHEMA), model).collect()


def test_classifies_held_out_text_despite_misleading_markup(spark, recorded, model):
    held_out_df = read_table(spark, recorded, "documents").filter("doc_id % 2 = 1")
    html = F.concat(F.lit('<html lang="es-MX"><script>der die das</script>'), "text")
    pages_df = held_out_df.withColumns(
        {"page_id": F.col("doc_id"), "url": F.lit("?"), "html": html}
    )
    predictions_df = identify_languages(pages_df, model).join(pages_df, "page_id")
    assert predictions_df.agg(F.expr("avg(int(language = lang))")).first()[0] > 0.97


def test_falls_back_to_url_and_markup_when_text_is_uninformative(spark, model):
    rows = [
        (100 + n, f"https://www.shop.one.example/{n}", FRENCH_HTML) for n in range(10)
    ]
    rows += [
        (200 + n, f"https://site{n}.example/", f"<html lang=de>{GERMAN_HTML}")
        for n in range(30)
    ]
    rows += [
        (1, "HTTP://user@Shop.One.example:80/x", "<p>123</p>"),
        (2, "https://new.one.example/", None),
        (3, "https://alone.es/", ""),
        (4, None, '<html class="x" xml:lang="EN-gb">'),
        (5, "https://unknown.example/", "<html lang=xx><!-- le la les"),
        (6, "https://shop.one.example/", "<html lang=fr>" + GERMAN_HTML * 20_000),
        (7, "no address", None),
        *[(None, None, None)] * 2,
    ]
    predictions = run_language_id(spark, model, rows)
    languages = {row.page_id: row.language for row in predictions}
    assert [
        languages[n] for n in (*range(1, 8), None)
    ] == "fr fr es en de de und und".split()
    confidence = {row.page_id: row.confidence for row in predictions}
    assert 1 >= confidence[1] > confidence[2] and confidence[7] is None
    assert len(predictions) == len(rows)


def test_empty_tables(spark, model):
    assert run_language_id(spark, model, []) == []
    incomplete_df = spark.createDataFrame(
        [(None, "x"), ("en", None)], "lang string, text string"
    )
    untrained_model = LanguageModel.fit(incomplete_df)
    assert [
        row.language
        for row in run_language_id(spark, untrained_model, [(1, "//a.fr", FRENCH_HTML)])
    ] == ["und"]


def test_extracts_url_components(spark):
    rows = [["https://WWW.a.b.co.uk./news/1?x=/y/"], ["//b.org/top"], ["a"]]
    urls_df = spark.createDataFrame(rows, ["url"])
    host = extract_host(F.col("url"))
    components_df = urls_df.select(
        host, extract_domain(host), extract_path_section(F.col("url"))
    )
    assert [tuple(row) for row in components_df.collect()] == [
        ("a.b.co.uk", "b.co.uk", "news"),
        ("b.org", "b.org", ""),
        (None, None, None),
    ]
