"""Main text of made-up pages."""

import time

import pytest

from carestar.llm.main_text import extract_main_text, main_text, main_text_job

PARAGRAPH = "A river ran past the old mill, and nobody in the village could say when it had last stood still."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("no markup at all, but quite some words", "no markup at all, but quite some words"),
        ("<nav><a href='/x'>Home</a></nav><footer>End</footer>", ""),
        # Short articles count where they are marked; their own headline belongs to them.
        ("<header>Site</header><article><header><h1>Hi.</h1></header><p>Yes.<p>No.</article><p>Else", "Hi. Yes. No."),
        ("<article><p>a&nbsp; b\n c &amp&lt;i> <b>d</b>e<br>f<td>g</article>", "a b c &<i> de f g"),
        # Parts beside the article, within it and around it.
        (
            f"<body class='has-sidebar'><div class='cookie-notice'>{PARAGRAPH}</div><main><p>{PARAGRAPH}</p>"
            f"<form><p>Your mail</p></form><div id=comments><article>{PARAGRAPH}</article></div></main>"
            f"<aside><p>{PARAGRAPH}</p></aside><footer>{PARAGRAPH}</footer>",
            PARAGRAPH,
        ),
        # Without marks, text surges after the links and dives before the next ones.
        (
            f"<ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul><h1>Mill</h1><p>{PARAGRAPH}<p>It did.<p>{PARAGRAPH}"
            "<ul><li><a>Four</a><li><a>Five</a><li><a>Six</a></ul><p>(c) me</p>",
            f"Mill {PARAGRAPH} It did. {PARAGRAPH}",
        ),
        # Scripts and comments may hold markup, and anything may be left open.
        ("<article>a<script>'</p>' <b></script><!-- <p>x</p> --> b<style>p{}", "a b"),
        ("<article><p title='1 > 0'>a</p></b></div><b><p>b</article><!-- open <p>c", "a b"),
        ("<article>1 < 2 and <3 <p class='open", "1 < 2 and <3"),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("piece", ["<b>", "<p>", "</p>", "<!--", "<a '", '<p "', "<", "&", "<script>", "<div class=ad>", "<p>word "])
def test_time_grows_with_the_page(piece):
    start = time.process_time()
    main_text(piece * 100_000)
    assert time.process_time() - start < 10


def test_pages_keep_their_other_columns(spark):
    rows = [(1, "<article>a</article>", 5), (1, None, 5), (None, "<article>b</article>", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, linked long")
    assert sorted(extract_main_text(pages).select("page_id", "text", "linked").collect(), key=str) == [
        (1, "", 5),
        (1, "a", 5),
        (None, "b", None),
    ]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_job_returns_every_page(spark, data_root):
    got = main_text_job(spark, f"{data_root}/odd").toPandas()
    assert len(got) == spark.read.parquet(f"{data_root}/odd/pages.parquet").count()
    assert (got.text.str.len() == got.n_chars).all()
