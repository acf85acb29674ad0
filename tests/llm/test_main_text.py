import pytest

from lakeshore.llm.labelled_pages import labelled_pages
from lakeshore.llm.main_text import extract, main_text, page_texts, train

TEXT = "Words of a page that a reader wants, said at some length."


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages())


@pytest.mark.parametrize("page, want", [
    (f"<nav><a href=x>NO</a></nav><article><h1>Head</h1><p>{TEXT}<p>Caf&eacute; &amp;\n  bar</article><footer>NO</footer>", f"Head\n{TEXT}\nCafé & bar"),
    (f"<div class='topbar menu'>NO</div><div class=story><p>{TEXT}</p><script>var t='</p>';</script><p>{TEXT}</p></div><div id=comments><p>NO</p></div>", f"{TEXT}\n{TEXT}"),
    (f"<article><p>{TEXT}</p><div class=ad>NO {TEXT}</div><form><p>NO {TEXT}</p></form><p>{TEXT}</p></article><aside>NO {TEXT}</aside>", f"{TEXT}\n{TEXT}"),
    (f"<main><h1>Head</h1><ul><li>{TEXT}<li>{TEXT}</ul></main><div class='cookie-notice'>NO {TEXT}</div>", f"Head\n{TEXT}\n{TEXT}"),
    (f"<article><p>{TEXT}</p></article><section class=comments><article class=comment><p>NO {TEXT}</p></article></section>", TEXT),
    (f"<article><p><b>{TEXT}<br><p>two<br>words</article><!-- NO --><footer>&copy; NO", f"{TEXT}\ntwo words"),
    (f"<div class=content><noscript><div>NO<div>NO</div></div>NO</noscript><p>{TEXT}</p></div><footer>NO</footer>", TEXT),
    (f"<article><p>{TEXT} Here <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>", f"{TEXT} Here x=2 holds."),
    ("", ""), (None, ""), ("<", ""), ("<!-- never closed", ""), ("<article></article>", ""),
])
def test_main_text_of_layouts(model, page, want):
    assert extract(page, model) == want


def test_every_row_and_column_stays(spark):
    deep = "<div>" * 3000 + f"<p>{TEXT}</p>"
    rows = [(1, None), (1, f"<article><p>{TEXT}</p></article>"), (None, ""), (3, "<article>" + f"<p>{TEXT}</p>" * 20000 + "</article>"), (4, deep)]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumnRenamed("page_id", "text")
    got = {(r.text, r.main) for r in pages.select("text", main_text(pages["html"]).alias("main")).collect()}
    assert len(got) == 5
    assert {(1, ""), (1, TEXT), (None, ""), (3, "\n".join([TEXT] * 20000))} <= got


def test_page_texts(spark, scratch):
    rows = [(1, "u", f"<article><p>{TEXT} \U0001f642</p></article>", 0), (2, None, None, 0)]
    spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int").write.parquet(f"{scratch}/pages.parquet")
    result = page_texts(spark, scratch)
    assert result.dtypes == [("page_id", "bigint"), ("url", "string"), ("text", "string"), ("n_chars", "bigint")]
    assert {tuple(r) for r in result.collect()} == {(1, "u", f"{TEXT} \U0001f642", len(TEXT) + 2), (2, None, "", 0)}
