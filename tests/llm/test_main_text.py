import html
import re
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelbook.llm import queries
from reelbook.llm.main_text import extract_main_text
from reelbook.llm.workers import content_regions
from reelbook.llm.workers.content_regions import (
    extract_batches,
    smooth,
    two_means_threshold,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import sort_rows, generate_prose

LINES = [
    " ".join(generate_prose(seed, n).split())
    for seed, n in enumerate([1, 70, 2, 40, 55, 1])
]
ARTICLE = "\n".join(["The headline", *LINES])
HEADLINE = "<h1>The headline</h1>"
BODY = "".join(f"<p>{line}</p>" for line in LINES)
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(8))
COMMENTS = "".join(
    f"<div><b>Reader {n}</b><p>{generate_prose(50 + n, 80)}</p></div>" for n in range(6)
)
WIDGET = "".join(f"<div><span><i></i><b>Item {n}</b></span></div>" for n in range(5))
BODY_WITH_SUBHEADING = f"<h2>The headline</h2>{BODY}"

PAGES = {
    "widgets beside the text": f"<main><div>{HEADLINE}{BODY}</div><center>{WIDGET}</center></main>",
    "widgets and no hint at all": f"<div>{WIDGET}</div><div>{BODY_WITH_SUBHEADING}</div><div>{WIDGET}</div>",
    "wrapper named after its sidebar": f"""<div class="content-sidebar-wrap"><div>{BODY_WITH_SUBHEADING}</div>
        <div class="sidebar">{generate_prose(20)}</div></div><footer>{generate_prose(22, 900)}</footer>""",
    "adverts longer than the text": f"""<div class="ad-container">{generate_prose(20, 400)}</div>
        <div>{HEADLINE}{BODY}</div><div class="footer-wrap">{generate_prose(22, 400)}</div>""",
    "a short last section": f"""<div>{HEADLINE}<section class="a">{BODY.rpartition("<p>")[0]}
        </section><section class="b"><p>{LINES[-1]}</section></div><div>Imprint</div>""",
    "subheaded in a form": f"<form><nav>{LINKS}</nav><div>{BODY_WITH_SUBHEADING}</div></form>",
    "semantic tags": f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style>
        <script>var t = "</p>";</script></head><body><header><h1>Site</h1></header>
        <nav><ul>{LINKS}</ul></nav><main><article><header>{HEADLINE}<p>By someone</header>{BODY}
        <aside>{generate_prose(20)}</aside><footer>Filed under things</footer></article></main>
        <form><p>{generate_prose(21)}<input></form><footer>{generate_prose(22)}""",
    "class names": f"""<body class="sidebar"><div id="cookieNotice">{generate_prose(20)}</div>
        <div class="wrap has-sidebar"><div class="story">{HEADLINE}<div class="ad-slot">{generate_prose(21)}
        </div>{BODY}<div style="display: none">{generate_prose(23)}</div></div>
        <div id="comments">{COMMENTS}</div></div><div class="site-footer">{generate_prose(22)}</div>""",
    "no names at all": f"""<div><ul>{LINKS}</ul></div><div>{generate_prose(20, 15)}</div>
        <div><div>{HEADLINE}{BODY}</div><div>{COMMENTS}</div><div><ul>{LINKS}</ul></div></div>
        <div><p>{generate_prose(22, 20)}</p></div>""",
    "no container": f"<div>{LINKS}</div>{HEADLINE}{BODY}<div>{generate_prose(22, 20)}</div>",
    "layout table": f"""<table><tr><td><ul>{LINKS}</ul><td>{HEADLINE}{"<br><br>".join(LINES)}
        <tr><td>{generate_prose(22, 12)}</table>""",
    "paragraphs as divs": f"""<div><ul>{LINKS}</ul></div><div>{HEADLINE}
        {"".join(f'<div class="x1">{line}</div>' for line in LINES)}</div><div>Imprint</div>""",
    "site name as headline": f"""<div><h1>Site</h1></div><div>{generate_prose(20, 40)}</div>
        <div>{HEADLINE}{BODY}</div>""",
    "in two parts": f"""<div>{LINKS}</div><div>{HEADLINE}
        <div>{BODY.replace("</p>", "</p></div><div>", 2)}</div></div><div>{generate_prose(22, 20)}</div>""",
    "ends in a table": f"""<div>{LINKS}</div>
        <div>{HEADLINE}{BODY.rpartition("<p>")[0]}<table><tr><td>{LINES[-1]}</table></div>""",
    "all in a form": f"<form><nav>{LINKS}</nav><div>{HEADLINE}{BODY}</div></form>",
    "nested articles": f"""<article>{HEADLINE}{BODY}<ul>{LINKS}</ul>
        <article><p>{generate_prose(30, 300)}</article></article>""",
}


def extract_page_text(page):
    (batch,) = extract_batches([pa.record_batch({"text": [page]})])
    return batch["text"][0].as_py()


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert extract_page_text(PAGES[layout]) == ARTICLE


def test_handles_entities_whitespace_and_inline_markup():
    page = """<article><p> a&amp;b &lt;i&gt;\n\t&#233;&nbsp;w<b>or</b>d <a href=x>link</a>
        <!-- no --><ul><li>one<li>two</ul><pre><span class="comment"># code</span></pre>"""
    assert extract_page_text(page) == "a&b <i> é word link\none\ntwo\n# code"


def test_smoothing_moves_short_line_into_upper_cluster():
    ratios = np.array([0, 0, 0, 0, 5, 5, 1, 5, 5, 0, 0, 0, 1, 0, 0], float)
    weights = np.ones(15)
    smoothed = smooth(ratios, np.arange(15), weights)
    above_threshold = smoothed > two_means_threshold(smoothed, weights)
    assert np.flatnonzero(above_threshold).tolist() == [4, 5, 6, 7, 8]


@pytest.mark.parametrize(
    ("step", "instead"),
    [
        ("smooth", lambda ratios, *_: ratios),
        ("smooth", lambda ratios, *_: np.full(len(ratios), 100.0)),
        ("two_means_threshold", lambda *_: 0),
    ],
    ids=["smoothing", "ratios", "clustering"],
)
@pytest.mark.parametrize(
    "layout", ["widgets beside the text", "widgets and no hint at all"]
)
def test_disabling_any_step_breaks_extraction(monkeypatch, layout, step, instead):
    monkeypatch.setattr(content_regions, step, instead)
    assert extract_page_text(PAGES[layout]) != ARTICLE


@pytest.mark.parametrize(
    "name", ["discussion", "related-work", "side-effects", "binary-search"]
)
@pytest.mark.parametrize("element", ["section id", "div id", "div class"])
def test_keeps_article_sections_with_boilerplate_like_names(element, name):
    section = f'<{element}="{name}"><h2>Last</h2><p>Words.</{element.split()[0]}>'
    page = f'<article>{HEADLINE}{BODY}{section}<section id="comments">{COMMENTS}</section></article>'
    assert extract_page_text(page) == f"{ARTICLE}\nLast\nWords."


def test_keeps_inline_and_table_text_with_boilerplate_classes():
    extra_html = """<p>See <a class="related-link">this</a> and <span class="ad">that</span>.</p>
        <table><tr class="header"><th>A<th>B<tr><td class="footer">1<td><a href=x>2</a></table>"""
    expected = f"{ARTICLE}\nSee this and that.\nA\nB\n1\n2"
    assert (
        extract_page_text(f"<article>{HEADLINE}{BODY}{extra_html}</article>")
        == expected
    )


def test_keeps_headline_above_long_byline():
    byline = [f"By author number {n}" for n in range(7)]
    header = f"<div>{HEADLINE}</div><div>{'<br>'.join(byline)}</div>"
    page = f"<nav>{LINKS}</nav>{header}<div class=story>{BODY}</div><div>{generate_prose(22)}</div>"
    assert extract_page_text(page).split("\n") == ["The headline", *byline, *LINES]


def test_selects_first_article_on_tie():
    first, second = (
        f"<article><p>{word} {LINES[1]}</p></article>" for word in ("One", "Two")
    )
    assert extract_page_text(first + second) == f"One {LINES[1]}"


@pytest.mark.parametrize(
    "broken",
    ["a <b ", "a <!-- > ", "a <b c='> ", "a </b ", "<?b ", "<b c=", "a <b c=x'y d='z>"],
)
def test_parses_megabyte_of_unclosed_markup_within_time_limit(broken):
    start_time = time.process_time()
    text = extract_page_text(f"<article><p>{broken * (2**20 // len(broken))} The end.")
    assert time.process_time() - start_time < 20
    assert text.endswith("The end.") and text.count("a") >= broken.count("a") * 2**15


TAGS = (
    "p li td tr h1 h2 a b nav article section html body head script svg br span".split()
)
TAG_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
TAG_FRAGMENTS += [
    "text ",
    "<",
    "&#",
    "<![x",
    "<!--",
    "<p hidden>",
    "<b class=ad>",
    "<p/>",
]
TAG_FRAGMENTS.append("&#" + "9" * 5000)


@settings(max_examples=400)
@given(
    st.lists(st.sampled_from(TAG_FRAGMENTS) | st.just("some words"), max_size=30).map(
        "".join
    )
)
def test_malformed_markup_yields_normalized_lines(page):
    text = extract_page_text(page)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_edge_case_rows(strained):
    nested_html = "<div>" * 5000 + "<p>far down</p>" * 20_000
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<nav>{LINKS}"),
        (4, "u", nested_html),
    ]
    rows += [(3, "u", "only text")] * 2
    texts = ["", "", "", "\n".join(["far down"] * 20_000), "only text", "only text"]
    pages = strained.createDataFrame(rows, "page_id long, url string, html string")
    pages = pages.withColumn("text", F.lit(0))
    expected = sort_rows(
        (*row[:2], text) for row, text in zip(rows, texts, strict=True)
    )
    assert collect_sorted_rows(extract_main_text(pages)) == expected
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_sample_pages_match_reference(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]+>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == sort_rows(
        expected
    )
