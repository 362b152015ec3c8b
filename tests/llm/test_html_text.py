"""Tests for main text extraction, using synthetic pages that include malformed HTML."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewtide.llm import html_text
from reviewtide.llm.html_text import extract_main_text, main_text
from tests.llm import corpora
from tests.llm.corpora import sorted_rows, generate_prose

ONE, TWO, OTHER = (" ".join(generate_prose(seed, 50).split()) for seed in range(3))
BODY = f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><p>{TWO}</p><p>End.</p>"
TEXT = f"Title\n\n{ONE}\n\nPart\n\n{TWO}\n\nEnd."
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Link number {i}</a>' for i in range(9))
    + "</ul>"
)

PAGES = {
    "marked up": (
        f"<!DOCTYPE html><head><title>Site</title><style>p{{}}</style><script>t='</p><p>x'</script></head>"
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><!-- <p>no</p> --><div>{OTHER}</div><article>{BODY}</article>"
        f"<aside><article>{OTHER}</article></aside><footer>{OTHER}</footer>"
    ),
    "classes only": (
        f'<body class="has-sidebar"><div id="topMenu">{LINKS}</div><div class="cookie-notice">{OTHER}</div>'
        f"<div class=content>{BODY}</div><div id='comments'>{f'<div><p>{OTHER}</p></div>' * 9}</div>"
    ),
    "no hints at all": (
        f"<div>Site name</div><div>{LINKS}</div><div><div>Buy this now</div></div><div><div>{BODY}</div></div>"
        f"<div><p>More stories soon</p></div><div>{LINKS}</div><div><div>Copyright</div></div>"
    ),
    "meaningless classes": (
        f'<div class="k">We use cookies.</div><div class="t"><h1>Title</h1></div><div class="m"><p>{ONE}</p>'
        f'<div class="x">Buy this now</div><h2>Part</h2><p>{TWO}</p><div class="x">And this</div><p>End.</p></div>'
        f"""<div class="z">{f'<div class="c"><b>Reader</b><p>{OTHER}</p></div>' * 4}</div><div>Copyright</div>"""
    ),
    "in a table": f"<table><tr><td>{LINKS}</td><td>{BODY}</td></tr></table><div>Copyright</div>",
    "interrupted": (
        f'<main><article><header><h1>Title</h1></header><p>{ONE}<div class="ad">{OTHER}</div><h2>Part</h2>'
        f"<form><p>{OTHER}</p></form><div><div><p>{TWO}</div></div><p hidden>{OTHER}<p>End.</article><p>{OTHER}</main>"
    ),
    "wrapped in a form": f"<form><div>{LINKS}</div><main>{BODY}</main></form>",
    "beside teasers": f"<div>{BODY}</div><div><div><article><p>Another story</p></article></div></div>",
    "misnamed wrapper": f'<div class="content-sidebar-wrap"><main><article>{BODY}</article></main></div><p>Legal',
    "misnamed article": f'<nav>{LINKS}</nav><article class="post comments-open">{BODY}</article><div>Legal</div>',
    "named as furniture": f'<div>Site name</div><div class="sidebar">{BODY}<div class="ad"><p>{OTHER}</div></div>',
    "menu never closed": f"<body><nav>{LINKS}<div>{BODY}</div><footer><p>{OTHER}</footer></body>",
    "anchors like furniture": (
        f'<article><h1>Title</h1><p>{ONE}</p><h2 id="market-share">Part</h2>'
        f'<section id="related-work"><p>{TWO}<p>End.</section><div id="related-posts"><p>{OTHER}</div></article>'
    ),
    "own header": (
        f"<header><h1>Site</h1></header><div><header><h1>Title</h1></header>{BODY.removeprefix('<h1>Title</h1>')}</div>"
    ),
    "comments as articles": f"<article>{BODY}<section>{f'<article><p>{OTHER}</p></article>' * 9}</section></article>",
    "pretty-printed": f"<html>\n<body>\n\n<ARTICLE>\n  {BODY.replace('><', '>\n\n\n\n  <')}\n</ARTICLE>\n",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_each_layout(layout):
    assert main_text(PAGES[layout]) == TEXT


def test_extracts_text_from_first_to_last_dense_block():
    parts = ["Speck", ONE, "Aside", TWO, "Speck"]
    assert (
        main_text("".join(f"<div><div>{part}</div></div>" for part in parts))
        == f"{ONE}\n\nAside\n\n{TWO}"
    )


@given(st.lists(st.tuples(st.integers(1, 400), st.booleans()), min_size=1, max_size=12))
@settings(max_examples=300, deadline=None)
def test_selects_text_by_window_sums_without_markup_hints(blocks):
    lines = [
        line
        for size, has_gap in blocks
        for line in [""] * (3 if has_gap else 0) + ["x" * size]
    ]
    window_sums = [
        sum(map(len, lines[max(i - 2, 0) : i + 1])) for i in range(len(lines))
    ]
    runs = [
        range(*match.span())
        for match in re.finditer("1+", "".join("01"[bool(line)] for line in lines))
    ]
    dense_runs = [
        run for run in runs if 4 * max(window_sums[i] for i in run) >= max(window_sums)
    ]
    chars_by_run = {run: sum(len(lines[i]) for i in run) for run in dense_runs}
    first_run = next(
        run
        for run, n_chars in chars_by_run.items()
        if 4 * n_chars >= max(chars_by_run.values())
    )
    expected = "\n\n".join(
        filter(None, lines[first_run.start : list(chars_by_run)[-1].stop])
    )

    parts = [
        ("</div></div><div><div>" if has_gap else "<br><br>") + "x" * size
        for size, has_gap in blocks
    ]
    assert main_text(f"<div><div>{''.join(parts)}</div></div>") == expected


def test_sample_pages_require_window_sums_but_not_semantic_tags_or_classes(
    sample_dir, monkeypatch
):
    pages = pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist()
    texts = list(map(main_text, pages))
    untagged = [
        re.sub("<(/?)(?:article|nav|footer|header|main|aside)>", r"<\1div>", page)
        for page in pages
    ]
    plain_pages = [re.sub(' class="[^"]*"', "", page) for page in untagged]
    assert sum(
        main_text(page) == text for page, text in zip(plain_pages, texts)
    ) >= 0.99 * len(pages)

    monkeypatch.setattr(
        html_text,
        "window_sums",
        lambda lengths: [1] * (len(lengths) + html_text.WINDOW_LINES - 1),
    )
    unmarked_ad_pages = [page.replace(' class="ad"', "") for page in pages]
    assert not any(
        main_text(page) == text for page, text in zip(unmarked_ad_pages, texts)
    )


def test_keeps_link_heavy_paragraphs_in_main_text():
    page = f"<div>{LINKS}</div><div><p>{ONE}<p>See <a href=x>the whole report</a><p>{TWO}<p><a href=x>Source</a></div>"
    assert main_text(page) == f"{ONE}\n\nSee the whole report\n\n{TWO}\n\nSource"


@pytest.mark.parametrize("tag", ["section", "div"])
@pytest.mark.parametrize("advert", ["", '<div class="x">Buy this now</div>'])
def test_keeps_short_siblings_of_long_section(tag, advert):
    parts = ["Lead.", f"{ONE} {TWO}", "Nearly done.", "End."]
    sections = advert.join(f"<{tag}><p>{part}</p></{tag}>" for part in parts)
    page = f"<div>{sections}</div><div><{tag}><p>More stories soon</p></{tag}></div>"
    assert main_text(page) == "\n\n".join(parts)


def test_window_sums_trim_boilerplate_inside_article_tag():
    page = f"<article><div>Filed under news</div>{BODY}<div>{LINKS}</div><div><div>Print this</div></div></article>"
    assert main_text(page) == TEXT


def test_keeps_short_paragraphs_and_text_between_them_inside_article_tag():
    page = f"<article><p>Lead.</p><div><p>{ONE}</p></div><div class=x>Note</div><section><p>End.</section></article>"
    assert main_text(page) == f"Lead.\n\n{ONE}\n\nNote\n\nEnd."


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p> a&amp;b\n\t&lt;p&gt; &#233;&#x1F642;&nbsp;&amp;lt; </p>",
            "a&b <p> é🙂 &lt;",
        ),
        (
            "<p>in<b>li</b>ne <i>and</i> <a title='a>b'>link</a> 1 < 2</p>",
            "inline and link 1 < 2",
        ),
        ("<p><b>one<br>line<br><p>two<br> <br>three", "one line\n\ntwo\n\nthree"),
        ("<p>same</p><p>same</p></div></p>", "same\n\nsame"),
        ("<p>text</p><script>never closed <p>code", "text"),
        ("<p>text &#" + "9" * 5_000 + ";", "text �"),
        ("just text", "just text"),
        (
            f"<header><h1>Site</h1></header><nav>{LINKS}</nav><footer><p>Copyright</p></footer>",
            "",
        ),
        (f"<nav>{LINKS}</nav><div>{OTHER}</div><article> </article>", ""),
    ],
)
def test_handles_blocks_entities_and_malformed_markup(source, text):
    assert main_text(source) == text


@given(
    st.lists(st.text(st.characters(exclude_categories=["C"]), max_size=30), max_size=6)
)
@settings(max_examples=200, deadline=None)
def test_paragraphs_round_trip(paragraphs):
    page = f"<nav>{LINKS}</nav><article>{''.join(f'<p>{html.escape(text)}</p>' for text in paragraphs)}</article>"
    assert main_text(page) == "\n\n".join(
        filter(None, (" ".join(text.split()) for text in paragraphs))
    )


@pytest.mark.parametrize(
    "unit",
    ["<a ", "<!--", "<div>", "</b>", '<a b="', "<script ", "<form><h1>", "<", "&"],
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    main_text(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    paragraphs = [" ".join(generate_prose(seed, 100).split()) for seed in range(5_000)]
    expected = [
        (1, None, ""),
        (2, "", ""),
        (None, PAGES["marked up"], TEXT),
        (None, PAGES["marked up"], TEXT),
        (3, "<p>🙂</p>", "🙂"),
        (4, "".join(f"<p>{text}" for text in paragraphs), "\n\n".join(paragraphs)),
    ]
    pages_df = spark.createDataFrame(
        [(*row[:2], "old") for row in expected],
        "page_id long, html string, text string",
    )
    result_df = extract_main_text(corpora.with_conflicting_columns(pages_df)).cache()
    actual = result_df.select("page_id", "html", "text", "n_chars").collect()
    assert sorted_rows(actual) == sorted_rows((*row, len(row[2])) for row in expected)
    corpora.assert_columns_preserved(result_df, set())
    assert extract_main_text(pages_df.limit(0)).collect() == []
