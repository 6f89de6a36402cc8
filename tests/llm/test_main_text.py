from __future__ import annotations

import random

import pytest

from tests.llm.texts import prose, add_conflicting_columns
from tests.support import to_multiset, table
from vaultwright.llm.main_text import LineBlocks, extract_main_text

main_text = LineBlocks().main_text

FIRST, SECOND, THIRD = (prose(seed, 90) for seed in range(3))
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(40))
    + "</ul>"
)


def test_removes_boilerplate_and_preserves_article():
    page = f"""<!DOCTYPE html><html><head><title>Tab</title><style>p{{margin:0}}</style>
        <script>var t="</p><p>script";</script></head><body class="has-sidebar">
        <header><h1>Site</h1></header><nav>{MENU}</nav><div id="cookieNotice">{prose(5, 99)}</div>
        <main><article><header><h1>Title</h1></header>
          <p><b>{FIRST}<br><p>Of.</p><!-- <p>note</p> --><div class="inline-ad">{prose(6, 99)}</div>
          <p>Fish &amp;\n\t <a href="/c" title="a > b">chi</a>ps &#233;&lt;p&gt;<span hidden>unseen</span></p>
          <ul><li>One<li>Two</ul><form><p>Sign up<button>Go</button></form><p>{SECOND}</p>
          <section class="comments"><article><p>{prose(7, 400)}</p></article></section>
        </article><p>{prose(8, 20)}</p></main>
        <aside><article><p>{prose(9, 99)}</p></article></aside><footer>&copy; Site"""
    assert main_text(page) == "\n".join(
        ["Title", FIRST, "Of.", "Fish & chips é<p>", "One", "Two", SECOND]
    )


def test_text_density_finds_article_in_non_semantic_markup():
    page = f"""<div><div>The Daily Example</div><div>{MENU}</div></div><div>We use biscuits on this site.</div>
        <div><h2>Title</h2><p>{FIRST}</p><p>Short.</p><p><a href="/">A link</a></p><p>{SECOND}</p></div>
        <div>Buy one now</div><div><p>{THIRD}</p><p>End.</p></div>
        <div><h3>More</h3>{MENU}</div><div>All rights reserved</div>"""
    assert main_text(page) == "\n".join(
        ["Title", FIRST, "Short.", "A link", SECOND, THIRD, "End."]
    )


@pytest.mark.parametrize(
    "paragraph",
    ["<p>{}</p>", '<div class="k">{}</div>', "{}<br>", "<section><p>{}</section>"],
)
def test_excludes_long_comments_in_non_semantic_containers(paragraph):
    body = "".join(map(paragraph.format, [FIRST, "Short.", SECOND]))
    comments = "".join(
        f'<div class="c"><b>Reader {n}</b><p>{prose(n, 200)}</p></div>'
        for n in range(20, 25)
    )
    page = f'<div class="a">{prose(9, 60)}</div><div class="t"><h1>Title</h1></div><div class="b">{body}</div>'
    assert main_text(page + comments) == "\n".join(["Title", FIRST, "Short.", SECOND])


def test_excludes_teasers_adjacent_to_article():
    teaser = "<article><h2>Elsewhere</h2><p>A line about it.</p></article>"
    assert (
        main_text(f"{teaser}<article><h1>Title</h1><p>{FIRST}</p></article>{teaser}")
        == f"Title\n{FIRST}"
    )


@pytest.mark.parametrize(
    "layout",
    ["{teaser}<div>{story}</div>{teaser}", "{teaser}{story}", "<main>{story}{teaser}"],
)
def test_text_density_overrides_teaser_only_article_elements(layout):
    teaser = f"<article><h2>Elsewhere</h2><p>{prose(5, 40)}</p></article>"
    story = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
    assert main_text(layout.format(teaser=teaser, story=story)) == "\n".join(
        ["Title", FIRST, SECOND]
    )


def test_title_outside_short_article_does_not_select_trailing_content():
    assert (
        main_text(
            f"<h1>Site</h1><article><p>Hi.</p></article><div><p>{FIRST}</p></div>"
        )
        == "Hi."
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (f'<div class="ad">{FIRST}</div><article><p>Hi.</p></article>', "Hi."),
        (
            f"<form><nav>{MENU}</nav><h1>Title</h1><p>{FIRST}</p></form>",
            f"Title\n{FIRST}",
        ),
        (f"<nav>{MENU}</nav><footer>{FIRST}</footer>", ""),
        ("just  text, 1 < 2", "just text, 1 < 2"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("</p></div><p>text</b> on<script>never closed", "text on"),
    ],
    ids=[
        "short article",
        "page in a form",
        "no article",
        "no markup",
        "deep nesting",
        "stray tags",
    ],
)
def test_handles_edge_case_pages(page, expected):
    assert main_text(page) == expected


def test_malformed_markup_does_not_raise():
    rng = random.Random(0)
    parts = '< > </ <! <![ <!-- --> <? &# &#x110000; ; " = a p \x00'.split()
    parts += "<p> </p> <a> </a> <div> </div> <article> <br/>".split()
    for _ in range(5000):
        main_text("".join(rng.choices([*parts, " "], k=12))).encode()


def test_handles_edge_case_rows_and_empty_input():
    paragraphs = [prose(seed, 50) for seed in range(2000)]
    long_page = "<article>" + "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    rows = [(1, None), (2, ""), (None, "<p>a"), (None, "<p>a"), (3, long_page)]
    pages_df = add_conflicting_columns(table("page_id int, html string", rows), "text")
    expected = [(1, ""), (2, ""), (None, "a"), (None, "a"), (3, "\n".join(paragraphs))]
    assert to_multiset(
        extract_main_text(pages_df).select("page_id", "text")
    ) == to_multiset(expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []
