"""Test HTML parsing, tree matching and content extraction. The sites and malformed markup are synthetic."""

from __future__ import annotations

import re
from functools import reduce
from html import unescape
from itertools import batched
from random import Random

import pytest
from hypothesis import given, settings, strategies

from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows
from tillhouse.llm import queries
from tillhouse.llm.dom import parse
from tillhouse.llm.html_extraction import extract_main_text, induce_wrappers
from tillhouse.llm.tables import read_table
from tillhouse.llm.wrapper import (
    finished,
    from_json,
    main_blocks,
    merged,
    simple_tree_matching,
    to_json,
    wrapper_of,
)

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = (
    "< > </ <p> </p> <div> </div> <a </a> <li> <h1> <nav> <!-- = ' & x".split()
)


def extract_blocks(html, site_pages=()):
    return main_blocks(
        parse(html),
        reduce(merged, (wrapper_of(parse(page)) for page in [html, *site_pages])),
    )


def reference_tree_matching(left, right):
    row = [(0, [])] * (len(right.children) + 1)
    for i, a in enumerate(left.children):
        prev_row, row = row, [(0, [])]
        for j, b in enumerate(right.children):
            candidates = [prev_row[j + 1], row[j]]
            if a.label == b.label:
                size, child_matches = reference_tree_matching(a, b)
                candidates.append(
                    (prev_row[j][0] + size, [*prev_row[j][1], (i, j, child_matches)])
                )
            row.append(max(candidates, key=lambda candidate: candidate[0]))
    return row[-1][0] + 1, row[-1][1]


def make_article(number):
    return [
        f"Title {number}",
        *(generate_text((number, i), 30) for i in range(1 + number % 4)),
    ]


def unmarked_page(number):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    title, *paragraphs = make_article(number)
    return f"""<div class=a>The Daily Example</div>
        <div class=b><a href=/>{generate_text(number, 2)}</a> <a href=/>More</a></div>
        <div class=c><div class=d><h1>{title}</h1><p>By our staff<p>{"<p>".join(paragraphs)}<p>Thanks for reading</div>
        <div class=e>{generate_text(-number, 8)}</div></div><div class=f>{generate_text("terms", 300)}</div>"""


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "plain  text\n&amp; &#233;&nbsp;x &bogus; a < b",
            ["plain text & é x &bogus; a < b"],
        ),
        (
            "<P>un<B>bro</B>ken<br>line<p><i>open<p>next",
            ["unbroken line", "open", "next"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">kept',
            ["kept"],
        ),
        (
            "<article>before<ul><li>one<li>two</ul>after<hr>rule</article>",
            ["before", "one", "two", "after", "rule"],
        ),
        ("<p>same<p>same<p>cut <a href='", ["same", "same", "cut"]),
        (
            "<p>a<span class='ad'>buy</span> b<button>x</button><p hidden>c<form><p>d</form>",
            ["a b"],
        ),
        (
            "<header><h1>Site</header><article><header><h1>Title</h1><p>by</header><p>Body</article>",
            ["Title", "Body"],
        ),
        (
            "<div class=has-sidebar><main><p>Body</main><aside>long long side</aside></div>",
            ["Body"],
        ),
        (
            "<article><p>Body<div id=comments><article><p>A far longer comment</article></div></article>",
            ["Body"],
        ),
        (
            "<h1>Title</h1><div class=text><p>The first part<p>The rest</div>",
            ["Title", "The first part", "The rest"],
        ),
        (
            "<div><header><h1>Site</header></div><div class='text no-ads'><p>Body</div>",
            ["Body"],
        ),
        (
            "<h2 id=market-share>Market share</h2><p>Body<h3 id=comments>2 replies</h3>",
            ["Market share", "Body"],
        ),
        (
            "<pre>x = 1 <span class=comment># one</span><button>Copy</button></pre>",
            ["x = 1 # one"],
        ),
        ("<form><h1>Title</h1><p>Body</p><nav>menu</nav></form>", ["Title", "Body"]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
        (
            f"<article>{f'<div>{'<p>a<h2>b</h2>' * 100}</div>' * 100}",
            ["a", "b"] * 10_000,
        ),
        ("<div>" * 5000 + "deep<p>down", ["deep", "down"]),
    ],
    ids=lambda value: value[:20] if isinstance(value, str) else "",
)
def test_extracts_single_page_using_markup_structure(html, blocks):
    assert extract_blocks(html) == blocks


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_blocks(" ".join(fragments), ["".join(fragments)])
    )


def test_tree_matching_preserves_order_and_hierarchy():
    left = parse("<div><h1>a</h1><p>b</p></div><ul><li>c</ul><pre>d</pre>")
    right = parse(
        "<pre>d</pre><div><p>b</p></div><section><h1>a</h1></section><ul><li>c</ul>"
    )
    assert simple_tree_matching(left, right) == (
        5,
        [(0, 1, [(1, 0, [])]), (1, 3, [(0, 0, [])])],
    )


def test_inserted_sibling_does_not_misalign_nested_page():
    def make_page(number, inserted=""):
        paragraphs = "".join(
            f"<p class={name}>{generate_text((number, name), 20)}"
            for name in "abcdefghijk"
        )
        column = (
            f"<div class=col>{inserted}{paragraphs}<p class=z>Thanks for reading</div>"
        )
        return f"<div class=row>{column * 3}</div>" * 10

    modified_page = make_page(0, "<h2>Update</h2>")
    assert simple_tree_matching(
        parse(modified_page), parse(make_page(1))
    ) == reference_tree_matching(parse(modified_page), parse(make_page(1)))
    column_blocks = [
        "Update",
        *(generate_text((0, name), 20) for name in "abcdefghijk"),
    ]
    assert (
        extract_blocks(modified_page, map(make_page, range(1, 6))) == column_blocks * 30
    )


def test_tree_matching_matches_reference_on_small_and_large_trees():
    rng = Random(3)

    def generate_markup(n_children, depth):
        tags = rng.choices(["div", "section", "ul"], k=n_children)
        return (
            "".join(
                f"<{tag}>{generate_markup(rng.randrange(depth), depth - 1)}</{tag}>"
                for tag in tags
            )
            or "x"
        )

    for n_children, depth in [*[(n % 9, 5) for n in range(200)], (600, 3)]:
        left = parse(generate_markup(n_children, depth))
        right = parse(generate_markup(n_children + rng.randrange(3), depth))
        assert simple_tree_matching(left, right) == reference_tree_matching(left, right)
    rows = "<tr><th>a<td>b" * 5000
    plain = parse(f"<table>{rows}")
    captioned = parse(f"<table><caption>c</caption>{rows}")
    assert simple_tree_matching(plain, captioned)[0] == len(plain.walk())


def test_text_is_boilerplate_only_when_repeated_across_distinct_pages():
    assert extract_blocks(
        unmarked_page(0), map(unmarked_page, range(1, 5))
    ) == make_article(0)
    article = "<article><h1>Title</h1><p>Body</article>"
    assert extract_blocks(
        article,
        [f"{article}<div class=ad>{generate_text(n, 20)}</div>" for n in range(9)],
    ) == ["Title", "Body"]


@pytest.mark.parametrize("pages_per_task", [1, 7, 200])
def test_template_detection_tolerates_outlier_pages(pages_per_task):
    pages = [unmarked_page(n) for n in range(200)]
    for n in (0, 1, 2, 90, 199):
        pages[n] = (
            pages[n]
            .replace("By our staff", "By a guest")
            .replace("<p>Thanks for reading", "")
        )
    task_wrappers = (
        reduce(merged, (wrapper_of(parse(page)) for page in batch))
        for batch in batched(pages, pages_per_task)
    )
    wrapper = reduce(
        merged, (from_json(to_json(task_wrapper)) for task_wrapper in task_wrappers)
    )
    assert main_blocks(parse(pages[5]), wrapper) == make_article(5)
    assert "By a guest" in main_blocks(parse(pages[90]), wrapper)
    assert max(len(slot.texts) for slot in wrapper.walk()) < 10


def test_heavily_duplicated_article_is_not_treated_as_boilerplate():
    site_pages = [unmarked_page(n) for n in [*[0] * 100, *range(1, 6)]]
    assert extract_blocks(unmarked_page(0), site_pages) == make_article(0)


def test_wrapper_size_is_bounded_without_losing_content():
    pages = [
        "".join(
            f"<p class={generate_text((n, k), 3).replace(' ', '')}>{n} {k}"
            for k in range(400)
        )
        for n in range(5)
    ]
    wrapper = finished(reduce(merged, (wrapper_of(parse(page)) for page in pages)))
    assert len(wrapper.walk()) <= 1000
    assert (
        extract_blocks(pages[0], pages[1:])
        == main_blocks(parse(pages[0]), wrapper)
        == [f"0 {k}" for k in range(400)]
    )


@pytest.mark.parametrize("order", [1, -1])
def test_learns_layout_when_other_pages_exceed_slot_limit(spark, order):
    tables = [f"<table>{f'<tr><th>key<td>{n}' * 500}</table>" for n in range(2)]
    rows = [
        (n, f"//daily.example/{n}", html)
        for n, html in enumerate([*tables, *map(unmarked_page, range(2, 10))])
    ]
    texts = extract_main_text(
        create_df(spark, rows[::order], PAGE_SCHEMA).coalesce(1)
    ).filter("page_id >= 2")
    assert_same_rows(
        texts.drop("url"), [(n, "\n\n".join(make_article(n))) for n in range(2, 10)]
    )


def test_induces_wrapper_from_all_host_pages_and_handles_edge_cases(shuffling_spark):
    rows = [(n, f"https://Daily.example:80/{n}", unmarked_page(n)) for n in range(60)]
    long_text = generate_text(1, 100_000)
    edge_cases = [(70, None, "<p>no url"), (None, "nonsense", f"<p>{long_text}")]
    edge_cases += [(72, "http://daily.example", None), (73, "//b", "")]
    pages = with_conflicting_columns(
        create_df(shuffling_spark, [*rows, rows[0], *edge_cases], PAGE_SCHEMA)
    ).repartition(4)
    wrappers = induce_wrappers(pages)
    assert {
        host: from_json(wrapper_json).pages for host, wrapper_json in wrappers.collect()
    } == {"daily.example": 61, "b": 1}
    expected = [(n, "\n\n".join(make_article(n))) for n in [0, *range(60)]]
    expected += [(70, "no url"), (None, long_text), (72, ""), (73, "")]
    assert_same_rows(extract_main_text(pages, wrappers).drop("url"), expected)


def test_query_extracts_article_from_each_page(spark, corpus_dir):
    def reference_article(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        return text, len(text)

    pages = read_table(spark, corpus_dir, "pages").collect()
    assert_same_rows(
        queries.page_articles(spark, corpus_dir),
        [(*page[:2], *reference_article(page.html)) for page in pages],
    )
