"""HTML extraction tests. All pages, sites and reader comments in this file are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from odograph.llm.corpus import SCHEMAS, read_table
from odograph.llm.html_blocks import parse_blocks
from odograph.llm.html_extraction import (
    extract_main_text,
    compute_page_frequencies,
    build_suffix_array,
)
from odograph.llm.queries import page_texts
from tests.comparing import assert_same_rows
from tests.llm.made_up import replace_random_words, make_text, with_clashing_columns

MENU = "".join(f'<li><a href="/{n}">{make_text(2, 700 + n)}</a>' for n in range(6))

# One site in five layouts: semantic markup, opaque class names, divs as paragraphs, a multi-part article, and a table.
LAYOUTS = {
    "labelled": """<header><h1>Site</h1><nav><ul>{menu}</ul></nav></header><div id="cookie-bar">{notice}</div>
        <main class="has-sidebar"><article><header><h1>{title}</h1><p>By Ann</p></header><p>{a}<div class="ad">{advert}
        </div><h2>{heading}</h2><p>{b}</p><ul><li>{item}</ul><p>{c}</p><section class="comments"><article><p>{comment}
        </article></section></article></main><aside><p>{about}</aside><form>Mail</form><footer>{legal}</footer>""",
    "opaque": """<div class="q"><ul>{menu}</ul></div><div class="w"><p>{notice}</p></div><div class="e"><h1>{title}</h1>
        <div class="r"><p>{a}</p><div class="t">{advert}</div><h2>{heading}</h2><p>{b}</p><ul><li>{item}</li></ul>
        <p>{c}</p></div><div class="y"><h3>Readers say</h3><div class="u"><p>{comment}</p></div></div></div>
        <div class="i"><p>{about}</p></div><div class="o">{legal}</div>""",
    "boxes": """<div><ul>{menu}</ul></div><div>{notice}</div><div class="x"><div>{title}</div><div>{a}</div>
        <div>{heading}</div><div>{b}</div><div>{item}</div><div>{c}</div></div><div>{about}</div><div>{legal}</div>""",
    "parts": """<div class="k">{notice}</div><div class="m"><h1>{title}</h1><div class="n"><p>{a}</p></div>
        <div class="t">{advert}</div><div class="v"><h2>{heading}</h2><p>{b}</p><ul><li>{item}</ul></div>
        <div class="z"><p>{c}</p></div><div class="y"><div><p>{comment} {comment} {comment}</p></div></div></div>""",
    "table": """<table><tr><td><ul>{menu}</ul><p>{notice}<td><h1>{title}</h1><p>{a}<h2>{heading}</h2><p>{b}
        <ul><li>{item}</ul><p>{c}<td><p>{about}<tr><td>{legal}</table>""",
}


def extract_text_by_page(spark, rows, **options) -> dict[int, str]:
    pages = spark.createDataFrame(rows, SCHEMAS["pages"])
    return {
        row.page_id: row.text for row in extract_main_text(pages, **options).collect()
    }


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=20), min_size=1, max_size=5),
    st.integers(1, 7),
)
def test_suffix_array_and_page_frequencies_match_brute_force(pages, depth):
    streams = [[*page, 10 + page_id] for page_id, page in enumerate(pages)]
    tokens = [token for stream in streams for token in stream]
    page_ids = [page_id for page_id, stream in enumerate(streams) for _ in stream]
    windows = [tokens[offset : offset + depth] for offset in range(len(tokens))]
    assert [
        windows[offset] for offset in build_suffix_array(np.array(tokens), depth)[0]
    ] == sorted(windows)
    page_counts = [
        len({page_id for page_id, other in zip(page_ids, windows) if other == window})
        for window in windows
    ]
    expected = [
        max(page_counts[max(offset - depth + 1, 0) : offset + 1])
        for offset in range(len(tokens))
    ]
    assert (
        compute_page_frequencies(np.array(tokens), np.array(page_ids), depth).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a <b>bo</b>ld\n  &amp;lt; &#x1F600;&nbsp;x &eacute;</p>tail",
            ["a bold &lt; 😀 x é", "tail"],
        ),
        (
            '<script>var t="</p><p>no";</script><STYLE>p{}</STYLE><!-- <p>no --><P title="a>b">yes',
            ["yes"],
        ),
        (
            "<p>1 < 2 and 3 > 2<br>next<p hidden>no<p style='display: none'>no",
            ["1 < 2 and 3 > 2", "next"],
        ),
        (
            "</div><nav><p>no</div></nav><ul><li>one<li>two</ul><p>cut<a href=",
            ["one", "two", "cut"],
        ),
        (
            '<form>no</form><p class="c3ad9f">yes <span class="ad2">no</span></p><svg/>end',
            ["yes", "end"],
        ),
        (
            '<div class="sidebar-left"><h1>title</h1><p>the body<aside>no</aside></div>',
            ["title", "the body"],
        ),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
    ],
    ids=["inline", "opaque", "hidden", "broken", "furniture", "wrapper", "deep"],
)
def test_parses_html_into_text_blocks(page, expected):
    assert [block.text for block in parse_blocks(page)] == expected


@pytest.mark.parametrize("part_pages", [256, 20])
def test_removes_templates_and_keeps_articles_in_every_layout(spark, part_pages):
    rows, expected = [], {}
    for host, layout in LAYOUTS.items():
        for page_index in range(60):
            word_counts = {
                "title": 6,
                "a": 60,
                "heading": 3,
                "b": 40,
                "item": 4,
                "c": 12,
            }
            # Page 1 duplicates page 0 and page 2 is a near-duplicate of it. Every tenth article quotes the same line.
            seed = 1000 + 10 * (page_index if page_index > 2 else 0)
            article = {
                name: make_text(num_words, seed + n)
                for n, (name, num_words) in enumerate(word_counts.items())
            }
            article |= (
                {"a": replace_random_words(article["a"], 2, 1)}
                if page_index == 2
                else {}
            )
            article |= {"c": make_text(12, 5)} if page_index % 10 == 5 else {}
            template = {
                "menu": MENU,
                "notice": make_text(30, 1),
                "about": make_text(300, 2),
                "legal": make_text(4, 3),
            }
            dynamic_content = {
                "advert": make_text(15, 10 + page_index % 2),
                "comment": make_text(25, 9000 + page_index),
            }
            expected[len(rows)] = "\n".join(article.values())
            page = layout.format(**article, **template, **dynamic_content)
            rows.append((len(rows), f"https://{host}.example/{page_index}", page))
    assert extract_text_by_page(spark, rows, part_pages=part_pages) == expected


def test_repeated_text_is_counted_per_host(spark):
    def make_pages(get_host):
        return [
            (
                n,
                f"http://{get_host(n)}/{n}",
                f"<p>{make_text(40, n)}<p>{make_text(20, 99)}",
            )
            for n in range(8)
        ]

    single_host_texts = extract_text_by_page(
        spark, make_pages(lambda n: ["a.example", "A.example:80"][n % 2])
    )
    assert single_host_texts == {n: make_text(40, n) for n in range(8)}
    assert extract_text_by_page(spark, make_pages("h{}.example".format)) == {
        n: f"{make_text(40, n)}\n{make_text(20, 99)}" for n in range(8)
    }


@pytest.mark.parametrize("part_pages", [1000, 10, 1])
def test_removes_small_section_template_for_any_host_partitioning(spark, part_pages):
    section_template = f'<div class="s"><p>{make_text(200, 1)}</div><div class="b"><p>{{}}<p class="n">{make_text(12, 2)}</div>'
    texts = {n: make_text(40, 100 + n) for n in range(300)}
    pages = {
        n: (section_template if n < 4 else '<div class="a"><p>{}</div>').format(text)
        for n, text in texts.items()
    }
    for duplicate_id in range(300, 310):
        texts[duplicate_id], pages[duplicate_id] = texts[0], pages[0]
    rows = [(n, f"http://a.example/{n}", page) for n, page in pages.items()]
    assert extract_text_by_page(spark, rows, part_pages=part_pages) == texts


@pytest.mark.parametrize("part_pages", [1000, 10, 1])
def test_removes_dynamic_boilerplate_and_keeps_shared_quotation_for_any_host_partitioning(
    spark, part_pages
):
    pages, texts = {}, {}
    for n in range(120):
        texts[n] = make_text(60, 100 + n)
        pages[n] = f"<div><p>{texts[n]}"
        if n % 20 == 0:
            pages[n] += f'<p class="n">{make_text(12, 1)} day{n} {make_text(12, 2)}'
        elif n % 10 == 5:
            quotation = make_text(15, 3 if n % 40 == 5 else 500 + n)
            pages[n] += f"<blockquote>{quotation}</blockquote>"
            texts[n] += f"\n{quotation}"
    # Duplicate pages must count once; otherwise the quotation would dominate its slot and be treated as boilerplate.
    for duplicate_id in range(120, 180):
        texts[duplicate_id], pages[duplicate_id] = texts[5], pages[5]
    rows = [(n, f"http://a.example/{n}", page) for n, page in pages.items()]
    assert extract_text_by_page(spark, rows, part_pages=part_pages) == texts


def test_large_host_is_distributed_across_partitions_without_broadcasts(strained):
    session = strained(10**6)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(n, f"http://a.example/{n}", f"<p>{make_text(40, n)}") for n in range(40)]
    texts = extract_main_text(
        session.createDataFrame(rows, SCHEMAS["pages"]), part_pages=2
    )
    actual = texts.selectExpr("text", "spark_partition_id() AS task").collect()
    assert sorted(row.text for row in actual) == sorted(
        make_text(40, n) for n in range(40)
    )
    assert len({row.task for row in actual}) > 1


def test_extracts_articles_from_sample_pages(spark, training_dir):
    expected = []
    for page in read_table(spark, training_dir, "pages").collect():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(page_texts(spark, training_dir).collect(), expected)


def test_handles_edge_case_pages_and_empty_input(spark):
    long_text = make_text(100_000, 1)
    rows = [
        (1, None, "<p>kept"),
        (None, "no url", None),
        (2, "http://a/", ""),
        (3, "http://a/", "<nav>menu</nav>"),
    ]
    rows += [(4, "http://b/", f"<p>{long_text}")] * 6
    pages = with_clashing_columns(spark.createDataFrame(rows, SCHEMAS["pages"]))
    texts = ["kept", "", "", "", *[long_text] * 6]
    assert_same_rows(
        extract_main_text(pages).collect(),
        [(*row[:2], text) for row, text in zip(rows, texts)],
    )
    assert extract_main_text(pages, part_pages=2).count() == len(rows)
    assert extract_text_by_page(spark, []) == {}
