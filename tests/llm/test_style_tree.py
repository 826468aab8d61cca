"""Tests for main-text extraction on synthetic sites with known article text."""

import math
import re
from collections import Counter
from html import unescape
from itertools import product

import pytest

from jamflow.llm.style_tree import (
    PruningOptions,
    extract_main_text,
    page_main_texts,
    build_site_style_tree,
)
from jamflow.sources.tables import load_table, create_small_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    generate_text,
    with_conflicting_columns,
)


def make_unmarked_page(article: str, visitor_id: int) -> str:
    """Build a page whose markup does not distinguish boilerplate from the article."""
    return (
        '<div class="a"><a href="/">Home</a> <a href="/x">Everything else on this site</a></div>'
        f'<div class="b"><div class="c"><p>{article}<div class="d">Tell a friend</div></div>'
        f'<div class="e"><div>{generate_text(0, 60)}</div><div>Visitor {visitor_id}</div></div></div>'
        f'<div class="f">{generate_text(visitor_id + 500, 5)}</div>'
    )


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp; b&#33;&nbsp;&lt;i&gt;\n c<p>d<br>e<b>f</b>",
            "a & b! <i> c\n\nd ef",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->x",
            "x",
        ),
        (
            '<nav>m</nav><header>h</header><p title="a>b">x</p><aside>s</aside><footer>f',
            "x",
        ),
        (
            '<article>long text<div id="comments"><article>reply</article></div>',
            "long text",
        ),
        ('<form class="has-sidebar"><main>x<button>Send</button></main></form>', "x"),
        ('<ul><li>a<li class="ad">b<li>c</ul><p hidden>d<p>1 < 2', "a\n\nc\n\n1 < 2"),
        ("<nav>menu</nav><article></article>", ""),
        ("x<script>never closed", "x"),
        (
            '<div class="page has-sidebar"><p>story<div class="sidebar">links</div></div>',
            "story",
        ),
        (
            '<div id="text_with_comments">story</div><div class="menu-has-items">links',
            "story",
        ),
        (
            '<div class="no-ads">story</div><div class="casino-ad no-print">offer',
            "story",
        ),
        pytest.param(
            f"a&#{'9' * 5_000};b&#{'0' * 5_000}65;", "a\ufffdbA", id="long-references"
        ),
        pytest.param("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep", id="deep"),
    ],
)
def test_extracts_main_text_without_site_style_tree(html, text):
    assert PruningOptions().main_text(html, None, {}) == text


@pytest.mark.parametrize("broadcast_nodes", [0, 1_000])
def test_entropy_pruning_removes_unmarked_boilerplate(
    spark, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr("jamflow.llm.style_tree.MAX_BROADCAST_NODES", broadcast_nodes)
    rows = [
        (n, f"http://A.test:8/{n}", make_unmarked_page(generate_text(n, 40), n))
        for n in range(1, 7)
    ]
    expected = {
        n: f"{generate_text(n, 40)}\n\n{generate_text(n + 500, 5)}" for n, _, _ in rows
    }
    edge_cases = {
        10: (
            "https://b.test/",
            '<div class="a">Alone</div><div>on a host',
            "Alone\n\non a host",
        ),
        11: (None, "<p>No address", "No address"),
        12: ("https://a.test/null", None, ""),
        13: ("no url", "", ""),
        14: (
            "https://c.test/",
            f"<div>Menu</div><div>{generate_text(14)}",
            generate_text(14),
        ),
        None: (
            "https://d.test/",
            f"<p>{generate_text(15, 50_000)}",
            generate_text(15, 50_000),
        ),
    }
    rows += [(n, url, html) for n, (url, html, _) in edge_cases.items()] + [
        (14, *edge_cases[14][:2])
    ] * 2
    expected |= {n: text for n, (_, _, text) in edge_cases.items()}

    result = collect_and_check_passthrough(
        extract_main_text(make_pages_df(spark, rows))
    )

    assert len(result) == len(rows)
    assert {row["page_id"]: row["text"] for row in result} == expected


def test_node_importances_match_hand_computed_entropies(spark):
    bodies = ["same<ul><li>x</ul>"] * 2 + ["this<ol><li>x</ol>", "that<ol><li>y</ol>"]
    rows = [(n, "//a.test", f"<div>{body}</div>") for n, body in enumerate(bodies)]
    tree = {
        row["label"]: row
        for row in build_site_style_tree(make_pages_df(spark, rows)).collect()
    }
    assert (tree["div"]["host"], tree["div"]["pages"], tree["div"]["styles"]) == (
        "a.test",
        4,
        2,
    )
    assert tree["div"]["presentation"] == pytest.approx(math.log(2, 4))
    assert tree["div"]["content"] == pytest.approx(1 - math.log(2, 4) / 2)
    assert (tree["ul"]["content"], tree["ol"]["content"]) == pytest.approx((0, 1))


def varied_article(seed: int) -> tuple[str, str]:
    """Return the markup and text of an article with one to five table rows and nested sections."""
    size = seed % 5 + 1
    markup = (
        "<h1>{}</h1><section><p>{lead}</p></section>"
        f"<table>{'<tr><td>{}</td><td>{}</td></tr>' * size}</table>"
        f"<section><h2>{{}}</h2>{'<section><p>{}</p><ul><li>{}</ul></section>' * size}</section>"
    )
    title, *rest = (
        generate_text(seed * 100 + n, 6) for n in range(1, markup.count("{}") + 1)
    )
    lead = generate_text(seed * 100, 60)
    return markup.format(title, *rest, lead=lead), "\n\n".join([title, lead, *rest])


def make_site_page(content: str) -> str:
    """Wrap `content` in a menu and footer that only entropy-based pruning can detect."""
    return f'<div class="a">Home and everything else</div>{content}<div class="z">Small print</div>'


def extract_texts_by_id(spark, rows) -> dict[int, str]:
    return {
        row["page_id"]: row["text"]
        for row in extract_main_text(make_pages_df(spark, rows)).collect()
    }


@pytest.mark.parametrize("n_pages", [30, 3_000])
def test_preserves_tables_and_nested_sections_regardless_of_host_size(spark, n_pages):
    markups, texts = zip(*map(varied_article, range(n_pages)))
    rows = [
        (n, "//a.test", make_site_page(f"<article>{m}</article>"))
        for n, m in enumerate(markups)
    ]
    actual = extract_texts_by_id(spark, rows)
    assert sum(actual[n] == text for n, text in enumerate(texts)) == n_pages


@pytest.mark.parametrize("broadcast_nodes", [0, 100_000])
def test_duplicate_articles_do_not_cause_text_loss(
    spark, like_a_cluster, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr("jamflow.llm.style_tree.MAX_BROADCAST_NODES", broadcast_nodes)
    hosts = list(
        product(["article", "div"], [("exact", 100), ("exact", 290), ("near", 100)])
    )
    rows, expected = [], []
    for (host, (tag, (kind, n_duplicates))), n in product(enumerate(hosts), range(300)):
        seed = 4 if n < n_duplicates else n
        markup, text = varied_article(seed)
        if kind == "near":
            lead = generate_text(seed * 100, 60)
            update = f"Update {n}"
            markup = markup.replace(lead, f"{lead}<p>{update}")
            text = text.replace(lead, f"{lead}\n\n{update}")
        inner_boilerplate = (
            f'<div class="d">Tell a friend</div><div class="comment">Reader {n}</div>'
        )
        sidebar = f'<div class="e"><div>{generate_text(-1, 20)}</div><div>Visitor {n}</div></div>'
        html = make_site_page(f"<{tag}>{markup}{inner_boilerplate}</{tag}>{sidebar}")
        rows.append((len(rows), f"//{host}.test/{n}", html))
        expected.append((hosts[host], text))

    actual = extract_texts_by_id(spark, rows)

    match_counts = Counter(
        host for n, (host, text) in enumerate(expected) if actual[n] == text
    )
    assert {host: match_counts[host] for host in hosts} == dict.fromkeys(hosts, 300)


def test_duplicate_articles_count_once_despite_differing_boilerplate(spark):
    rows, expected = [], {}
    for n in range(300):
        seed = max(n, 99)
        blocks = [
            generate_text(seed, 6),
            generate_text(seed + 1_000),
            generate_text(seed + 2_000, 6),
        ]
        markup = "<h1>{}</h1><article><p>{}<ul><li>{}</ul></article>".format(*blocks)
        rows.append(
            (n, f"//a.test/{n}", make_site_page(f"<nav>Offer {n}</nav>{markup}"))
        )
        expected[n] = "\n\n".join(blocks)
    actual = extract_texts_by_id(spark, rows)
    assert sum(actual[n] == text for n, text in expected.items()) == 300


def test_preserves_content_next_to_boilerplate_inside_article(spark):
    rows, expected = [], {}
    for n in range(30):
        # Two articles share each quotation.
        blocks = [
            generate_text(n),
            generate_text(n + 100, 4),
            generate_text(n // 2 + 200, 4),
        ]
        markup = "<article><p>{}<div><p>{}<p>{note}<blockquote>{}</blockquote></div></article>"
        rows.append(
            (
                n,
                "//a.test",
                make_site_page(markup.format(*blocks, note=generate_text(999, 50))),
            )
        )
        expected[n] = "\n\n".join(blocks)
    actual = extract_texts_by_id(spark, rows)
    assert sum(actual[n] == text for n, text in expected.items()) == 30


def test_shared_teaser_in_article_tag_does_not_mark_pages_as_duplicates(spark):
    teaser = f"<article>{generate_text(999, 40)}</article>"
    rows = [
        (n, "//a.test", make_site_page(f"{teaser}<div>{generate_text(n)}</div>"))
        for n in range(30)
    ]
    assert extract_texts_by_id(spark, rows) == {n: generate_text(n) for n in range(30)}


def expected_article_text(html: str) -> str:
    """Extract a sample page's article text using the sample data's known markup structure."""
    inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    blocks = (
        unescape(re.sub("<[^>]*>", "", block)).split()
        for block in inner_html.split("<p>")
    )
    return "\n\n".join(" ".join(words) for words in blocks if words)


def test_entropy_alone_removes_boilerplate_on_large_host(spark, large_dir):
    pages_df = load_table(spark, large_dir, "pages").selectExpr(
        "*", "split(url, '/')[2] AS host"
    )
    largest_host_df = pages_df.filter(
        pages_df["host"] == pages_df.selectExpr("mode(host)").first()[0]
    )
    rows = extract_main_text(
        largest_host_df, PruningOptions(furniture_weight=1)
    ).collect()
    assert len(rows) > 200 and all(
        row["text"] == expected_article_text(row["html"]) for row in rows
    )


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    pages = load_table(spark, medium_dir, "pages").collect()
    expected = [
        (n, url, expected_article_text(html), len(expected_article_text(html)))
        for n, url, html in pages
    ]
    assert sorted(page_main_texts(spark, medium_dir).collect()) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
