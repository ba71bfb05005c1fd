"""Tests that extraction preserves main text and removes per-host boilerplate. All pages are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import LONG_TEXT, replace_random_words, prose
from tests.support import collect_sorted_rows
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.html_blocks import page_blocks

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<title>t</title><script>a='</p><p>x'</script><!-- <p>y --><style>p{}</style><P>one<p>two",
            ["one", "two"],
        ),
        (
            "<p> a&nbsp;&amp;amp;\n\t&lt;b&gt; <i>c</i>d &#x1F600; 1 < 2<br>e</p>",
            ["a &amp; <b> cd 😀 1 < 2", "e"],
        ),
        (
            '<p title="a > b" data-x=it\'s>kept</p><img alt=">"><p>cut <a href="',
            ["kept", "cut"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>c</footer>",
            ["a"],
        ),
        (
            '<p class="ad">x<p>a<div id="cookieBanner"><div>y</div>z</div><p class="shadow read">b',
            ["a", "b"],
        ),
        (
            '<p hidden>x</p><p style="display: none">y</p><div role="navigation">z</div>a',
            ["a"],
        ),
        (
            "x<article><header><h1>T</h1></header><p>a</p><footer>f</footer></article>y",
            ["T", "a"],
        ),
        (
            '<article><p>a</p></article><div class="comments"><article><p>long reply</p></article></div>',
            ["a"],
        ),
        ('<article class="post tag-social"><h1>T</h1><p>a</p></article>', ["T", "a"]),
        (
            '<form><div class="with-sidebar"><h1>T</h1><p>story<div class="sidebar">s</div></div>',
            ["T", "story"],
        ),
        (
            '<ul><li><a href="/">Home</a><li><a href="/b">More</a></ul><p>see <a href="/">this</a>.',
            ["see this."],
        ),
        ("<table><tr><td class=menu>m<td>a<tr><td>b</table></div></p>", ["a", "b"]),
        (
            "<article><h1>T</h1>a<article>a longer comment</article></article><article>teaser</article>",
            ["T", "a"],
        ),
        (
            "<h1>T</h1><p>the story</p><article>teaser</article><article>another</article>",
            ["T", "the story"],
        ),
        (
            "x<h1>T</h1><article>a<h2>Comments on b</h2><h3>3 Comments</h3>d</article>",
            ["T", "a", "Comments on b"],
        ),
        (
            '<div class="x3ad7f css-ad1234">a</div><div id="ad2">x</div>&#'
            + "9" * 5_000
            + ";",
            ["a", "\ufffd"],
        ),
        ("<nav>only a menu</nav><footer>and a footer</footer>", []),
        (
            "<div>" * 20_000 + "deep" + "<" * 20_000 + "<a " * 20_000,
            ["deep" + "<" * 20_000],
        ),
    ],
    ids=lambda value: str(value)[:30],
)
def test_parses_html_into_text_blocks(html, expected):
    assert page_blocks(html).texts == expected


def extract_texts(table, pages, **kwargs):
    pages_df = table(
        PAGES_SCHEMA,
        *[(page_id, url, html) for page_id, (url, html) in enumerate(pages)],
    )
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df, **kwargs).select("page_id", "text")
        )
    ]


@pytest.mark.parametrize("shard_bytes", [200_000, 2**22])
def test_removes_unmarked_boilerplate_and_keeps_unique_text(table, shard_bytes):
    notice, quote = prose(500, 200), prose(501, 30)
    articles = [
        [prose(seed, 4), prose(seed + 100, 30), *[quote] * (seed % 10 == 0)]
        for seed in range(80)
    ]
    template = "<div>Start</div><div>{} on day {}</div>{}<div>Print this</div>"
    pages = [
        (
            f"https://{'www.' * (seed % 2)}Site.example/{seed}",
            template.format(notice, seed, "<p>".join(["", *blocks])),
        )
        for seed, blocks in enumerate(articles)
    ]
    other_host_page = ("https://other.example/", f"<p>{notice}")
    assert extract_texts(table, [*pages, other_host_page], shard_bytes=shard_bytes) == [
        *map("\n".join, articles),
        notice,
    ]


def test_removes_unique_text_outside_headline_container(table):
    article = f"<div><div><h1>T</h1></div><div>{prose(2)}</div><p>end</div>"
    html = f"<div>{prose(1, 9)}</div>{article}<div>{prose(3, 20)}</div>"
    assert extract_texts(table, [("http://a.example", html)]) == [f"T\n{prose(2)}\nend"]


def test_prefers_short_article_over_long_unmarked_comments(table):
    articles = [[prose(seed, 3), prose(seed + 100, 5 + 50 * seed)] for seed in range(8)]
    template = "<div><div><h1>{}</h1><p>{}</div><div><p>{}</div></div>"
    pages = [
        ("http://a.example", template.format(*blocks, prose(n + 200, 500)))
        for n, blocks in enumerate(articles)
    ]
    assert extract_texts(table, pages) == list(map("\n".join, articles))


def test_article_includes_sibling_sections_with_same_class(table):
    sections = f"<div class=s><h1>T</h1><p>{prose(1, 200)}</div><div class=s><div>{prose(2)}</div></div>"
    html = f"<div>{sections}<div class=t>{prose(3)}</div></div>"
    assert extract_texts(table, [("http://a.example", html)]) == [
        f"T\n{prose(1, 200)}\n{prose(2)}"
    ]


def test_removes_small_container_with_boilerplate_heading(table):
    template = "<h1>{}</h1><div><p>Teilen<p>{}<section><h4>Anzeige</h4><div>{}</div></section><p>{}</div>"
    articles = [
        [prose(4 * seed + position, 20) for position in range(4)] for seed in range(5)
    ]
    actual = extract_texts(
        table, [("http://a.example", template.format(*blocks)) for blocks in articles]
    )
    assert actual == [
        "\n".join([title, start, end]) for title, start, _, end in articles
    ]


def test_keeps_text_of_duplicate_and_near_duplicate_articles(table):
    variants = [replace_random_words(prose(1, 300), seed, 1) for seed in range(8)]
    pages = [
        (f"http://a.example/{i}", f"<article>{text}</article>")
        for i, text in enumerate(variants)
    ]
    pages += [(f"http://b.example/{i}", f"<p>{prose(2)}") for i in range(8)]
    assert extract_texts(table, pages) == variants + [prose(2)] * 8


def test_removes_text_repeated_in_every_article(table):
    pages = [
        (
            f"http://a.example/{seed}",
            f"<article><p>{prose(seed)}<p>Tell a friend</article>",
        )
        for seed in range(6)
    ]
    assert extract_texts(table, pages) == [prose(seed) for seed in range(6)]


@pytest.mark.parametrize("shard_bytes", [40_000, 2**22])
def test_block_frequencies_are_computed_per_host_across_shards(table, shard_bytes):
    notice = prose(500, 20)
    passage = prose(501, 20)
    line = prose(502, 10)
    main_blocks = [[prose(seed), *[passage] * (seed >= 26)] for seed in range(40)]
    pages = [
        ("http://a.example", "<p>".join([*blocks, *[notice] * (seed < 18)]))
        for seed, blocks in enumerate(main_blocks)
    ]
    pages += pages[-1:] * 20
    pages += [
        (
            "http://b.example",
            f"<article><p>{prose(seed)}<p>{line * (seed < 34)}</article>",
        )
        for seed in range(40)
    ]
    articles = [[prose(seed, 3), prose(seed + 100, 5 + 50 * seed)] for seed in range(8)]
    template = "<div><div><h1>{}</h1><p>{}</div><div><p>{}</div></div>"
    pages += [
        ("http://c.example", template.format(*blocks, prose(seed + 200, 500)))
        for seed, blocks in enumerate(articles)
    ]
    expected = [
        *map("\n".join, main_blocks + main_blocks[-1:] * 20),
        *map(prose, range(40)),
        *map("\n".join, articles),
    ]
    assert extract_texts(table, pages, shard_bytes=shard_bytes) == expected


@pytest.mark.parametrize("shard_bytes", [200_000, 2**22])
def test_removes_boilerplate_per_site_section(table, shard_bytes):
    sections = [
        (100, "", "<article><p>{}<p>{}</article>"),
        (12, "", "<html lang=fr><article><p>{}<p>{}</article>"),
        (12, "", "<html lang=de><article><p>{}<p>{}</article>"),
        (12, "sport/", "<article><p>{}<p>{}</article>"),
        (12, "", "<article class=recipe><p>{}<p>{}</article>"),
        (12, "", "<div><p>{}<p>{}</div>"),
    ]
    pages = []
    for i, (num_pages, path_prefix, template) in enumerate(sections):
        for seed in range(len(pages), len(pages) + num_pages):
            pages.append(
                (
                    f"http://a.example/{path_prefix}{seed}",
                    template.format(prose(seed), prose(900 + i, 15)),
                )
            )
    near_duplicates = [
        replace_random_words(prose(800, 300), seed, 1) for seed in range(12)
    ]
    expected = [*map(prose, range(len(pages))), *near_duplicates]
    pages += [("http://a.example/archive/1", f"<p>{text}") for text in near_duplicates]
    assert extract_texts(table, pages, shard_bytes=shard_bytes) == expected


def test_edge_case_pages(table):
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "::", "<p>a"),
        (3, "u", f"<p>{LONG_TEXT}"),
        *[(4, "u", "😀")] * 2,
    ]
    pages = table(PAGES_SCHEMA, *rows).withColumns(
        {name: lit(0) for name in ("id", "host", "shard", "text", "texts")}
    )
    assert collect_sorted_rows(extract_main_text(pages)) == [
        (None, "::", "a", 1),
        (1, None, "", 0),
        (2, "", "", 0),
        (3, "u", LONG_TEXT, len(LONG_TEXT)),
        *[(4, "u", "😀", 1)] * 2,
    ]
    assert extract_main_text(table(PAGES_SCHEMA)).isEmpty()
