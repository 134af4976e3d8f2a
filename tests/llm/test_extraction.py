"""Tests for main-text extraction, per page and by host consensus. All pages are synthetic."""

import random

import pytest

from stallbook.llm.extraction import extract_main_text, find_consensus_paths
from tests.llm.corpora import prose, with_conflicting_columns

HTML_WITH_BOILERPLATE = """<!DOCTYPE html><html><head><title>Site</title><style>p {}</style></head>
<body class="has-sidebar"><div class="cookieNotice">We use cookies.</div>
<header><h1>Site name</h1></header><nav><a href="/">Home</a></nav>
<form><div class="sidebar-layout"><main><article class="post tag-ads">
  <header><h1>A &amp; B</h1><p>Posted today</p></header>
  <p>One  <b>bo</b>ld
     word&#33;<br>Next <a href="/x" title="a>b">line</a>.<p>Unclosed &lt;p&gt; 1 < 2
  <script>document.write("</p>")</script><!-- <p>hidden</p> -->
  <div class="ad-slot">Buy now</div><p style="display: none">Unseen</p>
  <section><h2 id="related-work">Related work</h2><ul><li>First<li>Second</ul></section>
  <ul><li><a href="/1">Another story</a><li><a href="/2">And another</a></ul>
  <form><label>Subscribe</label><input></form>
  <section id="comments"><article><p>What a long comment this is, longer than the rest of the
  page put together, and it goes on and on and on and on and on and on.</p></article></section>
</article></main><aside>More</aside></div></form><footer>&copy; Site</footer>"""


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def make_post_html(post_id: int, article_words: int, comment_words: int) -> str:
    return (
        f'<div class="w"><div class="e{post_id} x"><p>{prose(post_id, article_words)}</p></div>'
        f'<div class="k"><p>{prose(-post_id - 1, comment_words)}</p></div></div>'
    )


def test_extracts_main_text_without_host_consensus(spark):
    cases = {
        HTML_WITH_BOILERPLATE: "A & B\n\nOne bold word! Next line.\n\nUnclosed <p> 1 < 2\n\nRelated work"
        "\n\nFirst\n\nSecond",
        "plain text<br> <br>and more": "plain text\n\nand more",
        "<table><tr><td><a href=/>Home</a><td>Some text<p>More</table>": "Some text\n\nMore",
        '<div class="t">First part</div><div class="t">Then</div>': "First part\n\nThen",
        "<div><b>Bold<p>still</b> one block": "Bold\n\nstill one block",
        "<p>Cut off <a href='": "Cut off",
        f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;": "\ufffd A",
        f"<div id=a><h1>Hi</h1><p>{prose(1, 20)}</div><div id=b><p>{prose(2, 50)}</div>": (
            f"Hi\n\n{prose(1, 20)}"
        ),
        "<h1>A <i>title</i></h1><div id=a>The text below it.</div><div id=b>More</div>": (
            "A title\n\nThe text below it."
        ),
        "<form><div class=sidebar-wrap><div><h1>Hi</h1>Text</div></div></form>": "Hi\n\nText",
        "<article><h1>Hi</h1>Text<article>First!</article></article>": "Hi\n\nText",
        "<article><h2>Hi</h2>Text<div><article>First!</article></div></article>": "Hi\n\nText",
        "<article><header><h2>Hi</h2>Today</header>Text</article>": "Hi\n\nText",
        "<p>See <a href=a>the first report</a> or <a href=b>the next</a> or <a href=c>both</a>": (
            "See the first report or the next or both"
        ),
        "<p>Text<p>Tags: <a href=a>travel</a>, <a href=b>baking</a>, <a href=c>maps</a>": "Text",
        "<div class=commentary>Text<p class=commentbox>No<p id=sidenav>No<p class=adbox>No": "Text",
        "<div class=x>A longer side remark</div><div role=main>The article</div>": "The article",
        "<script src=x /><svg><title/></svg><p>Text": "Text",
        "<div class=sidebar-right><article>Some text</article><aside>No</aside>": "Some text",
        "<form><div class=content>Some text</div></form>": "Some text",
        "<article class='post comments-open'>Some text</article>": "Some text",
        "<div id=comments><article>Only a comment</article></div>": "",
        "<nav>Only a menu</nav>": "",
        "<div>" * 50_000 + "deep": "deep",
    }
    result_df = extract_main_text(
        make_pages_df(spark, [(i, None, html) for i, html in enumerate(cases)])
    )
    assert [row.text for row in result_df.orderBy("page_id").collect()] == list(
        cases.values()
    )


def test_host_consensus_selects_article_over_longer_comments(spark):
    rows = [
        (i, f"https://www.Example.org:8080/{i}", make_post_html(i, 100, 10))
        for i in range(8)
    ]
    comment_heavy_html = make_post_html(8, 10, 100)
    rows += [
        (8, "http://example.org/8", comment_heavy_html),
        (9, "http://lone.org", comment_heavy_html),
    ]
    rows += [(10, "http://example.org/about", "<main>About us</main>")]
    rows += [(11, "http://example.org/empty", make_post_html(11, 0, 10))]
    pages_df = make_pages_df(spark, rows)
    assert list(map(tuple, find_consensus_paths(pages_df).collect())) == [
        ("example.org", [("body>div.w>div.e#.x", "e0 x")])
    ]
    actual = extract_main_text(pages_df).orderBy("page_id").collect()
    assert [(row.text, row.by_consensus) for row in actual[8:]] == [
        (prose(8, 10), True),
        (prose(-9, 100), False),
        ("About us", False),
        ("", True),
    ]


def test_distinguishes_containers_by_numeric_class_suffix(spark):
    sizes = [(50, 10)] * 4 + [(10, 50)]
    markup = [
        f"<div class=c1>{prose(1, a)}</div><div class=c2>{prose(2, b)}"
        for a, b in sizes
    ]
    result_df = extract_main_text(
        make_pages_df(spark, [(i, "a.org/x", html) for i, html in enumerate(markup)])
    )
    assert [row.text for row in sorted(result_df.collect())] == [
        prose(1, a) for a, _ in sizes
    ]


def test_handles_edge_case_rows(spark):
    blocks = [prose(seed, 20) for seed in range(5000)]
    long_html = "<article>" + "".join(f"<p>{block}" for block in blocks)
    rows = [
        (1, "//a.org", None),
        (2, None, ""),
        (None, "?", "<p>x"),
        (3, "//a.org", long_html),
    ]
    actual = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, rows + rows))
    ).collect()
    expected = [(0, "x"), (1, ""), (2, ""), (3, "\n\n".join(blocks))]
    assert sorted((row.page_id or 0, row.text) for row in actual) == sorted(
        expected * 2
    )


def test_handles_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_rejects_zero_min_share(spark):
    with pytest.raises(ValueError, match="min_share"):
        find_consensus_paths(make_pages_df(spark, []), min_share=0)


def test_preserves_word_order_in_malformed_html(spark):
    tags = "div p a b li td h1 h2 main article header nav form section table script svg".split()
    attributes = [
        "",
        " class=x",
        " id=post",
        " class=sidebar",
        " class=post-header",
        " href=x",
        "/",
    ]

    def make_malformed_html(seed: int) -> str:
        rng = random.Random(seed)
        return "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}{rng.choice(attributes)}> {number} "
            for number in range(rng.randint(1, 40))
        )

    rows = [
        (seed, f"//h{seed % 200}.example", make_malformed_html(seed))
        for seed in range(2000)
    ]
    actual = extract_main_text(make_pages_df(spark, rows)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        numbers = list(map(int, row.text.split()))
        assert numbers == sorted(set(numbers))
