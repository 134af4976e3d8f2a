"""Tests for text extraction on synthetic page templates, mostly with non-semantic class names."""

import random

import pytest

from stallbook.llm.extraction import extract_main_text, find_host_boilerplate
from tests.llm.corpora import prose

PAGES_PER_HOST = 30
SCHEMA = "page_id long, url string, html string"

STATIC_FRAGMENTS = {
    "menu": "<div class=m>"
    + "".join(f"<a href=/{n}>Page {n}</a> " for n in range(6))
    + "</div>",
    "notice": f"<div class=n><p>{prose(7, 40)}</div>",
    "terms": "<div class=t>"
    + "".join(f"<p>{prose(n, 90)}" for n in range(10, 18))
    + "</div>",
    "foot": f"<div class=f><p>{prose(8, 25)}</div>",
}
TEMPLATES = {
    "comments-beside": "{menu}{notice}<div class=w><div class=b>{h1}{text}</div>{thread}</div>",
    "untitled": "{menu}{notice}<div class=w><div class=b>{text}</div>{thread}</div>{foot}",
    "comments-within": "{menu}<div class=b>{h1}{text}{thread}</div>{foot}",
    "comments-in-article": "{menu}<article>{h1}<div class=b>{text}</div>{thread}</article>{foot}",
    "notice-within": "{menu}<div class=b>{h1}{lead}{notice}{rest}</div>{foot}",
    "long-terms": "{menu}{terms}<div class=b>{text}</div>{foot}",
    "no-container": "{menu}{notice}{h1}{text}{foot}",
    "divs-as-paragraphs": "{menu}{notice}<div class=b>{h1}{divs}</div>{thread}{foot}",
    "two-parts": "<div class=w>{h1}<div class=b>{lead}</div>{notice}<div class=b>{rest}</div>",
    "table": "<table><tr><td>{menu}<tr><td>{notice}<td>{h1}{text}<tr><td>{foot}</table>",
    "share-bar": "{menu}<div class=w>{h1}<div class=share>Share</div><div class=b>{text}</div>",
    "site-name": "<h1>Site</h1>{menu}<div class=w>{h2}<div class=b>{text}</div></div>{foot}",
    "name-and-menu": "<div class=w><h2>Site</h2><nav>Home</nav><div class=b>{text}</div></div>",
    "header-in-main": "<header><h1>Site</h1></header><main><header>{h1}</header>{text}</main>",
    "post-header": "<div class=x><div class=post-header>{h1}Today</div><div class=y>{text}</div>",
    "bare-divs": "<div>{menu}</div><div>{h1}{text}</div><div>{thread}</div><div>Imprint</div>",
}


def render_paragraphs(texts: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def render_page(template: str, page_id: int) -> tuple[str, str]:
    """Return a page's HTML and expected article text. All articles end with the same paragraph."""
    rng = random.Random(page_id)
    seed = 100 * (page_id + 1)
    title = prose(seed, 6)
    texts = [prose(seed + n, rng.randint(15, 80)) for n in range(1, rng.randint(3, 8))]
    texts.append(prose(9, 20))
    comments = [
        prose(seed + 50 + n, rng.randint(10, 90))
        for n in range(rng.choice([0, 1, 3, 9]))
    ]
    thread = "".join(
        f"<div class=r><b>reader {n}</b><p>{c}</div>" for n, c in enumerate(comments)
    )
    markup = template.format(
        h1=f"<h1>{title}</h1>",
        h2=f"<h2>\n  <span>{title}</span></h2>",
        text=render_paragraphs(texts),
        lead=render_paragraphs(texts[:1]),
        rest=render_paragraphs(texts[1:]),
        divs="".join(f"<div class=p>{text}</div>" for text in texts),
        thread=f"<div class=q>{thread}</div>",
        **STATIC_FRAGMENTS,
    )
    return markup, "\n\n".join([title] * ("{h" in template) + texts)


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    rows = [
        (page_id, f"//{name}.example/{page_id}", render_page(template, page_id)[0])
        for name, template in TEMPLATES.items()
        for page_id in range(PAGES_PER_HOST)
    ]
    extracted_df = extract_main_text(spark.createDataFrame(rows, SCHEMA))
    return dict(extracted_df.select("url", "text").collect())


@pytest.mark.parametrize("name", TEMPLATES)
def test_extracts_exact_article_text_from_every_page(extracted, name):
    for page_id in range(PAGES_PER_HOST):
        assert (
            extracted[f"//{name}.example/{page_id}"]
            == render_page(TEMPLATES[name], page_id)[1]
        )


def test_duplicate_articles_are_not_flagged_as_boilerplate(spark):
    markup, _ = render_page(TEMPLATES["share-bar"], 1)
    rows = [
        (n, "//a.example", f"{markup}<div class=s>{prose(n, 10)}</div>")
        for n in range(20)
    ]
    assert find_host_boilerplate(spark.createDataFrame(rows, SCHEMA)).isEmpty()


def test_preserves_article_sharing_dom_path_with_boilerplate(spark):
    rows = [
        (n, "//a.example", render_page(TEMPLATES["untitled"], n)[0]) for n in range(20)
    ]
    rows.append((20, "//a.example", f"<div class=n><p>{prose(1)}</div>"))
    extracted_df = extract_main_text(spark.createDataFrame(rows, SCHEMA))
    assert extracted_df.filter("page_id = 20").first().text == prose(1)
