"""Tests for main-text extraction on the sample dataset and on synthetic pages with varied layouts."""

import html
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from firmsift.llm import queries
from firmsift.llm.dom import build_tree
from firmsift.llm.main_text import extract_main_text, compute_densities
from tests.llm.plain import generate_sentence
from tests.llm.support import with_clashing_columns

A, B, C, D = (generate_sentence(seed, 40) for seed in range(4))
NOISE = generate_sentence(9, 25)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(8))
    + "</ul>"
)
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
STORY = f"<h1>Title</h1>{BODY}"
REMARKS = "".join(
    f'<div><a href="/u{seed}">user {seed}</a><p>{generate_sentence(seed, 30)}</p></div>'
    for seed in range(20, 26)
)

# Case name -> (page HTML, expected article text blocks).
PAGE_CASES = {
    "null": (None, []),
    "empty": ("", []),
    "only furniture": (
        f"<title>T</title><nav>{LINKS}</nav><footer>{NOISE}</footer><form><p>Sign in</form>",
        [],
    ),
    "bare text": (" a \n b ", ["a b"]),
    "semantic": (
        f"<header><h1>Site</h1><p>{NOISE}</header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header>"
        f"<section><p>{A}<p>{B}</section><aside>{NOISE}</aside><section><p>Short.</section><footer>Tags</footer>"
        f"</article><section id=comments><article>{REMARKS}</article></section></main>",
        ["Title", A, B, "Short."],
    ),
    "named boxes": (
        f'<div class="cookie-banner">{NOISE}</div><div class="layout has-sidebar"><div class=post>{STORY}'
        f'<div class="inlineAd">{NOISE}</div><p hidden>x<p>{D}</div><div id=sidebar><p>{NOISE * 9}</div></div>',
        ["Title", A, B, C, D],
    ),
    "nameless boxes": (
        f"<div>{LINKS}</div><div>{NOISE}</div><div><div>{STORY}<div>{LINKS}</div></div><div>{LINKS}<p>{NOISE}</div>"
        f"</div><div>© 2026 <a href=/>Home</a></div>",
        ["Title", A, B, C],
    ),
    "nameless remarks": (
        f"<div>{LINKS}</div><div>{STORY}</div><div>{REMARKS}</div>",
        ["Title", A, B, C],
    ),
    "short article": (
        f"<article><h1>News</h1><p>In brief.</article><div>{REMARKS}</div>",
        ["News", "In brief."],
    ),
    "nameless notice": (
        f"<div>{LINKS}</div><div><p>{NOISE * 4}</div><div>{STORY}</div>",
        ["Title", A, B, C],
    ),
    "columns": (
        f"<div><p>{A}<p>{B}</div><div>{LINKS}</div><div><p>{C}<p>{D}</div><div>Imprint</div>",
        [A, B, C, D],
    ),
    "two parts": (
        f"<div>{LINKS}</div><div><h1>Title</h1><div class=part><p>{A}<p>{B}</div><div>{LINKS}</div>"
        f"<div class=part><p>{C}</div></div>",
        ["Title", A, B, C],
    ),
    "table and breaks": (
        f"<table><tr><td>{LINKS}<td>{A}<br>{B}<br> <br>{C}<tr><td><a href=/a>Imprint</a> | <a href=/b>Help</a></table>",
        [f"{A} {B}", C],
    ),
    "form around all": (
        f"<form><nav>{LINKS}</nav><div>{STORY}</div></form>",
        ["Title", A, B, C],
    ),
    "markup inside": (
        "<ARTICLE><p>a<b>b</b> <a href=/x>c</a>&nbsp;&amp;lt; &#233;&#x41;&hellip;<!-- no --><script>x='</p>'</script>"
        f"<ul><li>{A}<li>one<ul><li>two</ul></ul><blockquote>1 < 2</blockquote><pre>x\n  y</pre>tail<p><a href=/y>link",
        ["ab c &lt; éA…", A, "one", "two", "1 < 2", "x y", "tail", "link"],
    ),
    "open for comments": (
        f'<div>{NOISE}</div><div class="post comments-open"><h2>T</h2>{BODY}</div>',
        ["T", A, B, C],
    ),
    "filed under social": (
        f'<article class="story section-social"><h2>T</h2>{BODY}</article>',
        ["T", A, B, C],
    ),
    "named like furniture": (
        f"<div>{LINKS}</div><div class=promo><h2>T</h2>{BODY}</div>",
        ["T", A, B, C],
    ),
    "page builder": (
        f"<div><h1>Title</h1><div class=widget-box>{BODY}</div><div class=widget-box><p>{D}</div>",
        ["Title", A, B, C, D],
    ),
    "own sections and spans": (
        f"<article>{STORY}<section id=discussion><p>A <span class='side-effect ad'>mild</span> rash.</section>"
        "<div class=social>Follow us</div></article>",
        ["Title", A, B, C, "A mild rash."],
    ),
    "sources": (
        f"<article>{STORY}{LINKS}</article>",
        ["Title", A, B, C, *(f"Section {n}" for n in range(8))],
    ),
    "title beside the body": (
        f"<header><h1>Site</h1></header><div class=post-header><h1>Title</h1></div><div class=post-body>{BODY}</div>",
        ["Title", A, B, C],
    ),
    "teaser": (f"<div>{BODY}</div><div><article><p>{D}</p></article></div>", [A, B, C]),
    "comments in German": (
        f"<article>{STORY}<div class=kommentare><p>{D}<p>{NOISE}</div>",
        ["Title", A, B, C],
    ),
    "nameless remarks inside": (
        f"<article>{STORY}<div><h2>Readers</h2>{REMARKS}</div>",
        ["Title", A, B, C],
    ),
    "tie": (
        "<div><h1>One</h1><p>aaa aaa</div><div><h1>Two</h1><p>bbb bbb</div>",
        ["One", "aaa aaa"],
    ),
    "huge number": ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    "deep": ("<div>" * 20_000 + A, [A]),
    "long": (f"<nav>{LINKS}</nav><div>" + f"<p><b>{A}<br>" * 20_000, [A] * 20_000),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = spark.createDataFrame(
        [(name, page, "old") for name, (page, _) in PAGE_CASES.items()],
        ["name", "html", "text"],
    )
    return dict(
        extract_main_text(with_clashing_columns(pages_df))
        .select("name", "text")
        .collect()
    )


@pytest.mark.parametrize("name", PAGE_CASES)
def test_extracts_only_article_text(extracted, name):
    assert extracted[name] == "\n\n".join(PAGE_CASES[name][1])


def test_main_text_matches_article_element_on_sample(spark, sample):
    def build_expected_row(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        return page["page_id"], page["url"], text, len(text)

    actual = queries.page_main_texts(spark, sample.folder).collect()
    assert sorted(actual) == sorted(map(build_expected_row, sample.tables["pages"]))


def test_extracts_articles_without_class_names_or_semantic_tags(spark, sample):
    [pages_df] = sample.read(spark, "pages")
    stripped_df = pages_df.withColumn(
        "html",
        F.regexp_replace(
            "html", r'(?<=<|</)(article|nav|footer|div class="\w+")', "div"
        ),
    )
    expected, actual = (
        dict(extract_main_text(df).select("page_id", "text").collect())
        for df in (pages_df, stripped_df)
    )
    assert sum(
        expected[page_id] == actual[page_id] for page_id in expected
    ) >= 0.98 * len(expected)


@pytest.mark.parametrize("seed", range(20))
def test_densities_and_sums_match_recursive_reference_on_random_trees(seed):
    def count_chars_and_tags(node):
        if isinstance(node, str):
            return len(node), 0, 0, 0
        chars, link_chars, tags, link_tags = map(
            sum, zip((0, 0, 0, 0), *map(count_chars_and_tags, node.children))
        )
        return (
            chars,
            chars if node.tag == "a" else link_chars,
            tags + 1,
            link_tags + (node.tag == "a"),
        )

    def compute_density(node):
        c, lc, t, lt = count_chars_and_tags(node)
        t = max(t - 1, 1)
        lt = max(lt - (getattr(node, "tag", "") == "a"), 1)
        base = math.log(
            c / max(c - lc, 1) * lc
            + max(max(page_counts[1], 1) / page_counts[0] * c, 1)
            + math.e
        )
        return c and c / t * math.log(c / max(lc, 1) * t / lt, base)

    rng = random.Random(seed)
    tags = ["div", "div", "p", "b", "a href=x", "/div", "/div", "/p", "/a"]
    elements = build_tree(
        [
            rng.choice(tags) if n % 2 else "x" * rng.choice([0, 5, 90])
            for n in range(161)
        ]
    )
    page_counts = count_chars_and_tags(elements[0])
    for element, actual in compute_densities(elements).items():
        own_text = "".join(
            child for child in element.children if isinstance(child, str)
        )
        children = [
            own_text,
            *(child for child in element.children if not isinstance(child, str)),
        ]
        assert (actual.composite, actual.children_sum) == pytest.approx(
            (compute_density(element), sum(map(compute_density, children)))
        )


def test_handles_duplicate_pages_and_empty_input(spark):
    pages_df = spark.createDataFrame([("<p>a",)] * 2, "html string")
    assert [row.text for row in extract_main_text(pages_df).collect()] == ["a", "a"]
    assert extract_main_text(pages_df.filter("html = ''")).collect() == []
