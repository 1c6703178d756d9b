"""Tests for main-text extraction. All sites and pages are synthetic."""

import html
import random
import re

import pytest

from molinete.llm import queries
from molinete.llm.extraction import MainTextExtractor
from molinete.llm.layout import extract_blocks
from molinete.llm.zones import Zone
from tests.llm.corpus import generate_text, with_extra_columns
from tests.support.lakes import read_rows
from tests.support.rows import assert_same_rows, frame, get_physical_plan

PAGES_SCHEMA = "page_id bigint, url string, html string"
COOKIE_NOTICE = "This site stores small files on your device to count visits"


def generate_non_semantic_pages(rng, host, n_pages):
    """Yield (URL, HTML, expected article text) for pages without semantic markup."""
    ads = [generate_text(rng, 9) for _ in range(5)]
    slogan = generate_text(rng, 12)
    for i in range(n_pages):
        title = generate_text(rng, 4)
        first = generate_text(rng, 40)
        last = generate_text(rng, 30)
        quote = slogan if i % 10 == 0 else generate_text(rng, 12)
        page = (
            f'<div class="a{i}">This is {host}</div><div class="b">{ads[i % 5]}</div>'
            f'<div class="c"><h2>{title}</h2><p>{first}<p>Advertisement<p>{quote}</p>'
            f"<p>{last} {COOKIE_NOTICE}</p></div><div>{COOKIE_NOTICE}, page {i}</div>"
        )
        yield f"https://{host}/{i}", page, f"{title} {first} {quote} {last}"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;lt; b&nbsp;\n c<p>d<br>e</p>", "a &lt; b c d e"),
        ("un<b>brok</b>en<!-- <p>x --> 1 < 2 <i title='>'>y", "unbroken 1 < 2 y"),
        ("<title>t</title><script>'</p>'</SCRIPT ><style>p{}</style>x<script>y", "x"),
        (
            "<nav>m</nav>out<article><header><h1>T</h1>by</header>x<aside>s</aside></article>",
            "T x",
        ),
        (
            "<main>x<div class='post-comments'><article>no</article></div></main><footer>f",
            "x",
        ),
        (
            "<form><h1>T</h1>wrapped<form>field</form><p hidden>h<p>z</form>",
            "T wrapped z",
        ),
        ("<div class='has-sidebar'>x</div><ul><li><a>one</a><li><a>two</a></ul>", "x"),
        (
            "<div><h1>T</h1><p>story</div><div><div><p>Nice!</div></div><div><p>end",
            "T story end",
        ),
        (
            "<div id=siteFooter>f</div><h1>T</h1><p>a story<article>x</article>",
            "T a story x",
        ),
        ("&#" + "9" * 5000 + ";&#x41;", "�A"),
        ("<div>" * 30_000 + "deep" + "</span>" * 30_000 + "<a b='" * 30_000, "deep"),
    ],
    ids=range(11),
)
def test_extracts_content_using_markup_only(page, text):
    assert (
        " ".join(
            block.text for block in extract_blocks(page) if block.zone != Zone.FURNITURE
        )
        == text
    )


@pytest.mark.parametrize(
    "part_pages", [1000, 50], ids=["whole_hosts", "hosts_in_parts"]
)
def test_removes_host_boilerplate_and_keeps_unique_text(part_pages):
    rng = random.Random(1)
    pages = [
        *generate_non_semantic_pages(rng, "big.example", 400),
        *generate_non_semantic_pages(rng, "small.example", 20),
    ]
    pages_df = frame(
        PAGES_SCHEMA, [(i, url, page) for i, (url, page, _) in enumerate(pages)]
    )
    texts = MainTextExtractor(part_pages=part_pages).extract(pages_df)
    expected = [(i, url, text) for i, (url, _, text) in enumerate(pages)]
    assert sorted(map(tuple, texts.collect())) == expected
    assert "ReusedExchange" in get_physical_plan(texts)


@pytest.mark.parametrize("part_pages", [1000, 128, 3])
def test_extracted_text_is_independent_of_partition_size(part_pages):
    rng = random.Random(3)
    ads, quote, cases = (
        [generate_text(rng, 9) for _ in range(150)],
        generate_text(rng, 12),
        [],
    )
    for i in range(600):
        story = f"a{i} {generate_text(rng, 40)} z{i}"
        page = f'<div class="b">{ads[i % 150]}</div><div class="c"><p>{story}</div>'
        cases.append(("//adverts.example", page, story))
    for i in range(40):
        story = f"a{i} {generate_text(rng, 40)} z{i}"
        at_threshold, below_threshold = (
            COOKIE_NOTICE * (i < n_pages) for n_pages in (32, 31)
        )
        cases.append(("//at.example", f"<article><p>{story}<p>{at_threshold}", story))
        cases.append(
            (
                "//below.example",
                f"<article><p>{story}<p>{below_threshold}",
                f"{story} {below_threshold}",
            )
        )
        text, n_copies = (story, 1) if i else (f"{quote} {story}", 200)
        cases += [("//copies.example", f"<p>{text}<p>{COOKIE_NOTICE}", text)] * n_copies
    pages_df = frame(
        PAGES_SCHEMA, [(i, url, page) for i, (url, page, _) in enumerate(cases)]
    )
    texts = MainTextExtractor(part_pages=part_pages).extract(pages_df).collect()
    assert len(texts) == len(cases)
    assert sum(row.text != cases[row.page_id][2].strip() for row in texts) == 0


def test_preserves_text_for_duplicates_cross_host_repeats_and_edge_cases():
    rng = random.Random(2)
    story = generate_text(rng, 60)
    long_text = generate_text(rng, 100_000)
    cases = [
        *[(1, "http://copies.example/a", f"<p>{story}", story)] * 5,
        *[
            (n, f"http://{n}.example", f"<p>{story} {n}", f"{story} {n}")
            for n in range(2, 6)
        ],
        *[(n, None, f"<p>{story} {n}", f"{story} {n}") for n in range(6, 10)],
        *[
            (n, "//edits.example", f"<article>{story} {n}", f"{story} {n}")
            for n in range(10, 14)
        ],
        (None, "no url", long_text, long_text),
        (20, "http://copies.example/b", None, ""),
        (21, "", "<nav>only a menu</nav>", ""),
    ]
    pages_df = with_extra_columns(
        frame(PAGES_SCHEMA, [case[:3] for case in cases]), "text", "host", "part"
    )
    expected = [(page_id, url, text) for page_id, url, _, text in cases]
    assert_same_rows(MainTextExtractor().extract(pages_df), expected)
    assert MainTextExtractor().extract(frame(PAGES_SCHEMA, [])).collect() == []


def test_main_text_matches_article_for_every_page(spark, medium_lake):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    expected = map(build_expected_row, read_rows(medium_lake, "pages"))
    assert_same_rows(queries.main_texts(spark, medium_lake), expected)
