"""Tests for main text extraction. All pages are synthetic."""

import html
import math
import random
import re
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from creditloom.llm.html_tree import parse_page
from creditloom.llm.main_text import (
    find_content_roots,
    extract_main_text,
    main_text,
    compute_densities,
)
from creditloom.llm.queries import extract_page_texts
from creditloom.sources.tables import read_table
from tests.llm.support import collect_ordered

PROSE = "The harbour was closed for a week after the storm, and the boats stayed at their moorings"
MENU = "".join(
    f'<div><a href="/{name}">{name}</a></div>'
    for name in ("Home", "News", "Sport", "Weather", "Contact")
)
ARTICLE_HTML = f"<h2>Storm</h2><p>{PROSE} one.</p><p>{PROSE} <a href=x>two</a>.</p><p>Short.</p><p>{PROSE} three.</p>"
ARTICLE_TEXT = f"Storm\n{PROSE} one.\n{PROSE} two.\nShort.\n{PROSE} three."


def test_density_finds_article_in_plain_divs():
    footer = "<div>© <a>Imprint</a> <a>Terms</a></div>"
    page = f"<body><div>{MENU}</div><div><div>{ARTICLE_HTML}</div><div>{MENU}</div></div>{footer}"
    assert main_text(page) == ARTICLE_TEXT


def test_second_dense_block_passes_threshold():
    second = f"<div><p>{PROSE} four.</p><p>{PROSE} five.</p></div>"
    page = f"<div>{MENU}</div><div>{ARTICLE_HTML}</div><div>{MENU}</div>{second}<div>{MENU}</div>"
    assert main_text(page) == f"{ARTICLE_TEXT}\n{PROSE} four.\n{PROSE} five."


def test_keeps_content_next_to_teaser_article():
    page = f"<div>{MENU}</div><article><h1>Title</h1><p>Teaser.</p></article><div>{ARTICLE_HTML}</div><div>{MENU}</div>"
    assert main_text(page) == f"Title\nTeaser.\n{ARTICLE_TEXT}"


def test_keeps_all_sibling_articles_in_full():
    second = f"<article><h2>Later</h2><div><p>{PROSE} four.</p><p>{PROSE} five.</p></div></article>"
    page = f"<div>{MENU}</div><article>{ARTICLE_HTML}</article><div>{MENU}</div>{second}<div>{MENU}</div>"
    assert main_text(page) == f"{ARTICLE_TEXT}\nLater\n{PROSE} four.\n{PROSE} five."


def test_removes_marked_boilerplate_regardless_of_density():
    boilerplate = f"""<header><h1>Site</h1></header><div class="cookie-notice">{PROSE * 9}</div><aside>{PROSE * 9}</aside>
        <section id="comments"><article><p>{PROSE * 9}</p></article></section><form><p>{PROSE}</p></form>"""
    noise = '<script>var end = "</p>";</script><div class="ad">Buy</div><p hidden>No</p><!-- <p>no</p> -->'
    article = f"<article><header><h1>Title</h1></header>{noise}<p>Tiny.</article>"
    assert (
        main_text(
            f'{boilerplate}<div class="has-sidebar">{article}</div><footer>{PROSE}</footer>'
        )
        == "Title\nTiny."
    )


@pytest.mark.parametrize(
    "names",
    ["page has-sidebar", "layout--with-nav", "noComments", "tag-social category-ads"],
)
def test_wrapper_with_modifier_class_is_not_boilerplate(names):
    assert (
        main_text(f'<div>{MENU}</div><div class="{names}">{ARTICLE_HTML}</div>')
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "names",
    ["cookieNotice", "GDPRBanner", "SIDEBAR", "no-print comments", "menu-with-icons"],
)
def test_detects_boilerplate_classes_in_any_naming_style(names):
    notice = f"<p>{PROSE * 9}</p>" * 3
    assert (
        main_text(
            f'<div>{MENU}</div><div>{ARTICLE_HTML}</div><div class="{names}">{notice}</div>'
        )
        == ARTICLE_TEXT
    )


def test_form_enclosing_article_is_treated_as_wrapper():
    page = f"<form><nav>{MENU}</nav><article>{ARTICLE_HTML}</article><footer>{PROSE}</footer></form>"
    assert main_text(page) == ARTICLE_TEXT
    assert main_text(f"<form><p>{PROSE}</p></form><article></article>") == ""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><p>a &amp;\n\t b&#233;&lt;p&gt;<p><b>un<i>closed</b> too<br>next",
            "a & bé<p>\nunclosed too\nnext",
        ),
        (
            "<article><ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>",
            "one\ntwo\na\nb\nc",
        ),
        (
            f"<div>{PROSE}</div><article><h1>Brief</h1></article><div>{PROSE}</div>",
            f"{PROSE}\nBrief\n{PROSE}",
        ),
        ("just words", "just words"),
        ("x", "x"),
        ("<![bogus]]><p>1 < 2</div></span>", "1 < 2"),
        ("<nav><a href=x>Home</a></nav><title>Title</title>", ""),
    ],
)
def test_handles_malformed_and_minimal_markup(page, text):
    assert main_text(page) == text


def test_handles_edge_case_rows(spark):
    pages = [
        None,
        "",
        "<p>Same</p>",
        "<p>Same</p>",
        "<div>" * 30_000 + PROSE,
        f"<p>{PROSE}</p>" * 20_000,
    ]
    df = spark.createDataFrame(
        list(enumerate(pages)), "page_id int, html string"
    ).withColumn("text", F.lit(1))
    expected = ["", "", "Same", "Same", PROSE, "\n".join([PROSE] * 20_000)]
    assert collect_ordered(extract_main_text(df), "text", "page_id") == expected
    assert extract_main_text(df.limit(0)).count() == 0


def extract_article_text(page):
    blocks = re.split(
        "</?(?:p|h1|br)>",
        re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_extracts_only_article_text_from_every_page(spark, medium_root):
    texts = {
        page_id: extract_article_text(page)
        for page_id, _, page in read_table(spark, medium_root, "pages").collect()
    }
    expected = {page_id: (text, len(text)) for page_id, text in texts.items()}
    assert {
        row.page_id: (row.text, row.n_chars)
        for row in extract_page_texts(spark, medium_root).collect()
    } == expected


def test_density_finds_articles_without_semantic_tags_or_classes(spark, large_root):
    pages = [row.html for row in read_table(spark, large_root, "pages").collect()]
    div_pages = [
        re.sub("<(/?)(?:nav|article|footer|div|h1|ul|li)[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    assert sum(
        main_text(a) == extract_article_text(b)
        for a, b in zip(div_pages, pages, strict=True)
    ) >= 0.99 * len(pages)


@pytest.mark.parametrize(
    "wrapped",
    [
        f'<div class="layout sidebar-left"><article>{ARTICLE_HTML}</article></div>',
        f'<div class="layout right-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar"><p>{PROSE}<p>{PROSE}</div></div>',
        f'<div class="post comments-open">{ARTICLE_HTML}</div>',
        f"<svg><text>Logo</text><div>{ARTICLE_HTML}</div>",
        f"<div><button>Open</div><div>{ARTICLE_HTML}</div>",
        f'<article>{ARTICLE_HTML}</article><div class="comments"><h1>Comments</h1>{f"<p>{PROSE}</p>" * 50}</div>',
    ],
)
def test_extracts_exact_article_regardless_of_surrounding_markup(wrapped):
    assert (
        main_text(
            f"<div>{MENU}</div>{wrapped}<div>© The Harbour Times. All rights reserved.</div>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    ("part", "text"),
    [
        (
            '<p>closed at <span class="share-price">42 dollars</span> today</p>',
            "closed at 42 dollars today\n",
        ),
        (
            '<section id="related-work"><h2 id="social-share">Others</h2><p>Few.</p></section>',
            "Others\nFew.\n",
        ),
        (
            "<ul><li><a href=a>First source</a><li><a href=b>Second source</a></ul>",
            "First source\nSecond source\n",
        ),
        ('<div class="related-posts">Also: <a href=a>Another storm</a></div>', ""),
        (f"<ul>{f'<li>{PROSE}</li>' * 5}</ul>", f"{PROSE}\n" * 5),
    ],
)
def test_class_or_id_alone_does_not_remove_article_content(tag, part, text):
    assert (
        main_text(f"<div>{MENU}</div><{tag}>{ARTICLE_HTML}{part}<p>End.</p></{tag}>")
        == f"{ARTICLE_TEXT}\n{text}End."
    )


def test_prefers_single_block_article_over_multi_block_footer():
    page = f"<div>{MENU}</div><div>{PROSE * 5}</div><div><p>© The Harbour Times.</p><p>Printed daily.</p></div>"
    assert main_text(page) == PROSE * 5


def test_keeps_all_wrapped_paragraphs_on_page_without_menu():
    paragraphs = [PROSE, PROSE, "Short."]
    assert main_text(
        "".join(f"<div><p>{paragraph}</p></div>" for paragraph in paragraphs)
    ) == "\n".join(paragraphs)


def test_keeps_headline_and_short_section_next_to_long_section():
    article = f"<h1>Title</h1><section>{f'<p>{PROSE}</p>' * 12}</section><section><p>End.</p></section><div>Buy</div>"
    assert main_text(f"<div>{MENU}</div><div>{article}</div>") == "\n".join(
        ["Title", *[PROSE] * 12, "End."]
    )


def test_keeps_both_subtrees_on_density_tie():
    assert (
        main_text(f"<div>{MENU}</div><div>{ARTICLE_HTML}</div>" * 2)
        == f"{ARTICLE_TEXT}\n{ARTICLE_TEXT}"
    )


def random_block(rng, depth):
    if depth == 0 or rng.random() < 0.3:
        return f"<p>{'x' * rng.randint(40, 350)}{'<a>link</a>' * rng.choice([0, 0, 1, 9])}</p>"
    return f"<div>{''.join(random_block(rng, depth - 1) for _ in range(rng.randint(1, 4)))}</div>"


def reference_density(element, page):
    def text_len(node):
        return len("".join(node.itertext()))

    chars = text_len(element)
    tags = max(1, len(list(element.iter())) - 1)
    links = list(element.iter("a"))
    link_chars = sum(map(text_len, links))
    noise = (
        chars / (chars - link_chars) * max(1, link_chars)
        + sum(map(text_len, page.iter("a"))) / text_len(page) * chars
    )
    return (
        chars
        / tags
        * math.log(
            chars / max(1, link_chars) * tags / max(1, len(links)),
            math.log(noise + math.e),
        )
    )


def reference_block_densities(element, page, min_density=math.inf):
    """Yield (density, child density sum, minimum density on the path to the body) per block, in document order."""
    density = reference_density(element, page)
    children = [child for child in element if child.tag != "a"]
    sum_nodes = children or [element] * (len("".join(element.itertext())) >= 300)
    yield density, sum(reference_density(child, page) for child in sum_nodes), min(
        min_density, density
    )
    for child in children:
        yield from reference_block_densities(child, page, min(min_density, density))


@pytest.mark.parametrize("seed", range(25))
def test_densities_and_content_roots_match_recursive_reference(seed):
    rng = random.Random(seed)
    page = f"<body><p>start</p>{''.join(random_block(rng, 4) for _ in range(3))}</body>"
    expected = list(reference_block_densities(*[ElementTree.fromstring(page)] * 2))
    nodes = compute_densities(parse_page(page))
    blocks = [node for node in nodes if node.tag]
    best = max(expected, key=lambda block: block[1])
    assert [(block.density, block.density_sum) for block in blocks] == [
        pytest.approx(block[:2]) for block in expected
    ]

    threshold = math.sqrt(best[0] * best[2])
    passing = {
        i
        for i, (density, total, _) in enumerate(expected)
        if density >= threshold and total >= best[1] / 3
    }
    assert set(map(blocks.index, find_content_roots(nodes))) == passing - {0} | {
        expected.index(best)
    }
