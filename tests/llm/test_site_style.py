"""Test main-text extraction on sites with known article text. All pages are synthetic."""

import html
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialwright.llm import queries
from dialwright.llm.page_outline import parse_page
from dialwright.llm.site_style import extract_main_text, build_site_style_tree
from tests.llm.corpus import create_df_with_conflicting_columns, random_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
BLURB = random_text(random.Random(0), 90)

# The markup does not identify the article, and the boilerplate is often longer than the article.
NON_SEMANTIC_LAYOUTS = {
    "divs": f"""<div class=a><a href=/>Home</a> <a href=/x>News</a></div>
        <div class=b><div class=c>ARTICLE</div><div class=d><p>{BLURB}</p></div></div>
        <div class=e>All of this belongs to us.</div>""",
    "table": f"""<table><tr><td>{BLURB}<td>ARTICLE<td><a href=/a>VARIED</a><br>
        <a href=/b>VARIED</a></table><center>Come again soon.</center>""",
    "nameless": f"<div>Welcome, dear reader.</div><div>ARTICLE</div><div><p>{BLURB}</div>",
}
# The boilerplate around the article also varies between pages.
SEMANTIC_LAYOUTS = {
    "semantic": """<header><h1>VARIED</h1></header><nav>VARIED</nav><main><article>ARTICLE
        <div class="share-buttons">VARIED</div></article><section id=comments><article><p>VARIED
        </article></section></main><aside>VARIED</aside><footer>VARIED</footer>""",
    "classes": """<div id=cookieNotice>VARIED</div><div class="page has-sidebar">
        <div class=post>ARTICLE<div class="ad slot7">VARIED</div></div>
        <div class=sidebar>VARIED</div></div><form><label>VARIED</label><input></form>""",
    "wrapped": "<form id=all><div class=menu>VARIED</div><div>ARTICLE</div></form>",
}
# Comments and teasers vary between pages, and the markup does not identify them.
UNLABELLED_LIST_LAYOUTS = {
    "boxes": "<div class=c>ARTICLE</div><div class=q><h3>Your say</h3>"
    + "<div class=k><div class=u>NAME wrote:</div><p>VARIED VARIED</p></div>" * 7,
    "items": "<div class=c>ARTICLE</div><ol>"
    + "<li><a href=/u>NAME</a> 3 days ago<p>VARIED VARIED</p><a href=#>Reply</a></li>"
    * 7,
    "inside": "<article>ARTICLE<div><h3>NAME</h3>"
    + "<div><b>NAME</b><p>VARIED</div>" * 3,
    "teasers": "<table><tr><td>ARTICLE<td>"
    + "<div><a href=/t>NAME</a><p>VARIED VARIED</div>" * 4,
}
HEADLINE_LAYOUTS = {
    "class": "<div class=post><div class=post-header><h1>TITLE</h1></div><div>LINES</div></div>",
    "tag": "<header><h1>Our site</h1></header><div><header><h1>TITLE</h1></header>LINES</div>",
    "link": "<div class=l><h1><a href=/>Our site</a></h1></div>"
    "<div><h1 class=t><a href=/story>TITLE</a></h1>LINES</div>",
}


def generate_site_pages(layouts, pages_per_host):
    """Return page rows, using one host per layout, and the expected text by page ID."""
    rng, rows, expected = random.Random(1), [], {}
    for host, layout in layouts.items():
        for _ in range(pages_per_host):
            title, lines = random_text(rng, 4), [
                random_text(rng, 25) for _ in range(rng.randint(1, 5))
            ]
            body = re.sub("VARIED", lambda _: random_text(rng, 8), layout)
            body = re.sub("NAME", lambda _: random_text(rng, 2), body)
            body = body.replace("ARTICLE", "<h1>TITLE</h1>LINES").replace(
                "TITLE", title
            )
            body = body.replace("LINES", "".join(f"<p>{line}</p>" for line in lines))
            expected[len(rows)] = "\n".join([title, *lines])
            rows.append(
                (len(rows), f"https://{host}.example/{len(rows)}", f"<body>{body}")
            )
    return rows, expected


def extract_page_texts(spark, rows, **options):
    results = extract_main_text(
        create_df_with_conflicting_columns(spark, PAGES_SCHEMA, rows), **options
    ).collect()
    assert len(results) == len(rows)
    return {row.page_id: row.text for row in results}


@pytest.mark.usefixtures("either_size")
def test_entropy_separates_articles_from_boilerplate_without_markup_hints(spark):
    rows, expected = generate_site_pages(NON_SEMANTIC_LAYOUTS, 12)
    assert extract_page_texts(spark, rows, use_markup=False) == expected


@pytest.mark.parametrize("size", [1, 12])
def test_removes_labelled_boilerplate_even_if_it_varies(spark, size):
    rows, expected = generate_site_pages(SEMANTIC_LAYOUTS, size)
    assert extract_page_texts(spark, rows) == expected


@pytest.mark.parametrize("size", [1, 12])
def test_removes_unlabelled_comments_and_teasers_but_keeps_headlines(spark, size):
    rows, expected = generate_site_pages(
        UNLABELLED_LIST_LAYOUTS | HEADLINE_LAYOUTS, size
    )
    assert extract_page_texts(spark, rows) == expected


BOILERPLATE_LIKE_FRAGMENTS = [
    '<section id="side-effects"><h2>NAME</h2><p>VARIED</p></section>',
    '<h2 id="related-work">NAME</h2>',
    '<h2 class="section-header">NAME</h2>',
    '<h2 id="comments">NAME</h2>',
    '<section id="ad-hoc-networks"><p>VARIED</p></section>',
    '<div class="notice">VARIED</div>',
]


def test_boilerplate_keyword_in_id_or_class_removes_only_repeated_content(spark):
    def build_layouts(fill_placeholders):
        return {
            f"{tag}{i}": f"<nav>Home</nav><{tag}>ARTICLE{fill_placeholders(fragment)}<p>VARIED</p></{tag}>"
            for tag in ("article", "div")
            for i, fragment in enumerate(BOILERPLATE_LIKE_FRAGMENTS)
        }

    for fill_placeholders in (
        str,
        lambda fragment: re.sub("NAME|VARIED", "Home", fragment),
    ):
        rows, _ = generate_site_pages(build_layouts(fill_placeholders), 12)
        blocks = {
            page_id: filter(None, re.split("<[^>]*>|Home", page))
            for page_id, _, page in rows
        }
        assert extract_page_texts(spark, rows) == {
            page_id: "\n".join(texts) for page_id, texts in blocks.items()
        }


def test_query_uses_style_tree_when_markup_hints_are_missing_or_misleading(
    spark, tmp_path
):
    misleading_layouts = {
        "about": f"<article><p>{BLURB}</article><div class=c>ARTICLE</div>"
    }
    rows, expected = generate_site_pages(NON_SEMANTIC_LAYOUTS | misleading_layouts, 12)
    create_df_with_conflicting_columns(spark, PAGES_SCHEMA, rows).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = queries.page_texts(spark, str(tmp_path)).collect()
    assert {row.page_id: row.text for row in actual} == expected


def test_style_tree_matches_reference_on_random_pages(spark):
    rng = random.Random(3)
    rows = []
    occurrences_by_node = defaultdict(list)

    def generate_div(host, label, depth):
        texts = [
            rng.choice(["a", "bb", "a long one"]) for _ in range(rng.randint(0, 2))
        ]
        children = [label + letter for letter in "xy" if depth and rng.random() < 0.7]
        occurrences_by_node[host, f"div.{label}"].append(
            ((len(texts), *children), set(texts))
        )
        inner_html = "".join(generate_div(host, child, depth - 1) for child in children)
        return f"<div class={label}>{''.join(f'<p>{text}</p>' for text in texts)}{inner_html}</div>"

    for page_id in range(60):
        rows.append(
            (
                page_id,
                f"//h{page_id % 2}",
                f"page {page_id}{generate_div(f'h{page_id % 2}', 'r', 2)}",
            )
        )
    tree = (
        build_site_style_tree(
            create_df_with_conflicting_columns(spark, PAGES_SCHEMA, rows)
        )
        .filter("label != 'body'")
        .collect()
    )
    assert len(tree) == len(occurrences_by_node)
    for node in tree:
        occurrences = occurrences_by_node[node.host, node.label]
        style_probabilities = [
            count / len(occurrences)
            for count in Counter(style for style, _ in occurrences).values()
        ]
        text_counts = Counter(
            text for _, node_texts in occurrences for text in node_texts
        )
        weighted_entropy = sum(
            len(text) * count * math.log(count, 30)
            for text, count in text_counts.items()
        )
        content = 1 - weighted_entropy / sum(
            len(text) * count for text, count in text_counts.items()
        )
        presentation = -sum(
            p * math.log(p, len(occurrences)) for p in style_probabilities
        )
        expected = pytest.approx((len(occurrences), presentation, content), abs=1e-6)
        assert (node.pages, node.presentation, node.content) == expected


def test_keeps_lists_that_are_main_content(spark):
    layouts = {
        "forum": "<h1>NAME</h1><div>"
        + "<div class=k><b>NAME</b><p>VARIED VARIED</div>" * 5,
        "interview": "<div>ARTICLE" + "<div class=k><b>NAME</b><p>VARIED</div>" * 5,
        "chapters": "<div>ARTICLE<div>"
        + "<section><h2>NAME</h2><p>VARIED</section>" * 5,
        "figures": "<div>ARTICLE<table>" + "<tr><td>NAME<td>VARIED" * 5,
        "steps": "<div>ARTICLE<ol>" + "<li><p>VARIED.<p>VARIED." * 5,
    }
    rows, _ = generate_site_pages(layouts, 6)
    full_texts = {
        page_id: "\n".join(filter(None, re.split("<[^>]*>", page)))
        for page_id, _, page in rows
    }
    assert extract_page_texts(spark, rows) == full_texts


def test_article_duplicated_across_urls_is_not_boilerplate(spark):
    rows, expected = generate_site_pages(NON_SEMANTIC_LAYOUTS, 6)
    duplicates = [
        (page_id, f"http://DIVS.example:80/{page_id}", rows[0][2])
        for page_id in range(50, 200)
    ]
    assert extract_page_texts(spark, rows + duplicates) == expected | {
        row[0]: expected[0] for row in duplicates
    }


def test_node_importance_matches_entropy_across_host_pages(spark):
    bodies = ["<p>a", "<p>b", "<p>c<p>d", "<h2>e"]
    rows = [
        (
            page_id,
            "//h.example",
            f"<div class=x>same</div><div class=y>{body}</div><div>{page_id % 2}</div>",
        )
        for page_id, body in enumerate(bodies)
    ]
    tree = {
        node.label: node
        for node in build_site_style_tree(
            create_df_with_conflicting_columns(spark, PAGES_SCHEMA, rows)
        ).collect()
    }
    metrics = {
        label: (n.pages, n.styles, n.presentation, n.content)
        for label, n in tree.items()
    }
    entropy = -sum(p * math.log(p, 4) for p in (1 / 2, 1 / 4, 1 / 4))
    assert metrics["div.x"] == (4, 1, 0, 0)
    assert metrics["div.y"] == pytest.approx((4, 3, entropy, 1))
    assert metrics["div"] == (4, 1, 0, 0.5)
    assert tree["div.x"].parent_node == tree["body"].node


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1|br)>", inner_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = {page["page_id"]: extract_article(page["html"]) for page in pages}
    actual = queries.page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


def test_returns_one_row_per_edge_case_page(spark):
    long_page_lines = [random_text(random.Random(seed), 20) for seed in range(3000)]
    cases = [
        ((1, None, None), ""),
        ((2, "no host", ""), ""),
        ((None, "//a.example", "bare text"), "bare text"),
        ((3, "//b.example", "<nav>only a menu</nav>"), ""),
        ((4, "//c.example", "<p>twice"), "twice"),
        ((4, "//c.example", "<p>twice"), "twice"),
        ((5, "//d.example", "<div>" * 2000 + "deep"), "deep"),
        ((6, "//e.example", "<p>".join(long_page_lines)), "\n".join(long_page_lines)),
    ]
    actual = extract_main_text(
        create_df_with_conflicting_columns(
            spark, PAGES_SCHEMA, [page for page, _ in cases]
        )
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*page[:2], text) for page, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_page_texts(spark, []) == {}


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a \n b<b>c</b></p><P>d", ["a bc", "d"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy", ["<p> &amp; é😀 ©"]),
        ('<script>x="</p>"</script><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        ('<p title="a>b">1 < 2</div></p>', ["1 < 2"]),
        ("<ul><li>a<li>b</ul>c<br>d", ["a", "b", "c", "d"]),
        (
            '<p hidden>a</p><p>b<span style="display: none">c</span><button>d</button>',
            ["b"],
        ),
        ("<p>cut off<a href='", ["cut off"]),
        ("&#" + "9" * 5000, ["\ufffd"]),
    ],
    ids=range(8),
)
def test_parsed_blocks_match_browser_rendering(page, blocks):
    assert [text for _, text in parse_page(page, True)[1]] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" &;x", "<div", "</div>", "<p>", "<li>", "<svg", "<!--"]
        )
    )
)
def test_malformed_markup_parses_to_valid_tree(fragments):
    elements, blocks = parse_page("".join(fragments), True)
    assert all(
        element.parent < index for index, element in enumerate(elements) if index
    )
    assert all(text in elements[index].texts for index, text in blocks)
