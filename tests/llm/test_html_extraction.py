"""Tests for main-text extraction. All pages, ads and comments are synthetic, and some are deliberately malformed."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import table
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpus import generate_text, with_extra_columns
from zonemeter.llm import storage, templates, tree_matching
from zonemeter.llm.articles import (
    PassageClassification,
    extract_article_text,
    build_page,
)
from zonemeter.llm.dom import parse_html
from zonemeter.llm.html_extraction import extract_main_text
from zonemeter.llm.wrappers import Alignment, Wrapper

COOKIE_NOTICE = (
    "This site keeps a few crumbs in your browser, and tells you so at some length on every page. "
    * 8
)
HTML_FRAGMENTS = '< > </ <p> </p> <div> </div> <li> <td> <h1> <article> <a href= " x & <svg> <!--'.split()

LAYOUTS = {
    "marked": """<header><h1>The Site</h1></header><nav>{menu}</nav><div class="topAd">{advert}</div><main><article>
        <header><h1>{headline}</h1><p>by {advert}</p></header>{body}<aside>{advert}</aside><p>Do subscribe.</p>
        <section id="comments">{comments}</section></article></main><footer>{advert}</footer>""",
    "named": """<div class="k1">{menu}</div><div class="q"><p>{notice}</div><div class="w"><div class="zz">
        <h1>{headline}</h1>{body}<div class="v">Tell a friend</div></div><div class="y">{advert}</div>
        <div class="u">{comments}</div></div><div class="e">All rights reserved</div>""",
    "bare": """<div>{menu}</div><div><div><h2>{headline}</h2>{body}</div></div><div><h3>About</h3><p>{notice}</div>""",
    "blog": """<div class="page sidebar-right"><div class="entry-header"><h1>{headline}</h1></div>
        <div class="entry">{body}</div><div class="sidebar">{advert}</div></div>""",
    "titled": """<div class="a">{menu}</div><div class="b"><h2>{headline}</h2><div class="t">{body}</div></div>""",
    "discussed": """<article><h1>{headline}</h1>{body}<div class="x"><h3>Readers say</h3>{comments}</div></article>""",
    "table": """<form><table><tr><td>{menu}<td><h1>{headline}</h1>{body}<td>{notice}<tr><td>{advert}</table></form>""",
    "open": """{menu}<article class="post comments-open"><h2>{headline}</h2>{body}</article><div>{advert}</div>""",
    "form": """<form>{menu}<article><h2>{headline}</h2>{body}<form><p>{advert}</form></article></form>""",
    "wrapped": """<div class="content-sidebar-wrap"><article><header><h2>{headline}</h2></header>{body}</article>
        <div class="sidebar"><article><p>{advert}</article></div></div>""",
    "misnamed": """<div class="sidebar"><h2>{headline}</h2>{body}<div class="ad-slot"><p>{advert}</div></div>
        <p>{notice}""",
}

# Article markup that resembles boilerplate, mapped to its expected text. Every placeholder varies between pages.
ARTICLE_PART_CASES = {
    '<section id="related-work"><h2>{0}</h2><p>{1}</section>': "{0}\n{1}",
    '<h2 id="social-history">{0}</h2><h3><span id="Social_history">{1}</span></h3>': "{0}\n{1}",
    '<table><tr class="header"><th>{0}<tr><td>{1}</table>': "{0}\n{1}",
    '<ul><li>{0}<li><a href="/">{1}</a></ul>': "{0}\n{1}",
    '<ul><li><a href="/">{0}</a><li><a href="/">{1}</a></ul>': "{0}\n{1}",
    "<div><h3>Ingredients</h3><div>{0}</div></div><h3>Method</h3><p>{1}": "Ingredients\n{0}\nMethod\n{1}",
}

SINGLE_PAGE_CASES = {
    "<p>a&amp;lt; &#x41;&nbsp;\n b<b>c</b> 1 < 2<p>d<br>e": "a&lt; A bc 1 < 2\nd\ne",
    '<script>"</p>"</SCRIPT><style>p{}</style><!-- <p>no --><p title="a>b">yes<!-- cut': "yes",
    "<main><p>a <span class=ad>b <span>c</span> d</span>e<p hidden>f<p>g <a href=/>h</a></main>": "a e\ng h",
    "<main><section><h2>a</h2><p>b b b</section><section><ul><li>c<li>d</ul></section></main>": "a\nb b b\nc\nd",
    "<nav>a</nav><footer>b</footer><script>cut off": "",
    "<div class=topAd>a</div><div class=cookie-notice><p>b<p>c</div><ul><li><a href=/>d</a></ul>": "",
    "<div class=one>a tie</div><div class=two>b tie</div>": "a tie",
    "just text": "just text",
    "<div>" * 5000 + "deep": "deep",
    "<article>" + "<h2>a</h2><p>b" * 3000: "\n".join("ab" * 3000),
}


def page(rng, layout):
    headline = generate_text(rng, 4)
    paragraphs = [
        generate_text(rng, rng.randint(10, 40)) for _ in range(rng.randint(1, 6))
    ]
    html = LAYOUTS[layout].format(
        menu="<ul>"
        + "".join(
            f'<li><a href="/">{generate_text(rng, 1)}</a>'
            for _ in range(rng.randint(3, 6))
        )
        + "</ul>",
        advert=generate_text(rng, 5),
        headline=headline,
        body="".join(
            f"<{tag}>{text}</{tag}>"
            for text in paragraphs
            for tag in rng.choices(["p", "p", "blockquote"])
        ),
        comments="".join(
            f"<div><b>{generate_text(rng, 1)}</b><p>{generate_text(rng, 20)}</div>"
            for _ in range(rng.randint(0, 9))
        ),
        notice=COOKIE_NOTICE,
    )
    return f"<title>{headline}</title>{html}", "\n".join([headline, *paragraphs])


def make_page_with_part(rng, html_template, text_template):
    first, *fields, last = (generate_text(rng, 12) for _ in range(4))
    html = f"<nav>Home</nav><article><p>{first}</p>{html_template.format(*fields)}<p>{last}</article>"
    return html, "\n".join([first, text_template.format(*fields), last])


def make_pages_with_long_article(rng, layout, position):
    pages = [page(rng, layout) for _ in range(12)]
    blocks = [(tag, generate_text(rng, 12)) for tag in ["h2", "p", "blockquote"] * 50]
    body = "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
    comments = "<div><b>a</b><p>Well said</div>" * 2
    html = LAYOUTS[layout].format(
        menu="",
        advert="",
        headline="Long",
        body=body,
        comments=comments,
        notice=COOKIE_NOTICE,
    )
    pages.insert(position, (html, "\n".join(["Long", *(text for _, text in blocks)])))
    return pages


def make_duplicate_and_quoting_pages():
    quote = "A passage that two different stories quote."
    long_text = generate_text(random.Random(5), 40)
    duplicate_articles = [("Same", long_text, advert) for advert in range(9)]
    for headline, text, advert in [
        *duplicate_articles,
        ("Edited", long_text, 0),
        ("Other", "x " * 99 + "y", 0),
    ]:
        html = f"<article><h1>{headline}</h1><p>{quote}<p>{text}</article><div class=ad>{advert}</div>"
        yield html, f"{headline}\n{quote}\n{text}"


def make_synthetic_sites():
    """Return a mapping from site name to a list of (HTML, expected text) pairs."""
    sites = {"copies and quotations": list(make_duplicate_and_quoting_pages())}
    for layout in LAYOUTS:
        rng = random.Random(4)
        sites[layout] = [page(rng, layout) for _ in range(12)]
    for layout in ("discussed", "named"):
        sites |= {
            f"{layout}, long at {n}": make_pages_with_long_article(
                random.Random(9), layout, n
            )
            for n in (0, 6, 12)
        }
    for layout, depth in (("marked", 5000), ("discussed", 5000), ("named", 100)):
        sites[f"{layout}, {depth} deep"] = [
            ("<div>" * depth + html, text) for html, text in sites[layout]
        ]
    sites |= {
        f"part {n}": [make_page_with_part(rng, *case) for _ in range(12)]
        for n, case in enumerate(ARTICLE_PART_CASES.items())
    }
    return sites | {
        f"single page {n}": [case] for n, case in enumerate(SINGLE_PAGE_CASES.items())
    }


SITES = make_synthetic_sites()


def extract_texts_by_site(spark, sites, **options):
    rows = [
        (n, f"https://{site}", html)
        for site in sites
        for n, (html, _) in enumerate(SITES[site])
    ]
    result_rows = collect_sorted_rows(
        extract_main_text(
            table(spark, "page_id long, url string, html string", rows), **options
        )
    )
    return {
        site: [text for _, url, text in result_rows if url == f"https://{site}"]
        for site in sites
    }


@pytest.fixture(scope="module")
def extracted(spark):
    return extract_texts_by_site(spark, SITES)


@pytest.mark.parametrize("site", SITES)
def test_extracts_article_without_boilerplate(extracted, site):
    assert extracted[site] == [text for _, text in SITES[site]]


def test_tree_matching_preserves_sibling_order():
    root = Wrapper().root
    build_page(*parse_html("<h1></h1><ul><li></ul><p>"), root)
    assert [
        Alignment().weight(root, parse_html(html)[1])
        for html in ("<h1></h1><p>", "<p></p><ul><li></ul><h1>")
    ] == [9, 9]


@pytest.mark.parametrize("held_cells", [1, 1 << 22])
def test_tree_matching_is_optimal_for_long_sibling_lists(monkeypatch, held_cells):
    monkeypatch.setattr(tree_matching, "_HELD_CELLS", held_cells)
    rng = random.Random(10)
    matcher = tree_matching.TreeMatcher()

    def generate_trees(count, depth):
        roots = [
            (rng.choice(["div", "p"]), rng.choice(["", "a", "a b", "c"]))
            for _ in range(count)
        ]
        return tuple(
            matcher.outline(*root, generate_trees(rng.randint(0, depth), depth - 1))
            for root in roots
        )

    def score_pair(left, right):
        if left.tag != right.tag or (
            left.name != right.name
            and set(left.name.split()).isdisjoint(right.name.split())
        ):
            return 0
        return (3 if left.name == right.name else 1) + compute_best_score(
            left.children, right.children
        )

    def compute_best_score(left_trees, right_trees):
        dp_row = [0] * (len(right_trees) + 1)
        for left in left_trees:
            prev_row = dp_row.copy()
            for j, right in enumerate(right_trees):
                dp_row[j + 1] = max(
                    prev_row[j + 1], dp_row[j], prev_row[j] + score_pair(left, right)
                )
        return dp_row[-1]

    common_prefix = generate_trees(5, 2)
    left_trees = common_prefix + generate_trees(130, 2)
    right_trees = common_prefix + generate_trees(70, 2)
    pairs = sorted(matcher.partners(left_trees, right_trees).items())
    assert [left_idx for _, left_idx in pairs] == sorted(
        {left_idx for _, left_idx in pairs}
    )
    actual_score = sum(
        score_pair(left_trees[left_idx], right_trees[right_idx])
        for right_idx, left_idx in pairs
    )
    assert (
        actual_score
        == matcher.total(left_trees, right_trees)
        == compute_best_score(left_trees, right_trees)
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS))))
def test_malformed_html_does_not_raise(pages):
    wrapper = Wrapper()
    for html in map("".join, pages):
        passages = build_page(*parse_html(html), wrapper.root).passages
        for best_idx in range(len(passages)):
            text = extract_article_text(
                passages,
                PassageClassification(range(best_idx), range(len(passages)), best_idx),
            )
            assert set(text.splitlines()) <= {passage.text for passage in passages}
    assert len(Wrapper().absorb(wrapper.numbered_slots())) == len(
        wrapper.numbered_slots()
    )


def test_handles_varied_host_sizes_and_edge_case_rows(spark):
    rng = random.Random(6)
    host_sizes = {"named": 150, "marked": 9, "bare": 5}
    pages = [
        (f"https://{layout}.test/{n}", *page(rng, layout))
        for layout, size in host_sizes.items()
        for n in range(size)
    ]
    long_text = generate_text(rng, 100_000)
    pages += [(None, "<p>alike", "alike"), ("no host", "<p>alike<p>b", "alike\nb")]
    pages += [("http://long.test", long_text, long_text)]
    pages += [("https://named.test/", None, ""), ("https://named.test/", "", "")]
    rows = [(page_id, *row) for page_id, row in enumerate(pages)]
    rows += [rows[0], (None, *pages[1])]
    pages_df = table(
        spark, "page_id long, url string, html string", [row[:3] for row in rows]
    )
    result_df = extract_main_text(
        with_extra_columns(pages_df, "host", "cohort", "text")
    )
    assert_rows(result_df, [(page_id, url, text) for page_id, url, _, text in rows])
    assert_rows(extract_main_text(pages_df.limit(0)), [])


def test_heavily_duplicated_row_does_not_affect_other_pages_on_host(spark):
    rng = random.Random(7)
    rows = [
        (page_id, f"https://named.test/{page_id}", *page(rng, "named"))
        for page_id in range(12)
    ]
    rows += [rows[0]] * 3000
    pages_df = table(
        spark, "page_id long, url string, html string", [row[:3] for row in rows]
    )
    result_df = extract_main_text(
        with_extra_columns(pages_df, "copy", "copies", "owner")
    )
    assert_rows(result_df, [(page_id, url, text) for page_id, url, _, text in rows])


def test_duplicate_pages_with_distinct_ids_do_not_break_template_detection(spark):
    rng = random.Random(7)
    pages = [page(rng, "named") for _ in range(12)]
    rows = [
        (n, f"https://named.test/{n}", *case)
        for n, case in enumerate(pages + [pages[0]] * 3000)
    ]
    result_df = extract_main_text(
        table(spark, "page_id long, url string, html string", [row[:3] for row in rows])
    )
    assert_rows(result_df, [(page_id, url, text) for page_id, url, _, text in rows])


def test_template_is_learned_from_entire_host_with_single_page_cohorts(
    spark, monkeypatch
):
    monkeypatch.setattr(templates, "_FAN_IN", 5)
    for module in (storage, templates):
        monkeypatch.setattr(module, "_BROADCAST_BYTES", 0)
    sites = [*LAYOUTS, "discussed, 5000 deep"]
    assert extract_texts_by_site(spark, sites, cohort_pages=1) == {
        site: [text for _, text in SITES[site]] for site in sites
    }
