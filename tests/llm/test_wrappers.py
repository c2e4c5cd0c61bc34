import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basinframe import llm
from basinframe.llm import jobs
from basinframe.llm.dom import parse_page
from basinframe.llm.wrappers import Slot, extract_page_texts, match_trees
from tests.llm.corpus import generate_text, read_stored_rows, with_colliding_columns
from tests.support import assert_rows, physical_plan, table

NOTICE = generate_text(99, 300, per_line=300)


def to_html_paragraphs(text):
    return "".join(f"<p>{line}" for line in text.split("\n"))


def unmarked_page(n, story=None):
    """Build a page without semantic markup, adding a banner when `n` is odd.

    Only tree alignment can distinguish the article from the longer boilerplate notice.
    """
    banner = "<div>We use biscuits</div>" * (n % 2)
    body = to_html_paragraphs(story or generate_text(n, 30 + 15 * (n % 4)))
    return (
        f"<body>{banner}<div><a href=/>{generate_text(n + 100, 2)}</a></div>"
        f"<div><div>{body}<p>Tell a friend</div><div>{generate_text(n + 200, 4)}</div></div>"
        f"<div>{NOTICE}</div>"
    )


def extract_texts(*markup):
    return extract_page_texts(list(map(parse_page, markup)))


def pages(spark, rows):
    return with_colliding_columns(
        table(spark, "page_id long, url string, html string", rows)
    )


def as_wrapper(node):
    return Slot(node.tag, node.names, list(map(as_wrapper, node.children)))


def test_tree_matching_preserves_order_and_ancestry():
    page = parse_page("<ol></ol><div><ul></ul><ul></ul></div><section></section>")
    other = parse_page("<div><ul></ul></div><ol></ol><div><section></section></div>")
    assert match_trees(page, as_wrapper(other)) == (3, {1: (0, {0: (0, {})})})


@pytest.mark.parametrize("boxes", [2, 30, 400])
def test_matches_nodes_after_long_sibling_list(boxes):
    page, other = (
        parse_page("<div>box</div>" * n + "<ul>End</ul>") for n in (boxes, 200)
    )
    weight, matching = match_trees(page, as_wrapper(other))
    assert (weight, matching[boxes][0]) == (3 + 2 * min(boxes, 200), 200)


def test_removes_trailing_boilerplate_after_variable_length_lists():
    articles = [
        generate_text(n, 15 * n_blocks)
        for n, n_blocks in enumerate([150, 3, 90, 5, 30, 200, 4])
    ]
    parts = (
        "".join(f"<div>{line}</div>" for line in article.split("\n"))
        for article in articles
    )
    markup = (f"<article>{part}<div>Tell a friend</div></article>" for part in parts)
    assert extract_texts(*markup) == articles


def test_deeply_nested_pages_are_aligned():
    assert extract_texts(
        *("<div><ul></ul>" * 200 + word for word in ("one", "two"))
    ) == ["one", "two"]


@pytest.mark.parametrize("count", [2, 3, 12])
def test_constant_nodes_are_template_and_varying_slots_are_content(count):
    articles = [generate_text(n, 30 + 15 * (n % 4)) for n in range(count)]
    assert extract_texts(*map(unmarked_page, range(count))) == articles


def test_removes_boilerplate_from_single_page_using_semantic_markup():
    page = """<title>Tab</title><style>p{}</style><body class="has-sidebar">
        <header><h1>Site</h1></header><div id="cookie-notice">Accept</div><nav>Home</nav>
        <main><article class="tag-ads"><header><h1><a href=/x>Rain &amp; rivers</a></h1></header>
        <p>One <b>bo</b>ld,\n\t<a href=/y>linked</a> word &#233;<script>x="</p>"</script>.
        <div class="adSlot">Buy</div><ul><li>First<li>Second</ul><p hidden>Unseen</p><!-- no -->
        <form>Email <input></form><p>Last<br>line</article>
        <section id="comments"><article>Nice, and much longer than the article.</article></section>
        </main><aside>More</aside><footer>End</footer>"""
    assert extract_texts(page) == [
        "Rain & rivers\nOne bold, linked word é.\nFirst\nSecond\nLast\nline"
    ]


def test_extracts_headline_and_all_body_sections():
    body = generate_text(1, 90)
    extra_section = generate_text(2, 10)
    parts = f"<div class=part>{to_html_paragraphs(body)}</div><div class=part>{extra_section}</div>"
    page = (
        f"<form><div>Welcome</div><h1>Title</h1><div>{parts}</div><div>Bye</div></form>"
    )
    assert extract_texts(page) == [f"Title\n{body}\n{extra_section}"]


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=c1>{menu}</div><div class=c2><div class=c3><h1>{title}</h1>{story}</div>"
        "<div class=c4>{advert}</div><div class=c5>{comments}</div></div>",
        "<div class=x{noise}>{notice}</div><div class=y{noise}><h2>{title}</h2>{story}</div>",
        "<table><tr><td>{menu}<td><h2>{title}</h2>{story}<td>{advert}<tr><td>{notice}</table>",
        "<main><h1>{title}</h1>{story}<section><h3>Your say</h3><div>{comments}</div></section>",
        "<article><h1>{title}</h1>{story}</article><div><article>{advert}</article></div>",
        "{menu}<h1>{title}</h1>{story}<div>{advert}<button>never closed</div><p>{notice}",
    ],
)
def test_excludes_varying_ads_and_comments(layout):
    def render_page(n):
        replies = (
            f"<div><p>Sam<p>{generate_text(n + k + 300, 30)}</div>"
            for k in range(n % 5)
        )
        return layout.format(
            title=generate_text(n + 100, 5),
            story=to_html_paragraphs(generate_text(n, 15 + 30 * (n % 4))),
            menu=f"<ul><li><a href=/>{generate_text(n + 200, 3)}</a></ul>",
            advert=generate_text(n + 400, 14),
            comments="".join(replies),
            notice=NOTICE,
            noise="abcdefghij"[n],
        )

    expected = [
        f"{generate_text(n + 100, 5)}\n{generate_text(n, 15 + 30 * (n % 4))}"
        for n in range(10)
    ]
    assert extract_texts(*map(render_page, range(10))) == expected


def test_duplicated_article_is_not_treated_as_boilerplate():
    article = generate_text(1, 60)
    duplicates = [
        f"<p>{generate_text(n + 9, 5)}<article>{to_html_paragraphs(article)}<p>v{n}</article>"
        for n in range(9)
    ]
    assert extract_texts(*duplicates) == [f"{article}\nv{n}" for n in range(9)]


HTML_FRAGMENTS = (
    "<div>|</div>|<p>|</p>|<article>|</article>|<h1>|</h1>|<a href=x>|</a>|<nav>|<td>|<tr>|<li>|"
    "<div class=ad>|<b hidden>|</b>|<svg>|<script>|</script>|<!--|-->|<![|<|&#|&#x110000;|\0|word "
).split("|")


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_malformed_html_produces_trimmed_nonempty_blocks(markup):
    texts = extract_texts(*markup)
    assert len(texts) == len(markup)
    assert all(
        line == " ".join(line.split()) != ""
        for text in texts
        for line in text.splitlines()
    )


def test_extracts_exact_article_text_from_sample(spark, data_dir):
    expected = []
    for page_id, url, markup in read_stored_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", markup, re.S)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(jobs.page_main_texts(spark, data_dir), expected)


def test_splitting_large_host_into_cohorts_preserves_results(spark, either_plan):
    rows = [
        (n, f"http://big.example/{n}", unmarked_page(n, generate_text(n, 45)))
        for n in range(90)
    ]
    actual = llm.extract_main_text(pages(spark, rows), llm.Induction(cohort_pages=16))
    assert_rows(
        actual.select("page_id", "text"), [(n, generate_text(n, 45)) for n in range(90)]
    )


def test_extracts_articles_from_rare_layout_on_large_host(spark):
    markup = [unmarked_page(n, generate_text(n, 45)) for n in range(3)]
    markup += [
        f"<article>{to_html_paragraphs(generate_text(n, 45))}</article>"
        for n in range(3, 900)
    ]
    rows = [(n, f"http://big.example/{n}", page) for n, page in enumerate(markup)]
    actual = llm.extract_main_text(pages(spark, rows))
    assert_rows(
        actual.select("page_id", "text"),
        [(n, generate_text(n, 45)) for n in range(900)],
    )


def test_boilerplate_detection_uses_all_distinct_pages_of_host(spark):
    articles = [
        generate_text(n, 45) + "\nOften said" * (n % 10 < 7) for n in range(100)
    ]
    articles += articles[:1] * 500
    markup = [
        f"<article>{to_html_paragraphs(article)}<p>Tell a friend</article>"
        for article in articles
    ]
    rows = [(n, f"http://big.example/{n}", page) for n, page in enumerate(markup)]
    actual = llm.extract_main_text(pages(spark, rows), llm.Induction(cohort_pages=16))
    assert_rows(actual.select("page_id", "text"), list(enumerate(articles)))


def test_extraction_handles_edge_case_pages(spark):
    long_text = generate_text(1, 40_000)
    cells = [f"cell{n}" for n in range(1500)]
    cases = [
        (None, ""),
        ("", ""),
        ("just text", "just text"),
        ("</div></p>a < b<![if x]><p>c<script>never closed", "a < b\nc"),
        (f"<p title='a>b'>&#{'9' * 5000};" + "<a " * 50_000, "\ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
        (to_html_paragraphs(long_text), long_text),
        ("<table>" + "".join(f"<tr><td>{cell}" for cell in cells), "\n".join(cells)),
    ]
    rows = [(n, f"http://host{n}/", *case) for n, case in enumerate(cases)]
    rows += [(None, None, "<p>same", "same")] * 5
    actual = llm.extract_main_text(pages(spark, [row[:3] for row in rows]))
    assert_rows(actual, [(n, url, text) for n, url, _, text in rows])
    assert llm.extract_main_text(pages(spark, [])).isEmpty()


def test_trees_and_counts_are_each_shuffled_once_by_cohort(spark):
    rows = [
        (n, f"https://example.org/{n}", f"<p>Story {n}</p><p>End</p>")
        for n in range(70)
    ]
    texts = llm.extract_main_text(
        table(spark, "page_id long, url string, html string", rows)
    )
    assert (
        len(re.findall(r"Arguments: hashpartitioning\(.*cohort#", physical_plan(texts)))
        == 2
    )
