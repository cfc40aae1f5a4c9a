import html
import re
from collections import Counter

import pytest

from kerbside.llm import queries
from kerbside.llm.extraction import extract_text
from tests.llm.support import (
    PAGES_SCHEMA,
    make_text,
    sample,
    get_sample_dir,
    with_extra_columns,
)
from tests.support import create_df, sort_rows, rows

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain < text & more": "plain < text & more",
    "<p>a<b>b</b>\n c&nbsp;&amp;amp;&#x1F600;<br>d<p> </p><P>e</p>f": "ab c &amp;😀 d\ne\nf",
    "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- <p>c --><p title='a>b'>kept": "kept",
    "<script src=x /><p>kept<script>never closed": "kept",
    "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>1<td>2<tr><td>3</table>": "a\nb\nc\n1\n2\n3",
    "<p>a<button>Buy</button><svg><text>x</text></svg><span hidden>y<span>z</span>y</span> b": "a b",
    "<header><h1>Site</h1></header><nav>menu</nav><footer>only furniture</footer>": "",
    "<article><header><h1>Title</h1></header><p>a<aside>more</aside><div class=adSlot>buy</div>b": "Title\na\nb",
    "<div id=cookie-notice>ok?</div><div class=lead>a</div><form>Name</form><div role=navigation>x</div>": "a",
    "<article>short</article><section id=comments><article>a much longer remark</article></section>": "short",
    "<form><div class=with-sidebar><h1>Title</h1><p>long text</p><div class=sidebar>x</div>": "Title\nlong text",
    "<article class='post tag-social'><h1>Title</h1></article><div id=comments>a longer remark": "Title",
    "<div class=site-header>Site</div><div class=post-header>Title</div><div class=post-body>a": "Title\na",
    "<p>cut <a href='x": "cut",
    "</div></p>&#" + "9" * 5000 + ";": "\ufffd",
    "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
    "<p>" + make_text("long", 200_000): make_text("long", 200_000),
}


def extract_expected_article(markup):
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<br?>", "", block)).split())
                for block in blocks
            ),
        )
    )


def make_unlabelled_page(page_id):
    """Return HTML with no semantic markup and its article text, which includes a line shared by every page."""
    lines = [make_text(f"{page_id} {line}", 30) for line in range(2 + page_id % 3)] + [
        "All rights reserved."
    ]
    links = "".join(f"<li><a href=/{i}>{make_text(i, 2)}</a>" for i in range(6))
    article = "".join(f"<p>{line}</p>" for line in lines)
    sidebar = f"<div class=c>{make_text(f'offer {page_id % 2}', 150)}</div>"
    markup = f"<div class=a><ul>{links}</ul></div><div><div id=b{page_id}>{article}</div>{sidebar}</div><p>© Example"
    return markup, "\n".join(lines)


def test_extracts_text_from_standalone_pages(spark):
    pages = [
        (page_id, None, markup) for page_id, markup in enumerate(SINGLE_PAGE_CASES)
    ]
    actual = extract_text(
        with_extra_columns(
            create_df(spark, PAGES_SCHEMA, pages), "text", "site", "page"
        )
    )
    assert actual.columns == [
        "page_id",
        "url",
        "site",
        "page",
        "odd.name",
        "text",
        "n_chars",
    ]
    expected = [
        (page_id, text, len(text))
        for page_id, text in enumerate(SINGLE_PAGE_CASES.values())
    ]
    assert rows(actual.select("page_id", "text", "n_chars")) == expected
    assert extract_text(create_df(spark, PAGES_SCHEMA, [])).collect() == []


def test_removes_host_template_without_semantic_markup(shuffling_spark):
    page_ids = [*range(30), *[7] * 15]
    pages = [
        (page_id, f"http://Site.example/{page_id}", make_unlabelled_page(page_id)[0])
        for page_id in page_ids
    ]
    duplicate_pages = [
        (None, "http://copies.example/", "<div><p>the same story</div>")
    ] * 2
    actual = extract_text(
        create_df(
            shuffling_spark,
            PAGES_SCHEMA,
            [*pages, *duplicate_pages, (99, "http://other.example/", pages[0][2])],
        )
    )
    *actual, (_, other_host_text) = rows(actual.select("page_id", "text"))
    articles = [(page_id, make_unlabelled_page(page_id)[1]) for page_id in page_ids]
    assert actual == sort_rows([(None, "the same story")] * 2 + articles)
    assert other_host_text.endswith("© Example")


def test_removes_article_boilerplate_but_keeps_headings_and_duplicated_list(spark):
    pages, expected = [], []
    for page_id in (0, *range(20)):
        body, list_items = make_text(page_id, 50), ["salt"] * (page_id == 0)
        parts = [
            "<h2 class=s>Method</h2>",
            f"<p>{body}",
            *(f"<ul><li>{item}</ul>" for item in list_items),
        ]
        pages.append(
            (
                page_id,
                "http://site.example/",
                f"<article>{''.join(parts)}<div class=x>Tell a friend!</div>",
            )
        )
        expected.append((page_id, "\n".join(["Method", body, *list_items])))
    assert (
        rows(
            extract_text(create_df(spark, PAGES_SCHEMA, pages)).select(
                "page_id", "text"
            )
        )
        == expected
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_extracts_articles_from_sample_data(spark, scale):
    pages = sample("pages", "page_id", "url", "html", scale=scale)
    expected = [
        (page_id, url, text, len(text))
        for page_id, url, markup in pages
        for text in [extract_expected_article(markup)]
    ]
    assert rows(queries.main_texts(spark, get_sample_dir(scale))) == sort_rows(expected)


def test_entropy_alone_finds_articles_on_large_hosts(spark):
    """The sample's menus and adverts rotate through dozens of variants, so a strict threshold is required."""
    pages = sample("pages", "page_id", "url", "html", scale="sf0.1")
    pages_per_host = Counter(url.split("/")[2] for _, url, _ in pages)
    pages = [page for page in pages if pages_per_host[page[1].split("/")[2]] >= 100]
    actual = extract_text(
        create_df(spark, PAGES_SCHEMA, pages), threshold=0.8, trust_markup=False
    ).select("page_id", "text")
    assert dict(actual.collect()) == {
        page_id: extract_expected_article(markup) for page_id, _, markup in pages
    }
