"""Test main text extraction on synthetic HTML pages."""

import pytest
from pyspark.sql import functions as F

from tellerworks.llm import site_templates
from tellerworks.llm.html_page import Page
from tellerworks.llm.site_templates import (
    extract_main_text,
    extract_host,
    learn_templates,
)
from tellerworks.plans.frames import literal_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)
from tests.rows import row_multiset, values


def extract_page_texts(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    pages_df = literal_rows(
        spark, rows_with_ids, "page_id long, url string, html string"
    ).repartition(3)
    return values(
        extract_main_text(pages_df, learn_templates(pages_df)).orderBy("page_id"),
        "text",
    )


def make_non_semantic_page(blocks, ad_text="Buy a kettle today"):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    body_html = "".join(
        f"<div>{block}</div>" for block in [*blocks[1:], "Tell a friend"]
    )
    return f"<div>The Daily Example</div><div><h1>{blocks[0]}</h1>{body_html}</div><div>{ad_text}</div>"


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a&amp;b &lt;p&gt;\n &#233;&nbsp;&amp;amp; 1 < 2<br>c<b>d</b>",
            "a&b <p> é &amp; 1 < 2 cd",
        ),
        (
            "<title>t</title><script>x='</p><p>y'</script><STYLE>p{}</STYLE><!-- <p>z --><p title='a>b'>text",
            "text",
        ),
        (
            "<p><b>1<p>2</b></i></div><ul><li>3<li>4</ul>5<p>cut <a hre",
            "1\n\n2\n\n3\n\n4\n\n5\n\ncut",
        ),
        (
            "<header><h1>Site</h1></header><nav>m</nav><p>story</p><aside>s</aside><form>f</form><footer>e",
            "story",
        ),
        (
            "<div class='Cookie-Bar'>c</div><p>a <span hidden>h</span>b</p><div role=navigation>n</div>",
            "a b",
        ),
        (
            "<p>beside</p><article><header><h1>T</h1></header><p>s</p><div class=ad>x</div></article>",
            "T\n\ns",
        ),
        (
            "<article><h1>T</h1></article><div id=comments><article>a far longer remark</article></div>",
            "T",
        ),
        (
            "<form><div class=sidebar-left><h1>T</h1><p>story</p><div class=sidebar>s</div></div></form>",
            "T\n\nstory",
        ),
        (
            "<div class='tag-ads'><h2 id=social-life>T</h2></div><div id=userComments>c</div>",
            "T",
        ),
        (
            "<div><a>Home</a> | <a>News</a></div><p>See <a>this</a> for more.</p>",
            "See this for more.",
        ),
        ("plain &#" + "9" * 5_000 + "; text", "plain � text"),
        ("<div><b>" * 20_000 + "deep" + "</p>" * 20_000, "deep"),
        ("<nav>only a menu</nav><script>never closed", ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_without_template(html, expected):
    assert Page(html).main_text() == expected


def test_boilerplate_removal_is_scoped_to_host(spark, as_if_large):
    articles = [
        [
            f"Title {n}",
            generate_text(n, 40),
            f"End {n}" if n % 3 else "A line that a third quote",
        ]
        for n in range(30)
    ]
    rows = [
        (
            f"https://News.example/{n}",
            make_non_semantic_page(article, f"Advert {n % 6}"),
        )
        for n, article in enumerate(articles)
    ]
    rows.append(("https://other.example/", make_non_semantic_page(articles[0])))
    other_host_blocks = [
        "The Daily Example",
        *articles[0],
        "Tell a friend",
        "Buy a kettle today",
    ]
    assert extract_page_texts(spark, rows) == [
        "\n\n".join(article) for article in [*articles, other_host_blocks]
    ]


def test_removes_ad_repeated_on_three_pages_regardless_of_host_size(spark):
    articles = [[f"Title {n}", generate_text(n, 20)] for n in range(6_302)]
    rows = [
        (f"//news.example/{n}", make_non_semantic_page(article, f"Advert {n // 3}"))
        for n, article in enumerate(articles)
    ]
    expected = [
        *articles[:-2],
        *([*article, "Advert 2100"] for article in articles[-2:]),
    ]
    assert extract_page_texts(spark, rows) == [
        "\n\n".join(article) for article in expected
    ]


def test_large_and_small_templates_produce_same_rows(spark, as_if_large, monkeypatch):
    html_pages = [
        make_non_semantic_page([f"Title {n}", generate_text(n, 40)], f"Advert {n // 3}")
        for n in range(30)
    ]
    rows = [
        ("//large.example", html) for html in [*html_pages, html_pages[0], None, ""]
    ]
    rows += [
        *(("//small.example", html) for html in html_pages[:5]),
        (None, html_pages[0]),
        ("//other.example", html_pages[0]),
    ]
    pages_df = with_colliding_columns(
        literal_rows(spark, rows, "url string, html string")
    )
    templates = learn_templates(pages_df)
    columns = ("url", "html", "text", "n_template_subtrees")
    expected = row_multiset(extract_main_text(pages_df, templates), *columns)
    monkeypatch.setattr(site_templates, "SMALL_TEMPLATE", 8)
    result = extract_main_text(pages_df, templates)
    assert row_multiset(result, *columns) == expected
    assert_colliding_columns_preserved(result)


def test_removes_unmarked_comments_under_repeated_heading(spark):
    articles = [[f"Title {n}", generate_text(n, 40)] for n in range(6)]
    comments = [
        f"<div>\n<h3>Your say</h3><div>{generate_text(-n, 50)}</div></div>"
        for n in range(6)
    ]
    rows = [
        ("http://news.example/", make_non_semantic_page(articles[n]) + comments[n])
        for n in range(6)
    ]
    assert extract_page_texts(spark, rows) == [
        "\n\n".join(article) for article in articles
    ]


def test_article_duplicated_across_urls_is_not_treated_as_boilerplate(spark):
    articles = [["Popular", generate_text("popular", 40)]] * 40 + [
        [f"Title {n}", generate_text(n, 40)] for n in range(6)
    ]
    rows = [
        (f"http://news.example/?{n}", make_non_semantic_page(article, f"Offer {n % 2}"))
        for n, article in enumerate(articles)
    ]
    assert extract_page_texts(spark, rows) == [
        "\n\n".join(article) for article in articles
    ]


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    long_text = generate_text("long", 200_000)
    rows = [
        (None, "<p>a"),
        (None, "<p>a"),
        ("no url", "<p>b"),
        ("http://a.example", None),
        ("http://a.example", ""),
    ]
    pages_df = with_colliding_columns(
        literal_rows(
            spark,
            [*rows, ("//a.example", f"<p>{long_text}")],
            "url string, html string",
        )
    )
    result = extract_main_text(
        pages_df.withColumn("TEXT", F.lit(1)), learn_templates(pages_df)
    )
    assert row_multiset(result, "text") == {"a": 2, "b": 1, "": 2, long_text: 1}
    assert_colliding_columns_preserved(result)
    assert extract_page_texts(spark, []) == []


def test_extracts_host_from_url(spark):
    urls = [
        "HTTP://u:p@A.example:80/x?y=//z",
        "https://a.example#b",
        "http://[::1]/",
        "a b",
        None,
    ]
    hosts = values(
        literal_rows(spark, zip(urls), "url string").select(extract_host(F.col("url")))
    )
    assert hosts == ["a.example", "a.example", "[::1]", None, None]
