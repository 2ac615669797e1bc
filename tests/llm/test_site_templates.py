import pytest

from outlay.llm.html_tree import Page, render
from outlay.llm.site_templates import extract_main_text
from tests.llm.corpora import to_sorted_tuples, random_text, with_clashing_columns

SCHEMA = "page_id long, url string, html string"


def build_site_page(page_id, extra_html=""):
    """Build a page whose template can only be detected by its repetition across pages."""
    return (
        f'<div id="a{page_id}"><span>Welcome to our site</span></div>'
        f"<div><h1>Title {page_id}</h1><p>{random_text(page_id, 12)}</p>{extra_html}<div>Tell a <b>friend</b></div></div>"
    )


def article_text(page_id):
    return f"Title {page_id}\n{random_text(page_id, 12)}"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp; b&#33; &lt;p&gt;\n\t c</p><p> </p><p>d<b>e</b> <i>f",
            "a & b! <p> c\nde f",
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><style>p{}</style><!-- <p>no -->yes',
            "yes",
        ),
        (
            "<nav>menu</nav>lead<article><h1>T</h1><p><b>a<br><p>b</article><footer>f",
            "T\na\nb",
        ),
        (
            '<article>a<div class="x ad">no</div><form>no</form><section id="comments">no</section>b</article>',
            "a\nb",
        ),
        (
            "<header>site</header><main><header><h1>T</h1></header>a<aside><article>no</article></aside></main>",
            "T\na",
        ),
        (
            '<form><div class="with-sidebar"><article><h1>T</h1>a</article></div></form>',
            "T\na",
        ),
        (
            '<p hidden>no<p style="display: none">no<p title="a > b">1 < 2<P CLASS=Ad>no',
            "1 < 2",
        ),
        (
            "<ul><li><a href=/>Home</a> | <li><a>News</a></ul><p>See <a>this</a>.</div></span>",
            "See this.",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>cut <a href='", "a\nb\nc\ncut"),
        (
            '<header><h1>Site</h1></header><div id="has-sidebar"><h1>T</h1>the text<p id=sidebar>no</div>',
            "T\nthe text",
        ),
        (
            '<h1>T</h1>a<div id="comments"><article><h1>no</h1>a long answer</article></div>',
            "T\na",
        ),
        (
            '<article class="tag-social"><h2 id="search">Search</h2></article><div class=related><article>no',
            "Search",
        ),
        (
            "<p>a<svg><g><text>no</text></g></svg>b<svg />c&#" + "1" * 5000 + ";",
            "abc\ufffd",
        ),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, "deep"),
        ("a" + "<!--" * 50_000, "a"),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_extraction_strips_markup_and_tagged_boilerplate(markup, text):
    assert render(Page(markup).main_parts()) == text


def test_template_removal_is_scoped_to_host(spark, either_plan):
    rare_paragraph = "<p>Said twice.</p>"
    rows = [
        (
            n,
            f"https://Big.example:{n}/{n}",
            build_site_page(n, rare_paragraph * (n < 2)),
        )
        for n in range(8)
    ]
    rows += [
        (8, "http://small.example/", build_site_page(8)),
        *((n, None, build_site_page(n)) for n in range(9, 15)),
    ]
    texts = dict(
        extract_main_text(spark.createDataFrame(rows, SCHEMA))
        .select("page_id", "text")
        .collect()
    )
    assert [texts[n] for n in range(8)] == [
        article_text(n) + "\nSaid twice." * (n < 2) for n in range(8)
    ]
    assert all(
        texts[n] == f"Welcome to our site\n{article_text(n)}\nTell a friend"
        for n in range(8, 15)
    )


def test_article_duplicated_across_urls_is_not_treated_as_template(spark):
    rows = [
        (
            n,
            f"http://a.example/{n}",
            f"<nav>{n}</nav><article><p>The story.</p></article>",
        )
        for n in range(20)
    ]
    assert {
        row.text
        for row in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    } == {"The story."}


def test_paragraphs_shared_by_article_revisions_are_not_treated_as_template(spark):
    def build_page(title, body, note):
        return f"<article><h1>{title}</h1><p>{body}</p><p>{note}</p><div>Tell a friend</div></article>"

    articles = [("Flood", random_text("flood", 50), f"Update {n}") for n in range(8)]
    articles += [(f"Title {n}", random_text(n, 50), f"Note {n}") for n in range(3)]
    rows = [
        (n, f"http://a.example/{n}", build_page(*article))
        for n, article in enumerate(articles)
    ]
    texts = dict(
        extract_main_text(spark.createDataFrame(rows, SCHEMA))
        .select("page_id", "text")
        .collect()
    )
    assert texts == dict(enumerate(map("\n".join, articles)))


def test_edge_case_rows_each_produce_one_output_row(spark):
    long_text = random_text("long", 200_000)
    rows = [
        (1, "http://a/", None),
        (1, "http://a/", None),
        (None, "::", "😀"),
        (2, "", ""),
        (3, "http://a/", long_text),
    ]
    result_df = extract_main_text(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        (*row[:2], row[2] or "", len(row[2] or "")) for row in rows
    )
