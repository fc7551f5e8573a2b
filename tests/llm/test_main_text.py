"""Test article extraction on synthetic HTML pages."""

import pytest

from formloom.llm.html_outline import Outline
from formloom.llm.main_text import extract_article_text, extract_main_text
from formloom.sources.tables import local_table
from tests.llm.samples import prose

SCHEMA = "page_id long, url string, html string, text string, host string"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just text, 1 < 2", "just text, 1 < 2"),
        ("<p>a &amp;lt; b&nbsp;&#233;&#x1F600; &copy</p>", "a &lt; b é😀 ©"),
        ("<P> one\n\t<b>t</b>wo <P><i>three<br>four", "one two\nthree\nfour"),
        ('<p title="a > b">x<!-- <p>y -->z<script>"</p><p>no"</script></p>', "xz"),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<article><header><h1>Title</h1></header><div><p>Body text</p></div>",
            "Title\nBody text",
        ),
        (
            "<form><div class='sidebar-layout'><main><p>Wrapped</p></main></div></form>",
            "Wrapped",
        ),
        (
            "<main class='sidebar-left'><p>Beside a sidebar</p></main>",
            "Beside a sidebar",
        ),
        ("<article class='comments-open'><h1>Title</h1><p>Body", "Title\nBody"),
        (
            "<div class='post tag-social category-cookies'><p>Filed under</div>",
            "Filed under",
        ),
        (
            "<main hidden><p>An earlier view of the page</main><main><p>Shown</main>",
            "Shown",
        ),
        ("<template><main><p>Never rendered at all</main></template><p>Shown", "Shown"),
        (
            "<article><p>Body text<div class='tag-menu'>a b c</div></article>",
            "Body text",
        ),
        ("<nav>menu</nav><div class=ad>buy</div><footer>legal</footer>", ""),
        ("<p class=ad>buy<p>news<p hidden>not shown", "news"),
        ("<p>cut off <a href='x", "cut off"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: ascii(value[:20]),
)
def test_extracts_text_from_single_page(html, text):
    assert extract_article_text(html, []) == text


def test_removes_boilerplate_around_and_inside_article():
    noise = prose(1, 200)
    html = f"""<!DOCTYPE html><html><head><title>{noise}</title><style>p {{}}</style></head>
        <body class="has-sidebar"><header><h1>{noise}</h1></header>
        <div id="cookie-bar">{noise}</div>
        <div class="post"><h2>Head</h2><p>First <a href="/">link</a> and some more.</p>
          <div class="ad-slot">{noise}</div><form><p>{noise}</p></form><p>Second.</p>
          <section id="comments"><article><p>{noise}</p></article></section></div>
        <aside>{noise}</aside><div><a href="/">{noise}</a></div><footer>{noise}</footer>"""
    assert extract_article_text(html, []) == "Head\nFirst link and some more.\nSecond."


@pytest.mark.parametrize(
    "layout",
    [
        "<main>{story}<section id='comments'>{other}</section></main>",
        "<aside>{other}</aside>{story}",
        "<nav>{other}</nav><form>{story}</form>",
        "{story}<div class='related'>{other}</div>",
        "<footer>{other}</footer>{story}",
    ],
)
def test_excludes_teasers_and_comments_with_headlines(layout):
    story = "<article><h1>Title</h1><p>Body</p></article>"
    other = f"<article><h1>Another</h1><p>{prose(2, 50)}</p></article>"
    assert (
        extract_article_text(layout.format(story=story, other=other), [])
        == "Title\nBody"
    )


def test_paths_ignore_ids_digits_and_class_order():
    pages = (
        '<body><div class="post-17 wide" id="a">x',
        '<DIV CLASS="wide  post-3"><p>y',
    )
    assert {Outline(html).best_path() for html in pages} == {"body>div.post-*.wide"}


def test_paths_ignore_taxonomy_classes():
    taxonomy_classes = "category-news tag-a", "category-sport author-b", ""
    pages = (f'<article class="post {names}">x' for names in taxonomy_classes)
    assert {Outline(html).best_path() for html in pages} == {"body>article.post"}


def test_host_consensus_overrides_page_level_path(spark):
    def make_page(story, box="A box of middling length"):
        return f'<div class="box">{box}</div><div class="story n{len(story)}">{story}</div>'

    long_story = "word " * 40 + "end"
    box = "filler " * 30 + "end"
    pages = {
        1: ("https://a.example/1", make_page(long_story), long_story),
        2: ("http://me@A.example:80?x", make_page(long_story), long_story),
        3: ("https://a.example/3", make_page("Short", box), "Short"),
        4: (
            "https://a.example/4",
            "<section>Another template</section>",
            "Another template",
        ),
        5: ("https://b.example/5", make_page("Short", box), box),
        6: (None, make_page("Short", box), box),
        7: ("https://a.example/7", None, ""),
        8: ("not a url", "", ""),
        9: ("", make_page("word " * 100_000), "word " * 99_999 + "word"),
    }
    rows = [(page_id, url, html, "x", "x") for page_id, (url, html, _) in pages.items()]
    pages_df = local_table(
        spark, [*rows, rows[2], rows[2], (None, *rows[0][1:])], SCHEMA
    )
    assert sorted(map(tuple, extract_main_text(pages_df).collect())) == [
        (page_id, url, text) for page_id, (url, _, text) in pages.items()
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(local_table(spark, [], SCHEMA)).isEmpty()
