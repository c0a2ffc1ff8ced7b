import html
import re

import pytest

from ablens.llm import queries
from ablens.llm.extraction import extract_main_text, select_content_paths
from tests.helpers import assert_rows, create_df, rows
from tests.llm.corpus import generate_text, read_table_rows, with_clashing_columns

# Synthetic pages, some with deliberately malformed markup, and their expected main text.
SINGLE_PAGE_CASES = {
    "nothing": (None, ""),
    "empty": ("", ""),
    "bare text": ("1 < 2 &amp;\n 3 > 2", "1 < 2 & 3 > 2"),
    "endless references": (f"&#{'0' * 9000}65;&#{'9' * 9000};", "A\ufffd"),
    "only clutter": (
        "<nav>Home</nav><div class='cookie-notice'>We bake.</div><footer>Bye</footer>",
        "",
    ),
    "clutter inside the article": (
        "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>One <a href='/a>b'>li</a>nk"
        "<span class=ad>Buy</span>.<div id=adSlot1>Buy</div><form><p>Join</form><p hidden>Unseen<p>Two&#33;"
        "<ul><li><a>a</a><li><a>b</a><li><a>c</a></ul><section class=comments><article>Me too</article></section>"
        "<script>if (a < b) write('</article>')</script><!-- <p>Draft --><p>Three</article><aside>More</aside>",
        "Title\nOne link.\nTwo!\nThree",
    ),
    "lists and tables": (
        "<MAIN><p>Intro text<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>d<td>e<tr><td>f</table>g<br>h</b></MAIN>",
        "Intro text\na\nb\nc\nd\ne\nf\ng\nh",
    ),
    "title beside the body": (
        "<div class='page has-sidebar'><div class=post><h1>Title</h1><div class=body><p>Some longer words</p></div>"
        "</div><div class=sidebar><p>Many more words than the article has, but of no use to anyone</p></div></div>",
        "Title\nSome longer words",
    ),
    "a linked logo and unnamed surroundings": (
        "<div><h1><a href=/>Logo</a></h1></div><div><h2>News</h2><p>The longest text here</div><div>Small print</div>",
        "News\nThe longest text here",
    ),
    "a form around everything": (
        "<form><div class=menu>Menu</div><main><p>Text</p></main></form>",
        "Text",
    ),
    "cut off": ("<article><p>Kept<p>Also <a href='", "Kept\nAlso"),
    "deep and long": (
        "<div>" * 5_000 + "<p>word</i>" * 20_000,
        "\n".join(["word"] * 20_000),
    ),
}


def create_pages_df(spark, records):
    return with_clashing_columns(
        create_df(spark, records, "text string, url string, html string").coalesce(3)
    )


def make_templated_page(page_id, num_comment_words):
    """Build a page whose class names do not indicate which element holds the main content."""
    article = f"<div class='k k{page_id}'><p>{generate_text(30, page_id)}</p></div>"
    return f"<div class=w>{article}<div class=z><p>{generate_text(num_comment_words, -page_id)}</p></div></div>"


@pytest.fixture(scope="module")
def extracted(spark):
    records = [(name, None, markup) for name, (markup, _) in SINGLE_PAGE_CASES.items()]
    return rows(
        extract_main_text(
            create_pages_df(spark, records * 2).selectExpr("*", "text AS name")
        ),
        "name",
        "text",
    )


@pytest.mark.parametrize("name", SINGLE_PAGE_CASES)
def test_extracts_main_text_from_single_page(extracted, name):
    assert [text for case_name, text in extracted if case_name == name] == [
        SINGLE_PAGE_CASES[name][1]
    ] * 2


def test_host_content_paths_override_wrong_page_level_choice(spark, without_broadcasts):
    records = [
        (
            "",
            f"https://Big.example/{n}",
            make_templated_page(n, 200 if n % 4 == 0 else 10),
        )
        for n in range(1, 40)
    ]
    records += [
        (
            "",
            f"//big.example:80/{n}",
            f"<article>{generate_text(30, n)}</article>Small print",
        )
        for n in range(40, 44)
    ]
    pages_df = create_pages_df(
        spark, [*records, ("", "https://alone.example/", make_templated_page(4, 200))]
    )
    assert rows(select_content_paths(pages_df)) == [
        ("big.example", ["body>article", "body>div.w>div.k.k#"])
    ]
    assert_rows(
        rows(extract_main_text(pages_df), "text"),
        [*((generate_text(30, n),) for n in range(1, 44)), (generate_text(200, -4),)],
    )


def test_query_extracts_every_generated_article(spark, data_dirs):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = read_table_rows(data_dirs["sf0.01"], "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, text := extract_article(markup), len(text))
        for page_id, url, markup in pages
    ]
    assert_rows(
        queries.page_texts(spark, data_dirs["sf0.01"]).drop("content_path"), expected
    )


def test_empty_table_returns_no_rows(spark):
    assert rows(extract_main_text(create_pages_df(spark, []))) == []
