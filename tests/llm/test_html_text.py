import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadworthy.llm.html_text import extract_main_text, extract_page_text

# All pages here are synthetic test data; some have intentionally malformed markup.
LONG_PARAGRAPH = " ".join(
    ["Two sentences like this one make the paragraph of an article."] * 2
)


def test_text_density_finds_article_without_semantic_tags():
    menu = "".join(
        f"<li><a href='/{n}'>Section number {n} of this site</a>" for n in range(20)
    )
    page = f"""<body><div><ul>{menu}</ul></div><div><div>Log in or sign up</div></div>
        <div><div><h1>Title</h1><p>{LONG_PARAGRAPH}</p><p>Short.</p><p>{LONG_PARAGRAPH}</p><p>End.</p></div></div>
        <div><div>Copyright, imprint and contact</div></div></body>"""
    assert (
        extract_page_text(page)
        == f"Title\n{LONG_PARAGRAPH}\nShort.\n{LONG_PARAGRAPH}\nEnd."
    )


def test_keeps_all_dense_regions_including_ties():
    def build_page(*blocks):
        return "".join(f"<div><div>{block}</div></div>" for block in blocks)

    assert (
        extract_page_text(build_page(LONG_PARAGRAPH * 2, "Buy now", LONG_PARAGRAPH * 3))
        == f"{LONG_PARAGRAPH * 2}\n{LONG_PARAGRAPH * 3}"
    )
    assert extract_page_text(build_page("one", "to", "two")) == "one\ntwo"


@pytest.mark.parametrize("element", ["article", "main"])
def test_keeps_article_with_short_lines_when_another_block_is_denser(element):
    page = f"<div><p>{LONG_PARAGRAPH}</p></div><{element}>{'<p>short line</p>' * 500}</{element}>"
    assert extract_page_text(page).splitlines() == ["short line"] * 500
    assert extract_page_text(f"<p>Skip to content</p><{element}>Hi</{element}>") == "Hi"


def test_keeps_both_short_article_and_longer_text_outside_it():
    page = f"<div><p>{LONG_PARAGRAPH}</p></div><article>Next week</article><div>Log in</div>"
    assert extract_page_text(page) == f"{LONG_PARAGRAPH}\nNext week"


def test_removes_boilerplate_regardless_of_length_or_position():
    page = f"""<head><title>{LONG_PARAGRAPH}</title><style>p {{}}</style></head><body class="has-sidebar">
        <header>{LONG_PARAGRAPH}</header><div id="cookie-notice">{LONG_PARAGRAPH}</div><nav>{LONG_PARAGRAPH}</nav>
        <article class="tag-cookies"><h1>Hi</h1><div class="ad top"><div>{LONG_PARAGRAPH}</div></div>
        <p class=promo>{LONG_PARAGRAPH}<p>One<form><input><label>{LONG_PARAGRAPH}</label></form><p hidden>{LONG_PARAGRAPH}</p>
        <p><a href="/">Two</a><section class="comments"><article>{LONG_PARAGRAPH}</article></section>
        </article><aside>{LONG_PARAGRAPH}</aside><footer>{LONG_PARAGRAPH}</footer>"""
    assert extract_page_text(page) == "Hi\nOne\nTwo"


def test_keeps_link_only_lines_inside_a_region_but_not_at_its_edges():
    link = "<p><a href=/more/>Read more</a></p>"
    page = f"{link}<p>{LONG_PARAGRAPH}</p>{link}<p>{LONG_PARAGRAPH}</p>{link}"
    assert extract_page_text(page) == f"{LONG_PARAGRAPH}\nRead more\n{LONG_PARAGRAPH}"


@pytest.mark.parametrize(
    "header", ["<header>{}</header>", "<div class='entry-header'>{}</div>"]
)
def test_removes_headers_except_article_headline(header):
    site_header = header.format("<h1>Site</h1>")
    article_header = header.format("<h1>Title</h1><p>Posted today</p>")
    assert (
        extract_page_text(
            f"{site_header}<article>{article_header}<p>{LONG_PARAGRAPH}</p></article>"
        )
        == f"Title\n{LONG_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "wrapper", ["<form>", "<nav>", "<div class='layout-sidebar-right'>"]
)
def test_article_inside_boilerplate_is_used_only_as_fallback(wrapper):
    comments = f"<section class=comments><article>{LONG_PARAGRAPH}</article></section>"
    wrapped = f"{wrapper}Search<article><p>Wrapped. {LONG_PARAGRAPH}</p><nav>Next</nav></article>{comments}"
    assert (
        extract_page_text(f"<p>Skip to content</p>{wrapped}")
        == f"Wrapped. {LONG_PARAGRAPH}"
    )
    assert extract_page_text(f"<p>{LONG_PARAGRAPH}</p>{wrapped}") == LONG_PARAGRAPH
    assert extract_page_text(f"<article>Brief.</article>{wrapped}") == "Brief."
    assert extract_page_text(f"{wrapper}{comments}") == ""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<P>a &amp;lt; b&nbsp;\n\t&#x1F600; &lt;i&gt;</P>", "a &lt; b 😀 <i>"),
        ("<p>un<b>bro</b>ken<br>line", "unbroken\nline"),
        (
            '<script>x = "</p><p>no";</script><!-- <p>no --><p title="a > b">1 < 2',
            "1 < 2",
        ),
        ("<main><p><b>open</main></b></div><footer>no", "open"),
        ("text<script>never closed", "text"),
        ("text<a href='never closed", "text"),
        ("<nav>only a menu</nav>", ""),
        ("<!-->one<!-- no --!> two<script>no</script\tjunk> three", "one two three"),
        ("<main><p class=promo><b>no<p>one<ul><li class=ad><i>no<li>two", "one\ntwo"),
        ("<p>one<button><div>no</div></button><svg hidden/>two", "one\ntwo"),
        ("<p>shown<span style='color: red; DISPLAY : none'>no</span>", "shown"),
        (
            "<form>no<main><div class='text-with-sidebar'>wrapped</main>no</form>",
            "wrapped",
        ),
    ],
)
def test_parses_markup_and_character_references(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\"& \n;#", "p", "a", "nav", "<!--", "script", "&#xD800;"]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(parts):
    lines = extract_page_text("".join(parts)).encode().decode().splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


@pytest.mark.parametrize(
    "part",
    [
        "<div>",
        "</div>",
        "<a b='",
        "<a b=",
        "<!--",
        "<",
        "&",
        "<b><p>",
        "<style </style ",
    ],
)
def test_pathological_markup_parses_in_linear_time(part):
    assert extract_page_text(f"<main>kept</main>{part * 100_000}") in (
        "kept",
        part * 100_000,
    )


def test_handles_character_references_with_thousands_of_digits():
    assert extract_page_text(f"a&#{'9' * 5000};b &#{'0' * 5000}65;") == "a\ufffdb A"


def test_edge_case_rows_empty_input_and_column_name_collisions(spark):
    rows = [
        (None,),
        ("",),
        ("<p>é😀",),
        ("<p>é😀",),
        (f"<p>{LONG_PARAGRAPH}" * 20_000,),
    ]
    pages = spark.createDataFrame(rows, "html string").withColumn("text", F.lit(1))
    extracted_df = extract_main_text(pages.withColumn("n_chars", F.lit("?")))
    max_chars = 20_000 * (len(LONG_PARAGRAPH) + 1) - 1
    assert [row.n_chars for row in extracted_df.collect()] == [0, 0, 2, 2, max_chars]
    assert extract_main_text(pages.limit(0)).count() == 0
