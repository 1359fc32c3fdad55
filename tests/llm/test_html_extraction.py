"""Tests for HTML main-text extraction. All sites and pages are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import vocabulary, with_conflicting_columns
from tests.support import sort_rows, collect_tuples
from tillwatch.llm.article_slots import ArticleExtractor
from tillwatch.llm.html_extraction import extract_main_text, infer_wrappers
from tillwatch.llm.html_tokens import parse
from tillwatch.llm.wrappers import Wrapper
from tillwatch.sources.inputs import create_local_dataframe

PAGES_SCHEMA = "page_id bigint, url string, html string"
WORDS = vocabulary(9)
NOTICE = " ".join(WORDS[:150])

# The first layout uses semantic markup, the second opaque class names, and the last two neither.
LAYOUTS = (
    "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><h1>{title}</h1>{body}"
    "<div class='share-bar'>Share this</div></article><section id=comments>{comments}</section>"
    "</main><aside><p>{teaser}</p></aside><footer>{notice}</footer>",
    "<div class=k>{menu}</div><div class=n><p>{notice}</p></div><div class=w><h1>{title}</h1>"
    "<div class=b>{body}<div class=x>Buy our things</div><div class=r><h4>More</h4>{menu}</div>"
    "</div><div class=c>{comments}</div></div><div class=s><p>{teaser}</p></div>",
    "<form><div>{menu}</div><div><h1>{title}</h1>{body}<div><h3>Replies</h3>{comments}</div></div>"
    "<div>{notice}</div></form>",
    "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>{notice}</table>",
)


def generate_page(layout: str, rng: random.Random) -> tuple[str, str]:
    """Return a page's HTML and main text. Some articles are much shorter than the boilerplate."""

    def generate_phrase(max_words: int) -> str:
        return " ".join(rng.choices(WORDS, k=rng.randint(3, max_words)))

    title = generate_phrase(6)
    paragraphs = [generate_phrase(80) for _ in range(rng.choice([1, 1, 4, 9]))]
    comment_template = "<div class=m><div class=u>{}</div><p>{}</p></div>"
    html = layout.format(
        title=title,
        body="".join(f"<p>{text}" for text in paragraphs),
        menu="<ul>"
        + "".join(f"<li><a href=/>{generate_phrase(3)}</a>" for _ in range(4))
        + "</ul>",
        comments="".join(
            comment_template.format(generate_phrase(3), generate_phrase(50))
            for _ in range(rng.randint(0, 8))
        ),
        teaser=generate_phrase(30),
        notice=NOTICE,
    )
    return f"<html><head><title>{title}</title></head><body>{html}", " ".join(
        [title, *paragraphs]
    )


def extract_single_page(html: str) -> str:
    return ArticleExtractor(Wrapper.infer([parse(html)])).read(parse(html))


def test_wrapper_infers_slots_optionals_and_repeated_groups_from_mismatches():
    pages = (
        "<h1>a</h1><dl><dt>b<dd>c</dl>",
        "<h1>d</h1><h2>e</h2><dl><dt>f<dd>g<dt>h<dd>i</dl>",
    )
    wrapper = Wrapper.from_json(Wrapper.infer(list(map(parse, pages))).to_json())
    assert str(wrapper.root) == (
        "<h1>#TEXT</h1>(<h2>#TEXT</h2>)?<dl>(<dt>#TEXT</dt><dd>#TEXT</dd>)+</dl>"
    )


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_text_from_unseen_and_redesigned_pages(layout):
    rng = random.Random(10)
    extractor = ArticleExtractor(
        Wrapper.infer([parse(generate_page(layout, rng)[0]) for _ in range(16)])
    )
    for html, text in (generate_page(layout, rng) for _ in range(50)):
        assert extractor.read(parse(html)) == text
    assert (
        extractor.read(parse("<nav>Home</nav><section class=new><p>All new</section>"))
        == "All new"
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp;lt; b&#33; &eacute;\n\t c</p><p> d<br>e </p>", "a &lt; b! é c d e"),
        (
            "<P>un<B>bro</b>ken <a href='a>b'>link</a> 1 < 2<p>next",
            "unbroken link 1 < 2 next",
        ),
        (
            "<script>x='</p><p>'</script><style>p{}</style><!-- <p>no --><p>yes<!-- open",
            "yes",
        ),
        (
            "<article><p>kept</p><p hidden>no</p><form>Mail: <input></form></article>",
            "kept",
        ),
        (
            "<article><p>one<span class=ad><span>no</span>no</span> two</p></article>",
            "one two",
        ),
        (
            "<article><h2>Head</h2><ul><li>a<li>b</ul><pre>c</pre></div></article>",
            "Head a b c",
        ),
        (
            "<article><header><h1>Title</h1><p>By Kim</header><p>Text</article>",
            "Title Text",
        ),
        (
            "<h1>T</h1><section><h2>a</h2>b</section><section>cd</section><div><p>not",
            "T a b cd",
        ),
        ("<nav>Home</nav><footer>Imprint</footer>", ""),
        ("plain text", "plain text"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(11),
)
def test_extracts_single_page_from_markup_alone(html, text):
    assert extract_single_page(html) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from('<p> </p> <div> </div> <nav> <td> <a <!-- " = > &# x'.split())
    )
)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = extract_single_page(" ".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_text_for_every_row_with_shuffle_join(spark, without_broadcasts):
    rng = random.Random(11)
    cases = [
        (f"https://site{i}.example/{rng.random()}", *generate_page(LAYOUTS[i], rng))
        for i in rng.choices(range(len(LAYOUTS)), k=160)
    ]
    cases += [
        ("https://site0.example/a", None, ""),
        ("https://site1.example/b", "", ""),
    ]
    cases += [(None, "<p>no url 🙂</p>", "no url 🙂")]
    cases += [("::", "<p>long" * 9000, "long " * 8999 + "long")]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = create_local_dataframe(
        spark, [(page_id, url, html) for page_id, (url, html, _) in rows], PAGES_SCHEMA
    )
    assert collect_tuples(
        extract_main_text(with_conflicting_columns(pages_df))
    ) == sort_rows((page_id, url, text, len(text)) for page_id, (url, _, text) in rows)


def create_crawl_df(spark, pages_by_host: dict[str, list[str]]):
    pages = [
        (host, html)
        for host, site_pages in pages_by_host.items()
        for html in site_pages
    ]
    rows = [
        (page_id, f"https://{host}.example/{page_id}", html)
        for page_id, (host, html) in enumerate(pages)
    ]
    return create_local_dataframe(spark, rows, PAGES_SCHEMA)


def test_wrapper_inference_uses_every_host_page_regardless_of_size(spark):
    site_pages = [
        f"<title>T{i}</title><h1>T{i}</h1>"
        + f"<section><p>text {i} <a href=/>link</a></section>" * (1 if i % 10 else 5)
        + f"<div class=foot><p>Imprint<p>Offer {i % 7}</div>"
        for i in range(300)
    ]
    site_pages[1] = site_pages[1].replace("text", "long " * 2**18)
    [wrapper_row] = infer_wrappers(
        create_crawl_df(spark, {"site": site_pages})
    ).collect()
    assert Wrapper.from_json(wrapper_row.wrapper).root.pages == 300
    assert wrapper_row.wrapper == Wrapper.infer(list(map(parse, site_pages))).to_json()


def test_merged_partial_wrappers_extract_every_page(spark):
    rng = random.Random(12)
    pages_by_host = {
        f"site{i}": [generate_page(layout, rng) for _ in range(400)]
        for i, layout in enumerate(LAYOUTS)
    }
    pages_by_host["copies"] = [generate_page(LAYOUTS[0], rng)] * 400
    anchors = ("".join(rng.choices("bcdfgh", k=12)) for _ in range(400))
    page_template = (
        "<title>{0}</title><article><h2 id={0}>On {0}</h2><p>All about {0}</article>"
    )
    pages_by_host["anchors"] = [
        (page_template.format(anchor), f"On {anchor} All about {anchor}")
        for anchor in anchors
    ]
    pages_df = create_crawl_df(
        spark,
        {
            host: [html for html, _ in site_pages]
            for host, site_pages in pages_by_host.items()
        },
    )

    wrappers_df = infer_wrappers(pages_df, pages_per_part=10)
    expected_texts = [
        text for site_pages in pages_by_host.values() for _, text in site_pages
    ]
    assert collect_tuples(
        extract_main_text(pages_df, wrappers_df), "page_id", "text"
    ) == list(enumerate(expected_texts))
    expressions = dict(collect_tuples(wrappers_df, "host", "expression"))
    assert (
        expressions["anchors.example"]
        == "<article><h2>#TEXT</h2><p>#TEXT</p></article>"
    )


def test_keeps_all_sections_of_long_article_when_other_articles_are_short():
    def build_page(page_id: int, n_sections: int) -> str:
        body = "".join(
            f"<section><p>Part {i} of {page_id}</section>" for i in range(n_sections)
        )
        return f"<title>T{page_id}</title><h1>T{page_id}</h1>{body}"

    extractor = ArticleExtractor(
        Wrapper.infer([parse(build_page(i, 1 if i else 3)) for i in range(30)])
    )
    assert (
        extractor.read(parse(build_page(0, 3)))
        == "T0 Part 0 of 0 Part 1 of 0 Part 2 of 0"
    )


def test_keeps_text_list_where_other_pages_have_link_lists():
    page_template = (
        "<article><h1>T{0}</h1><p>The text of article {0}</p><ul><li>{1}</ul></article>"
    )
    site_pages = [
        page_template.format(i, "<a href=/>More</a>" if i else "Two eggs")
        for i in range(30)
    ]
    extractor = ArticleExtractor(Wrapper.infer(list(map(parse, site_pages))))
    assert extractor.read(parse(site_pages[0])) == "T0 The text of article 0 Two eggs"
    assert extractor.read(parse(site_pages[1])) == "T1 The text of article 1"


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_local_dataframe(spark, [], PAGES_SCHEMA)).isEmpty()
