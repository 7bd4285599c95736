"""Tests for HTML extraction on pages with known article text. All sites and reader comments are synthetic."""

import html
import random
import re

import pytest
from pyspark.sql.functions import lit

from filmlake.llm import queries
from filmlake.llm.extraction import infer_templates, extract_text
from filmlake.llm.markup import tokenize
from filmlake.llm.slots import ROOT_SLOT, extract_article_blocks, assign_slots
from tests.llm.support import collect_column, generate_prose, sample
from tests.support import get_data_dir, create_df, rows

PAGES_SCHEMA = "page_id bigint, url string, html string"

# No tag or class marks the boilerplate, so it can only be detected by comparing pages from the same host.
LAYOUTS = {
    "boxes.example": (
        "<html><body><div>{menu}</div><div><div><h1>{title}</h1>{paragraphs}<div>Tell a friend</div></div>"
        "<div><p>{teaser}</p><p>{teaser}</p></div></div><div>{legal}</div></body></html>"
    ),
    "table.example": "<table><tr><td>{menu}<td class=c><h1>{title}</h1>{paragraphs}<td>{teaser}<tr><td>{legal}</table>",
    "blog.example": (
        "<body><div class=k1>{teaser}</div><h1>{title}</h1><div class='k2 p-{number}'>{paragraphs}{replies}</div>"
        "<div class=k3>{legal}</div>"
    ),
}


def make_page(layout, page_number):
    rng = random.Random(page_number)
    title, paragraphs = generate_prose(page_number, 5), [
        generate_prose(rng.random(), rng.randint(20, 90))
        for _ in range(rng.randint(0, 6))
    ]
    paragraphs += ["A line that many articles have."] * (page_number % 3 == 0)
    reply_template = "<div class=k4><div>{}</div><p>{}</p><div>Answer this</div></div>"
    sections = dict(
        menu="".join(
            f"<a href='/{word}'>{word}</a> | "
            for word in generate_prose(rng.random(), 5).split()
        ),
        paragraphs="".join(f"<p>{paragraph}" for paragraph in paragraphs),
        replies="".join(
            reply_template.format(
                generate_prose(rng.random(), 2), generate_prose(rng.random(), 30)
            )
            for _ in range(page_number % 4)
        ),
        teaser=generate_prose(rng.random(), 15),
        legal=generate_prose(-1, 70),
    )
    return layout.format(number=page_number, title=title, **sections), " ".join(
        [title, *paragraphs]
    )


def run_extraction(pages_df):
    return extract_text(pages_df, infer_templates(pages_df))


def test_query_returns_article_text_for_each_page(spark):
    def get_article_text(markup):
        element = re.search("(?s)<article>.*</article>", markup)[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", element)).split())

    expected = [
        (page_id, url, get_article_text(markup), len(get_article_text(markup)))
        for page_id, url, markup in rows(sample(spark, "pages"))
    ]
    assert (
        rows(queries.page_texts(spark, get_data_dir("sf0.01")).drop("by_template"))
        == expected
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_templates_extract_article_without_semantic_markup(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    pages = [
        (f"https://{host}/{n}", *make_page(layout, n))
        for host, layout in LAYOUTS.items()
        for n in range(40)
    ]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(pages)],
    )
    actual = rows(run_extraction(pages_df), "page_id", "text", "by_template")
    assert actual == [
        (page_id, text, True) for page_id, (_, _, text) in enumerate(pages)
    ]
    fallback_texts = collect_column(
        extract_text(pages_df, infer_templates(pages_df.limit(0))), "text", "page_id"
    )
    assert (
        sum(extracted == text for extracted, (_, _, text) in zip(fallback_texts, pages))
        < len(pages) / 2
    )


def test_duplicated_article_is_not_treated_as_template(spark):
    markup = "<div><p>the only article of this site</p><p>its second part</p></div><div>{}</div>"
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, "http://a/", markup.format(page_id)) for page_id in range(9)],
    )
    assert set(collect_column(run_extraction(pages_df), "text", "page_id")) == {
        "the only article of this site its second part"
    }


def test_token_class_must_be_ordered_and_nested_in_one_slot():
    def get_parent_slots(keys):
        return assign_slots(keys, [{"tokens": [1, 2, 3]}, {"tokens": [4, 5]}])[1]

    assert assign_slots(
        [1, 9, 2, 4, 9, 5, 3], [{"tokens": [1, 2, 3]}, {"tokens": [4, 5]}]
    )[0][1::3] == [1, 4]
    assert get_parent_slots([1, 2, 4, 5, 4, 5, 3]) == {1: ROOT_SLOT, 4: 2}
    for invalid_keys in ([1, 4, 2, 5, 3], [1, 5, 4, 2, 3], [1, 4, 5, 2, 4, 5, 3]):
        assert get_parent_slots(invalid_keys) == {1: ROOT_SLOT, 4: None}


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "plain &amp; <B>bo</B>ld&nbsp;\n a<br>b &lt;p&gt; 1 < 2 &#x1F3AC;",
            "plain & bold a b <p> 1 < 2 🎬",
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><!-- <p>y --><p title='a>b'>kept<style>p{}",
            "kept",
        ),
        (
            "<header>h</header><nav>n</nav><p>one<form><p>f</form><p>two<aside>s</aside><footer>f",
            "one two",
        ),
        (
            "<p>one</p><div class='cookieNotice'>c</div><div id=comments><article>c</article></div><p hidden>h",
            "one",
        ),
        (
            "<article><header><h1>T</h1></header><p>lead</p><div><p>long body</p><p>more</div></article>x",
            "T lead long body more",
        ),
        (
            "<div class='has-sidebar'><ul><li><a href=x>menu</a><li>item</ul><p><a href=y>link</a></div>",
            "item link",
        ),
        (
            "<form><main><p>one</p><p>two</p></main><p>sign up here now</form>",
            "one two",
        ),
        (
            "<form><div class=content-sidebar><h1>T</h1><p>the story</p><div class=sidebar>s</div></div>",
            "T the story",
        ),
        (
            "<header><h1>Site</h1></header><div class=x3ad9f><div class=post-header>T</div><p>a<p class=ad1>b",
            "T a",
        ),
        ("</div></p>a</p>b<p", "a b"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("&#" + "9" * 5000 + ";" + "<a x='" * 20_000, "\ufffd"),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_falls_back_to_markup_heuristics(markup, text):
    assert " ".join(extract_article_blocks(tokenize(markup), [], [])[0]) == text


def test_handles_edge_case_rows_empty_input_and_column_name_collisions(spark):
    long_text = generate_prose(0, 100_000)
    records = [
        (1, None, None),
        (2, "http://a/", ""),
        (3, "nowhere", f"<p>{long_text}"),
        *[(None, "http://a/", "<p>x")] * 5,
    ]
    pages_df = create_df(spark, PAGES_SCHEMA, records).withColumns(
        {name: lit(1) for name in ("host", "text", "keys", "template")}
    )
    assert rows(run_extraction(pages_df), "page_id", "text") == [
        *[(None, "x")] * 5,
        (1, ""),
        (2, ""),
        (3, long_text),
    ]
    assert run_extraction(create_df(spark, PAGES_SCHEMA, [])).collect() == []
