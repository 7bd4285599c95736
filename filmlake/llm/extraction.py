"""Main text extraction from web pages by inferring each host's template.

Tokens generated by the same part of a template occur equally often on every page, so tokens with the same
occurrence vector across a host's pages form an equivalence class. The large and frequent classes that
are ordered and nested on the pages make up the template, and the gaps between their tokens contain the
data (Arasu and Garcia-Molina, "Extracting structured data from web pages", 2003).

A host's pages are never collected in one place: vectors and votes are computed as sums, and the template
is joined back to the pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    exists,
    get,
    inline,
    inline_outer,
    length,
    map_from_entries,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from filmlake.llm import markup, slots
from filmlake.llm.batches import sanitize_utf8, with_row_columns
from filmlake.llm.expressions import let
from filmlake.llm.urls import url_host
from filmlake.operators.joins import find_hot_keys, lookup, salted_lookup
from filmlake.sources.scratch import materialize

# A class is valid if it appears in the same slot on at least this fraction of its pages.
_MIN_VALID_RATIO = 0.9


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_page_ratio: float = 0.1
) -> DataFrame:
    """Infer each ``host``'s ``template`` (its valid classes) and ``holders`` (its article container elements).

    Hosts without a template are omitted. Each class has its ``tokens``, the ``slot`` it is nested in, and a
    flag for whether it ``repeats`` within a page. A class must occur on at least ``min_pages`` pages and on
    ``min_page_ratio`` of the host's pages, which limits a template to the tokens of 1 / ``min_page_ratio``
    average pages.
    """
    schema = "keys array<long>, weights array<int>, topic int"
    pages_with_host = pages.withColumn("host", url_host(col("url"))).filter(
        "host <> ''"
    )
    tokenized = with_row_columns(
        pages_with_host, _extract_outline, schema, sanitize_utf8("html")
    )
    page_hash = xxhash64("page_id", "url", "keys").alias("page")
    outlines = materialize(
        tokenized.select("host", page_hash, "keys", "weights", "topic"), "outlines"
    )
    classes = materialize(
        _find_frequent_classes(outlines, min_pages, min_page_ratio), "classes"
    )

    def assign_slot(token_class: Column) -> Column:
        vote = col("votes")[token_class["tokens"][0]]
        return token_class.withField(
            "slot",
            when(
                vote["pages"] >= _MIN_VALID_RATIO * token_class["pages"], vote["slot"]
            ),
        )

    template = F.filter(
        transform("classes", assign_slot),
        lambda token_class: token_class["slot"].isNotNull(),
    )
    classes_with_votes = classes.join(
        _aggregate_template_votes(outlines, classes), "host"
    )
    return materialize(
        classes_with_votes.select("host", template.alias("template"), "holders"),
        "templates",
    )


def extract_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text``, ``n_chars`` and ``by_template`` for every input row.

    The text is the article's blocks in order, with character references decoded and whitespace collapsed
    to single spaces. It is empty if ``html`` is null or contains no article text. If no template matches
    a page, or its ``url`` has no host, extraction falls back to the page's own markup.
    """
    pages_with_host = pages.select(
        "page_id", "url", "html", url_host(col("url")).alias("host")
    )
    inputs = (sanitize_utf8("html"), col("template"), col("holders"))
    joined = salted_lookup(pages_with_host, templates, "host")
    extracted = with_row_columns(
        joined, _extract_article, "text string, by_template boolean", *inputs
    )
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "by_template",
    )


def _extract_outline(html: str) -> tuple[list[int], list[int], int]:
    """Return a page's token keys, token weights and ``topic``, which is a hash of its longest block."""
    tokens = markup.tokenize(html)
    _, longest_key = max(
        ((token.weight, token.key) for token in tokens), default=(0, 0)
    )
    return (
        [token.key for token in tokens],
        [token.weight for token in tokens],
        longest_key >> 32,
    )


def _find_frequent_classes(
    outlines: DataFrame, min_pages: int, min_page_ratio: float
) -> DataFrame:
    """Return the large and frequent equivalence ``classes`` per ``host``, with tokens in document order."""
    sorted_tokens = array_sort(
        transform(
            "keys", lambda key, i: struct(key.alias("token"), i.alias("position"))
        )
    )

    def flag_first_occurrences(tokens: Column) -> Column:
        def add_flag(item: Column, i: Column) -> Column:
            return item.withField(
                "first", ~item["token"].eqNullSafe(get(tokens, i - 1)["token"])
            )

        return transform(tokens, add_flag)

    occurrences = outlines.select(
        "host", "page", "topic", inline(let(sorted_tokens, flag_first_occurrences))
    )
    # Summing the page hashes over a token's occurrences gives a random projection of its occurrence vector.
    vectors = occurrences.groupBy("host", "token").agg(
        F.sum(F.hash("page")).alias("vector"),
        count("*").alias("occurrences"),
        count_if("first").alias("pages"),
        F.sum(when(col("first"), col("position"))).alias("position"),
        (F.min("topic") < F.max("topic")).alias("spans_topics"),
    )
    host_page_counts = materialize(
        outlines.filter(size("keys") > 0).groupBy("host").count(), "hosts"
    )
    # Tokens shared only by duplicates of one article are not part of a template, nor are text-only classes.
    shared_tokens = vectors.filter(col("spans_topics") & (col("pages") >= min_pages))
    classes = (
        lookup(
            shared_tokens,
            host_page_counts,
            "host",
            "inner",
            hot=find_hot_keys(outlines, "host"),
        )
        .filter(col("pages") >= min_page_ratio * col("count"))
        .groupBy("host", "vector", "occurrences", "pages")
        .agg(
            array_sort(collect_list(struct("position", "token")))["token"].alias(
                "tokens"
            )
        )
        .filter(
            exists(
                "tokens", lambda token: token % markup.NUM_TOKEN_KINDS != markup.TEXT
            )
        )
    )
    token_class = struct(
        "tokens", "pages", (col("occurrences") > col("pages")).alias("repeats")
    )
    return classes.groupBy("host").agg(
        array_sort(collect_list(token_class)).alias("classes")
    )


def _aggregate_template_votes(outlines: DataFrame, classes: DataFrame) -> DataFrame:
    """Return, per ``host``, each class's most common slot and the elements containing most non-template text."""
    schema = "evidence array<struct<token long, slot long, held long, total long>>"
    joined = salted_lookup(
        outlines.select("host", "keys", "weights"), classes, "host", "inner"
    )
    page_evidence = with_row_columns(
        joined, slots.evidence, schema, col("keys"), col("weights"), col("classes")
    )
    evidence = page_evidence.select("host", inline_outer("evidence")).filter(
        "token IS NOT NULL"
    )
    slot_totals = evidence.groupBy("host", "token", "slot").agg(
        count("slot").alias("pages"),
        F.sum("held").alias("held"),
        F.sum("total").alias("total"),
    )
    token_votes = slot_totals.groupBy("host", "token").agg(
        F.max(struct("pages", "slot")).alias("vote"),
        (2 * F.sum("held") > F.sum("total")).alias("holds"),
    )
    return token_votes.groupBy("host").agg(
        map_from_entries(collect_list(struct("token", "vote"))).alias("votes"),
        array_sort(collect_list(when(col("holds"), col("token")))).alias("holders"),
    )


def _extract_article(
    html: str, template: list[dict] | None, holders: list[int] | None
) -> tuple[str, bool]:
    blocks, by_template = slots.extract_article_blocks(
        markup.tokenize(html), template or [], holders or []
    )
    return " ".join(blocks), by_template
