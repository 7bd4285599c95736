"""Apply any chat template to conversations and locate turn spans by rendering prefixes.

The template is treated as an opaque function from a list of turns to a string. The span of turn n is
the text appended for that turn, provided the rendering of n turns starts with the rendering of n - 1.
Otherwise the template rewrites history, for example by stripping the reasoning from earlier answers.
"""

import hashlib
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from filmlake.llm import chatml
from filmlake.llm.batches import reduce_sorted_groups, sanitize_utf8
from filmlake.operators.joins import salted_lookup
from filmlake.operators.ordering import with_row_number
from filmlake.sources.scratch import materialize

Turn = tuple[str, str]
Span = tuple[int, int]
Template = Callable[[Sequence[Turn]], str]

_SPANS_SCHEMA = "array<struct<start long, end long>>"


class RenderedConversation(NamedTuple):
    """Rendered conversation text with its spans, given as end-exclusive code point offsets.

    ``first_rewrite`` is the index of the first turn that changed previously rendered text, if any.
    When it is set, ``turn_spans`` is None, but ``loss_spans`` is still valid for the final text.
    """

    text: str
    turn_spans: list[Span] | None
    loss_spans: list[Span]
    first_rewrite: int | None


def format_conversations(
    conversations_df: DataFrame,
    template: Template = chatml.render,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 64,
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part`` with ``n_turns`` and the ``RenderedConversation`` fields.

    Rendering every prefix takes quadratic time, so conversations with more than ``part_turns`` turns are
    split into consecutive parts, numbered from 0, that are distributed across tasks.

    Turns are ordered by ``turn`` (nulls last), then by role and text. A null role or text is treated as
    empty, duplicate rows count as separate turns, and rows with a null ``conv_id`` form one conversation.
    """
    turns_df = conversations_df.select(
        col("conv_id").cast("long"),
        struct(col("turn").isNull().alias("missing"), "turn").alias("turn"),
        sanitize_utf8("role").alias("role"),
        sanitize_utf8("text").alias("text"),
    )

    def format_part(group: Iterator[dict]) -> Iterator[tuple]:
        rows = list(group)
        rendered = render_incrementally(
            template, [(row["role"], row["text"]) for row in rows], loss_roles
        )
        yield rows[0]["conv_id"], rows[0]["part"], len(rows), *rendered

    ddl = f"conv_id long, part long, n_turns long, text string, turn_spans {_SPANS_SCHEMA}, loss_spans {_SPANS_SCHEMA}"
    parts_df = _with_part_index(turns_df, part_turns)
    return reduce_sorted_groups(
        parts_df,
        ["conv_id", "part"],
        turns_df.columns[1:],
        format_part,
        f"{ddl}, first_rewrite int",
    )


def parse_and_digest(formatted_df: DataFrame) -> DataFrame:
    """Parse ``format_conversations`` output rendered with the default template and hash each conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text within the loss spans. Hashing is order-dependent, so parts
    are streamed through the hash in order.
    """

    def hash_conversation(parts: Iterator[dict]) -> Iterator[tuple]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        rewrites_history = False
        for part in parts:
            for role, text in chatml.parse(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = chatml.unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            formatted_chars += len(part["text"])
            rewrites_history |= part["first_rewrite"] is not None
        yield part[
            "conv_id"
        ], n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, rewrites_history

    ddl = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
        "rewrites_history boolean"
    )
    parts_df = formatted_df.select(
        "conv_id", "part", "text", "loss_spans", "first_rewrite"
    )
    return reduce_sorted_groups(parts_df, ["conv_id"], ["part"], hash_conversation, ddl)


def render_incrementally(
    template: Template, turns: Sequence[Turn], loss_roles: Collection[str]
) -> RenderedConversation:
    """Render each prefix of ``turns`` and compare it with the previous one to derive spans.

    The first turn's span includes any preamble added by the template.
    """
    prefixes = [template(turns[:count]) for count in range(1, len(turns) + 1)]
    renderings = ["", *prefixes]
    first_rewrite = next(
        (
            index
            for index, text in enumerate(prefixes)
            if not text.startswith(renderings[index])
        ),
        None,
    )
    loss_indices = [
        index for index, (role, _) in enumerate(turns) if role in loss_roles
    ]
    if first_rewrite is None:
        turn_spans = [
            (len(previous), len(text)) for previous, text in zip(renderings, prefixes)
        ]
        loss_spans = [
            _find_text_span(template, turns[: index + 1], index, prefixes[index])
            for index in loss_indices
        ]
    else:
        turn_spans, loss_spans = None, [
            _find_text_span(template, turns, index, renderings[-1])
            for index in loss_indices
        ]
    return RenderedConversation(
        renderings[-1], turn_spans, [span for span in loss_spans if span], first_rewrite
    )


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, rendered: str
) -> Span | None:
    """Locate a turn's text between the common prefix and suffix of two renderings with different placeholder texts."""
    rendered_a, rendered_b = (
        template([*turns[:index], (turns[index][0], placeholder), *turns[index + 1 :]])
        for placeholder in "ab"
    )
    prefix_len = _common_prefix_length(rendered_a, rendered_b)
    suffix_len = _common_prefix_length(rendered_a[::-1], rendered_b[::-1])
    return (
        (prefix_len, len(rendered) - suffix_len)
        if rendered_a != rendered_b and prefix_len + suffix_len <= len(rendered)
        else None
    )


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix using binary search."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left.startswith(right[low:middle], low)
            else (low, middle - 1)
        )
    return low


def _with_part_index(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Add each turn's ``part``. Long conversations use a range-partitioned sort to avoid a single-task bottleneck."""
    long_conv_ids_df = materialize(
        turns_df.groupBy("conv_id")
        .count()
        .filter(col("count") > part_turns)
        .drop("count"),
        "long",
    )
    short_convs_df = salted_lookup(
        turns_df, long_conv_ids_df, "conv_id", "left_anti", match_nulls=True
    )
    numbered_df = with_row_number(
        salted_lookup(
            turns_df, long_conv_ids_df, "conv_id", "left_semi", match_nulls=True
        ),
        turns_df.columns,
    )
    offsets_df = numbered_df.groupBy("conv_id").agg(F.min("position").alias("start"))
    with_offsets_df = salted_lookup(
        numbered_df, offsets_df, "conv_id", "inner", match_nulls=True
    )
    long_convs_df = with_offsets_df.selectExpr(
        *turns_df.columns, f"(position - start) DIV {part_turns} AS part"
    )
    return short_convs_df.withColumn("part", lit(0)).unionByName(long_convs_df)
