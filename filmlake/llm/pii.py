"""Detect and mask personally identifiable information (PII).

Regexes detect fixed-format PII. A skip-chain conditional random field (CRF) adds names and secrets, which
depend on context: once "Dr. Okafor" is recognized, the label propagates to a standalone "OKAFOR" pages later.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    concat,
    concat_ws,
    format_string,
    greatest,
    length,
    lit,
    signum,
    struct,
    substr,
    upper,
    when,
    xxhash64,
)

from filmlake.llm.batches import sanitize_utf8, with_batch_columns
from filmlake.llm.crf import CRFModel, fit_crf
from filmlake.llm.mentions import (
    ATTRACTIVE_EDGES,
    Mentions,
    build_character_table,
    find_mentions,
)
from filmlake.llm.pii_patterns import pattern_spans

SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"
# CRF labels. Index 0 is the non-entity label.
LABELS = (None, "name", "secret")
SAMPLE_SIZE = 1500

_TRAINING_BATCH_SIZE = 25

Span = tuple[str, int, int]


def fit_tagger(
    examples: DataFrame, sample_size: int = SAMPLE_SIZE, max_example_chars: int = 10_000
) -> CRFModel:
    """Train on at most ``sample_size`` rows of ``text`` and ``spans``, skipping texts over ``max_example_chars``.

    These limits bound the data collected to the driver and the model size. Kinds not in ``LABELS`` are
    ignored, and null spans are treated as empty. A tagger trained on no examples adds nothing to the regex matches.
    """
    eligible_df = examples.select(sanitize_utf8("text").alias("text"), "spans").filter(
        length("text") <= max_example_chars
    )
    rows = eligible_df.orderBy(xxhash64("text"), "spans").take(sample_size)
    char_table, batches = build_character_table(), []
    for offset in range(0, len(rows), _TRAINING_BATCH_SIZE):
        texts, spans = zip(*rows[offset : offset + _TRAINING_BATCH_SIZE])
        mentions = find_mentions(texts, char_table)
        batches.append((mentions.graph, _label_mentions(mentions, spans)))
    return fit_crf(batches, len(LABELS), ATTRACTIVE_EDGES)


def detect_pii(documents: DataFrame, tagger: CRFModel) -> DataFrame:
    """Add a ``spans`` column of the PII in each full ``text``: kind, start and exclusive end, in code points.

    Spans are ordered by kind (email, ip, card, phone, name, secret), then by start. Regex matches are always
    kept, and tagger mentions contained in a regex match are dropped. Null text yields no spans.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(
        (vars(tagger), build_character_table())
    )

    def detect_batch(batch: pa.Array) -> list[list[list[Span]]]:
        (weights, char_table), texts = model_broadcast.value, batch.to_pylist()
        spans_by_row = [pattern_spans(text) for text in texts]
        mentions = find_mentions(texts, char_table)
        labels = CRFModel(**weights).marginals(mentions.graph).argmax(axis=0)
        for nodes, _ in _iter_span_nodes(mentions, spans_by_row):
            labels[nodes] = 0
        for row, span in _extract_entities(mentions, labels):
            spans_by_row[row].append(span)
        return [spans_by_row]

    return with_batch_columns(
        documents, detect_batch, f"spans {SPANS_SCHEMA}", sanitize_utf8("text")
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind in brackets. Overlapping spans are merged into one mask."""

    def mask_span(acc: Column, span: Column) -> Column:
        preceding_text = substr(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = when(
            span["start"] >= acc["end"],
            concat(preceding_text, format_string("[%s]", upper(span["kind"]))),
        )
        end = greatest(acc["end"], span["end"])
        return struct(
            concat_ws("", acc["text"], segment).alias("text"), end.alias("end")
        )

    sorted_spans = array_sort(
        spans, lambda left, right: signum(left["start"] - right["start"]).cast("int")
    )
    initial = struct(lit("").alias("text"), lit(0).cast("long").alias("end"))
    return aggregate(
        sorted_spans,
        initial,
        mask_span,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )


def _iter_span_nodes(
    mentions: Mentions, spans: Sequence[Sequence[Span] | None]
) -> Iterator[tuple[slice, str]]:
    """For each span of each text, yield the slice of nodes it contains and its kind."""
    starts = mentions.text << 32 | mentions.start
    ends = mentions.text << 32 | mentions.end
    for row, row_spans in enumerate(spans):
        for kind, start, end in row_spans or ():
            yield slice(
                starts.searchsorted(row << 32 | start),
                ends.searchsorted(row << 32 | end, "right"),
            ), kind


def _label_mentions(
    mentions: Mentions, spans: Sequence[Sequence[Span] | None]
) -> np.ndarray:
    labels = np.zeros(len(mentions.text), int)
    for nodes, kind in _iter_span_nodes(mentions, spans):
        if kind in LABELS:
            labels[nodes] = LABELS.index(kind)
    return labels


def _extract_entities(
    mentions: Mentions, labels: np.ndarray
) -> Iterator[tuple[int, Span]]:
    """Yield the row index and span of each phrase of same-label mentions, ordered by kind, then by position."""
    continues_entity = mentions.continues & (labels == np.roll(labels, 1))
    for label, kind in enumerate(LABELS[1:], 1):
        is_start = (labels == label) & ~continues_entity
        is_end = (labels == label) & ~np.roll(continues_entity, -1)
        for row, start, end in zip(
            mentions.text[is_start], mentions.start[is_start], mentions.end[is_end]
        ):
            yield row, (kind, int(start), int(end))
