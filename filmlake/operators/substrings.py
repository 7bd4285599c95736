"""Multi-pattern substring search over many texts, using only equi-joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr, length, lit

from filmlake.operators.joins import find_hot_keys, lookup, repartition_for_fanout


def find_substring_matches(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the distinct ``(text_id, piece)`` pairs where ``text`` contains a ``piece`` from ``patterns``.

    Both inputs may be large, and both are read more than once. Each pattern is indexed by an anchor:
    its longest prefix whose length is a power of two. Every text position is joined to the anchors to
    get candidate pattern lengths, and the substrings of those lengths are joined to the full patterns.
    The work per position depends on the number of lengths, not on how many patterns share a prefix.
    """
    patterns = patterns.select("piece").distinct()
    pattern_widths = patterns.selectExpr(
        "piece",
        "if(piece = '', 0, shiftleft(1, length(bin(length(piece))) - 1)) AS width",
    )
    anchors = pattern_widths.groupBy(expr("left(piece, width)").alias("anchor")).agg(
        collect_set(length("piece")).alias("lengths")
    )
    # Safe to collect: there are at most 32 widths, one per power of two.
    widths = [row.width for row in pattern_widths.select("width").distinct().collect()]

    def extract_anchors(df: DataFrame, start_expr: str) -> DataFrame:
        return (
            df.withColumn("width", explode(lit(widths).cast("array<int>")))
            .filter("length(text) >= width")
            .selectExpr("*", f"{start_expr} AS start")
            .selectExpr(
                "text_id",
                "substr(text, start, width) AS anchor",
                "substr(text, start, 2 * width) AS ahead",
            )
        )

    # Sample one position per text to detect hot anchors at a fraction of the cost.
    hot_anchors = find_hot_keys(
        extract_anchors(
            texts, "int(pmod(xxhash64(text_id, text), length(text) - width + 1)) + 1"
        ),
        "anchor",
    )
    all_positions = extract_anchors(
        repartition_for_fanout(texts, "text_id"),
        "explode(sequence(1, length(text) - width + 1))",
    )
    matched_positions = lookup(
        all_positions, anchors, "anchor", "inner", hot=hot_anchors
    )
    candidates = matched_positions.selectExpr(
        "text_id", "ahead", "explode(lengths) AS length"
    )
    return lookup(
        candidates.selectExpr("text_id", "left(ahead, length) AS piece"),
        patterns,
        "piece",
        "left_semi",
    ).distinct()
