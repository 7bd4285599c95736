"""Set similarity joins that avoid comparing every pair of overlapping sets."""

import math
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    expr,
    least,
    lit,
    size,
    struct,
    xxhash64,
)

from filmlake.operators.joins import (
    find_hot_keys_for_tables,
    find_hot_keys,
    lookup,
    salted_lookup,
)
from filmlake.operators.ordering import top_n_per_group, with_row_number
from filmlake.sources.scratch import materialize

# Rows sharing a frequent signature are joined in blocks of roughly this size.
TILE_ROWS = 1024

# MinHash false negative rate at the similarity threshold, and the band size, which sets a signature's selectivity.
MISS_RATE = 0.0015
_HASHES_PER_BAND = 4


def find_overlapping_sets(
    members: DataFrame, min_shared: int, min_jaccard: float = 0.0
) -> DataFrame:
    """Return the shared items of every candidate pair of sets that may meet both thresholds.

    ``members`` holds distinct ``(set_id, item)`` rows. The result has one row ``(set_a, set_b,
    sizes, item)`` per shared item, where ``set_a < set_b`` and ``sizes`` is the sum of their sizes.
    There are no false negatives, and each pair includes all its shared items; the caller groups
    them and applies the thresholds.

    This uses prefix filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
    detection", 2008). Each set's items are sorted by ascending frequency. If two sets share n items,
    the first shared item is followed by at least n - 1 more in both. A set's most frequent items,
    which would pair it with nearly every other set, therefore never generate candidates.
    """

    def can_meet_thresholds(remaining: Column, combined_size: Column) -> Column:
        # Relax the bound slightly so that floating-point error cannot drop a pair.
        return (remaining >= min_shared) & (
            remaining >= combined_size * (min_jaccard / (1 + min_jaccard) * (1 - 1e-12))
        )

    ordered = _order_items_by_frequency(members, min_shared)
    end_positions = ordered.groupBy("set_id").agg(F.max("position").alias("end"))
    items = salted_lookup(ordered, end_positions, "set_id", "inner").selectExpr(
        "item", "struct(size, set_id AS id) AS set", "end - position + 1 AS remaining"
    )
    # The full prefix covers matches of any feasible size; the left side only needs to cover sets at least as large.
    prefixes = items.filter(
        can_meet_thresholds(col("remaining"), col("set.size") * (1 + min_jaccard))
    )
    left_filter = can_meet_thresholds(col("remaining"), col("set.size") * 2)
    candidates = (
        self_join_on_signature(
            prefixes, ["item"], "set", left_filter, hot=find_hot_keys(ordered, "item")
        )
        .filter(
            can_meet_thresholds(
                least("remaining_a", "remaining_b"), expr("set_a.size + set_b.size")
            )
        )
        .selectExpr(
            "set_a.id AS smaller",
            "set_b.id AS larger",
            "set_a.size + set_b.size AS sizes",
        )
        .distinct()
    )
    # Expand the smaller set and probe the larger one to avoid replicating a large set for every pair.
    expanded = salted_lookup(
        ordered.selectExpr("set_id AS smaller", "item"), candidates, "smaller", "inner"
    )
    shared_items = expanded.join(
        ordered.selectExpr("set_id AS larger", "item"), ["larger", "item"], "left_semi"
    )
    return shared_items.selectExpr(
        "least(smaller, larger) AS set_a",
        "greatest(smaller, larger) AS set_b",
        "sizes",
        "item",
    )


def count_overlaps(members: DataFrame, min_shared: int) -> DataFrame:
    """Return each pair ``set_a < set_b`` with at least ``min_shared`` items in common, with their count
    in ``shared`` and their minimum and maximum values in ``least`` and ``greatest``.

    ``members`` holds distinct ``(set_id, item, value)`` rows, one value per item. Each set is split into a
    suffix of its ``min_shared - 1`` most frequent items and a prefix of the rest. Prefix matches are counted
    directly from the self-join, so each pair only has to look up suffix items, however large its sets are.
    """
    members = materialize(members, "members")
    hot_sets, hot_items = find_hot_keys_for_tables(
        (members, "set_id"), (members, "item")
    )
    frequencies = (
        members.groupBy("item")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    entries = lookup(members, frequencies, "item", "inner", hot=hot_items)
    entries = materialize(
        entries.select("set_id", struct("frequency", "item", "value").alias("entry")),
        "ranked",
    )
    most_frequent = top_n_per_group(
        entries, ["set_id"], [desc("entry")], min_shared
    ).groupBy("set_id")
    suffixes = most_frequent.agg(array_sort(collect_list("entry")).alias("end")).filter(
        size("end") == min_shared
    )
    suffixes = materialize(
        suffixes.selectExpr(
            "set_id", "end[0] AS last", f"slice(end, 2, {min_shared}) AS held"
        ),
        "ends",
    )
    prefixes = lookup(
        entries, suffixes.drop("held"), "set_id", "inner", hot=hot_sets
    ).filter("entry <= last")
    prefix_items = prefixes.selectExpr(
        "entry.item", "entry.value", "struct(last.frequency, last.item, set_id) AS set"
    )

    def aggregate_pairs(
        df: DataFrame, shared_expr: str, min_max_exprs: tuple[str, str]
    ) -> DataFrame:
        aggregates = (
            f"{shared_expr} AS shared",
            f"min({min_max_exprs[0]}) AS least",
            f"max({min_max_exprs[1]}) AS greatest",
        )
        return df.groupBy("set_id", "other").agg(*map(expr, aggregates))

    # The left set of a pair is the one whose prefix ends first, so any other shared items are in its suffix.
    matches = self_join_on_signature(prefix_items, ["item"], "set", hot=hot_items)
    matches = matches.selectExpr(
        "set_a.set_id", "set_b.set_id AS other", "value_a AS value"
    )
    probes = lookup(
        aggregate_pairs(matches, "count(*)", ("value", "value")),
        suffixes.drop("last"),
        "set_id",
        "inner",
    )
    probes = probes.withColumn("item", explode_outer("held.item")).drop("held")
    probe_results = lookup(
        probes,
        members.selectExpr("set_id AS other", "item", "value", "true AS found"),
        ["other", "item"],
    )
    pairs = aggregate_pairs(
        probe_results,
        "max(shared) + count(found)",
        ("least(least, value)", "greatest(greatest, value)"),
    )
    return pairs.filter(col("shared") >= min_shared).selectExpr(
        "least(set_id, other) AS set_a",
        "greatest(set_id, other) AS set_b",
        "shared",
        "least",
        "greatest",
    )


def self_join_on_signature(
    df: DataFrame,
    signature: Sequence[str],
    key: str,
    left_filter: Column | None = None,
    tile_rows: int = TILE_ROWS,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join each row to the rows with the same ``signature`` and a larger ``key``.

    ``left_filter`` optionally restricts the left side. Non-signature columns are returned for both
    sides, suffixed ``_a`` and ``_b``. Signatures should be selective. When many rows do share one,
    they are split into blocks and each pair of blocks gets its own join key, which spreads the work
    across tasks. If ``hot`` is omitted, hot signatures are detected first.
    """
    left_filter = lit(True) if left_filter is None else left_filter
    payload_cols = [column for column in df.columns if column not in signature]
    counts = df.groupBy(*signature).agg(
        count("*").alias("_rows"), bool_or(left_filter).alias("_led")
    )
    block_counts = counts.filter("_rows > 1 AND _led").select(
        *signature, ceil(col("_rows") / tile_rows).alias("_blocks")
    )
    hot = find_hot_keys(df, signature) if hot is None else hot
    candidates = materialize(
        lookup(df, block_counts, signature, "inner", hot=hot), "signatures"
    )

    def build_join_side(
        side_df: DataFrame, suffix: str, other_suffix: str
    ) -> DataFrame:
        return side_df.selectExpr(
            *signature,
            f"pmod(xxhash64(`{key}`), _blocks) AS _block_{suffix}",
            f"explode(sequence(0, _blocks - 1)) AS _block_{other_suffix}",
            *(f"`{column}` AS {column}_{suffix}" for column in payload_cols),
        )

    # Force a sort-merge join, since a broadcast join would defeat the tiling.
    left = build_join_side(candidates.filter(left_filter), "a", "b").hint("merge")
    pairs = left.join(
        build_join_side(candidates, "b", "a"), [*signature, "_block_a", "_block_b"]
    )
    return pairs.filter(f"{key}_a < {key}_b").drop("_block_a", "_block_b")


def minhash_signatures(
    members: DataFrame, item_col: str, min_jaccard: float
) -> DataFrame:
    """Return one MinHash LSH ``signature`` per set and band, so that similar sets are likely to share one.

    The columns of ``members`` other than ``item_col`` identify the set. Identical sets share all
    signatures. Sets with a similarity of exactly ``min_jaccard`` share none with probability
    ``MISS_RATE``, and that probability drops sharply as similarity increases.
    """
    band_match_prob = min_jaccard**_HASHES_PER_BAND
    num_bands = (
        math.ceil(math.log(MISS_RATE, 1 - band_match_prob))
        if band_match_prob < 1
        else 1
    )
    minhashes = (
        f"min(xxhash64({item_col} ^ {seed}))"
        for seed in range(num_bands * _HASHES_PER_BAND)
    )
    signatures = ", ".join(
        f"xxhash64({', '.join(islice(minhashes, _HASHES_PER_BAND))})"
        for _ in range(num_bands)
    )
    set_key_cols = [column for column in members.columns if column != item_col]
    sets = members.withColumn(item_col, xxhash64(item_col)).groupBy(set_key_cols)
    return sets.agg(expr(f"array({signatures}) AS _all")).selectExpr(
        *set_key_cols, "explode(_all) AS signature"
    )


def _order_items_by_frequency(members: DataFrame, min_size: int) -> DataFrame:
    """Number items by set and ascending frequency, adding the set's ``size`` and the item's ``position``.

    Sets smaller than ``min_size`` and items that occur in only one set are dropped.
    """
    members = materialize(members, "members")
    sizes = (
        members.groupBy("set_id")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    frequencies = (
        members.groupBy("item")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    eligible = salted_lookup(members, sizes, "set_id", "inner")
    shared_items = lookup(
        eligible, frequencies, "item", "inner", hot=find_hot_keys(members, "item")
    )
    return with_row_number(shared_items, ["set_id", "frequency", "item"])
