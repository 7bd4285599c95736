"""Equi-joins that handle data skew by splitting hot keys across tasks, in two ways.

* Keys that ``find_hot_keys`` detects in a stored table are salted: their rows are distributed over
  all partitions, and the few matching rows on the other side are replicated to each.
* Any other skewed partition is left to adaptive query execution (AQE). AQE splits a partition only
  when both sides come directly from the join's own shuffle, which Spark skips for a side that was
  just grouped by the join key. These joins therefore compare with ``<=>``, for which Spark
  partitions by derived expressions rather than the bare columns, forcing a shuffle on both sides.

In both cases, Spark still broadcasts a side that it measures as small.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from filmlake.session import run_concurrently

Keys = str | Sequence[str]

# A key is hot if it has at least this fraction of the rows and would fill a shuffle partition on its own.
HOT_KEY_THRESHOLD = 0.01
# Tracking this many keys limits the sketch's error to a third of that threshold.
_MAX_TRACKED_KEYS = 768


@dataclass(frozen=True)
class _HotKeyProbe:
    """Cache key holding a table's key hashes, one column per join key. Compared by application and query plan."""

    application: str
    plan: int
    hashes: DataFrame = field(compare=False)


def find_hot_keys(table: DataFrame, on: Keys) -> list[int]:
    """Return the hashes of keys that account for a large fraction of the rows, for a join's ``hot`` argument.

    This runs a frequent-items sketch over the key columns, so pass a stored table rather than an
    expensive plan, and avoid unique keys. The result is cached for later joins on the same table
    and key. It only affects partitioning: a join returns the same result with any list.
    """
    return _compute_hot_keys(table, [on])[0]


def find_hot_keys_for_tables(*probes: tuple[DataFrame, Keys]) -> list[list[int]]:
    """Find the hot keys of several tables concurrently, scanning each table once for all its keys."""
    keys_by_table: dict[DataFrame, list[Keys]] = {}
    for table, on in probes:
        keys_by_table.setdefault(table, []).append(on)
    results = run_concurrently(
        probes[0][0].sparkSession,
        *(partial(_compute_hot_keys, *probe) for probe in keys_by_table.items()),
    )
    results_by_table = dict(zip(keys_by_table, map(iter, results)))
    return [next(results_by_table[table]) for table, _ in probes]


def clear_hot_key_cache() -> None:
    """Clear the cached hot keys, for example after a table was modified in place."""
    _frequent_keys.cache_clear()


def lookup(
    rows: DataFrame,
    other: DataFrame,
    on: Keys,
    how: str = "left",
    match_nulls: bool = False,
    hot: Sequence[int] = (),
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``other``, which has at most a few rows per join key.

    A key containing a null matches nothing unless ``match_nulls`` is set. If ``other`` has no null
    keys, setting it skips a filter that would evaluate a derived key twice. Salting the ``hot`` keys
    reads every column of ``rows``, so select only the required columns first.
    """
    keys = _to_key_list(on)
    other = (
        other
        if match_nulls
        else other.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    )
    if hot:
        return lookup(
            *_salt_hot_keys(rows, other, keys, hot),
            [*keys, "_salt"],
            how,
            match_nulls=True,
        ).drop("_salt")
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    other: DataFrame,
    on: Keys,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Run ``lookup``, detecting and salting the hot keys. ``rows`` should come directly from a stored table."""
    return lookup(rows, other, on, how, match_nulls, find_hot_keys(rows, on))


def semi_join(
    rows: DataFrame, other: DataFrame, on: Keys, hot: Sequence[int] = ()
) -> DataFrame:
    """Return the rows whose join key exists in ``other``. Both sides may be skewed."""
    return lookup(
        rows, other.select(_to_key_list(on)).distinct(), on, "left_semi", hot=hot
    )


def without_match(
    rows: DataFrame, other: DataFrame, on: Keys, hot: Sequence[int] = ()
) -> DataFrame:
    """Return the rows whose join key is absent from ``other`` (anti join). Both sides may be skewed."""
    return lookup(
        rows, other.select(_to_key_list(on)).distinct(), on, "left_anti", hot=hot
    )


def find_common_members(
    pairs: DataFrame,
    left: DataFrame,
    left_on: Sequence[str],
    right: DataFrame,
    right_on: Sequence[str],
    member: str,
) -> DataFrame:
    """For each row of ``pairs``, return the ``member`` values present in both its left and right groups.

    This is a cyclic three-way join. A fixed join order would fan out every pair by one of its groups
    regardless of size, so each pair expands its smaller group and probes the larger one. ``right`` must
    be distinct; additional columns of ``left`` are preserved. All three inputs are read several times.
    None is broadcast, since it would be collected again for each of the six joins.
    """
    probes = ((pairs, left_on), (pairs, right_on), (left, left_on), (right, right_on))
    hot_pairs_left, hot_pairs_right, hot_left, hot_right = find_hot_keys_for_tables(
        *probes
    )
    left = left.hint("merge")
    right = right.hint("merge")

    def with_group_size(
        rows: DataFrame,
        groups: DataFrame,
        on: Sequence[str],
        size_col: str,
        hot: Sequence[int],
    ) -> DataFrame:
        return lookup(
            rows,
            groups.groupBy(*on).agg(F.count("*").alias(size_col)),
            on,
            "inner",
            hot=hot,
        )

    sized_pairs = with_group_size(pairs, left, left_on, "_left_size", hot_pairs_left)
    sized_pairs = with_group_size(
        sized_pairs, right, right_on, "_right_size", hot_pairs_right
    )
    left_expanded = lookup(
        left,
        sized_pairs.filter("_left_size <= _right_size"),
        left_on,
        "inner",
        hot=hot_left,
    )
    right_expanded = lookup(
        right,
        sized_pairs.filter("_left_size > _right_size"),
        right_on,
        "inner",
        hot=hot_right,
    )
    common_members = left_expanded.join(right, [*right_on, member]).unionByName(
        right_expanded.join(left, [*left_on, member])
    )
    return common_members.drop("_left_size", "_right_size")


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition narrow rows across all shuffle partitions before a step with high fan-out.

    Spark sizes tasks by input bytes, which is a poor estimate of the cost of such a step.
    """
    return rows.repartition(_get_shuffle_partitions(rows), *keys)


def _salt_hot_keys(
    rows: DataFrame, other: DataFrame, keys: list[str], hot: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Assign one ``_salt`` to each hot row of ``rows`` and replicate those of ``other`` per salt. Non-hot rows get 0."""
    dtypes = dict(rows.dtypes)
    num_salts = _get_shuffle_partitions(rows)
    key_expr = ", ".join(f"try_cast(`{name}` AS {dtypes[name]})" for name in keys)
    is_hot = (
        f"xxhash64({key_expr}) IN ({', '.join(f'{key_hash}L' for key_hash in hot)})"
    )
    # The partition ID spreads out duplicate rows. Unlike a random salt, it is stable across task retries.
    hashable_cols = [
        f"`{name}`"
        for name, dtype in dtypes.items()
        if not re.search(r"\b(map<|variant\b)", dtype)
    ]
    salt_expr = (
        f"pmod(xxhash64({', '.join(hashable_cols)}, spark_partition_id()), {num_salts})"
    )
    return (
        rows.withColumn("_salt", expr(f"if({is_hot}, {salt_expr}, 0)")),
        other.withColumn(
            "_salt",
            expr(f"explode(if({is_hot}, sequence(0L, {num_salts - 1}L), array(0L)))"),
        ),
    )


def _compute_hot_keys(table: DataFrame, keys: Sequence[Keys]) -> list[list[int]]:
    hashes = table.select(
        *(
            xxhash64(*_to_key_list(on)).alias(f"key{index}")
            for index, on in enumerate(keys)
        )
    )
    frequencies = _frequent_keys(
        _HotKeyProbe(
            table.sparkSession.sparkContext.applicationId, hashes.semanticHash(), hashes
        )
    )
    threshold = max(HOT_KEY_THRESHOLD, 1 / _get_shuffle_partitions(table))
    return [
        sorted(key for key, fraction in fractions.items() if fraction >= threshold)
        for fractions in frequencies
    ]


@lru_cache(maxsize=128)
def _frequent_keys(probe: _HotKeyProbe) -> list[dict[int, float]]:
    """For each column, estimate the fraction of rows held by each candidate hot key."""
    sketches = (
        f"approx_top_k({key}, {round(1 / HOT_KEY_THRESHOLD)}, {_MAX_TRACKED_KEYS})"
        for key in probe.hashes.columns
    )
    ((total_rows, *top_k_counts),) = probe.hashes.selectExpr(
        "count(*)", *sketches
    ).collect()
    return [
        {key: count / total_rows for key, count in counts} for counts in top_k_counts
    ]


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _to_key_list(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
