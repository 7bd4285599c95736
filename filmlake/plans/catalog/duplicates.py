"""Detect duplicate people and films, and merge duplicate people."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    size,
)

from filmlake.operators.constraints import find_duplicate_keys
from filmlake.operators.graph import connected_components
from filmlake.operators.joins import lookup, salted_lookup, repartition_for_fanout
from filmlake.operators.similarity import minhash_signatures, self_join_on_signature
from filmlake.plans.catalog.keys import redirect_references, with_reference_counts
from filmlake.schema import PERSONS
from filmlake.session import run_concurrently
from filmlake.sources.scratch import materialize
from filmlake.sources.warehouse import Warehouse

_TRIGRAM_STARTS_SQL = "sequence(1, length(title) - 2)"
_TRIGRAM_SQL = "substr(title, start, 3)"


def merged_persons(persons: DataFrame) -> DataFrame:
    """Return each duplicate person with the smallest key in their group as ``survivor_id``.

    People match transitively on external ID or on name and birthday. Each row is linked only to the
    first row with the same match key, so large groups do not produce a quadratic number of pairs.
    """
    by_reference = find_duplicate_keys(
        persons, PERSONS.pick("imdb_reference"), "person_id"
    )
    by_name = find_duplicate_keys(persons, PERSONS.natural_fields, "person_id")
    edges = (
        by_reference.union(by_name)
        .selectExpr("row_key AS a", "first_key AS b")
        .filter("a <> b")
    )
    duplicates = connected_components(edges).filter("vertex <> component")
    return duplicates.selectExpr(
        "vertex AS person_id", "component AS survivor_id", "size AS group_size"
    )


def merge_persons(warehouse: Warehouse, load: str) -> DataFrame:
    """Reassign the duplicates' credits and nominations to the surviving records, then delete the duplicates."""
    persons = warehouse.read(PERSONS, before=load)
    duplicates = materialize(merged_persons(persons), "merged")
    redirect_references(
        warehouse,
        PERSONS,
        duplicates.selectExpr("person_id AS old_key", "survivor_id AS new_key"),
        load,
    )
    warehouse.replace(PERSONS, persons.join(duplicates, "person_id", "left_anti"), load)
    reference_counts = with_reference_counts(
        warehouse, PERSONS, duplicates, before=load
    )
    return reference_counts.withColumnsRenamed(
        {"filmography_rows": "moved_credits", "nominations_rows": "moved_nominations"}
    )


def find_near_duplicate_films(
    films: DataFrame, min_similarity: float = 0.7, runtime_tolerance: int = 2
) -> DataFrame:
    """Return pairs of films from the same year with similar runtimes and original titles.

    ``similarity`` is the exact Jaccard similarity of the titles' trigrams. Candidates come from MinHash
    bands, so identical trigram sets are always found and pairs at the threshold with high probability.
    Exact duplicates are compared through one representative and expanded back into pairs at the end.
    """
    dedup_keys = ["year", "runtime", "title"]
    titles = films.selectExpr(
        "film_id",
        "year",
        "bigint(runtime_min) AS runtime",
        "lower(original_name) AS title",
    )
    titles = titles.filter("length(title) >= 3")
    groups = materialize(
        titles.groupBy(dedup_keys).agg(
            F.min("film_id").alias("first"), count("*").alias("films")
        )
    )
    exact_duplicates = salted_lookup(
        titles, groups.filter("films > 1"), dedup_keys, "inner"
    ).select("first", "film_id")
    pairs, exact_pairs = run_concurrently(
        films.sparkSession,
        lambda: _find_similar_titles(
            groups.selectExpr("first AS film_id", *dedup_keys),
            min_similarity,
            runtime_tolerance,
        ),
        lambda: self_join_on_signature(exact_duplicates, ["first"], "film_id"),
    )
    for id_column in ("film_a", "film_b"):
        other_members = exact_duplicates.filter("film_id <> first").withColumnRenamed(
            "first", id_column
        )
        expanded_pairs = (
            salted_lookup(other_members, pairs, id_column, "inner")
            .drop(id_column)
            .withColumnRenamed("film_id", id_column)
        )
        pairs = pairs.unionByName(expanded_pairs)
    ordered_pairs = pairs.selectExpr(
        "least(film_a, film_b) AS film_a",
        "greatest(film_a, film_b) AS film_b",
        "similarity",
    )
    return ordered_pairs.union(exact_pairs.select("film_id_a", "film_id_b", lit(1.0)))


def _find_similar_titles(
    titles: DataFrame, min_similarity: float, runtime_tolerance: int
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity is at least ``min_similarity``."""
    pairs = _find_candidate_pairs(titles, min_similarity, runtime_tolerance)
    for side in ("a", "b"):
        trigrams_expr = (
            f"transform({_TRIGRAM_STARTS_SQL}, start -> {_TRIGRAM_SQL}) AS {side}"
        )
        pairs_with_title = lookup(
            pairs,
            titles.selectExpr(f"film_id AS film_{side}", "title"),
            f"film_{side}",
            "inner",
        )
        pairs = pairs_with_title.selectExpr(*pairs.columns, trigrams_expr)
    similarity = size(array_intersect("a", "b")) / size(array_union("a", "b"))
    scored = pairs.select("film_a", "film_b", similarity.alias("similarity"))
    return materialize(scored.filter(col("similarity") >= min_similarity), "pairs")


def _find_candidate_pairs(
    titles: DataFrame, min_similarity: float, runtime_tolerance: int
) -> DataFrame:
    """Return pairs of films with the same year and similar runtimes whose titles share a MinHash signature."""
    trigram_starts = repartition_for_fanout(titles, "film_id").selectExpr(
        "*", f"explode({_TRIGRAM_STARTS_SQL}) AS start"
    )
    trigrams = trigram_starts.selectExpr(
        "film_id", "year", "runtime", f"{_TRIGRAM_SQL} AS trigram"
    )
    # Also assign a film to the next runtime block if it is within the tolerance of that block's boundary.
    runtime = col("runtime")
    block_width = 4 * max(runtime_tolerance, 1)
    blocks = explode(
        sequence(
            floor(runtime / block_width),
            floor((runtime + runtime_tolerance) / block_width),
        )
    )
    signatures = minhash_signatures(trigrams, "trigram", min_similarity).withColumn(
        "block", blocks
    )
    signatures = materialize(
        signatures.selectExpr(
            "film_id", "year", "runtime", "xxhash64(signature, block) AS signature"
        )
    )
    return (
        self_join_on_signature(signatures, ["year", "signature"], "film_id")
        .filter(F.abs(expr("runtime_a - runtime_b")) <= runtime_tolerance)
        .selectExpr("film_id_a AS film_a", "film_id_b AS film_b")
        .distinct()
    )
