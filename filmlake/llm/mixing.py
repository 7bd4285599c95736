"""Mix data sources to target weights using Poisson resampling.

Each source gets a sampling rate: the target size implied by its weight divided by its actual size. Each
document is repeated a Poisson-distributed number of times with that mean, which handles both downsampling
and upsampling and keeps documents independent. Only the size aggregation groups by source.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    length,
    lit,
    map_from_arrays,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from filmlake.llm.expressions import all_columns, let, uniform
from filmlake.operators.joins import salted_lookup
from filmlake.sources.scratch import materialize


def temperature_weights(exponent: float) -> Column:
    """Weight each source by ``size ** exponent``: 1 preserves the proportions and 0 makes them uniform."""
    return F.pow("size", exponent)


def weights_by_source(weights: Mapping[str, float], others: float = 0.0) -> Column:
    """Look up weights by source name. Unlisted and null sources default to ``others``."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return coalesce(
        try_element_at(weight_map.cast("map<string, double>"), col("source")),
        lit(float(others)),
    )


def compute_sampling_rates(
    documents: DataFrame, weight: Column, epochs: float = 1.0
) -> DataFrame:
    """Return each ``source`` with its ``size`` in characters and the sampling ``rate`` for its target weight.

    ``weight`` is an expression over ``source`` and ``size``; weights need not sum to 1. The expected size
    of the mix is ``epochs`` times the corpus size. Null is treated as a regular source. Sources with no
    text, or with a null or non-positive weight, get a rate of 0.
    """
    sizes_df = documents.groupBy("source").agg(
        coalesce(F.sum(length("text")), lit(0)).alias("size")
    )
    effective_weight = when((col("size") > 0) & (weight > 0), weight).otherwise(0.0)
    weighted_df = materialize(
        sizes_df.withColumn("weight", effective_weight), "sources"
    )
    total_size, total_weight = weighted_df.agg(F.sum("size"), F.sum("weight")).first()
    size_per_weight = epochs * total_size / total_weight if total_weight else 0.0
    rate = coalesce(try_divide(col("weight") * size_per_weight, col("size")), lit(0.0))
    return weighted_df.select("source", "size", rate.alias("rate"))


def mix_sources(
    documents: DataFrame,
    weight: Column,
    epochs: float = 1.0,
    seed: int = 0,
    numbered: bool = True,
) -> DataFrame:
    """Resample documents by hash at the rates from ``compute_sampling_rates`` and shuffle them globally.

    If ``numbered`` is true, the output includes a 1-based ``copy`` index and the ``shuffle_key`` it is
    sorted by. For given rates, counts and order depend only on ``seed``, ``doc_id`` and ``text``, so the
    result is deterministic across retries and partitionings. Rows with a null ``doc_id`` are sampled by
    their text, and duplicate rows each get the same number of copies.
    """
    rates_df = compute_sampling_rates(documents, weight, epochs).select(
        "source", "rate"
    )
    doc_hash = xxhash64(lit(seed), "doc_id", "text").alias("identity")
    packed_df = documents.select(
        "source", doc_hash, struct(*all_columns(documents)).alias("document")
    )
    joined_df = salted_lookup(packed_df, rates_df, "source", "inner", match_nulls=True)
    copy_indices = let(
        poisson_quantile(uniform("identity"), col("rate")), _sequence_from_one
    )
    resampled_df = joined_df.select(
        "document", "identity", explode(copy_indices).alias("copy")
    )
    shuffled_df = _sort_by_uniform_key(
        resampled_df.withColumn("shuffle_key", uniform("identity", "copy"))
    )
    document = col("document")
    if numbered:
        document = document.withField("copy", col("copy")).withField(
            "shuffle_key", col("shuffle_key")
        )
    return shuffled_df.select(document.alias("document")).select("document.*")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Because ``exp(-mean)`` underflows for large means, probabilities are accumulated relative to the lowest
    count in a window of about eight standard deviations either side of the mean, then normalized. The
    tail mass outside that window is below double precision.
    """
    half_width = 8 * sqrt(mean) + 12
    min_count = greatest(floor(mean - half_width), lit(0))
    counts = sequence(min_count, ceil(mean + half_width))

    def scan_cdf(target: Column) -> Column:
        def accumulate(acc: Column, count: Column) -> Column:
            cumulative_mass = acc["reached"] + acc["mass"]
            quantile = acc["below"] + (cumulative_mass <= acc["target"]).cast("long")
            return _poisson_state(
                acc["mass"] * mean / (count + 1),
                cumulative_mass,
                quantile,
                acc["target"],
            )

        return aggregate(
            counts, _poisson_state(lit(1.0), lit(0.0), min_count, target), accumulate
        )

    return scan_cdf(probability * scan_cdf(lit(0.0))["reached"])["below"]


def _sort_by_uniform_key(df: DataFrame) -> DataFrame:
    """Sort globally by ``shuffle_key``. The keys are uniform, so range partitioning needs no sampling pass."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions("shuffle_key")


def _poisson_state(
    mass: Column, cumulative_mass: Column, quantile: Column, target: Column
) -> Column:
    return struct(
        mass.alias("mass"),
        cumulative_mass.alias("reached"),
        quantile.alias("below"),
        target.alias("target"),
    )


def _sequence_from_one(count: Column) -> Column:
    return when(count > 0, sequence(lit(1).cast("long"), count))
