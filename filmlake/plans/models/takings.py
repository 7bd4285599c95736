"""Box office models: run totals, foreign gross, market forecasts and run clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    element_at,
    expr,
    greatest,
    lit,
    median,
    try_divide,
)

from filmlake.operators.joins import lookup
from filmlake.plans.market.runs import summarize_opening_weeks
from filmlake.plans.models.fitting import (
    QUALITY_SCORE_EXPR,
    SCORE_FEATURES,
    fit_predict_linear,
    with_target_encoding,
)
from filmlake.plans.revenue.gross import (
    RUN_KEY,
    with_uppercase_country,
    compute_run_totals,
)
from filmlake.schema import SCORE_COLUMNS
from filmlake.sources.scratch import materialize


def predict_run_totals(
    reports: DataFrame, films: DataFrame, details: DataFrame, from_year: int
) -> DataFrame:
    """Predict each run's total gross from its opening week, for films from ``from_year`` onward.

    The target is the log of the total-to-opening multiplier, since well-rated films decline more slowly.
    """
    openings = summarize_opening_weeks(reports).filter("opening_gross > 0")
    runs = lookup(
        openings, _build_film_features(films, details, from_year), "film_id", "inner"
    )
    runs = materialize(
        runs.withColumn("label", expr("ln(total_gross / opening_gross)")), "runs"
    )
    features = (
        *SCORE_FEATURES,
        f"pow({QUALITY_SCORE_EXPR}, 2)",
        "opening_days",
        "ln(opening_days)",
        "ln(opening_gross)",
        "ln(opening_screens)",
        "ln(budget)",
        "runtime_min",
    )
    return fit_predict_linear(runs, features, fallback=0.0).selectExpr(
        *RUN_KEY,
        "opening_gross",
        "total_gross",
        "opening_gross * exp(greatest(prediction, 0)) AS predicted_gross",
    )


def predict_foreign_gross(
    reports: DataFrame, films: DataFrame, details: DataFrame, from_year: int
) -> DataFrame:
    """Predict each foreign run's total from the domestic gross, for films from ``from_year`` onward.

    The foreign-to-domestic ratio depends mostly on the sizes of the two markets.
    """
    runs = materialize(compute_run_totals(reports).filter("total_gross > 0"), "runs")
    domestic_candidates = runs.selectExpr(
        "film_id", "country AS home", "total_gross AS home_gross"
    )
    domestic_runs = _build_film_features(films, details, from_year).join(
        domestic_candidates, ["film_id", "home"]
    )
    foreign_runs = lookup(runs, domestic_runs, "film_id", "inner").filter(
        "country <> home"
    )
    foreign_runs = materialize(
        foreign_runs.withColumn("label", expr("ln(total_gross / home_gross)")), "runs"
    )
    foreign_runs = with_target_encoding(
        with_target_encoding(foreign_runs, "country", "market_effect"),
        "home",
        "home_effect",
    )
    features = (
        "market_effect",
        "home_effect",
        "ln(home_gross)",
        "ln(budget / home_gross)",
        QUALITY_SCORE_EXPR,
    )
    return fit_predict_linear(foreign_runs, features, fallback=0.0).selectExpr(
        *RUN_KEY,
        "home_gross",
        "total_gross",
        "home_gross * exp(prediction) AS predicted_gross",
    )


def forecast_market_gross(reports: DataFrame, year: int) -> DataFrame:
    """Forecast each market's monthly gross in ``year`` from prior years.

    Blockbusters make individual months noisy, so seasonality is pooled across all markets and years,
    and each market's level is the median of its seasonally adjusted monthly gross.
    """
    monthly = with_uppercase_country(reports.filter("date IS NOT NULL")).groupBy(
        "country", F.year("date").alias("year"), F.month("date").alias("month")
    )
    monthly = materialize(monthly.agg(F.sum("gross_profit").alias("gross")), "months")
    first_months = (
        monthly.filter(col("year") < year)
        .groupBy("country")
        .agg(expr("min(year * 12 + month - 1) AS first"))
    )
    calendar = first_months.selectExpr(
        "country", f"explode(sequence(first, {year * 12 + 11})) AS index"
    ).selectExpr(
        "country",
        "CAST(floor(index / 12) AS INT) AS year",
        "pmod(index, 12) + 1 AS month",
    )
    series = calendar.join(monthly, ["country", "year", "month"], "left").fillna(
        {"gross": 0}
    )
    history = series.filter(col("year") < year)
    mean_by_month = dict(
        history.groupBy("month").agg(avg(greatest("gross", lit(0)))).collect()
    )
    overall_mean = sum(mean_by_month.values()) / max(len(mean_by_month), 1)
    seasonality = element_at(
        lit([float(mean_by_month.get(month, overall_mean)) for month in range(1, 13)]),
        col("month"),
    )
    levels = history.groupBy("country").agg(
        median(try_divide("gross", seasonality)).alias("level")
    )
    forecast = greatest(col("level") * seasonality, lit(0.0))
    return (
        series.filter(col("year") == year)
        .join(levels, "country")
        .select(
            "country",
            "month",
            col("gross").alias("actual_gross"),
            forecast.alias("forecast_gross"),
        )
    )


def run_shapes(reports: DataFrame, num_weeks: int = 8) -> DataFrame:
    """Compute each run's ``shape``: its weekly shares of the gross in the first ``num_weeks`` weeks."""
    early_reports = with_uppercase_country(
        reports.filter(
            f"gross_profit > 0 AND weeks_in_theaters BETWEEN 1 AND {num_weeks}"
        )
    )
    weekly_gross_exprs = (
        f"sum(if(weeks_in_theaters = {week}, gross_profit, 0))"
        for week in range(1, num_weeks + 1)
    )
    share_exprs = (
        f"{weekly_gross} / sum(gross_profit)" for weekly_gross in weekly_gross_exprs
    )
    return early_reports.groupBy(RUN_KEY).agg(
        expr(f"array({', '.join(share_exprs)}) AS shape")
    )


def cluster_runs(reports: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster runs by shape with k-means, numbering segments by descending opening-week share."""
    shapes = materialize(run_shapes(reports), "shapes").withColumn(
        "features", array_to_vector(col("shape"))
    )
    segment = lit(1)
    if not shapes.isEmpty():
        model = KMeans(k=num_clusters, seed=1, maxIter=100, tol=1e-3).fit(
            shapes.select("features")
        )
        opening_shares = [center[0] for center in model.clusterCenters()]
        ranked_clusters = sorted(
            range(len(opening_shares)), key=lambda cluster: -opening_shares[cluster]
        )
        shapes = model.transform(shapes)
        segment = array_position(lit(ranked_clusters), col("prediction"))
    return shapes.select(
        *RUN_KEY,
        col("shape")[0].alias("opening_share"),
        segment.cast("int").alias("segment"),
    )


def _build_film_features(
    films: DataFrame, details: DataFrame, from_year: int
) -> DataFrame:
    film_attributes = films.selectExpr(
        "film_id",
        "runtime_min",
        "upper(country) AS home",
        f"year < {from_year} AS training",
    )
    return film_attributes.join(
        details.select("film_id", "budget", *SCORE_COLUMNS), "film_id", "left"
    )
