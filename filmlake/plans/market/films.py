"""Box office gross by film, year, studio, genre, director and collection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    desc,
    explode,
    expr,
    lit,
    log,
    stddev_pop,
    try_divide,
    upper,
    when,
    year,
)

from filmlake.functions.dates import SEASONS, season
from filmlake.operators.joins import find_hot_keys, lookup
from filmlake.operators.ordering import exact_median, top_n_per_group, with_ranks
from filmlake.plans.catalog.cards import get_director_credits
from filmlake.plans.catalog.load import deduplicate_names, explode_names
from filmlake.plans.market.honours import is_win
from filmlake.plans.revenue.gross import YEAR_COLUMNS, film_gross, monthly_gross
from filmlake.schema import SCORE_COLUMNS


def build_film_profiles(
    films_df: DataFrame,
    details_df: DataFrame,
    reports_df: DataFrame,
    nominations_df: DataFrame,
) -> DataFrame:
    """Return every film with its studio, budget, scores, gross and award counts."""
    award_counts_df = nominations_df.groupBy("film_id").agg(
        count("*").alias("nomination_count"), count_if(is_win()).alias("win_count")
    )
    return (
        films_df.selectExpr("film_id", "name AS title", "year")
        .join(
            details_df.select("film_id", "studio", "budget", *SCORE_COLUMNS),
            "film_id",
            "left",
        )
        .join(film_gross(reports_df), "film_id", "left")
        .join(award_counts_df, "film_id", "left")
        .fillna(0, ["country_count", "nomination_count", "win_count"])
    )


def top_films_per_year(
    films_df: DataFrame, reports_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the highest-grossing films of each production year, with their share of that year's total gross."""
    film_gross_df = films_df.selectExpr("film_id", "year", "name AS title").join(
        film_gross(reports_df), "film_id"
    )
    top_films_df = top_n_per_group(
        film_gross_df, ["year"], [desc("gross"), "film_id"], top_n
    )
    year_gross_df = film_gross_df.groupBy("year").agg(
        F.sum("gross").alias("year_gross")
    )
    return top_films_df.join(year_gross_df, "year").select(
        "year",
        "place",
        "film_id",
        "title",
        "gross",
        try_divide("gross", "year_gross").alias("year_share"),
    )


def compute_studio_shares(
    films_df: DataFrame, details_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Compute each studio's gross, market share and rank per production year. Ties share a rank."""
    studio_gross_df = (
        films_df.select("film_id", "year")
        .join(film_gross(reports_df), "film_id")
        .join(
            details_df.select("film_id", upper("studio").alias("studio")),
            "film_id",
            "left",
        )
        .groupBy("year", "studio")
        .agg(count("*").alias("film_count"), F.sum("gross").alias("gross"))
    )
    ranked_df = with_ranks(
        studio_gross_df, ["year"], -col("gross"), ["studio"], year_gross=F.sum("gross")
    )
    return ranked_df.select(
        *studio_gross_df.columns,
        try_divide("gross", "year_gross").alias("market_share"),
        col("first_rank").cast("int").alias("place"),
    )


def compute_seasonal_gross_by_genre(
    reports_df: DataFrame,
    films_genre_df: DataFrame,
    genres_df: DataFrame,
    report_year: int,
) -> DataFrame:
    """Sum gross by genre and season over the seasonal report's five years. A film counts in full for each genre."""
    monthly_df = monthly_gross(
        reports_df.filter(
            col("year").between(report_year - max(YEAR_COLUMNS), report_year)
        )
    )
    seasonal_df = monthly_df.dropna().withColumn("season", season(col("month")))
    per_film_df = seasonal_df.groupBy("film_id").agg(
        *(
            expr(f"sum(if(season = '{name}', monthly_gross, NULL)) AS {name.lower()}")
            for name in SEASONS
        )
    )
    genre_films_df = lookup(
        films_genre_df.select("film_id", "genre_id").distinct(),
        per_film_df,
        "film_id",
        "inner",
    )
    per_genre_df = genre_films_df.groupBy("genre_id").agg(
        *(F.sum(name.lower()).alias(name.lower()) for name in SEASONS)
    )
    return genres_df.selectExpr("id AS genre_id", "name AS genre_name").join(
        per_genre_df, "genre_id"
    )


def compute_budget_returns(
    details_df: DataFrame,
    reports_df: DataFrame,
    films_genre_df: DataFrame,
    currency: str = "USD",
) -> DataFrame:
    """Compare gross with budget per genre, for films that have both in ``currency``."""
    budgets_df = details_df.filter(
        (col("budget") > 0) & (col("budget_currency") == currency)
    ).select("film_id", "budget")
    film_gross_df = budgets_df.join(
        film_gross(reports_df.filter(col("currency") == currency)), "film_id"
    )
    genre_films_df = lookup(
        films_genre_df.select("film_id", "genre_id").distinct(),
        film_gross_df,
        "film_id",
        "inner",
    )
    return exact_median(
        genre_films_df.selectExpr(
            "genre_id", "film_id", "budget", "gross", "gross / budget AS return"
        ),
        ["genre_id"],
        "return",
        ["film_id"],
        film_count=count("*"),
        total_budget=F.sum("budget"),
        total_gross=F.sum("gross"),
        recouped_count=expr("count_if(gross >= budget)"),
    ).withColumnRenamed("median", "median_return")


def director_careers(
    filmography_df: DataFrame,
    persons_df: DataFrame,
    films_df: DataFrame,
    details_df: DataFrame,
    reports_df: DataFrame,
) -> DataFrame:
    """Summarize each director's films, gross and mean IMDb score. Co-directors each get the full gross."""
    film_metrics_df = (
        films_df.select("film_id", "year")
        .join(details_df.select("film_id", "imdb"), "film_id", "left")
        .join(film_gross(reports_df), "film_id", "left")
    )
    director_credits_df = get_director_credits(filmography_df).distinct()
    careers_df = (
        lookup(
            director_credits_df,
            film_metrics_df,
            "film_id",
            "inner",
            hot=find_hot_keys(filmography_df, "film_id"),
        )
        .groupBy("person_id")
        .agg(
            count("*").alias("film_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum("gross").alias("total_gross"),
            try_divide(F.sum("imdb").cast("double"), count("imdb")).alias("mean_imdb"),
            _top_grossing_film()["film_id"].alias("top_film_id"),
        )
    )
    return persons_df.select("person_id", "name_rus").join(careers_df, "person_id")


def collection_gross(
    film_feed_df: DataFrame, details_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Compute the total gross and top-grossing film of each collection (franchise or list) in the catalog feed."""
    collection_entries_df = explode_names(film_feed_df, "collections", "imdb_reference")
    film_gross_df = details_df.select("film_id", "imdb_reference").join(
        film_gross(reports_df), "film_id", "left"
    )
    # Each film has one IMDb reference, so summing over a collection's references never double-counts a film.
    per_reference_df = film_gross_df.groupBy("imdb_reference").agg(
        count("*").alias("films"),
        F.sum("gross").alias("gross"),
        _top_grossing_film().alias("top"),
    )
    totals_df = (
        lookup(
            collection_entries_df.select("name_key", "imdb_reference").distinct(),
            per_reference_df,
            "imdb_reference",
            "inner",
        )
        .groupBy("name_key")
        .agg(
            F.sum("films").alias("film_count"),
            F.sum("gross").alias("total_gross"),
            F.min("top")["film_id"].alias("top_film_id"),
        )
    )
    return (
        deduplicate_names(collection_entries_df)
        .select("name_key", "name")
        .join(totals_df, "name_key")
        .drop("name_key")
    )


def compute_score_correlations(
    details_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Compute each external score's Pearson correlation with log gross and Spearman correlation with gross."""
    scores_df = details_df.select(
        "film_id", *(col(score).cast("double") for score in SCORE_COLUMNS)
    )
    film_gross_df = scores_df.join(
        film_gross(reports_df).filter("gross > 0"), "film_id"
    )
    unpivoted_df = film_gross_df.unpivot(
        ["film_id", "gross"], list(SCORE_COLUMNS), "score_name", "score"
    ).dropna()
    ranked_df = with_ranks(unpivoted_df, ["score_name"], col("gross"), ["film_id"])
    # A score's data type keeps its cardinality low, so its ranks are computed from a histogram.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("score_name").orderBy("score")
    )
    histogram_df = ranked_df.groupBy("score_name", "score").count()
    score_ranks_df = histogram_df.select(
        "score_name",
        "score",
        (cumulative_count - (col("count") - 1) / 2).alias("score_rank"),
    )
    ranked_df = lookup(ranked_df, score_ranks_df, ["score_name", "score"], "inner")
    # Add a placeholder row per score so that scores with no data still appear in the result.
    placeholders_df = details_df.sparkSession.range(1).select(
        explode(lit(list(SCORE_COLUMNS))).alias("score_name")
    )
    return (
        ranked_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("score_name")
        .agg(
            count("film_id").alias("film_count"),
            _safe_corr(col("score"), log("gross")).alias("pearson"),
            _safe_corr(col("score_rank"), expr("(first_rank + last_rank) / 2")).alias(
                "spearman"
            ),
        )
    )


def release_windows(details_df: DataFrame) -> DataFrame:
    """Summarize the days from premiere to digital release, by premiere year and age rating.

    Exact percentiles are computed from a histogram with one row per distinct number of days.
    """
    histogram_df = (
        details_df.filter("int_premier_date IS NOT NULL")
        .groupBy(
            year("int_premier_date").alias("premiere_year"),
            "age_rating",
            datediff("digital_release_date", "int_premier_date").alias("days"),
        )
        .agg(count("*").alias("films"))
    )
    return histogram_df.groupBy("premiere_year", "age_rating").agg(
        expr("sum(films) AS film_count"),
        expr("sum(if(days IS NULL, films, 0)) AS undated_count"),
        expr("sum(if(days < 0, films, 0)) AS negative_count"),
        expr("percentile(days, 0.5, films) FILTER (WHERE days >= 0) AS median_days"),
        expr("percentile(days, 0.9, films) FILTER (WHERE days >= 0) AS p90_days"),
    )


def _top_grossing_film() -> Column:
    """Return a ``(-gross, film_id)`` struct for the group's top-grossing film, or null if every gross is null."""
    return expr("min(struct(-gross, film_id)) FILTER (WHERE gross IS NOT NULL)")


def _safe_corr(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant, where ``corr`` would divide by zero."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
