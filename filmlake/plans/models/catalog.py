"""Film-level models: award win prediction, critic score imputation and genre classification."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
)

from filmlake.operators.joins import find_hot_keys, lookup, salted_lookup
from filmlake.plans.market.honours import is_win
from filmlake.plans.models.fitting import (
    QUALITY_SCORE_EXPR,
    SCORE_FEATURES,
    fit_predict_logistic,
    fit_predict_linear,
)
from filmlake.schema import SCORE_COLUMNS
from filmlake.sources.scratch import materialize

# Feature hashing bounds the size of the genre model regardless of vocabulary size.
_NUM_HASH_FEATURES = 2**15
_NAIVE_BAYES_SMOOTHING = 0.3


def predict_winners(
    nominations: DataFrame, details: DataFrame, from_year: int
) -> DataFrame:
    """Predict the win probability of each nomination with a known result, from ``from_year`` onward.

    The features are the film's scores, its quality relative to the other nominees, the number of
    nominees and the film's nomination count that year. None depends on a result, avoiding target leakage.
    """
    contest_key = ["award_id", "year"]
    scores = details.selectExpr(
        "film_id", *SCORE_COLUMNS, f"{QUALITY_SCORE_EXPR} AS quality"
    )

    def join_with_skew_handling(
        left: DataFrame, right: DataFrame, on: list[str]
    ) -> DataFrame:
        return lookup(left, right, on, hot=find_hot_keys(nominations, on))

    nominees = materialize(
        join_with_skew_handling(
            nominations.select(*contest_key, "film_id").distinct(), scores, ["film_id"]
        ),
        "entries",
    )
    contest_stats = nominees.groupBy(contest_key).agg(
        count("*").alias("rivals"),
        avg("quality").alias("field_quality"),
        F.max("quality").alias("best_quality"),
    )
    nomination_counts = nominees.groupBy("film_id", "year").agg(
        count("*").alias("contests")
    )
    nominees = join_with_skew_handling(
        join_with_skew_handling(nominees, contest_stats, contest_key),
        nomination_counts,
        ["film_id", "year"],
    )
    labeled = nominations.filter(
        "lower(award_result) IN ('winner', 'nominee')"
    ).withColumn("won", is_win())
    dataset = join_with_skew_handling(
        labeled, nominees, [*contest_key, "film_id"]
    ).withColumns(
        {"label": col("won").cast("double"), "training": col("year") < from_year}
    )
    features = (
        *SCORE_FEATURES,
        "quality - field_quality",
        "quality - best_quality",
        "ln(rivals)",
        "ln(contests)",
    )
    predictions = fit_predict_logistic(materialize(dataset, "nominations"), features)
    return predictions.selectExpr(
        "nomination_id", "film_id", "won", "chance AS win_probability"
    )


def impute_critic_scores(
    details: DataFrame, films: DataFrame, from_year: int
) -> DataFrame:
    """Predict the Metacritic score where it is missing and, for validation, from ``from_year`` onward."""
    dataset = details.select("film_id", "budget", *SCORE_COLUMNS).join(
        films.select("film_id", "year", "runtime_min"), "film_id"
    )
    is_training = col("metacritic").isNotNull() & (col("year") < from_year)
    dataset = dataset.withColumns(
        {"label": col("metacritic").cast("double"), "training": is_training}
    )
    # Each score carries more weight when the other is missing, so that case gets its own feature.
    features = (
        "imdb",
        "rotten_tomatoes",
        "if(rotten_tomatoes IS NULL, imdb, NULL)",
        "if(imdb IS NULL, rotten_tomatoes, NULL)",
        "ln(budget)",
        "runtime_min",
    )
    return fit_predict_linear(dataset, features, fallback=50.0).selectExpr(
        "film_id",
        "metacritic",
        "least(greatest(prediction, 0), 100) AS predicted_metacritic",
    )


def suggest_genres(
    details: DataFrame,
    films: DataFrame,
    films_genre: DataFrame,
    genres: DataFrame,
    from_year: int,
) -> DataFrame:
    """Predict a genre from the description for unlabeled films and films from ``from_year`` onward.

    Uses complement naive Bayes on description and logline tokens, which is robust to class imbalance.
    Each training film has a total sample weight of 1, split evenly across its genres.
    """
    genre_links = films_genre.select("film_id", "genre_id").distinct()
    valid_links = salted_lookup(
        genre_links, genres.selectExpr("id AS genre_id"), "genre_id", "left_semi"
    )
    # These arrays, like all genre lists below, are bounded by the size of the genres table.
    labels = valid_links.groupBy("film_id").agg(
        collect_list("genre_id").alias("labels")
    )
    tokens = regexp_extract_all(
        lower(concat_ws(" ", "description", "logline")), lit(r"[\p{L}\p{N}]+"), 0
    )
    documents = (
        details.filter("description <> ''")
        .select("film_id", array_distinct(tokens).alias("words"))
        .join(films.select("film_id", "year"), "film_id")
        .join(labels, "film_id", "left")
        .withColumn("training", expr(f"labels IS NOT NULL AND year < {from_year}"))
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    dataset = hashing_tf.transform(materialize(documents, "words"))
    training_set = dataset.filter("training")
    examples = training_set.selectExpr(
        "features", "1 / size(labels) AS weight", "explode(labels) AS genre_id"
    )
    training_genre_ids = sorted(
        genre_id for (genre_id,) in examples.select("genre_id").distinct().collect()
    )
    classes = lit(training_genre_ids).cast("array<bigint>")
    inference_set = dataset.filter("NOT training")
    if len(training_genre_ids) > 1:
        examples = examples.withColumn(
            "label", array_position(classes, col("genre_id")) - 1
        )
        model = NaiveBayes(
            modelType="complement", weightCol="weight", smoothing=_NAIVE_BAYES_SMOOTHING
        ).fit(examples)
        inference_set = model.transform(inference_set)
    else:
        inference_set = inference_set.withColumn("prediction", lit(0))
    return inference_set.select(
        "film_id",
        coalesce(array_size("labels"), lit(0)).cast("bigint").alias("label_count"),
        get(classes, col("prediction").cast("int")).alias("suggested_genre_id"),
    )
