"""Models of visitor behaviour. Spark aggregates the events into features, and MLlib fits the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    desc,
    equal_null,
    exp,
    expr,
    get,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from footfall.functions.times import HOUR_MICROS, micros_of_day
from footfall.rules import SESSION_KEY, CleaningRules, SessionRules
from footfall.runtime import materialize

SEGMENT_FEATURES = ("sessions", "purchases", "events", "avg_session_duration_sec")

# Keeps probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 30.0


def build_behaviour_features(sessions: DataFrame) -> DataFrame:
    """Build a ``features`` array per user: volume, pace and its variability, time of day, device and purchases."""
    log_view_interval = "ln(1 + try_divide(session_duration_sec, pageviews - 1))"
    features = [
        "ln(count(*))",
        "ln(avg(pageviews))",
        "nvl(ln(1 + try_divide(sum(session_duration_sec), sum(pageviews - 1))), -1)",
        f"nvl(max({log_view_interval}), -1)",
        f"nvl(stddev({log_view_interval}), -1)",
        "sum(checkout_views) / sum(pageviews)",
        "sum(purchases_in_session) / sum(pageviews)",
        "avg(steps_reached)",
        "avg(int(at_night))",
        "avg(int(device_first <=> 'desktop'))",
        "avg(int(entry_referrer <=> 'direct'))",
    ]
    with_night_flag = sessions.withColumn(
        "at_night", micros_of_day("start_ts") < 6 * HOUR_MICROS
    )
    # Cast to single precision to drop the low-order bits of sums, which depend on row order.
    return with_night_flag.groupBy("user_id").agg(
        array(*map(expr, features)).cast("array<float>").alias("features")
    )


def compute_bot_scores(sessions: DataFrame, bot_labels: DataFrame) -> DataFrame:
    """Score every user from 0 to 1 with a logistic regression trained on ``bot_labels`` (``user_id, is_bot``).

    A user's ``label`` is true if any of their ``is_bot`` values is true. A quarter of the labelled users, selected
    by a hash of the user ID, form the ``holdout`` split, which is excluded from training and reserved for evaluation.
    """
    user_labels = bot_labels.groupBy("user_id").agg(expr("bool_or(is_bot) AS label"))
    split = "CASE WHEN label IS NULL THEN 'unlabelled' WHEN sha1(user_id) < '4' THEN 'holdout' ELSE 'train' END"
    users = materialize(
        build_behaviour_features(sessions)
        .join(user_labels, "user_id", "left")
        .withColumn("split", expr(split))
    )
    training_data = users.filter("split = 'train'").selectExpr(
        "features", "label AS outcome", "1 AS count"
    )
    return _fit_predict_probability(users, training_data).selectExpr(
        "user_id", "split", "label", "probability AS bot_score"
    )


def predict_purchase_propensity(
    sessions: DataFrame,
    test_dates: int = 7,
    rules: SessionRules = SessionRules(),
    cleaning_rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Predict purchase probability from the first page view of each session in the last ``test_dates`` dates.

    A logistic regression on landing page, source and device is trained on all earlier sessions. These are
    pre-aggregated by feature combination, so the cost of fitting is independent of traffic volume.
    """
    categories = {
        "entry_path": rules.steps,
        "entry_referrer": cleaning_rules.sources,
        "entry_device": cleaning_rules.devices,
    }
    indicators = [
        equal_null(name, lit(value))
        for name, values in categories.items()
        for value in values
    ]
    features = array(*indicators).alias("features")
    session_features = materialize(
        sessions.select(
            *SESSION_KEY, expr("purchases_in_session > 0 AS bought"), features
        )
    )
    last_dates = (
        session_features.select("date")
        .distinct()
        .orderBy(desc("date"))
        .limit(test_dates)
    )
    is_test = col("date") >= lit(last_dates.agg(F.min("date")).first()[0])
    training_data = materialize(
        session_features.filter(~is_test)
        .groupBy("features", expr("bought AS outcome"))
        .count()
    )
    return _fit_predict_probability(
        session_features.filter(is_test), training_data
    ).drop("features")


def segment_users(users: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Cluster users into ``k`` segments with k-means on log-transformed, standardised ``SEGMENT_FEATURES``.

    Segments are numbered from 1 by increasing activity. ``distance`` is measured to the user's segment centroid.
    """
    log_features = materialize(
        users.select("user_id", *(log1p(name).alias(name) for name in SEGMENT_FEATURES))
    )
    if log_features.isEmpty():
        return log_features.selectExpr("user_id", "0L AS segment", "0D AS distance")
    points = log_features.select(
        "user_id", _standardize_features(log_features, SEGMENT_FEATURES).alias("point")
    )
    vectors = points.select(array_to_vector(col("point")).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.003).fit(vectors)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    while True:
        assignments = points.select(
            "*", _nearest_centroid(centroids).alias("nearest")
        ).select(*points.columns, "nearest.*")
        segment_means = _compute_centroids(assignments)
        # K-means can leave a cluster empty when most points are identical. Reseed it with the farthest point.
        if (
            len(segment_means) == k
            or (farthest := assignments.orderBy(desc("distance")).first()).distance
            < 1e-9
        ):
            break
        centroids = sorted(
            [*(centroids[segment - 1] for segment in segment_means), farthest.point]
        )
    assigned_centroid = coalesce(
        *(
            when(col("segment") == segment, lit(mean))
            for segment, mean in segment_means.items()
        )
    )
    return assignments.select(
        "user_id", "segment", _euclidean_distance(assigned_centroid).alias("distance")
    )


def _fit_predict_probability(df: DataFrame, training_data: DataFrame) -> DataFrame:
    """Fit on ``training_data`` (``features, outcome, count``) and add the positive-class ``probability`` to ``df``.

    Falls back to a probability of 0.5 if the training data does not contain both classes.
    """
    if not training_data.agg(expr("min(outcome) < max(outcome)")).first()[0]:
        return df.withColumn("probability", lit(0.5))
    vector = array_to_vector(col("features").cast("array<double>")).alias("vector")
    regression = LogisticRegression(
        featuresCol="vector",
        labelCol="target",
        weightCol="count",
        regParam=0.01,
        tol=1e-4,
    )
    model = regression.fit(
        training_data.select(vector, expr("double(outcome) AS target"), "count")
    )
    weights = model.coefficients.toArray().tolist()
    terms = (
        get("features", index).cast("double") * weight
        for index, weight in enumerate(weights)
    )
    log_odds = least(
        greatest(sum(terms, lit(model.intercept)), lit(-_MAX_LOG_ODDS)),
        lit(_MAX_LOG_ODDS),
    )
    return df.withColumn("probability", 1 / (1 + exp(-log_odds)))


def _standardize_features(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array of the columns scaled to zero mean and unit variance. Constant columns become 0."""
    stat_exprs = [
        expr(f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))")
        for name in columns
    ]
    column_stats = zip(columns, df.agg(*stat_exprs).first(), strict=True)
    z_scores = [
        (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in column_stats
    ]
    return array(*z_scores)


def _euclidean_distance(other: Column) -> Column:
    squared_diffs = zip_with("point", other, lambda x, y: F.pow(x - y, 2))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _nearest_centroid(centroids: Sequence[list[float]]) -> Column:
    def build_candidate(centroid: Column, index: Column) -> Column:
        return struct(
            _euclidean_distance(centroid).alias("distance"),
            (index + 1).cast("long").alias("segment"),
        )

    return array_min(transform(lit(list(centroids)), build_candidate))


def _compute_centroids(assignments: DataFrame) -> dict[int, list[float]]:
    centroid = array(
        *(avg(get("point", index)) for index in range(len(SEGMENT_FEATURES)))
    )
    return dict(assignments.groupBy("segment").agg(centroid).collect())
