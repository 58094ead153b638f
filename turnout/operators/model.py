"""Estimates where counts are missing: event attendance and keyword attendance.

Event model. Attendance is heavy-tailed, so the model works on
``y = ln(1 + attending_count)`` and predicts ``exp(y_hat) - 1``. ``y_hat`` is an
additive target encoding fitted with grouped aggregations only:

* the training median, as a share of the venue's capacity where that is known,
* a venue-category effect,
* a venue effect: the venue's median residual in the training set, shrunk by
  its event count (``n / (n + k)``), so venues with little history fall back
  to their category,
* residual effects for the local weekday and hour together, and the UTC offset.

Every statistic is a grouped (approximate) median over the training events, computed with
partial aggregation and joined back by key, so training and scoring scale with
the event table. Test events never contribute to any statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.events import with_event_time
from turnout.sources.scratch import checkpoint_root

VENUE_SHRINK = 20.0
CATEGORY_SHRINK = 20.0
TIME_SHRINK = 50.0


def event_features(events: DataFrame, venues: DataFrame) -> DataFrame:
    """Events with a start instant, with venue and timing features; ``y`` is null without a count."""
    e = with_event_time(events).where(F.col("start_instant").isNotNull())
    local = F.to_timestamp_ntz(F.substring("start_time", 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    return e.join(venues.select("place_id", "category"), "place_id", "left").select(
        "event_id",
        "place_id",
        F.coalesce("category", F.lit("")).alias("category"),
        (F.dayofweek(local) * 24 + F.hour(local)).alias("week_hour"),
        F.when(F.col("capacity") > 0, F.log1p(F.col("capacity").cast("double"))).alias("size"),
        F.substring("start_time", 20, 5).alias("offset"),
        F.when(F.col("attending_count").isNotNull(), F.log1p(F.greatest("attending_count", F.lit(0)).cast("double"))).alias("y"),
    )


def _shrunk_effect(train: DataFrame, key: str, residual: str, k: float, name: str) -> DataFrame:
    """Per ``key``: the median residual, shrunk towards 0 by ``n / (n + k)``."""
    n = F.count(F.lit(1))
    return train.groupBy(key).agg(
        (F.percentile_approx(residual, 0.5, 10000) * n / (n + F.lit(k))).alias(name)
    )


def _median(df: DataFrame, col: str | F.Column) -> float:
    """One approximate median (rank error under 1/10000) as a number on the driver."""
    value = df.agg(F.percentile_approx(col, 0.5, 10000)).first()[0]
    return float(value) if value is not None else 0.0


def fit_and_score(train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit the additive encoding on ``train`` and return (event_id, held_out, predicted) for ``test``.

    The loss of interest is the absolute error of ``ln(1 + count)``, so the base
    and every effect are medians (of the target, then of the residuals). The
    training residuals are checkpointed after each step, so the chain of effects
    is computed once instead of once per later branch.
    """
    checkpoint_root(train.sparkSession)
    mu, share = _median(train, "y"), _median(train.where("size IS NOT NULL"), F.col("y") - F.col("size"))
    base = F.coalesce(F.col("size") + F.lit(share), F.lit(mu))
    t = train.withColumn("r0", F.col("y") - base)
    cat = _shrunk_effect(t, "category", "r0", CATEGORY_SHRINK, "b_cat").checkpoint(eager=True)
    t = t.join(cat, "category").withColumn("r1", F.col("r0") - F.col("b_cat")).checkpoint(eager=True)
    ven = _shrunk_effect(t, "place_id", "r1", VENUE_SHRINK, "b_venue").checkpoint(eager=True)
    t = t.join(ven, "place_id").withColumn("r2", F.col("r1") - F.col("b_venue")).checkpoint(eager=True)
    hr = _shrunk_effect(t, "week_hour", "r2", TIME_SHRINK, "b_hour")
    off = _shrunk_effect(t, "offset", "r2", TIME_SHRINK, "b_offset")

    scored = (
        test.join(cat, "category", "left")
        .join(ven, "place_id", "left")
        .join(hr, "week_hour", "left")
        .join(off, "offset", "left")
    )
    y_hat = (
        base
        + F.coalesce("b_cat", F.lit(0.0))
        + F.coalesce("b_venue", F.lit(0.0))
        + F.coalesce("b_hour", F.lit(0.0))
        + F.coalesce("b_offset", F.lit(0.0))
    )
    held_out = F.col("y").isNotNull().alias("held_out")
    return scored.select("event_id", held_out, F.greatest(F.expm1(y_hat), F.lit(0.0)).alias("predicted"))


def is_test_event(event_id: str = "event_id", modulus: int = 10) -> F.Column:
    return F.pmod(F.col(event_id), F.lit(modulus)) == 0


def event_attendance_model(events: DataFrame, venues: DataFrame) -> DataFrame:
    """Predicted attendance of events that lack a count or are held out (event_id divisible by 10).

    The model is trained on all other events.
    """
    feats = event_features(events, venues)
    unseen = is_test_event() | F.col("y").isNull()
    return fit_and_score(feats.where(~unseen), feats.where(unseen))


def model_quality(events: DataFrame, venues: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row: the model's mean absolute log error on held-out events and that of the training median."""
    feats = event_features(events, venues).where("y IS NOT NULL")
    median = _median(feats.where(~is_test_event()), "y")
    test = feats.where(is_test_event()).join(predictions, "event_id")
    return test.agg(
        F.avg(F.abs(F.log1p("predicted") - F.col("y"))).alias("model_mae"),
        F.avg(F.abs(F.lit(median) - F.col("y"))).alias("median_mae"),
        F.count(F.lit(1)).alias("test_events"),
    )


def keyword_attendance_imputation(
    known_city_keywords: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Estimated attendance for known-city keywords without a kept venue.

    The estimate is the median attendance of the same keyword in the cities
    where it has venues (basis ``keyword``); for a keyword seen nowhere else, the
    median over the city's own keywords (``city``); else the overall median
    (``global``). Medians are approximate (rank error under 1/10000).
    """
    checkpoint_root(attendance.sparkSession)
    attendance = attendance.checkpoint(eager=True)  # read four times below
    missing = known_city_keywords.join(attendance, ["cityid", "keyword"], "left_anti")
    by_kw = attendance.groupBy("keyword").agg(
        F.percentile_approx("attendance", 0.5, 10000).alias("kw_med"), F.count(F.lit(1)).alias("kw_cities")
    )
    by_city = attendance.groupBy("cityid").agg(F.percentile_approx("attendance", 0.5, 10000).alias("city_med"))
    overall = _median(attendance, "attendance")
    est = missing.join(by_kw, "keyword", "left").join(by_city, "cityid", "left")
    basis = (
        F.when(F.col("kw_med").isNotNull(), "keyword")
        .when(F.col("city_med").isNotNull(), "city")
        .otherwise("global")
    )
    return est.select(
        "cityid",
        "keyword",
        F.coalesce("kw_med", "city_med", F.lit(overall)).cast("bigint").alias("estimated_attendance"),
        basis.alias("basis"),
        F.coalesce("kw_cities", F.lit(0)).alias("supporting_cities"),
    )
