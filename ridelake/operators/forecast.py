"""Hourly demand forecast per company from stored facts.

Hourly ride counts are small and noisy, and the error measure is absolute,
so every estimator here is a *median* of comparable past hours at the same
hour of the week (hours without facts count as 0):

* ``seasonal`` -- the nine weeks centred on the same hour 52 weeks earlier;
* ``recent``   -- the eight weeks just before the forecast origin;
* ``pooled``   -- both sets together.

Which estimator serves a company is decided on its own training data: each
is backtested on the last 13 training weeks (forecasting them from an
origin 13 weeks before the cutoff) and the one with the least mean absolute
error is used. Nothing after the training cutoff is read.

All work is joins and aggregates of the (company, hour) series, which the
first aggregation already reduces to companies x hours, so the job grows
with companies and forecast hours rather than with raw facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK_HOURS = 7 * 24
SEASON_WEEKS = 52
SEASONAL_OFFSETS = tuple(range(-4, 5))
RECENT_WEEKS = 8
BACKTEST_WEEKS = 13
ESTIMATORS = ("seasonal", "recent", "pooled")


def hourly_actuals(facts: DataFrame) -> DataFrame:
    """(company_name, ride_hour, rides): summed total_rides of dated facts."""
    dated = facts.where(F.col("ride_date").isNotNull())
    return dated.groupBy("company_name", F.col("ride_date").alias("ride_hour")).agg(
        F.sum("total_rides").cast("double").alias("rides"))


def forecast_hours(companies: DataFrame, start, end) -> DataFrame:
    """Every hour from ``start`` to ``end`` (inclusive timestamps) per company."""
    hours = F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))
    return companies.select("company_name", F.explode(hours).alias("ride_hour"))


def _hours_back(ts, hours):
    return ts - F.make_dt_interval(F.lit(0), hours)


def candidate_forecasts(train: DataFrame, companies: DataFrame, origin, start, end) -> DataFrame:
    """(company_name, ride_hour, estimator, forecast) for every target hour in
    ``start``..``end`` using only ``train`` hours before ``origin``."""
    targets = forecast_hours(companies, start, end)
    seasonal = F.array(*[F.struct(F.lit("seasonal").alias("kind"),
                                  F.lit((SEASON_WEEKS - k) * WEEK_HOURS).alias("back"))
                         for k in SEASONAL_OFFSETS])
    weeks_ahead = F.floor((F.unix_seconds("ride_hour") - F.unix_seconds(origin))
                          / F.lit(WEEK_HOURS * 3600)).cast("int")
    recent = F.transform(F.sequence(F.lit(1), F.lit(RECENT_WEEKS)), lambda j: F.struct(
        F.lit("recent").alias("kind"), ((weeks_ahead + j) * F.lit(WEEK_HOURS)).alias("back")))
    probes = targets.select("company_name", "ride_hour",
                            F.inline(F.concat(seasonal, recent)))
    probes = probes.withColumn("src_hour", _hours_back(F.col("ride_hour"), F.col("back")))
    src = train.select(F.col("company_name").alias("s_company"),
                       F.col("ride_hour").alias("s_hour"), F.col("rides").alias("s_rides"))
    joined = probes.join(src, (probes.company_name == src.s_company)
                         & (probes.src_hour == src.s_hour), "left").where(
        F.col("src_hour") < origin)
    value = F.coalesce(F.col("s_rides"), F.lit(0.0))
    per_hour = joined.groupBy("company_name", "ride_hour").agg(
        F.median(F.when(F.col("kind") == "seasonal", value)).alias("seasonal"),
        F.median(F.when(F.col("kind") == "recent", value)).alias("recent"),
        F.median(value).alias("pooled"))
    return per_hour.unpivot(["company_name", "ride_hour"], list(ESTIMATORS),
                            "estimator", "forecast")


def seasonal_forecast(facts: DataFrame, train_end: str, start: str, end: str) -> DataFrame:
    """company_name, ride_hour, forecast_rides (>= 0) for ``start``..``end``,
    trained only on facts before ``train_end``."""
    cutoff = F.to_timestamp(F.lit(train_end))
    actual = hourly_actuals(facts)
    train = actual.where(F.col("ride_hour") < cutoff)
    companies = facts.select("company_name").distinct()

    origin_bt = cutoff - F.make_dt_interval(F.lit(BACKTEST_WEEKS * 7))
    last_bt = cutoff - F.make_dt_interval(F.lit(0), F.lit(1))
    backtest = candidate_forecasts(train, companies, origin_bt, origin_bt, last_bt)
    truth = train.select(F.col("company_name").alias("t_company"),
                         F.col("ride_hour").alias("t_hour"), F.col("rides").alias("t_rides"))
    scored = backtest.join(truth, (backtest.company_name == truth.t_company)
                           & (backtest.ride_hour == truth.t_hour), "left")
    errors = scored.groupBy("company_name", "estimator").agg(
        F.avg(F.abs(F.col("forecast") - F.coalesce(F.col("t_rides"), F.lit(0.0)))).alias("mae"))
    rank = F.array_position(F.array(*[F.lit(e) for e in ESTIMATORS]), F.col("estimator"))
    chosen = errors.groupBy("company_name").agg(
        F.min(F.struct("mae", rank.alias("rank"), "estimator")).alias("best")).select(
        F.col("company_name").alias("c_company"), F.col("best.estimator").alias("c_estimator"))

    final = candidate_forecasts(train, companies, cutoff, F.to_timestamp(F.lit(start)),
                                F.to_timestamp(F.lit(end)))
    picked = final.join(F.broadcast(chosen), (final.company_name == chosen.c_company)
                        & (final.estimator == chosen.c_estimator))
    return picked.select("company_name", "ride_hour",
                         F.greatest(F.lit(0.0), F.col("forecast")).cast("double")
                         .alias("forecast_rides"))


def forecast_error_report(facts: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per company: mean absolute error of the forecast and of the seasonal
    naive forecast (actual rides of the same hour 52 weeks earlier)."""
    actual = hourly_actuals(facts)
    a = actual.select(F.col("company_name").alias("a_company"), F.col("ride_hour").alias("a_hour"),
                      F.col("rides").alias("actual"))
    n = actual.select(F.col("company_name").alias("n_company"),
                      (F.col("ride_hour") + F.make_dt_interval(
                          F.lit(0), F.lit(SEASON_WEEKS * WEEK_HOURS))).alias("n_hour"),
                      F.col("rides").alias("naive"))
    j = (forecast.join(a, (forecast.company_name == a.a_company)
                       & (forecast.ride_hour == a.a_hour), "left")
         .join(n, (forecast.company_name == n.n_company) & (forecast.ride_hour == n.n_hour), "left"))
    act = F.coalesce(F.col("actual"), F.lit(0.0))
    return j.groupBy("company_name").agg(
        F.avg(F.abs(F.col("forecast_rides") - act)).alias("mae_forecast"),
        F.avg(F.abs(F.coalesce(F.col("naive"), F.lit(0.0)) - act)).alias("mae_seasonal_naive"),
        F.count(F.lit(1)).alias("hours"))
