"""Forecast each agent's deposits so that wallets can be funded in advance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.money import multiply_amount, total_or_zero
from cashtally.functions.times import DAY, Period

_DAYS_PER_WEEK = 7
_HALF_CENT = 0.005


def deposit_forecast(
    spark: SparkSession,
    source: Source,
    *,
    first_date: date = defaults.NEXT_MONTH,
    weeks: int = 5,
) -> DataFrame:
    """Forecast each agent's daily deposits for a week from weekly seasonality and a linear trend.

    The training period is the `weeks` full weeks before `first_date`. Over full weeks, least
    squares has a closed form: each weekday's mean, extrapolated along a slope shared by all
    weekdays. All agents can therefore be fitted in a single aggregation of exact sums.
    """
    if weeks < 2:
        raise ValueError(f"a trend needs at least 2 weeks of history, not {weeks}")
    books = Books.open(spark, source)
    history = Period(first_date - weeks * _DAYS_PER_WEEK * DAY, first_date - DAY)
    day_index = F.datediff("log_date_time", F.lit(history.first))
    # Centred week index, doubled to keep the weights integers.
    trend_weight = 2 * F.floor(day_index / _DAYS_PER_WEEK) - (weeks - 1)
    weekday_totals = (
        total_or_zero("amount", day_index % _DAYS_PER_WEEK == weekday)
        for weekday in range(_DAYS_PER_WEEK)
    )
    client_totals = (
        books.table("request_log", history)
        .filter(books.profile.succeeded & F.isnotnull("client_id"))
        .groupBy("client_id")
        .agg(
            F.array(*weekday_totals).alias("weekdays"),
            total_or_zero(multiply_amount("amount", trend_weight)).alias("moment"),
            total_or_zero("amount").alias("history_amount"),
        )
    )
    # Add mean and trend over a common denominator so that only the division introduces rounding.
    scale = _DAYS_PER_WEEK * (weeks - 1)
    forecast = (F.col("weekday_total") * scale + F.col("moment") * 3).cast("double") / (
        scale * weeks
    )
    return client_totals.select(
        "*", F.posexplode("weekdays").alias("weekday", "weekday_total")
    ).select(
        "client_id",
        F.date_add(F.lit(first_date), "weekday").alias("forecast_date"),
        F.when(forecast < _HALF_CENT, 0.0).otherwise(forecast).alias("forecast_amount"),
        "history_amount",
    )
