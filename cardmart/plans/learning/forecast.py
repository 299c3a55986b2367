"""Linear trend forecasts for each institution's portfolio."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, unix_date

from cardmart.functions.numbers import safe_divide

HORIZON_DAYS = 90
MIN_DATES = 6


def forecast_linear_trends(
    balances: DataFrame, horizon_days: int = HORIZON_DAYS, min_dates: int = MIN_DATES
) -> DataFrame:
    """Fit ``balance`` against ``day`` by least squares and extrapolate beyond the last date.

    All regressions are computed in one aggregation. The sums are decimals, so subtracting their
    products loses no precision and a constant balance has a slope of exactly 0.
    """
    x = unix_date("day").cast("decimal(10,0)")
    y = col("balance")
    sums = (
        balances.groupBy("id_nombre_identidad")
        .agg(
            count("*").alias("date_count"),
            F.sum(x).alias("x"),
            F.sum(y).alias("y"),
            F.sum(x * x).alias("xx"),
            F.sum(x * y).alias("xy"),
            date_add(F.max("day"), horizon_days).alias("forecast_date"),
        )
        .filter(col("date_count") >= min_dates)
    )
    n = sums.date_count
    slope = safe_divide(n * sums.xy - sums.x * sums.y, n * sums.xx - sums.x * sums.x)
    days_past_mean = safe_divide(n * unix_date("forecast_date") - sums.x, n)
    return sums.select(
        "id_nombre_identidad",
        "date_count",
        slope.alias("slope_per_day"),
        "forecast_date",
        (safe_divide(sums.y, n) + slope * days_past_mean).alias("forecast"),
    )
