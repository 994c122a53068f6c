"""Monthly sales forecasts per product category."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.functions.decimals import exact_sum
from starmart.plans.star import Star
from starmart.sources.storage import stored

YEAR = 12


def category_months(star: Star) -> DataFrame:
    """``category, month, sales`` of the fact; months are counted through as year * 12 + month - 1."""
    month = F.floor(F.col("order_date_id") / 10000) * YEAR + F.floor(F.col("order_date_id") / 100) % 100 - 1
    per_key = star.sales_fact.groupBy("prod_id", month.cast("int").alias("month")).agg(exact_sum("sales", 4).alias("sales"))
    return (per_key.join(star.product_dim.select("prod_id", "category"), "prod_id")
            .groupBy("category", "month").agg(exact_sum("sales", 4).alias("sales")))


def forecast_year(monthly: DataFrame, first: int, end: int) -> DataFrame:
    """``category, month, forecast_sales`` of the year after month ``end``, from sales up to ``end``.

    A category's sales of the latest year are spread over the months as the sales of all categories
    were in all full years, and grow as these did per year on average. Growth and seasons are
    taken from all categories together, because a single one has too few lines to tell them
    from chance. All sums are exact, so equal input gives equal forecasts.
    """
    years = (end - first + 1) // YEAR
    known = F.col("month").between(end - years * YEAR + 1, end)
    age = F.floor((F.lit(end) - F.col("month")) / YEAR)

    def total(rows: Column) -> Column:
        return F.coalesce(exact_sum(F.when(rows, F.col("sales")), 4), F.lit(0)).cast(C.SALES_TOTAL_TYPE)

    newest, oldest, everything = monthly.agg(
        total(known & (age == 0)).alias("newest"), total(known & (age == years - 1)).alias("oldest"), total(known).alias("all")).first()
    growth = float(newest / oldest) ** (1 / (years - 1)) if years > 1 and newest > 0 and oldest > 0 else 1.0
    seasons = monthly.groupBy((F.col("month") % YEAR).alias("_season")).agg(total(known).cast("double").alias("_sales"))
    levels = monthly.groupBy("category").agg(total(known & (age == 0)).cast("double").alias("_level"))
    months = levels.select("category", "_level", F.explode(F.sequence(F.lit(end + 1), F.lit(end + YEAR))).alias("month"))
    share = F.coalesce("_sales", F.lit(0.0)) / F.lit(float(everything)) if everything > 0 else F.lit(1 / YEAR)
    return (months.withColumn("_season", F.col("month") % YEAR).join(seasons, "_season", "left")
            .select("category", "month", (F.col("_level") * share * growth).cast(C.SALES_TOTAL_TYPE).alias("forecast_sales")))


def forecast(monthly: DataFrame) -> DataFrame:
    """Sales, those of a year before, and forecast sales of the last 12 months and the 12 after them.

    The past months are forecast from the time before them only, which shows how good the method
    is. Less than two years of history give no rows.
    """
    monthly = stored(monthly.coalesce(1), "category-months")
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    if first is None or last - first + 1 < 2 * YEAR:
        first, last, enough = 0, 2 * YEAR - 1, False
    else:
        enough = True
    years = reduce(DataFrame.unionByName, [forecast_year(monthly, first, end) for end in (last - YEAR, last)])
    before = monthly.select("category", (F.col("month") + YEAR).alias("month"), F.col("sales").alias("_before"))
    zero = F.lit(0).cast(C.SALES_TOTAL_TYPE)
    return (years.where(F.lit(enough)).join(monthly, ["category", "month"], "left").join(before, ["category", "month"], "left")
            .select("category", F.make_date(F.floor(F.col("month") / YEAR).cast("int"), F.col("month") % YEAR + 1, F.lit(1)).alias("month"),
                    F.when(F.col("month") <= last, F.coalesce("sales", zero)).alias("actual_sales"),
                    F.coalesce("_before", zero).alias("baseline_sales"), "forecast_sales"))
