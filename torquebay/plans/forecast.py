"""Forecast of each make's monthly units, from past sales and macro indicators.

One regression over all makes predicts how far a month lies from the make's
mean of the last twelve months, on a logarithmic scale.  It only sees what is
known in the month the forecast is made in, and its loss is robust: typing errors
in the sheets would pull a least-squares fit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from torquebay.plans import derived
from torquebay.plans.figures import CORE_SERIES
from torquebay.plans.inputs import SHEET, SNAPSHOTS, STAGED_SALES, read_input
from torquebay.session import materialize

MONTHS_AHEAD = 3
HELD_OUT_MONTHS = 12
RIDGE = 0.01
FEATURES = ["last_year", "recent", "season", "market", *[s.lower() for s in CORE_SERIES]]


def month_number(day: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def indicator_changes(macro: DataFrame, last: int) -> DataFrame:
    """``month`` and the change of every core indicator over a year, as known in that month.

    A month's figure is published after its end, so the month before is the last one known.
    """
    monthly = (macro.where(F.col("series_id").isin(CORE_SERIES))
               .groupBy("series_id", (month_number(F.col("observation_date")) + 1).alias("month")).agg(F.avg("value").alias("value")))
    spans = monthly.groupBy("series_id").agg(F.min("month").alias("first"))
    every = spans.where(F.col("first") <= last).select("series_id", F.explode(F.sequence("first", F.lit(last))).alias("month"))
    # a series has one row a month, so its window is as small as its history
    so_far = Window.partitionBy("series_id").orderBy("month")
    known = every.join(monthly, ["series_id", "month"], "left").withColumn("value", F.last("value", ignorenulls=True).over(so_far))
    change = known.withColumn("change", F.col("value") - F.lag("value", 12).over(so_far))
    return change.groupBy("month").agg(*[F.max(F.when(F.col("series_id") == s, F.col("change"))).alias(s.lower()) for s in CORE_SERIES])


def examples(sales: DataFrame, macro: DataFrame) -> DataFrame:
    """One row per make, month of forecast and months ahead, with features and what was sold then (null if not known yet).

    A make sells 0 in a month for which only others have figures.  Months in which
    a make had sold nothing for a year are left out.
    """
    totals = materialize(sales.groupBy("make", month_number(F.col("sale_date")).alias("month"))
                         .agg(F.sum("units_sold").cast("double").alias("units")), "make-totals")
    months = [r["month"] for r in totals.select("month").distinct().orderBy("month").collect()]  # calendar months only
    if not months:
        months = [0]
    begun = totals.groupBy("make").agg(F.min("month").alias("first"))
    every = begun.select("make", F.explode(F.filter(F.array(*map(F.lit, months)), lambda m: m >= F.col("first"))).alias("month"))
    sold = every.join(totals, ["make", "month"], "left").fillna(0.0, ["units"])

    def known(*key: str) -> list[Column]:
        """What a make or the market sold up to a month: yearly mean, mean of three months, and the single months."""
        past = lambda n: Window.partitionBy(*key).orderBy("month").rangeBetween(1 - n, 0)
        return [F.avg("units").over(past(12)).alias("level"), F.avg("units").over(past(3)).alias("lately"),
                F.map_from_entries(F.collect_list(F.struct("month", "units")).over(past(12))).alias("year")]

    market = sold.groupBy("month").agg(F.sum("units").alias("units")).select("month", "units", *known(F.lit(0)))
    # how the market's calendar month usually compares with the year before it
    usual = (market.groupBy((F.col("month") % 12).alias("calendar"))
             .agg(F.array_sort(F.collect_list(F.struct("month", F.log((F.col("units") + 1) / (F.col("level") + 1)).alias("r")))).alias("ratios")))
    ahead = Window.partitionBy("make").orderBy("month").rangeBetween(1, MONTHS_AHEAD)
    made = (sold.select("make", "month", *known("make"), F.map_from_entries(F.collect_list(F.struct("month", "units")).over(ahead)).alias("next"))
            .where("level > 0").join(market.select("month", F.col("level").alias("m_level"), F.col("lately").alias("m_lately")), "month")
            .join(indicator_changes(macro, months[-1]), "month", "left")
            .withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(MONTHS_AHEAD))))
            .withColumn("target", F.col("month") + F.col("months_ahead")).withColumn("calendar", F.col("target") % 12)
            .join(usual, "calendar", "left"))
    earlier = F.filter("ratios", lambda r: r["month"] <= F.col("month"))
    against = lambda value: F.log((value + 1) / (F.col("level") + 1))
    last_year = F.try_element_at("year", F.col("target") - 12)
    season = F.when(F.size(earlier) > 0, F.aggregate(earlier, F.lit(0.0), lambda a, r: a + r["r"]) / F.size(earlier))
    return made.select(
        "make", "month", "target", "months_ahead", "level", last_year.alias("units_last_year"),
        F.try_element_at("next", F.col("target")).alias("units"),
        F.coalesce(against(last_year), season, F.lit(0.0)).alias("last_year"), against(F.col("lately")).alias("recent"),
        F.coalesce(season, F.lit(0.0)).alias("season"), F.log((F.col("m_lately") + 1) / (F.col("m_level") + 1)).alias("market"),
        *[F.coalesce(s.lower(), F.lit(0.0)).alias(s.lower()) for s in CORE_SERIES])


def predicted(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``forecast``, from a regression on ``train``; without examples it is the make's yearly mean."""
    offset = F.lit(0.0)
    if not train.isEmpty():
        labelled = train.withColumn("label", F.log((F.col("units") + 1) / (F.col("level") + 1)))
        # large makes count for more, as an error in units does
        model = LinearRegression(loss="huber", regParam=RIDGE, maxIter=50, weightCol="level").fit(
            VectorAssembler(inputCols=FEATURES, outputCol="features").transform(labelled))
        terms = [F.col(name) * float(c) for name, c in zip(FEATURES, model.coefficients)]
        offset = reduce(lambda a, b: a + b, terms, F.lit(float(model.intercept)))
    return rows.withColumn("forecast", F.greatest((F.col("level") + 1) * F.exp(offset) - 1, F.lit(0.0)))


def forecast_units(sales: DataFrame, macro: DataFrame) -> DataFrame:
    """Units of every make for the next months, and a trial over the last year.

    ``sales`` holds ``sale_date, make, units_sold``, ``macro`` ``series_id,
    observation_date, value``.  Future months have no ``units``.  Rows of the last
    ``HELD_OUT_MONTHS`` months show what a model trained on the months before
    them forecast, beside the ``units`` sold: they tell how far to trust the rest.
    """
    rows = materialize(examples(sales, macro), "forecast-examples")
    last = F.lit(rows.agg(F.max("month")).first()[0] or 0)
    begin = last - HELD_OUT_MONTHS
    done = rows.where("units is not null")
    trial = predicted(done.where(F.col("target") <= begin), done.where(F.col("target") > begin))
    future = predicted(done, rows.where(F.col("month") == last))
    return trial.unionByName(future).select(
        "make", first_day(F.col("target")).alias("month_start"), "months_ahead", "forecast", "units_last_year", "units")


def forecast_monthly_units(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast from the facts that the daily loads leave in the star."""
    sales = derived.sales_facts(read_input(spark, folder, SHEET), read_input(spark, folder, STAGED_SALES))
    return forecast_units(sales, derived.macro_staging(read_input(spark, folder, SNAPSHOTS)))
