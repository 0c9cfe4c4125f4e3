"""The forecast against last year's figures, on sales made up for the test."""

import datetime as dt

import numpy as np

from torquebay.plans import forecast

SALES = "sale_date date, make string, units_sold int"
MACRO = "series_id string, observation_date date, value double"
DAY = lambda i: dt.date(2015 + i // 12, i % 12 + 1, 1)


def test_beats_last_year_on_held_out_months(spark):
    rng = np.random.default_rng(5)
    season = 1 + 0.4 * np.sin(np.arange(12))
    rows = [(DAY(i), make, int(size * (1 + growth) ** i * season[i % 12] * rng.lognormal(0, 0.1)))
            for make, size, growth in (("A", 900, 0.01), ("B", 500, -0.01), ("C", 300, 0.005), ("D", 2000, 0.0)) for i in range(84)]
    rows += [(DAY(0), "gone", 50)]
    macro = [("JOBLESS", DAY(i), 5 + i / 50) for i in range(84)]
    got = forecast.forecast_units(spark.createDataFrame(rows, SALES), spark.createDataFrame(macro, MACRO)).toPandas()
    trial, future = got[got["units"].notna()], got[got["units"].isna()]
    error = lambda column: (trial[column] - trial["units"]).abs().sum()
    assert error("forecast") < 0.8 * error("units_last_year")
    assert len(trial) == 4 * 12 * forecast.MONTHS_AHEAD
    assert sorted(zip(future["make"], future["month_start"])) == [(m, DAY(84 + i)) for m in "ABCD" for i in range(forecast.MONTHS_AHEAD)]


def test_short_history_gives_the_mean(spark):
    sales = spark.createDataFrame([(DAY(0), "A", 10)], SALES)
    got = forecast.forecast_units(sales, spark.createDataFrame([], MACRO)).collect()
    assert [(r["month_start"], round(r["forecast"], 6)) for r in sorted(got, key=lambda r: r["month_start"])] == [(DAY(i), 10.0) for i in (1, 2, 3)]


def test_no_sales(spark):
    assert forecast.forecast_units(spark.createDataFrame([], SALES), spark.createDataFrame([], MACRO)).isEmpty()
