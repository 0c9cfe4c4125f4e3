"""Analytical reports over the star schema and the cleaned zones.

Library functions take the star's fact views (DataFrames) and return a
report; the ``(spark, folder)`` wrappers at the bottom derive those views
from the landed input tables with :mod:`torquebay.plans.derived`.

Every report aggregates before it shuffles wide data (per make, per vehicle,
per month) and uses windows only over such aggregated rows, whose partitions
are bounded by the number of months or models, never by raw row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from torquebay.functions.rules import fold_case, strict_iso_date, trim_unicode
from torquebay.operators import cleaning
from torquebay.operators.components import connected_components
from torquebay.plans import derived
from torquebay.plans.inputs import RECALL_FILES, SHEET, SNAPSHOTS, STAGED_SALES, VEHICLES, read_input
from torquebay.sources import recall_json as rj

# ---------------------------------------------------------------------------
# sales star reports (input: sale_date, make, model, units_sold)


def units_by_make_year(facts: DataFrame) -> DataFrame:
    """Units sold and models with a fact, per make and calendar year (make compared exactly)."""
    return facts.groupBy("make", F.year("sale_date").alias("year")).agg(
        F.sum("units_sold").cast("long").alias("units"), F.count_distinct("model").cast("long").alias("models"))


def units_yoy_growth(by_year: DataFrame) -> DataFrame:
    """Each (make, year) with the previous calendar year's units and the relative change."""
    prev = by_year.select("make", (F.col("year") + 1).alias("year"), F.col("units").alias("prev_units"))
    out = by_year.join(prev, ["make", "year"], "left")
    growth = F.when(F.col("prev_units").isNull() | (F.col("prev_units") == 0), F.lit(None).cast("double")) \
        .otherwise((F.col("units") - F.col("prev_units")) / F.col("prev_units"))
    return out.select("make", "year", "units", "prev_units", growth.alias("growth"))


def top_models(facts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling models of each make and year (ties by model, binary order)."""
    per = facts.groupBy("make", "model", F.year("sale_date").alias("year")).agg(
        F.sum("units_sold").cast("long").alias("units"))
    w = Window.partitionBy("make", "year").orderBy(F.col("units").desc(), F.col("model"))
    ranked = per.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("make", "year", F.col("rank").cast("int"), "model", "units")


def rolling_units(facts: DataFrame, months: int = 3) -> DataFrame:
    """Per fact: units of the same vehicle over that month and the ``months - 1`` before (gaps add 0)."""
    idx = F.year("sale_date") * 12 + F.month("sale_date")
    w = Window.partitionBy("make", "model").orderBy("__m").rangeBetween(-(months - 1), 0)
    out = facts.withColumn("__m", idx)
    return out.select("make", "model", "sale_date", "units_sold",
                      F.sum("units_sold").over(w).cast("long").alias("units_3m"),
                      F.count(F.lit(1)).over(w).cast("int").alias("months_present"))


def market_share(facts: DataFrame) -> DataFrame:
    """Each make's units per month and share of the month's total (null when the total is 0)."""
    per = facts.groupBy("sale_date", "make").agg(F.sum("units_sold").cast("long").alias("units"))
    total = per.groupBy("sale_date").agg(F.sum("units").alias("__total"))
    out = per.join(total, "sale_date")
    share = F.when(F.col("__total") == 0, F.lit(None).cast("double")).otherwise(F.col("units") / F.col("__total"))
    return out.select("sale_date", "make", "units", share.alias("share"))


def model_lifecycle(facts: DataFrame) -> DataFrame:
    """First and last month with units above 0, active months and total units per vehicle."""
    positive = F.col("units_sold") > 0
    agg = facts.groupBy("make", "model").agg(
        F.min(F.when(positive, F.col("sale_date"))).alias("first_month"),
        F.max(F.when(positive, F.col("sale_date"))).alias("last_month"),
        F.count_distinct(F.when(positive, F.col("sale_date"))).cast("long").alias("active_months"),
        F.sum("units_sold").cast("long").alias("total_units"))
    return agg.where(F.col("first_month").isNotNull())


def units_outliers(facts: DataFrame, min_facts: int = 6, threshold: float = 5.0) -> DataFrame:
    """Facts whose units sit more than ``threshold`` median absolute deviations from the vehicle's median.

    Exact medians per vehicle: a vehicle has at most one fact per month, so its
    group is bounded by the months of history.
    """
    key = ["make", "model"]
    med = facts.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"),
                                  F.percentile("units_sold", F.lit(0.5)).alias("med"))
    med = med.where(F.col("__n") >= min_facts)
    dev = facts.join(med, key).withColumn("__dev", F.abs(F.col("units_sold") - F.col("med")))
    mad = dev.groupBy(*key).agg(F.percentile("__dev", F.lit(0.5)).alias("mad"))
    out = dev.join(mad, key).where((F.col("mad") > 0) & (F.col("__dev") > threshold * F.col("mad")))
    return out.select("make", "model", "sale_date", "units_sold", F.col("med").cast("double"),
                      F.col("mad").cast("double"), (F.col("__dev") / F.col("mad")).alias("score"))


def approx_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per make: exact count and approximate median and 90th percentile of units (mergeable sketch)."""
    q = F.percentile_approx("units_sold", [0.5, 0.9], accuracy)
    agg = facts.groupBy("make").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("__q"))
    return agg.select("make", "n", F.col("__q")[0].cast("int").alias("p50"), F.col("__q")[1].cast("int").alias("p90"))


# ---------------------------------------------------------------------------
# sales x macro


def monthly_units_vs_indicators(sales: DataFrame, macro: DataFrame) -> DataFrame:
    """Total units of each month beside every series value dated that month's first day."""
    totals = sales.groupBy(F.col("sale_date").alias("month_start")).agg(
        F.sum("units_sold").cast("long").alias("total_units"))
    values = macro.select(F.col("observation_date").alias("month_start"), "series_id", "value")
    return totals.join(values, "month_start").select("month_start", "total_units", "series_id", "value")


def sales_macro_correlation(sales: DataFrame, macro: DataFrame, min_months: int = 12) -> DataFrame:
    """Pearson correlation of each make's monthly units with each series over their common months.

    Both sides are aggregated first (make x month, series x month), so the
    pairing join works on those small tables, never on raw facts.
    """
    monthly = sales.groupBy("make", F.col("sale_date").alias("d")).agg(F.sum("units_sold").alias("x"))
    values = macro.select(F.col("observation_date").alias("d"), "series_id", F.col("value").alias("y"))
    pairs = monthly.join(values, "d")
    agg = pairs.groupBy("make", "series_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_months"), F.corr("x", "y").alias("r"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"))
    corr = F.when((F.col("vx") == 0) | (F.col("vy") == 0), F.lit(None).cast("double")).otherwise(F.col("r"))
    return agg.where(F.col("n_months") >= min_months).select("make", "series_id", "n_months",
                                                              corr.alias("correlation"))


def latest_indicator_asof(sale_dates: DataFrame, macro: DataFrame) -> DataFrame:
    """For each sale month and series, the latest observation dated on or before it.

    As-of join without a range join: each observation is valid from its date
    until the series' next observation; that interval is expanded into the
    month starts it covers and equi-joined to the sale months.
    """
    months = sale_dates.select("sale_date").distinct()
    last_month = months.agg(F.max("sale_date")).first()[0]
    if last_month is None:
        return months.select("sale_date", F.lit(None).cast("string").alias("series_id"),
                             F.lit(None).cast("date").alias("asof_date"),
                             F.lit(None).cast("double").alias("value")).where(F.lit(False))
    w = Window.partitionBy("series_id").orderBy("observation_date")
    obs = macro.select("series_id", "observation_date", "value").withColumn(
        "__next", F.lead("observation_date").over(w))
    first_month = F.when(F.dayofmonth("observation_date") == 1, F.col("observation_date")) \
        .otherwise(F.add_months(F.trunc("observation_date", "month"), 1))
    end = F.coalesce(F.add_months(F.trunc(F.date_sub(F.col("__next"), 1), "month"), 0), F.lit(last_month))
    end = F.least(end, F.lit(last_month))
    covered = obs.where(first_month <= end).select(
        "series_id", F.col("observation_date").alias("asof_date"), "value",
        F.explode(F.sequence(first_month, end, F.expr("interval 1 month"))).alias("sale_date"))
    return covered.join(months, "sale_date").select("sale_date", "series_id", "asof_date", "value")


# ---------------------------------------------------------------------------
# recalls


def recall_exposure(sales: DataFrame, recalls: DataFrame) -> DataFrame:
    """Per make: units sold, distinct recalls and recalls per 100,000 units."""
    units = sales.groupBy("make").agg(F.sum("units_sold").cast("long").alias("units"))
    counts = recalls.groupBy("make").agg(F.count_distinct("recall_id").cast("long").alias("recalls"))
    out = units.join(counts, "make", "full")
    units_c, recalls_c = F.coalesce(F.col("units"), F.lit(0)), F.coalesce(F.col("recalls"), F.lit(0))
    per = F.when(units_c == 0, F.lit(None).cast("double")).otherwise(recalls_c * F.lit(100000.0) / units_c)
    return out.select("make", units_c.cast("long").alias("units"), recalls_c.cast("long").alias("recalls"),
                      per.alias("per_100k"))


def report_year(text) -> "F.Column":
    """Year of a report date written yyyy-MM-dd or dd/MM/yyyy (a real calendar day), else null."""
    dmy = F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, "dd/MM/yyyy"))
    return F.year(F.coalesce(strict_iso_date(text), dmy))


def recalls_per_make_year(records: DataFrame) -> DataFrame:
    """Distinct recalls and models per make and report year (records without a valid date skipped)."""
    m = F.map_from_entries(F.col("fields"))
    rows = records.select(m.getItem("vehicle_make").alias("make"), m.getItem("vehicle_model").alias("model"),
                          m.getItem("recall_id").alias("recall_id"),
                          report_year(m.getItem("reportreceiveddate")).alias("report_year"))
    rows = rows.dropna(subset=["make", "recall_id", "report_year"])
    return rows.groupBy("make", F.col("report_year").cast("int").alias("report_year")).agg(
        F.count_distinct("recall_id").cast("long").alias("recalls"),
        F.count_distinct("model").cast("long").alias("models"))


def approx_distinct_recalls(rows: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per make: exact record count and an HLL sketch estimate of distinct recall ids.

    The sketch (``lg_k`` = 14, about 0.8% standard error) is mergeable, so the
    estimate is built with partial aggregation; small sets are counted exactly
    by the sketch's list and set modes.
    """
    agg = rows.groupBy("make").agg(F.count(F.lit(1)).cast("long").alias("exact_records"),
                                   F.hll_sketch_agg("recall_id", lg_k).alias("__s"))
    return agg.select("make", "exact_records", F.round(F.hll_sketch_estimate("__s")).cast("long").alias("est_recalls"))


def top_components(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent components with their record counts.

    Counting per component is a partial aggregate (mergeable across tasks and
    bounded by the number of components), so the counts are exact, which is
    within any approximation bound; the limit is the top-k itself.
    """
    counts = rows.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("est_records"))
    return counts.orderBy(F.col("est_records").desc(), F.col("component")).limit(k)


def unmatched_vehicles(records: DataFrame, known: DataFrame) -> DataFrame:
    """Recall (make, model) pairs absent from the known pairs, with a loose (trim + case-fold) match flag."""
    pairs = records.groupBy("make", "model").agg(F.count(F.lit(1)).cast("long").alias("records"),
                                                 F.count_distinct("recall_id").cast("long").alias("recalls"))
    exact = known.select("make", "model").distinct()
    unmatched = pairs.join(exact, ["make", "model"], "left_anti")

    def loose(c):
        return fold_case(trim_unicode(F.col(c)))
    loose_known = known.select(loose("make").alias("__lm"), loose("model").alias("__lo")).distinct() \
        .withColumn("loose_match", F.lit(True))
    out = unmatched.join(loose_known, (loose("make") == F.col("__lm")) & (loose("model") == F.col("__lo")), "left")
    return out.select("make", "model", "records", "recalls",
                      F.coalesce(F.col("loose_match"), F.lit(False)).alias("loose_match"))


def campaign_families(edges: DataFrame) -> DataFrame:
    """Groups of recall ids linked, directly or through others, by shared (make, model) pairs."""
    linked = edges.select("recall_id", "make", "model").where("recall_id is not null").distinct()
    first = linked.groupBy("make", "model").agg(F.min("recall_id").alias("first"))
    pairs = linked.join(first, linked["make"].eqNullSafe(first["make"]) & linked["model"].eqNullSafe(first["model"]))
    labels = connected_components(pairs, "recall_id", "first")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("family_size"))
    return labels.join(sizes, "component").select(
        F.col("vertex").alias("recall_id"), F.col("component").alias("family_id"), "family_size")


# ---------------------------------------------------------------------------
# macro


def indicator_change(macro: DataFrame) -> DataFrame:
    """Change of each series from its previous observation, absolute and relative."""
    w = Window.partitionBy("series_id").orderBy("observation_date")
    out = macro.select("series_id", "observation_date", "value",
                       F.lag("observation_date").over(w).alias("prev_date"),
                       F.lag("value").over(w).alias("prev_value"))
    change = F.col("value") - F.col("prev_value")
    pct = F.when(F.col("prev_value").isNull() | (F.col("prev_value") == 0), F.lit(None).cast("double")) \
        .otherwise(change / F.col("prev_value"))
    return out.select("*", change.alias("change"), pct.alias("pct_change"))


def revision_history(observations: DataFrame) -> DataFrame:
    """Per (series, date) published in two or more values: first and latest value, versions, snapshots."""
    order = F.struct("snapshot_date", "pos", "value")
    agg = observations.groupBy("series_id", "observation_date").agg(
        F.min(order).alias("__first"), F.max(order).alias("__last"),
        F.count_distinct("value").cast("long").alias("versions"),
        F.count_distinct("snapshot_date").cast("long").alias("snapshots"))
    return agg.where(F.col("versions") >= 2).select(
        "series_id", "observation_date", F.col("__first.value").alias("first_value"),
        F.col("__last.value").alias("last_value"), "versions", "snapshots")


def feed_freshness(snapshots: DataFrame, observations: DataFrame) -> DataFrame:
    """Per series: latest fetch, latest valid observation, lag in days and empty fetches."""
    fetches = snapshots.groupBy("series_id").agg(
        F.max("snapshot_date").alias("last_snapshot"),
        F.count_if(F.coalesce(F.size("observations"), F.lit(0)) <= 0).cast("long").alias("empty_fetches"))
    latest = observations.groupBy("series_id").agg(F.max("observation_date").alias("latest_observation"))
    out = fetches.join(latest, "series_id", "left")
    return out.select("series_id", "last_snapshot", "latest_observation",
                      F.datediff("last_snapshot", "latest_observation").cast("int").alias("lag_days"),
                      "empty_fetches")


# ---------------------------------------------------------------------------
# (spark, folder) entry points


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return derived.sales_facts(read_input(spark, folder, SHEET), read_input(spark, folder, STAGED_SALES))


def _macro(spark: SparkSession, folder: str) -> DataFrame:
    return derived.macro_facts(read_input(spark, folder, SNAPSHOTS))


def _recall_rows(spark: SparkSession, folder: str) -> DataFrame:
    return derived.recall_rows(read_input(spark, folder, RECALL_FILES))


def units_by_make_year_report(spark: SparkSession, folder: str) -> DataFrame:
    return units_by_make_year(_sales(spark, folder))


def units_yoy_growth_report(spark: SparkSession, folder: str) -> DataFrame:
    return units_yoy_growth(units_by_make_year(_sales(spark, folder)))


def top_models_report(spark: SparkSession, folder: str) -> DataFrame:
    return top_models(_sales(spark, folder))


def rolling_units_report(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_units(_sales(spark, folder))


def market_share_report(spark: SparkSession, folder: str) -> DataFrame:
    return market_share(_sales(spark, folder))


def model_lifecycle_report(spark: SparkSession, folder: str) -> DataFrame:
    return model_lifecycle(_sales(spark, folder))


def units_outliers_report(spark: SparkSession, folder: str) -> DataFrame:
    return units_outliers(_sales(spark, folder))


def approx_quantiles_report(spark: SparkSession, folder: str) -> DataFrame:
    return approx_quantiles(_sales(spark, folder))


def monthly_units_vs_indicators_report(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_units_vs_indicators(_sales(spark, folder), _macro(spark, folder))


def sales_macro_correlation_report(spark: SparkSession, folder: str) -> DataFrame:
    return sales_macro_correlation(_sales(spark, folder), _macro(spark, folder))


def latest_indicator_asof_report(spark: SparkSession, folder: str) -> DataFrame:
    return latest_indicator_asof(_sales(spark, folder), _macro(spark, folder))


def recall_exposure_report(spark: SparkSession, folder: str) -> DataFrame:
    recalls = derived.recall_facts(read_input(spark, folder, RECALL_FILES), read_input(spark, folder, VEHICLES))
    return recall_exposure(_sales(spark, folder), recalls)


def recalls_per_make_year_report(spark: SparkSession, folder: str) -> DataFrame:
    return recalls_per_make_year(derived.recall_records(read_input(spark, folder, RECALL_FILES)))


def approx_distinct_recalls_report(spark: SparkSession, folder: str) -> DataFrame:
    rows = _recall_rows(spark, folder).select(F.col("vehicle_make").alias("make"), "recall_id")
    return approx_distinct_recalls(rows.dropna(subset=["make", "recall_id"]))


def top_components_report(spark: SparkSession, folder: str) -> DataFrame:
    rows = _recall_rows(spark, folder).select(trim_unicode(F.col("component")).alias("component"))
    return top_components(rows.dropna())


def unmatched_vehicles_report(spark: SparkSession, folder: str) -> DataFrame:
    records = _recall_rows(spark, folder).select(F.col("vehicle_make").alias("make"),
                                                 F.col("vehicle_model").alias("model"), "recall_id")
    records = records.dropna(subset=["make", "model"])
    known = read_input(spark, folder, VEHICLES).select("make", "model").unionByName(
        read_input(spark, folder, STAGED_SALES).select(F.col("vehicle_make").alias("make"),
                                                       F.col("vehicle_model").alias("model")))
    return unmatched_vehicles(records, known)


def campaign_families_report(spark: SparkSession, folder: str) -> DataFrame:
    rows = _recall_rows(spark, folder).select(F.col("vehicle_make").alias("make"),
                                              F.col("vehicle_model").alias("model"), "recall_id")
    return campaign_families(rows.dropna(subset=["make", "model", "recall_id"]))


def recall_repeats_report(spark: SparkSession, folder: str) -> DataFrame:
    """How often each recall id is restated across landed files, and in how many files."""
    records = rj.file_records(read_input(spark, folder, RECALL_FILES), keep=["file_path", "modified_at"])
    obj = F.try_variant_get("record", "$", "map<string,variant>")
    rid = trim_unicode(F.coalesce(rj.value_text(obj.getItem("Recall_ID")), rj.value_text(obj.getItem("RECALL_ID"))))
    rows = records.select("file_path", "modified_at", rid.alias("recall_id")).where(F.col("recall_id").isNotNull())
    return rows.groupBy("recall_id").agg(F.count(F.lit(1)).cast("long").alias("records"),
                                         F.count_distinct("file_path").cast("long").alias("files"),
                                         F.min("modified_at").alias("first_seen"),
                                         F.max("modified_at").alias("last_seen"))


def indicator_change_report(spark: SparkSession, folder: str) -> DataFrame:
    return indicator_change(_macro(spark, folder))


def revision_history_report(spark: SparkSession, folder: str) -> DataFrame:
    return revision_history(derived.macro_observations(read_input(spark, folder, SNAPSHOTS)))


def feed_freshness_report(spark: SparkSession, folder: str) -> DataFrame:
    snapshots = read_input(spark, folder, SNAPSHOTS)
    return feed_freshness(snapshots, derived.macro_observations(snapshots))


def staged_vs_sheet_revisions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose smallest staged units differ from the latest sheet's smallest rounded units."""
    staged = read_input(spark, folder, STAGED_SALES).groupBy(*cleaning.SALES_KEY).agg(
        F.min("units_sold").alias("staged_units"))
    sheet = derived.rounded(derived.sales_batch(read_input(spark, folder, SHEET))).groupBy(*cleaning.SALES_KEY).agg(
        F.min("units_sold").alias("sheet_units"))
    both = staged.join(sheet, cleaning.SALES_KEY).where(F.col("staged_units") != F.col("sheet_units"))
    return both.select(*cleaning.SALES_KEY, "staged_units", "sheet_units",
                       (F.col("sheet_units") - F.col("staged_units")).cast("int").alias("diff"))

