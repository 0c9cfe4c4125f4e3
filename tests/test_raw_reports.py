"""Campaign register, field profile and number spelling, on documents made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from torquebay.plans import campaigns, profile
from torquebay.sources import recall_json as rj

DAY = lambda n: dt.datetime(2024, 1, n)
FILES = "file_path string, modified_at timestamp, content string"


def test_register_keeps_the_last_value_of_each_detail(spark):
    first = {"Recall_ID": "r1", "Component": "BRAKES", "Summary": " long ", "Vehicle_Make": "Straße", "Vehicle_Model": "x",
             "ReportReceivedDate": "31/01/2020", "PotentialUnitsAffected": "120", "Operating_Status": "Open"}
    later = {"RECALL_ID": "r1", "Component": "", "Vehicle_Make": "STRASSE", "Vehicle_Model": "X", "ReportReceivedDate": "2020-02-31",
             "PotentialUnitsAffected": 1.5, "Operating_Status": "Closed", "Remedy": None}
    files = spark.createDataFrame([
        ("b", DAY(1), json.dumps([first, {"Component": "no id"}])), ("a", DAY(2), json.dumps({"Results": [later]})),
        ("c", DAY(2), json.dumps({"recall_id": "R1", "Vehicle_Make": "A", "PotentialUnitsAffected": 7})), ("d", DAY(3), "{broken")], FILES)
    got = {r["recall_id"]: tuple(r)[1:] for r in campaigns.campaign_register(files).collect()}
    assert got == {"r1": (dt.date(2020, 1, 31), "BRAKES", "long", None, None, "Closed", 120, 1, DAY(1), DAY(2)),
                   "R1": (None, None, None, None, None, None, 7, 0, DAY(2), DAY(2))}


def test_register_of_no_files(spark):
    assert campaigns.campaign_register(spark.createDataFrame([], FILES)).isEmpty()


def test_numbers_stay_as_written(spark):
    digits = "1" * 50 + ".50"
    content = (r'{"a": 4.50, "b": -1e3, "c": "5.0 \"6\" \\", "d": [1.0, "2.0", {"e": 1E+2}], "f": {"g": ' + digits +
               r'}, "h": null, "i": true, "j-1": "", "k\\": 0}')
    files = spark.createDataFrame([("x", DAY(1), content), ("y", DAY(1), "[1, 2] 3")], FILES)
    rows = rj.written_records(files).select(F.inline("entries")).select("key", rj.written_text(F.col("value")).alias("text"))
    assert {r["key"]: r["text"] for r in rows.collect()} == {
        "a": "4.50", "b": "-1e3", "c": '5.0 "6" \\', "d": '[1.0,"2.0",{"e":1E+2}]', "f.g": digits, "h": None, "i": "true", "j-1": "", "k\\": "0"}


def test_profile_of_sheets(spark):
    columns = "file_path string, is_header boolean, c001 string, c002 string, c003 string, c004 string"
    sheet = spark.createDataFrame([
        ("f1", True, "Make", "Jan", None, "Jan"), ("f1", False, "A", "1", "lost", "2"), ("f1", False, "A", " ", "lost", "n/a"),
        ("f1", False, None, None, None, None), ("f2", True, "Make", "make", "", None)], columns)
    got = {r["field"]: tuple(r)[2:] for r in profile.field_profile(profile.sheet_records(sheet), "sales").collect()}
    assert got == {"Make": (2, 1, 0, 1, "f1", "f1"), "Jan": (2, 1, 2, 3, "f1", "f1"), "make": (0, 3, 0, 0, None, None)}


def test_profile_of_recalls_and_series(spark):
    files = spark.createDataFrame([("a", DAY(1), '[{"x": 1.0, "o": {"p": " "}}, {"x": 1.00}, {}, {"x": null}]'), ("b", DAY(1), "?")], FILES)
    got = {r["field"]: tuple(r)[2:] for r in profile.field_profile(profile.recall_field_records(files), "recalls").collect()}
    assert got == {"x": (2, 2, 2, 2, "a", "a"), "o.p": (0, 4, 0, 0, None, None)}
    series = spark.createDataFrame([("s", [("2020-01-01", "1", None), ("2020-01-01", ".", None)]), ("t", None)],
                                   "file_path string, observations array<struct<date:string,value:string,note:string>>")
    got = {r["field"]: tuple(r)[2:] for r in profile.field_profile(profile.observation_records(series), "macro").collect()}
    assert got == {"date": (2, 0, 0, 1, "s", "s"), "value": (2, 0, 1, 2, "s", "s"), "note": (0, 2, 0, 0, None, None)}


def test_register_cleans_each_record_once(spark):
    files = spark.createDataFrame([("a", DAY(1), '[{"Recall_ID": "r1"}, {"Recall_ID": " "}, {}]')], FILES)
    register = campaigns.campaign_register(files)
    assert [r["recall_id"] for r in register.collect()] == ["r1"]
    assert register._jdf.queryExecution().optimizedPlan().toString().count("collide after lower-casing") == 1


def test_profile_counts_values_without_sorting_them(spark):
    series = spark.createDataFrame([("s", [("2020-01-01", "1", None)])],
                                   "file_path string, observations array<struct<date:string,value:string,note:string>>")
    plan = profile.field_profile(profile.observation_records(series), "macro")._jdf.queryExecution().executedPlan().toString()
    over_values = plan.split("Exchange")[-1]
    assert "HashAggregate" in over_values and "Sort" not in over_values
