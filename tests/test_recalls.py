"""Recall documents: tolerant parsing, record extraction, flattening and cleaning.

All documents below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from torquebay.operators import cleaning, quality
from torquebay.plans import feeds, jobs
from torquebay.sources import recall_json as rj

TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

DOCS = [
    ("raw/recalls/year=2025/month=01/day=01/a.json",
     '{"Count": 2, "Results": [{"Vehicle_Make": " Acme\\t", "Vehicle_Model": "Bolt", "Recall_ID": "R1",'
     ' "Safety": {"Rating": "5", "Score": 4.5}}, {"Vehicle_Make": "Acme", "Vehicle_Model": "Bolt",'
     ' "Recall_ID": "R1", "Safety": {"Rating": "5", "Score": 4.5}}]}'),
    ("raw/recalls/year=2025/month=01/day=02/b.json",
     '{"results": [{"VEHICLE_MAKE": "Zeta", "VEHICLE_MODEL": null, "RECALL_ID": "R2", "Safety": {"Rating": "none"}}]}'),
    ("raw/recalls/c.json", '[{"Vehicle_Make": "Acme", "Vehicle_Model": "Bolt", "Recall_ID": "R3", "year": "2019"}]'),
    ("raw/recalls/year=unknown/d.json", '  {"Vehicle_Make": "Nova", "Vehicle_Model": "X", "Recall_ID": "R4"}  '),
    ("raw/recalls/year=2025/e.json", '{"Vehicle_Make": "Nova"}\n{"Vehicle_Make": "Nova"}'),
    ("raw/recalls/year=2025/f.json", '{"Count": 3, "Results": [{"Vehicle_Make": "Tru'),
    ("raw/recalls/year=2025/g.json", ""),
    ("raw/recalls/year=2025/g.metadata.json", '{"source": "x"}'),
    ("raw/recalls/year=2025/h.json", '{"Count": 0, "Results": []}'),
]


def files(spark):
    return spark.createDataFrame([(p, TS, c) for p, c in DOCS], "file_path string, modified_at timestamp, content string")


def test_parse_kinds_and_counts(spark):
    parsed = rj.parse_documents(files(spark)).select(
        "file_path", "kind", rj.envelope_record_count(F.col("doc"), F.col("kind")).alias("n"), "skip_reason")
    got = {r["file_path"].split("/")[-1]: (r["kind"], r["n"], r["skip_reason"]) for r in parsed.collect()}
    assert got["a.json"] == ("object", 2, None)
    assert got["b.json"] == ("object", 1, None)
    assert got["c.json"] == ("array", 1, None)
    assert got["d.json"] == ("object", 0, None)
    assert got["e.json"][0] is None and got["e.json"][1] == 0
    assert got["f.json"][0] is None
    assert got["g.json"] == (None, 0, "empty")
    assert got["h.json"] == ("object", 0, None)


def test_validation_counts_unparsable_files(spark):
    report = {r["rule"]: r["violations"] for r in quality.validate_recalls_raw(files(spark)).collect()}
    assert report == {"files_exist": 0, "all_parse": 3, "records_present": 0}


def test_flatten_nested_fields(spark):
    fields = rj.flatten_fields(files(spark)).where(F.col("file_path").endswith("a.json"))
    names = {r["field"] for r in fields.collect()}
    assert {"Safety.Rating", "Safety.Score", "Vehicle_Make"} <= names


def test_cleaned_records(spark):
    records = cleaning.clean_recall_records(files(spark), dt.date(2026, 1, 5))
    rows = cleaning.project_recalls(cleaning.dedup_records(records)).collect()
    by_id = {r["recall_id"]: r for r in rows}
    assert set(by_id) == {"R1", "R2", "R3", "R4"}
    assert len(rows) == 4  # the two R1 records are identical once trimmed
    assert by_id["R1"]["vehicle_make"] == "Acme" and by_id["R1"]["safety_rating"] == 5.0
    assert by_id["R1"]["safety_score"] == 4.5 and by_id["R1"]["year"] == 2025
    assert by_id["R2"]["vehicle_model"] is None and by_id["R2"]["safety_rating"] is None
    assert by_id["R3"]["year"] == 0 and by_id["R3"]["source_year"] == 2019.0
    assert by_id["R4"]["year"] == 0
    assert all(r["ingestion_date"] == dt.date(2026, 1, 5) for r in rows)


def test_colliding_names_fail(spark):
    bad = spark.createDataFrame([("x/y.json", TS, '{"Year": 1, "year": 2}')],
                                "file_path string, modified_at timestamp, content string")
    try:
        cleaning.clean_recall_records(bad, dt.date(2026, 1, 1)).collect()
    except Exception as err:
        assert "collide" in str(err)
    else:
        raise AssertionError("colliding field names must fail")


def test_unreadable_files_are_listed_and_skipped(spark, tmp_path):
    run = feeds.Run(spark, str(tmp_path), TS)
    loaded = feeds.recall_transform(run, files(spark), skip_unreadable=True)
    assert loaded.count() == 4
    skipped = {r["file_path"][-6:]: r["reason"] for r in spark.read.parquet(run.path("audit", "skipped_recall_files")).collect()}
    assert skipped == {"e.json": "several_documents", "f.json": "invalid", "g.json": "empty"}
    with pytest.raises(quality.GateFailed):
        feeds.recall_transform(run, files(spark))


def test_transform_loads_the_readable_files(spark, tmp_path):
    files(spark).write.parquet(str(tmp_path / "recall_files.parquet"))
    assert {r["recall_id"] for r in jobs.recall_transform(spark, str(tmp_path)).collect()} == {"R1", "R2", "R3", "R4"}


def test_records_are_cleaned_in_one_parse_without_a_pass_ahead(spark):
    """Every record is flattened as deep as it nests, and nothing runs before the result is asked for."""
    deep = spark.createDataFrame([("a.json", TS, '[{"a": {"b": {"c": " x "}, "d": "{{"}, "e": [{"f": 1}]}, {"a": 1}]')],
                                 "file_path string, modified_at timestamp, content string")
    spark.sparkContext.setJobGroup("cleaning", "")
    records = cleaning.clean_recall_records(deep, dt.date(2026, 1, 1))
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup("cleaning")
    assert not jobs_before
    assert [dict(r["fields"]) for r in records.orderBy("record_pos").collect()] == [
        {"a.b.c": "x", "a.d": "{{", "e": '[{"f":1}]'}, {"a": "1"}]
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(concat({") == 1


def test_fields_are_cleaned_in_one_step_from_the_record(spark):
    records = cleaning.clean_recall_records(files(spark), dt.date(2026, 1, 2))
    above_records = records._jdf.queryExecution().optimizedPlan().toString().split("Generate")[0]
    assert above_records.count("Project") == 1


def test_gate_and_skipped_files_share_one_parse(spark, tmp_path, monkeypatch):
    parsed, parse = [], rj.parse_documents
    monkeypatch.setattr(rj, "parse_documents", lambda *a, **k: parsed.append(1) or parse(*a, **k))
    run = jobs.new_run(spark, "recalls", root=str(tmp_path))
    feeds.recall_transform(run, files(spark), skip_unreadable=True)
    assert len(parsed) == 2  # once for the checks, once for the records
    assert spark.read.parquet(run.path("audit", "skipped_recall_files")).count() == 3


def test_text_of_all_fields_at_once_equals_text_of_each(spark):
    docs = ['{"a": {"x": 1.50, "y": {"z": [1, {"q": 2.50}], "w": null}}, "b": "{q", "c": null, "n": 1e30, "t": true}',
            '{"a": {"x": 7, "y": " z "}, "b": {}, "c": [{"d": 1}]}', '{"a": {"x": "{t"}}', '{}', "5"]
    records = spark.createDataFrame([(d,) for d in docs], "doc string").select(F.parse_json("doc").alias("record"))
    each = F.transform(rj.entries_of(F.col("record")), lambda e: F.struct(e["key"], rj.value_text(e["value"])))
    rows = records.select(rj.text_entries(F.col("record")).alias("at_once"), each.alias("each")).collect()
    assert [dict(r["at_once"]) for r in rows] == [dict(r["each"]) for r in rows]


def test_documents_are_parsed_once(spark):
    """The text of a file is parsed a single time, also for telling whether it is one document."""
    plan = rj.file_records(files(spark), keep=["file_path"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == 1
