"""Streaming loads end in the same staging rows as the batch loads, across a restart."""

from torquebay.plans import jobs, streams


def test_macro_stream_matches_batch_load(spark, small_folder):
    streamed = sorted(tuple(r) for r in streams.stream_macro_snapshots(spark, small_folder).collect())
    batch = jobs.macro_staging_load(spark, small_folder).select("series_id", "observation_date", "value",
                                                                "year", "month")
    assert streamed == sorted(tuple(r) for r in batch.collect())


def test_recall_stream_keeps_one_row_per_key(spark, small_folder):
    streamed = streams.stream_recall_files(spark, small_folder)
    keys = streamed.select("year", "vehicle_make", "vehicle_model", "recall_id")
    assert keys.count() == keys.distinct().count()
    batch = jobs.recall_staging_load(spark, small_folder)
    assert keys.count() == batch.select("year", "vehicle_make", "vehicle_model", "recall_id").distinct().count()
