-- One ingest log row per fetched series file.
SELECT series_id, fetched_at AS ingestion_timestamp_utc,
       CAST(COALESCE(len(observations), 0) AS BIGINT) AS record_count,
       list_min(list_filter([o.date FOR o IN observations], lambda d: d IS NOT NULL AND d <> '')) AS min_date,
       list_max(list_filter([o.date FOR o IN observations], lambda d: d IS NOT NULL AND d <> '')) AS max_date,
       CASE WHEN COALESCE(len(observations), 0) = 0 THEN 'NO_NEW_DATA' ELSE 'SUCCESS' END AS status
FROM series_snapshots
