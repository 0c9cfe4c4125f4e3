-- One row per observation element with its 0-based position in the file's list.
SELECT file_path, series_id, snapshot_date, pos, o.date AS date, o.value AS value, o.note AS note
FROM (
  SELECT file_path, series_id, snapshot_date,
         CAST(generate_subscripts(observations, 1) - 1 AS INTEGER) AS pos,
         unnest(observations) AS o
  FROM series_snapshots
)
