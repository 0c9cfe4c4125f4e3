-- Year of the first year= directory of each recall file path, 0 when absent or not an integer.
SELECT file_path,
       COALESCE(CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN TRY_CAST(y AS INTEGER) END, 0) AS year
FROM (SELECT file_path, regexp_extract(file_path, '(?:^|/)year=([^/]*)/', 1) AS y FROM recall_files)
