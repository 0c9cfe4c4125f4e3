-- Distinct observation date texts read strictly as yyyy-MM-dd calendar days.
SELECT date_text,
       CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS observation_date
FROM (SELECT DISTINCT o.date AS date_text FROM (SELECT unnest(observations) AS o FROM series_snapshots))
WHERE date_text IS NOT NULL
