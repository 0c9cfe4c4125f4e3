-- Sales facts after the daily load of the latest sheet, stated directly in SQL:
-- latest file, header-named month cells, label and number rules, exact
-- de-duplication, rows new to staging appended, smallest units per key.
WITH latest AS (SELECT max(file_path) AS p FROM sales_sheet),
sheet AS (SELECT * FROM sales_sheet WHERE file_path = (SELECT p FROM latest)),
cells AS (
  SELECT d.c001 AS make, d.c002 AS model,
         unnest([h.c004, h.c005, h.c006, h.c007, h.c008, h.c009, h.c010, h.c011, h.c012, h.c013, h.c014, h.c015, h.c016, h.c017, h.c018, h.c019, h.c020, h.c021, h.c022, h.c023, h.c024, h.c025, h.c026, h.c027, h.c028, h.c029, h.c030, h.c031, h.c032, h.c033, h.c034, h.c035, h.c036, h.c037, h.c038, h.c039, h.c040, h.c041, h.c042, h.c043, h.c044, h.c045, h.c046, h.c047, h.c048, h.c049, h.c050, h.c051, h.c052, h.c053, h.c054, h.c055, h.c056, h.c057, h.c058, h.c059, h.c060, h.c061, h.c062, h.c063, h.c064, h.c065, h.c066, h.c067, h.c068, h.c069, h.c070, h.c071, h.c072, h.c073, h.c074, h.c075, h.c076, h.c077, h.c078, h.c079, h.c080, h.c081, h.c082, h.c083, h.c084, h.c085, h.c086, h.c087, h.c088, h.c089, h.c090, h.c091, h.c092, h.c093, h.c094, h.c095, h.c096, h.c097, h.c098, h.c099, h.c100, h.c101, h.c102, h.c103, h.c104, h.c105, h.c106, h.c107, h.c108, h.c109, h.c110, h.c111, h.c112]) AS label,
         unnest([d.c004, d.c005, d.c006, d.c007, d.c008, d.c009, d.c010, d.c011, d.c012, d.c013, d.c014, d.c015, d.c016, d.c017, d.c018, d.c019, d.c020, d.c021, d.c022, d.c023, d.c024, d.c025, d.c026, d.c027, d.c028, d.c029, d.c030, d.c031, d.c032, d.c033, d.c034, d.c035, d.c036, d.c037, d.c038, d.c039, d.c040, d.c041, d.c042, d.c043, d.c044, d.c045, d.c046, d.c047, d.c048, d.c049, d.c050, d.c051, d.c052, d.c053, d.c054, d.c055, d.c056, d.c057, d.c058, d.c059, d.c060, d.c061, d.c062, d.c063, d.c064, d.c065, d.c066, d.c067, d.c068, d.c069, d.c070, d.c071, d.c072, d.c073, d.c074, d.c075, d.c076, d.c077, d.c078, d.c079, d.c080, d.c081, d.c082, d.c083, d.c084, d.c085, d.c086, d.c087, d.c088, d.c089, d.c090, d.c091, d.c092, d.c093, d.c094, d.c095, d.c096, d.c097, d.c098, d.c099, d.c100, d.c101, d.c102, d.c103, d.c104, d.c105, d.c106, d.c107, d.c108, d.c109, d.c110, d.c111, d.c112]) AS cell
  FROM sheet d JOIN sheet h ON h.file_path = d.file_path AND h.is_header
  WHERE NOT d.is_header
),
labelled AS (
  SELECT make, model, cell,
         replace(replace(replace(replace(replace(label, '-', ' '), 'janv', 'Jan'), 'mars', 'Mar'), 'juin', 'Jun'), 'juil', 'Jul') AS l
  FROM cells
),
typed AS (
  SELECT make, model,
         CASE WHEN regexp_full_match(l, '[A-Za-z]{3} [0-9]{2}')
                   AND list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(l, 1, 3))) > 0
              THEN make_date(CAST(substr(l, 5, 2) AS INT) + CASE WHEN CAST(substr(l, 5, 2) AS INT) >= 69 THEN 1900 ELSE 2000 END,
                             list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(l, 1, 3))), 1) END AS sale_date,
         CASE WHEN regexp_full_match(trim(cell), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(cell) AS DOUBLE) END AS units
  FROM labelled
),
cleaned AS (
  SELECT DISTINCT sale_date, make AS vehicle_make, model AS vehicle_model, units
  FROM typed
  WHERE sale_date IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL AND units IS NOT NULL
),
fresh AS (
  SELECT c.sale_date, c.vehicle_make, c.vehicle_model, CAST(round_even(c.units, 0) AS INTEGER) AS units_sold
  FROM cleaned c
  WHERE NOT EXISTS (SELECT 1 FROM sales_staged s
                    WHERE s.sale_date = c.sale_date AND s.vehicle_make = c.vehicle_make
                      AND s.vehicle_model = c.vehicle_model)
),
staging AS (
  SELECT sale_date, vehicle_make, vehicle_model, units_sold FROM sales_staged
  UNION ALL
  SELECT * FROM fresh
)
SELECT sale_date, vehicle_make AS make, vehicle_model AS model, min(units_sold) AS units_sold
FROM staging
GROUP BY 1, 2, 3
