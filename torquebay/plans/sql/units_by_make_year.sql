-- Units sold and models with a fact per make and calendar year, over the sales facts.
SELECT make, CAST(year(sale_date) AS INTEGER) AS year, CAST(sum(units_sold) AS BIGINT) AS units,
       CAST(count(DISTINCT model) AS BIGINT) AS models
FROM ({sales_facts}) AS facts
GROUP BY 1, 2
