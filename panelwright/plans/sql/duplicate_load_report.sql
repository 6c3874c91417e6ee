-- Deliveries holding repeated identical rows (DuckDB).
SELECT source, loaded_at, n_rows, n_distinct, n_rows - n_distinct AS extra_rows
FROM (SELECT source, loaded_at, count(*) AS n_rows,
          count(DISTINCT (row_no, cells)) AS n_distinct
      FROM workbook_rows GROUP BY source, loaded_at)
WHERE n_rows > n_distinct
