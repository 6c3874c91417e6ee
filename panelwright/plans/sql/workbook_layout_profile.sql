-- Per workbook: latest delivery's width and row counts, load history (DuckDB).
WITH loads AS (
    SELECT source, count(DISTINCT loaded_at) AS n_loads, max(loaded_at) AS latest_load
    FROM workbook_rows GROUP BY source
),
current_rows AS (
    SELECT DISTINCT ON (w.source, w.row_no) w.source, w.row_no, w.cells
    FROM workbook_rows w JOIN loads l ON w.source = l.source AND w.loaded_at = l.latest_load
),
profile AS (
    SELECT source, max(len(cells)) AS width, count(*) AS n_rows,
        count(*) FILTER (WHERE row_no >= 5) AS n_data_rows
    FROM current_rows GROUP BY source
)
SELECT p.source, m.jurisdiction, m.school_year, CAST(p.width AS INTEGER) AS width,
    CASE p.width WHEN 17 THEN 'with_id' WHEN 16 THEN 'without_id' ELSE 'rejected' END AS layout,
    p.n_rows, p.n_data_rows, l.n_loads, l.latest_load
FROM profile p JOIN loads l ON p.source = l.source
LEFT JOIN workbook_manifest m ON p.source = m.source
