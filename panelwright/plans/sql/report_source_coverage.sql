-- Extracts against the manifest (DuckDB).
WITH cells AS (
    SELECT DISTINCT ON (source, page, row_no) source, page, row_no, cells FROM report_cells
),
tagged AS (
    SELECT c.*, coalesce(c.page BETWEEN m.start_page AND m.stop_page, false) AS in_range
    FROM cells c LEFT JOIN report_manifest m ON c.source = m.source
),
found AS (
    SELECT source, count(DISTINCT page) FILTER (WHERE in_range) AS pages_found,
        count(*) FILTER (WHERE in_range) AS rows_in_range,
        count(*) FILTER (WHERE NOT in_range) AS rows_out_of_range,
        count(*) FILTER (WHERE in_range AND len(cells) = 12 AND cells[1] IS NOT NULL
                         AND cells[1] NOT IN ('', 'County Area', 'Statewide', 'Min', 'Max')) AS county_rows
    FROM tagged GROUP BY source
)
SELECT coalesce(m.source, f.source) AS source, m.jurisdiction, m.fy,
    m.start_page IS NOT NULL AS in_manifest,
    CASE WHEN m.start_page IS NOT NULL THEN CAST(m.stop_page - m.start_page + 1 AS INTEGER) END AS pages_expected,
    CASE WHEN m.start_page IS NOT NULL THEN CAST(coalesce(f.pages_found, 0) AS INTEGER) END AS pages_found,
    coalesce(f.rows_in_range, 0) AS rows_in_range, coalesce(f.rows_out_of_range, 0) AS rows_out_of_range,
    coalesce(f.county_rows, 0) AS county_rows
FROM report_manifest m FULL JOIN found f ON m.source = f.source
