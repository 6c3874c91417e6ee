-- Reference SQL (DuckDB) for dropped_workbook_rows: the same result stated as one query.
WITH latest AS (
    SELECT source, max(loaded_at) AS loaded_at FROM workbook_rows GROUP BY source
),
listed AS (
    SELECT source, jurisdiction, school_year,
        count(*) OVER (PARTITION BY jurisdiction, school_year) AS n_sources
    FROM workbook_manifest
),
named AS (
    SELECT DISTINCT m.jurisdiction, m.school_year, w.source, w.row_no, m.n_sources,
        lower(nullif(regexp_replace(w.cells[len(w.cells) - 15], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '')) AS name,
        nullif(regexp_replace(w.cells[len(w.cells)], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS adm_tot_raw
    FROM workbook_rows w JOIN latest USING (source, loaded_at) JOIN listed m USING (source)
    WHERE w.row_no >= 5 AND len(w.cells) IN (16, 17)
),
judged AS (
    SELECT *, CASE WHEN name IS NULL THEN 'no_name'
        WHEN contains(name, 'grand total') OR contains(name, 'special school district')
            OR contains(name, 'average daily membership') THEN 'pattern'
        WHEN n_sources > 1 THEN 'several_workbooks' END AS reason
    FROM named
)
SELECT jurisdiction, school_year, source, row_no, name, reason, adm_tot_raw FROM judged WHERE reason IS NOT NULL
