-- Jurisdiction-years without exactly one workbook, and unlisted workbooks (DuckDB).
WITH with_rows AS (SELECT DISTINCT source FROM workbook_rows),
listed AS (
    SELECT m.jurisdiction, m.school_year, count(*) AS n_sources, count(w.source) AS n_with_rows,
        min(m.source) AS any_source
    FROM workbook_manifest m LEFT JOIN with_rows w ON m.source = w.source
    GROUP BY m.jurisdiction, m.school_year
)
SELECT jurisdiction, school_year, CASE WHEN n_sources = 1 THEN any_source END AS source,
    n_sources, n_with_rows,
    CASE WHEN n_sources > 1 THEN 'ambiguous' WHEN n_with_rows = 0 THEN 'missing' ELSE 'ok' END AS status
FROM listed
UNION ALL
SELECT NULL, NULL, source, 0, 1, 'unlisted' FROM with_rows
WHERE source NOT IN (SELECT source FROM workbook_manifest)
