-- Reference SQL (DuckDB) for adm_by_grade_county_year: the same result stated as one query.
WITH -- Enrolment panel chain over workbook_rows, workbook_manifest, system_rules (DuckDB).
latest AS (
    SELECT source, max(loaded_at) AS loaded_at FROM workbook_rows GROUP BY source
),
current_rows AS (
    SELECT DISTINCT ON (w.source, w.row_no) w.source, w.row_no, w.cells
    FROM workbook_rows w JOIN latest l ON w.source = l.source AND w.loaded_at = l.loaded_at
),
single_source AS (
    SELECT source, jurisdiction, school_year FROM workbook_manifest
    WHERE (jurisdiction, school_year) IN (
        SELECT jurisdiction, school_year FROM workbook_manifest
        GROUP BY jurisdiction, school_year HAVING count(*) = 1)
),
staged AS (
    SELECT m.jurisdiction, m.school_year, r.source, r.row_no, len(r.cells) AS width, r.cells
    FROM current_rows r JOIN single_source m ON r.source = m.source
    WHERE r.row_no >= 5 AND len(r.cells) IN (16, 17)
),
named AS (
    SELECT jurisdiction, school_year, source, row_no,
        CASE WHEN width = 17 THEN nullif(regexp_replace(cells[1], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') END AS raw_id,
        lower(nullif(regexp_replace(cells[width - 15], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '')) AS name,
        nullif(regexp_replace(cells[width - 14 + 0], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS adm_k, nullif(regexp_replace(cells[width - 14 + 1], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS adm_1st, nullif(regexp_replace(cells[width - 14 + 2], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS adm_2nd, nullif(regexp_replace(cells[width - 14 + 3], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS adm_3rd, nullif(regexp_replace(cells[width - 14 + 4], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS adm_4th, nullif(regexp_replace(cells[width - 14 + 5], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS adm_5th, nullif(regexp_replace(cells[width - 14 + 6], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS adm_6th, nullif(regexp_replace(cells[width - 14 + 7], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS adm_7th, nullif(regexp_replace(cells[width - 14 + 8], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS adm_8th, nullif(regexp_replace(cells[width - 14 + 9], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS adm_9th, nullif(regexp_replace(cells[width - 14 + 10], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS adm_10th, nullif(regexp_replace(cells[width - 14 + 11], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS adm_11th, nullif(regexp_replace(cells[width - 14 + 12], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS adm_12th, nullif(regexp_replace(cells[width - 14 + 13], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS adm_special, nullif(regexp_replace(cells[width - 14 + 14], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS adm_tot
    FROM staged
),
forced AS (
    SELECT jurisdiction, match AS name, min(target) AS forced_id
    FROM system_rules WHERE kind = 'id_for_name' GROUP BY jurisdiction, match
),
base AS (
    SELECT n.jurisdiction, n.school_year, n.source, n.row_no,
        coalesce(f.forced_id,
                 CASE WHEN length(n.raw_id) < 3 THEN lpad(n.raw_id, 3, '0') ELSE n.raw_id END) AS id,
        n.name,
        CASE WHEN regexp_full_match(n.adm_k, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n.adm_k AS DOUBLE) END AS adm_k, CASE WHEN regexp_full_match(n.adm_1st, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n.adm_1st AS DOUBLE) END AS adm_1st, CASE WHEN regexp_full_match(n.adm_2nd, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n.adm_2nd AS DOUBLE) END AS adm_2nd, CASE WHEN regexp_full_match(n.adm_3rd, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n.adm_3rd AS DOUBLE) END AS adm_3rd, CASE WHEN regexp_full_match(n.adm_4th, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n.adm_4th AS DOUBLE) END AS adm_4th, CASE WHEN regexp_full_match(n.adm_5th, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n.adm_5th AS DOUBLE) END AS adm_5th, CASE WHEN regexp_full_match(n.adm_6th, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n.adm_6th AS DOUBLE) END AS adm_6th, CASE WHEN regexp_full_match(n.adm_7th, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n.adm_7th AS DOUBLE) END AS adm_7th, CASE WHEN regexp_full_match(n.adm_8th, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n.adm_8th AS DOUBLE) END AS adm_8th, CASE WHEN regexp_full_match(n.adm_9th, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n.adm_9th AS DOUBLE) END AS adm_9th, CASE WHEN regexp_full_match(n.adm_10th, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n.adm_10th AS DOUBLE) END AS adm_10th, CASE WHEN regexp_full_match(n.adm_11th, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n.adm_11th AS DOUBLE) END AS adm_11th, CASE WHEN regexp_full_match(n.adm_12th, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n.adm_12th AS DOUBLE) END AS adm_12th, CASE WHEN regexp_full_match(n.adm_special, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n.adm_special AS DOUBLE) END AS adm_special, CASE WHEN regexp_full_match(n.adm_tot, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n.adm_tot AS DOUBLE) END AS adm_tot
    FROM named n LEFT JOIN forced f ON n.jurisdiction = f.jurisdiction AND n.name = f.name
    WHERE n.name IS NOT NULL AND NOT contains(n.name, 'grand total')
      AND NOT contains(n.name, 'special school district')
      AND NOT contains(n.name, 'average daily membership')
),
systems AS (
    SELECT jurisdiction, name, id, count(DISTINCT school_year) AS n_years
    FROM base WHERE id IS NOT NULL GROUP BY jurisdiction, name, id
),
panel AS (
    SELECT jurisdiction, school_year, source, row_no, id, name, substr(id, 1, 2) AS county_id,
        adm_k, adm_1st, adm_2nd, adm_3rd, adm_4th, adm_5th, adm_6th, adm_7th, adm_8th, adm_9th, adm_10th, adm_11th, adm_12th, adm_special, adm_tot
    FROM base WHERE id IS NOT NULL
    UNION ALL
    SELECT b.jurisdiction, b.school_year, b.source, b.row_no, s.id, b.name,
        substr(s.id, 1, 2) AS county_id, b.adm_k, b.adm_1st, b.adm_2nd, b.adm_3rd, b.adm_4th, b.adm_5th, b.adm_6th, b.adm_7th, b.adm_8th, b.adm_9th, b.adm_10th, b.adm_11th, b.adm_12th, b.adm_special, b.adm_tot
    FROM base b LEFT JOIN systems s ON b.jurisdiction = s.jurisdiction AND b.name = s.name
    WHERE b.id IS NULL
),
crosswalk AS (
    SELECT jurisdiction, regexp_replace(name, ' county', '') AS county,
        substr(id, 1, 2) AS county_id
    FROM (SELECT jurisdiction, name, id FROM systems WHERE id LIKE '%0'
          UNION ALL
          SELECT jurisdiction, match, target FROM system_rules WHERE kind = 'crosswalk_row')
),
moves AS (
    SELECT jurisdiction, match AS id, min(target) AS county_override
    FROM system_rules WHERE kind = 'county_for_id' GROUP BY jurisdiction, match
),
deltas AS (
    SELECT jurisdiction, id, school_year, sum(delta) AS delta_sum
    FROM adm_ledger GROUP BY jurisdiction, id, school_year
),
adjusted AS (
    SELECT p.jurisdiction, p.school_year, p.source, p.row_no, p.id,
        coalesce(m.county_override, p.county_id) AS county_id,
        p.adm_tot AS adm_tot_raw, d.delta_sum, p.adm_tot + coalesce(d.delta_sum, 0) AS adm_tot
    FROM panel p
    LEFT JOIN moves m ON p.jurisdiction = m.jurisdiction AND p.id = m.id
    LEFT JOIN deltas d ON p.jurisdiction = d.jurisdiction AND p.id = d.id
        AND p.school_year = d.school_year
),
sums AS (
    SELECT jurisdiction, county_id, school_year, coalesce(sum(adm_tot), 0) AS adm,
        count(*) AS n_rows, count(*) FILTER (WHERE adm_tot IS NULL) AS n_null_totals
    FROM adjusted WHERE county_id IS NOT NULL GROUP BY jurisdiction, county_id, school_year
),
means AS (
    SELECT jurisdiction, county_id, school_year, adm,
        CASE WHEN count(adm) OVER w = 3 THEN avg(adm) OVER w END AS adm_calculated,
        CASE WHEN count(adm) OVER w = 3 THEN min(school_year) OVER w END AS window_first_year,
        school_year + 2 AS fy
    FROM sums
    WINDOW w AS (PARTITION BY jurisdiction, county_id ORDER BY school_year
                 ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
county_adm AS (
    SELECT m.jurisdiction, m.county_id, m.school_year, m.adm_calculated, m.fy
    FROM means m JOIN crosswalk c ON m.jurisdiction = c.jurisdiction AND m.county_id = c.county_id
)
SELECT p.jurisdiction, coalesce(m.county_override, p.county_id) AS county_id, p.school_year,
    count(*) AS n_systems, sum(p.adm_k) AS adm_k, sum(p.adm_1st) AS adm_1st, sum(p.adm_2nd) AS adm_2nd, sum(p.adm_3rd) AS adm_3rd, sum(p.adm_4th) AS adm_4th, sum(p.adm_5th) AS adm_5th, sum(p.adm_6th) AS adm_6th, sum(p.adm_7th) AS adm_7th, sum(p.adm_8th) AS adm_8th, sum(p.adm_9th) AS adm_9th, sum(p.adm_10th) AS adm_10th, sum(p.adm_11th) AS adm_11th, sum(p.adm_12th) AS adm_12th, sum(p.adm_special) AS adm_special, sum(p.adm_tot) AS adm_tot
FROM panel p LEFT JOIN moves m ON p.jurisdiction = m.jurisdiction AND p.id = m.id
WHERE coalesce(m.county_override, p.county_id) IS NOT NULL
GROUP BY 1, 2, 3
