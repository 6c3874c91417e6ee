-- Reference SQL (DuckDB) for fc_index_total_by_year: the same result stated as one query.
WITH -- Published panel chain over report_cells, report_manifest (DuckDB).
cells AS (
    SELECT DISTINCT ON (source, page, row_no) source, page, row_no, cells FROM report_cells
),
scan AS (
    SELECT c.source, m.jurisdiction, m.fy, c.page, c.row_no, c.cells
    FROM cells c JOIN report_manifest m ON c.source = m.source
    WHERE c.page BETWEEN m.start_page AND m.stop_page
),
parsed AS (
    SELECT jurisdiction, cells[1] AS county,
        CASE WHEN regexp_full_match(regexp_replace(cells[2], '[,$%\s\x{00A0}]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cells[2], '[,$%\s\x{00A0}]', '', 'g') AS DOUBLE) END AS rev_pp, CASE WHEN regexp_full_match(regexp_replace(cells[3], '[,$%\s\x{00A0}]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cells[3], '[,$%\s\x{00A0}]', '', 'g') AS DOUBLE) END AS prop_pp, CASE WHEN regexp_full_match(regexp_replace(cells[4], '[,$%\s\x{00A0}]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cells[4], '[,$%\s\x{00A0}]', '', 'g') AS DOUBLE) END AS sales_pp, CASE WHEN regexp_full_match(regexp_replace(cells[5], '[,$%\s\x{00A0}]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cells[5], '[,$%\s\x{00A0}]', '', 'g') AS DOUBLE) END AS pci, CASE WHEN regexp_full_match(regexp_replace(cells[6], '[,$%\s\x{00A0}]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cells[6], '[,$%\s\x{00A0}]', '', 'g') AS DOUBLE) END / 100.0 AS res_farm_assess_ratio_pct, CASE WHEN regexp_full_match(regexp_replace(cells[7], '[,$%\s\x{00A0}]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cells[7], '[,$%\s\x{00A0}]', '', 'g') AS DOUBLE) END / 100.0 AS adm_pop_ratio_pct, CASE WHEN regexp_full_match(regexp_replace(cells[8], '[,$%\s\x{00A0}]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cells[8], '[,$%\s\x{00A0}]', '', 'g') AS DOUBLE) END AS fc_pp, CASE WHEN regexp_full_match(regexp_replace(cells[9], '[,$%\s\x{00A0}]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cells[9], '[,$%\s\x{00A0}]', '', 'g') AS DOUBLE) END AS adm, CASE WHEN regexp_full_match(regexp_replace(cells[10], '[,$%\s\x{00A0}]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cells[10], '[,$%\s\x{00A0}]', '', 'g') AS DOUBLE) END AS tot_fc, CASE WHEN regexp_full_match(regexp_replace(cells[11], '[,$%\s\x{00A0}]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cells[11], '[,$%\s\x{00A0}]', '', 'g') AS DOUBLE) END AS fc_index, CASE WHEN regexp_full_match(regexp_replace(cells[12], '[,$%\s\x{00A0}]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cells[12], '[,$%\s\x{00A0}]', '', 'g') AS DOUBLE) END AS prior_fy_fc_index_pct,
        fy, source, page, row_no
    FROM scan WHERE len(cells) = 12
),
report_panel AS (
    SELECT * FROM parsed
    WHERE county IS NOT NULL AND county NOT IN ('', 'County Area', 'Statewide', 'Min', 'Max')
)
SELECT jurisdiction, fy, count(*) AS n_counties, sum(fc_index) AS index_sum,
    sum(tot_fc) AS tot_fc_sum, count(*) FILTER (WHERE fc_index IS NULL) AS n_null_index
FROM report_panel GROUP BY jurisdiction, fy
