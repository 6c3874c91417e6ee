-- Reference SQL (DuckDB) for summary_check: the same result stated as one query.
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
),
long_panel AS (
    SELECT jurisdiction, fy, variable, value FROM report_panel
    UNPIVOT INCLUDE NULLS (value FOR variable IN (rev_pp, prop_pp, sales_pp, pci, res_farm_assess_ratio_pct, adm_pop_ratio_pct, fc_pp, adm, tot_fc, fc_index, prior_fy_fc_index_pct))
),
computed AS (
    SELECT jurisdiction, fy, variable, min(value) AS computed_min, max(value) AS computed_max,
        avg(value) AS computed_mean
    FROM long_panel GROUP BY ALL
),
summary_long AS (
    SELECT jurisdiction, fy, county, page, row_no, variable, v FROM parsed
    UNPIVOT INCLUDE NULLS (v FOR variable IN (rev_pp, prop_pp, sales_pp, pci, res_farm_assess_ratio_pct, adm_pop_ratio_pct, fc_pp, adm, tot_fc, fc_index, prior_fy_fc_index_pct))
    WHERE county IN ('Statewide', 'Min', 'Max')
),
first_rows AS (
    SELECT *, row_number() OVER (PARTITION BY jurisdiction, fy, variable, county
                                 ORDER BY page, row_no) AS k
    FROM summary_long
),
published AS (
    SELECT jurisdiction, fy, variable,
        max(v) FILTER (WHERE county = 'Min') AS published_min,
        max(v) FILTER (WHERE county = 'Max') AS published_max,
        max(v) FILTER (WHERE county = 'Statewide') AS published_statewide
    FROM first_rows WHERE k = 1 GROUP BY ALL
)
SELECT coalesce(c.jurisdiction, p.jurisdiction) AS jurisdiction, coalesce(c.fy, p.fy) AS fy,
    coalesce(c.variable, p.variable) AS variable, c.computed_min, c.computed_max, c.computed_mean,
    p.published_min, p.published_max, p.published_statewide,
    CASE WHEN p.published_min IS NOT NULL AND c.computed_min IS NOT NULL THEN
        abs(p.published_min - c.computed_min) <= 1e-9 * greatest(abs(p.published_min), abs(c.computed_min)) END AS min_match,
    CASE WHEN p.published_max IS NOT NULL AND c.computed_max IS NOT NULL THEN
        abs(p.published_max - c.computed_max) <= 1e-9 * greatest(abs(p.published_max), abs(c.computed_max)) END AS max_match
FROM computed c FULL JOIN published p
    ON c.jurisdiction = p.jurisdiction AND c.fy = p.fy AND c.variable = p.variable
