-- Transfer entries per jurisdiction-year must net to zero (DuckDB).
SELECT jurisdiction, school_year, n_entries, credits, debits, credits + debits AS total,
    abs(credits + debits) <= 1e-6 AS balanced
FROM (SELECT jurisdiction, school_year, count(*) AS n_entries,
          coalesce(sum(delta) FILTER (WHERE delta > 0), 0) AS credits,
          coalesce(sum(delta) FILTER (WHERE delta < 0), 0) AS debits
      FROM adm_ledger WHERE pass = 'transfer' GROUP BY jurisdiction, school_year)
