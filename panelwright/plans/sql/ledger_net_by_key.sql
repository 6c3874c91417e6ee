-- Ledger netted per key, split by pass (DuckDB).
SELECT jurisdiction, id, school_year, count(*) AS n_entries,
    sum(delta) FILTER (WHERE pass = 'transfer') AS transfer,
    sum(delta) FILTER (WHERE pass = 'board') AS board,
    sum(delta) FILTER (WHERE pass = 'commission') AS commission,
    sum(delta) AS net
FROM adm_ledger GROUP BY jurisdiction, id, school_year
