-- Downloaded archives with jurisdiction, school year, size and fetches (DuckDB).
SELECT path, split_part(path, '/', 2) AS jurisdiction,
    regexp_replace(split_part(path, '/', -1), '\.[zZ][iI][pP]$', '') AS archive,
    CASE WHEN regexp_full_match(regexp_replace(split_part(path, '/', -1), '\.[zZ][iI][pP]$', ''), 'asr_[0-9]{4}')
         THEN 2000 + CAST(right(regexp_replace(split_part(path, '/', -1), '\.[zZ][iI][pP]$', ''), 2) AS INTEGER) END AS school_year,
    max(octet_length(content)) AS n_bytes, count(*) AS n_fetches, max(fetched_at) AS last_fetched
FROM edu_archives GROUP BY path
