-- Totals, mismatching tables and verdict of the count reconciliation.
SELECT CAST(sum(n_src) AS BIGINT) AS total_src, CAST(sum(n_dst) AS BIGINT) AS total_dst,
       CAST(count(*) FILTER (WHERE NOT matches) AS INTEGER) AS n_mismatch,
       coalesce(list_slice(list_sort(list(table_name) FILTER (WHERE NOT matches)), 1, 5), []) AS first_mismatches,
       count(*) FILTER (WHERE NOT matches) = 0 AND count(*) > 0 AS passed
FROM @reconcile_counts@ r
