-- Rows of each of 16 equal-width rowid slices of the sales lines.
WITH b AS (SELECT min(rowid) AS lo, max(rowid) AS hi FROM llx_facturedet),
w AS (SELECT lo, CAST(ceil((hi - lo + 1) / 16.0) AS BIGINT) AS wd FROM b),
s AS (SELECT CAST(i AS INTEGER) AS slice, lo + i * wd AS low_bound, lo + (i + 1) * wd - 1 AS high_bound FROM w, range(16) r(i))
SELECT slice, low_bound, high_bound, (SELECT count(*) FROM llx_facturedet f WHERE f.rowid BETWEEN low_bound AND high_bound) AS n_rows FROM s
