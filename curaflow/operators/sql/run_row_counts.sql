-- Rows each report run stored in the two state tables.
WITH c AS (SELECT run_ts, count(*) AS n FROM state_counts GROUP BY run_ts),
     r AS (SELECT run_ts, count(*) AS n FROM state_rejects GROUP BY run_ts)
SELECT coalesce(c.run_ts, r.run_ts) AS run_ts, CAST(coalesce(c.n, 0) AS BIGINT) AS processed,
       CAST(coalesce(r.n, 0) AS BIGINT) AS rejects
FROM c FULL OUTER JOIN r ON c.run_ts = r.run_ts
