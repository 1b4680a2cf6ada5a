-- The latest stored count per state and snapshot (NULL snapshot as its own group).
SELECT arg_max(state_name, run_ts) AS state_name, state_code,
       arg_max(facilities_currently_accredited, run_ts) AS facilities_currently_accredited,
       snapshot_date, max(run_ts) AS run_ts, CAST(count(*) AS BIGINT) AS runs
FROM state_counts GROUP BY state_code, snapshot_date
