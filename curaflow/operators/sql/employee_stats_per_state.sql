-- Headcount totals per state and snapshot over valid facilities (largest count per facility).
WITH b AS (
  SELECT upper(trim(facility_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS uid, nullif(trim(facility_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS name,
         CASE WHEN regexp_full_match(trim(employee_count, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[+-]?[0-9]+') THEN try_cast(trim(employee_count, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS INTEGER) END AS cnt, upper(trim(location.state, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS state,
         strftime(snapshot_date, '%Y-%m-%d') AS snap
  FROM facility_records
), v AS (
  SELECT b.* FROM b JOIN us_states s ON b.state = s.state_code
  WHERE b.uid LIKE 'FAC%' AND b.name IS NOT NULL AND b.cnt IS NOT NULL AND b.cnt >= 0
), f AS (SELECT uid, state, snap, max(cnt) AS n FROM v GROUP BY ALL)
SELECT state AS state_code, snap AS snapshot_date, CAST(count(*) AS BIGINT) AS facilities,
       CAST(sum(n) AS BIGINT) AS total_employees, CAST(sum(n) AS DOUBLE) / count(*) AS avg_employees,
       CAST(min(n) AS BIGINT) AS min_employees, CAST(max(n) AS BIGINT) AS max_employees
FROM f GROUP BY state, snap
