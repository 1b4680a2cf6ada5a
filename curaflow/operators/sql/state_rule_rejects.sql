-- Distinct state-report rejects; run_ts is not compared.
WITH b AS (
  SELECT upper(trim(facility_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS uid,
         trim(facility_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS rid,
         nullif(trim(facility_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS name,
         CASE WHEN regexp_full_match(trim(employee_count, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[+-]?[0-9]+') THEN try_cast(trim(employee_count, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS INTEGER) END AS cnt,
         upper(trim(location.state, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS state,
         strftime(snapshot_date, '%Y-%m-%d') AS snap,
         accreditations
  FROM facility_records
), j AS (
  SELECT b.*, s.state_name FROM b LEFT JOIN us_states s ON b.state = s.state_code
), f AS (
  SELECT *,
         (rid IS NULL OR NOT (upper(rid) LIKE 'FAC%')) AS f_id,
         (name IS NULL) AS f_name,
         (cnt IS NULL OR cnt < 0) AS f_cnt,
         CASE WHEN state IS NOT NULL THEN state_name IS NULL END AS f_state
  FROM j
)
SELECT DISTINCT state_name, state AS state_code, rid AS facility_id,
       CASE WHEN f_id THEN 'facility_id_does_not_start_with_FAC'
            WHEN f_name THEN 'facility_name_blank_after_trim'
            WHEN f_cnt THEN 'employee_count_negative_or_null'
            WHEN f_state THEN 'state_invalid' END AS reject_reason,
       snap AS snapshot_date
FROM f WHERE f_id OR f_name OR f_cnt OR coalesce(f_state, false)
