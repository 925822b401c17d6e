-- Patients per malaria program state held in 2019.
SELECT state, count(DISTINCT patient_id) AS patients
FROM program_state
WHERE program = 'Malaria Program' AND state IS NOT NULL
  AND year(start_date) <= 2019 AND coalesce(year(end_date) >= 2019, true)
GROUP BY state
