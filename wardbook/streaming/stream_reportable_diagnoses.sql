-- Reportable diagnoses and their patients per date, once everything has arrived.
SELECT obs_datetime::DATE AS obs_date, answer AS diagnosis, count(*) AS observations,
    count(DISTINCT person_id) AS patients
FROM live_obs
WHERE value_coded IN (SELECT concept_id FROM set_member WHERE set_name = 'reportable diagnoses')
GROUP BY ALL
