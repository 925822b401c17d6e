-- The first and last height and weight of every live visit.
SELECT visit_id, question, visit_patient_id AS patient_id,
       arg_min(value_numeric, turn) AS initial_value, min(obs_datetime) AS initial_at,
       arg_max(value_numeric, turn) AS latest_value, max(obs_datetime) AS latest_at, count(*) AS readings
FROM live_obs
JOIN (SELECT unnest(['Height', 'Weight']) AS question) ON lower(question) = asked
JOIN live_contact USING (encounter_id)
WHERE value_numeric IS NOT NULL
GROUP BY ALL
