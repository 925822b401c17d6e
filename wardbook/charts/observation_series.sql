-- Each patient's readings of seven questions over the ten latest visits.
SELECT visit_patient_id AS patient_id, question, count(*)::INTEGER AS points,
       list(obs_datetime ORDER BY turn) AS times, list(value_numeric ORDER BY turn) AS readings
FROM live_obs
JOIN (SELECT unnest(['Systolic', 'Diastolic', 'Weight', 'BMI', 'Blood Sugar Fasting', 'Blood Sugar P.P', 'Pulse'])
             AS question) ON lower(question) = asked
JOIN live_contact USING (encounter_id)
WHERE recency <= 10 AND value_numeric IS NOT NULL
GROUP BY ALL
