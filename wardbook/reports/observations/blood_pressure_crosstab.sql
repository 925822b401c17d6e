-- Distinct inpatient identifiers of 2019 by sex, pressure question and value.
SELECT p.gender, question, o.shown AS value, count(DISTINCT p.identifier) AS patients
FROM live_obs o
JOIN (SELECT unnest(['Systolic', 'Diastolic']) AS question) ON lower(question) = o.asked
JOIN live_contact e USING (encounter_id) LEFT JOIN patient p USING (person_id)
WHERE year(o.obs_datetime) = 2019 AND o.shown IS NOT NULL AND e.visit_type = 'IPD'
GROUP BY ALL
