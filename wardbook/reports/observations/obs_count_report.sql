-- Observations of three questions and patients of two in 2019, by value and sex.
SELECT q.question, o.shown AS value, 'All Ages' AS age_group, p.gender,
       count(DISTINCT if(q.per_patient, o.person_id, o.obs_id)) AS total
FROM live_obs o
JOIN (VALUES ('Chief Complaint', false), ('Systolic', false), ('Diastolic', false), ('Smoking History', true),
             ('Nutrition, Nutritional Status', true)) q(question, per_patient) ON lower(q.question) = o.asked
JOIN live_contact e USING (encounter_id) JOIN person p USING (person_id)
WHERE year(o.obs_datetime) = 2019 AND o.shown IS NOT NULL AND p.birthdate <= o.obs_datetime
  AND (q.per_patient OR e.visit_type IN ('IPD', 'OPD'))
GROUP BY q.question, o.shown, p.gender
