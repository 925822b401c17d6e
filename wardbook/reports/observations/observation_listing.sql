-- Outpatient and pharmacy observations of 2019 with a value up to 20, from 100, or true.
SELECT o.obs_id, o.person_id, o.encounter_id, o.obs_datetime, o.heading AS concept_name, o.shown AS value,
       e.providers, e.visit_id, e.visit_type, e.visit_status, p.identifier, p.gender, p.city_village, p.education
FROM live_obs o JOIN live_contact e USING (encounter_id) LEFT JOIN patient p USING (person_id)
WHERE year(o.obs_datetime) = 2019 AND e.visit_type IN ('OPD', 'PHARMACY VISIT')
  AND (o.value_numeric BETWEEN 0 AND 20 OR o.value_numeric >= 100 OR o.answered = 'true')
