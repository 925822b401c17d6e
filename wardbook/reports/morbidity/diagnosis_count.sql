-- Inpatients and outpatients of 2019 per confirmed diagnosis and sex.
SELECT e.visit_type, d.answer AS diagnosis,
       count(DISTINCT d.person_id) FILTER (p.gender = 'F') AS female,
       count(DISTINCT d.person_id) FILTER (p.gender = 'M') AS male,
       count(DISTINCT d.person_id) FILTER (coalesce(p.gender, '') NOT IN ('F', 'M')) AS other,
       count(DISTINCT d.person_id) AS total
FROM confirmed_diagnosis d JOIN live_contact e USING (encounter_id) LEFT JOIN person p USING (person_id)
WHERE year(d.obs_datetime) = 2019 AND e.visit_type IN ('IPD', 'OPD')
GROUP BY ALL
