-- The live encounters of 2019 that used the tuberculosis intake template.
WITH shown_once AS (
    SELECT t.encounter_id, m.asked, m.shown, min(m.obs_id) AS first_id
    FROM live_obs t LEFT JOIN form_member m ON m.form_id = t.obs_id
    WHERE t.asked = 'tuberculosis intake template' GROUP BY ALL
)
SELECT e.encounter_id, e.patient_id, e.encounter_datetime, p.identifier, p.patient_name, p.gender,
       if(p.birthdate <= e.encounter_datetime, year(age(e.encounter_datetime::DATE, p.birthdate)), NULL)::INTEGER
           AS age,
       string_agg(m.shown, ',' ORDER BY m.first_id) FILTER (m.asked = 'weight') AS weight,
       string_agg(m.shown, ',' ORDER BY m.first_id) FILTER (m.asked = 'tuberculosis, site') AS site,
       string_agg(m.shown, ',' ORDER BY m.first_id) FILTER (m.asked = 'tuberculosis, adverse effects')
           AS adverse_effects
FROM shown_once m
JOIN encounter e ON e.encounter_id = m.encounter_id AND NOT e.voided AND year(e.encounter_datetime) = 2019
LEFT JOIN patient p ON p.person_id = e.patient_id
GROUP BY ALL
