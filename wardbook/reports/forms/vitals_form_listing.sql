-- Each Vitals form of 2019 as one line.
WITH shown_once AS (SELECT form_id, asked, shown, min(obs_id) AS first_id FROM form_member GROUP BY ALL)
SELECT f.obs_id AS form_id, f.person_id, f.obs_datetime, p.identifier, v.visit_type,
       string_agg(m.shown, ',' ORDER BY m.first_id) FILTER (m.asked = 'pulse') AS pulse,
       string_agg(m.shown, ',' ORDER BY m.first_id) FILTER (m.asked = 'temperature') AS temperature,
       string_agg(m.shown, ',' ORDER BY m.first_id) FILTER (m.asked = 'rr') AS rr,
       string_agg(m.shown, ',' ORDER BY m.first_id) FILTER (m.asked = 'spo2') AS spo2,
       string_agg(m.shown, ',' ORDER BY m.first_id) FILTER (m.asked = 'systolic') AS systolic,
       string_agg(m.shown, ',' ORDER BY m.first_id) FILTER (m.asked = 'diastolic') AS diastolic,
       string_agg(m.shown, ',' ORDER BY m.first_id) FILTER (m.asked = 'posture') AS posture
FROM live_obs f
LEFT JOIN shown_once m ON m.form_id = f.obs_id
LEFT JOIN patient p ON p.person_id = f.person_id
LEFT JOIN encounter e ON e.encounter_id = f.encounter_id
LEFT JOIN visit v ON v.visit_id = e.visit_id
WHERE f.asked = 'vitals' AND year(f.obs_datetime) = 2019
GROUP BY ALL
