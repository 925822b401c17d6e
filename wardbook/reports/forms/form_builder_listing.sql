-- Each live encounter with observations of the form 'Test Form' in 2019.
WITH shown_once AS (
    SELECT encounter_id, asked, shown, min(obs_id) AS first_id FROM live_obs
    WHERE form_name = 'Test Form' AND year(obs_datetime) = 2019 GROUP BY ALL
)
SELECT e.encounter_id, e.patient_id, e.providers, p.identifier, p.education, v.visit_type, v.visit_status,
       string_agg(m.shown, ',' ORDER BY m.first_id) FILTER (m.asked = 'pulse') AS pulse,
       string_agg(m.shown, ',' ORDER BY m.first_id) FILTER (m.asked = 'pain score') AS pain_score,
       string_agg(m.shown, ',' ORDER BY m.first_id) FILTER (m.asked = 'symptoms') AS symptoms
FROM shown_once m
JOIN encounter e ON e.encounter_id = m.encounter_id AND NOT e.voided
LEFT JOIN patient p ON p.person_id = e.patient_id
LEFT JOIN any_visit v ON v.visit_id = e.visit_id
GROUP BY ALL
