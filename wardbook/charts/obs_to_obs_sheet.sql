-- Two forms and one template, each arranged by the latest value of one of its own questions.
WITH placed AS (
    SELECT o.*, e.visit_patient_id AS patient_id, e.recency FROM live_obs o JOIN live_contact e USING (encounter_id)
),
answer AS (
    SELECT form_name AS sheet, encounter_id AS record_id, patient_id, obs_id, turn, question_name, shown,
           asked = if(form_name = 'Child Welfare', 'type of visit', 'pain score') AS is_grouping
    FROM placed WHERE form_name IN ('Child Welfare', 'Test Form')
    UNION ALL
    SELECT 'Bacteriology Concept Set', h.obs_id, h.patient_id, c.obs_id, c.turn, c.question_name, c.shown,
           c.asked = 'specimen collection date'
    FROM placed h JOIN live_obs c ON c.obs_group_id = h.obs_id
    WHERE h.asked = 'bacteriology concept set' AND h.recency = 1
),
grouped AS (
    SELECT sheet, record_id, patient_id, arg_max(shown, turn) AS group_value
    FROM answer WHERE is_grouping AND shown IS NOT NULL GROUP BY ALL
),
shown_once AS (
    SELECT sheet, patient_id, group_value, question_name, shown, min(obs_id) AS first_id
    FROM grouped JOIN answer USING (sheet, record_id, patient_id)
    WHERE NOT is_grouping AND shown IS NOT NULL GROUP BY ALL
),
cell AS (
    SELECT sheet, patient_id, group_value, question_name, string_agg(shown, ',' ORDER BY first_id) AS joined
    FROM shown_once GROUP BY ALL
),
line AS (
    SELECT sheet, patient_id, group_value,
           list({'heading': question_name, 'value': joined} ORDER BY question_name) AS cells
    FROM cell GROUP BY ALL
)
SELECT sheet, patient_id, group_value, records, coalesce(cells, []) AS cells
FROM (SELECT sheet, patient_id, group_value, count(*) AS records FROM grouped GROUP BY ALL)
LEFT JOIN line USING (sheet, patient_id, group_value)
