-- The values of six panels over each patient's two latest visits.
WITH recent AS (
    SELECT o.*, e.visit_id, e.visit_patient_id AS patient_id
    FROM live_obs o JOIN live_contact e USING (encounter_id) WHERE e.recency <= 2
),
head AS (
    SELECT panel, obs_id AS head_id, patient_id, visit_id
    FROM recent
    JOIN (SELECT unnest(['Vitals', 'Second Vitals', 'History and Examination', 'Gynaecology', 'Obstetrics']) AS panel)
        ON lower(panel) = asked
    UNION ALL
    SELECT 'Nutritional Values', arg_max(obs_id, turn), patient_id, visit_id
    FROM recent WHERE asked IN ('height', 'weight', 'bmi', 'bmi status') AND shown IS NOT NULL
    GROUP BY patient_id, visit_id, asked
)
SELECT panel, head_id, obs_id, patient_id, visit_id, question_name AS question, shown AS value, obs_datetime
FROM head JOIN (SELECT * FROM descendant UNION ALL SELECT obs_id AS head_id, * FROM live_obs) USING (head_id)
WHERE shown IS NOT NULL
