-- The diabetes sheet of each patient's 15 latest visits. arg_max passes over rows without the value.
WITH measured AS (
    SELECT encounter_id,
           arg_max(value_numeric, turn) FILTER (asked = 'weight') AS weight,
           arg_max(value_numeric, turn) FILTER (asked = 'height') AS height,
           arg_max(value_numeric, turn) FILTER (asked = 'systolic') AS systolic,
           arg_max(value_numeric, turn) FILTER (asked = 'diastolic') AS diastolic,
           arg_max(answer, turn) FILTER (asked = 'diabetes, foot exam') AS foot_exam
    FROM live_obs GROUP BY encounter_id
),
treated AS (
    SELECT encounter_id, list(DISTINCT full_name ORDER BY full_name) AS prescribed
    FROM prescription JOIN set_member USING (concept_id) WHERE set_name = 'diabetes drugs' GROUP BY encounter_id
),
tested AS (
    SELECT o.encounter_id,
           arg_max(r.value, r.result_id) FILTER (lower(c.full_name) = 'rbs') AS rbs,
           arg_max(r.value, r.result_id) FILTER (lower(c.full_name) = 'fbs') AS fbs,
           arg_max(r.value, r.result_id) FILTER (lower(c.full_name) = 'hb1ac') AS hb1ac,
           arg_max(r.value, r.result_id) FILTER (lower(c.full_name) = 'creatinine') AS creatinine
    FROM current_result r JOIN concept c USING (concept_id) JOIN clinical_orders o USING (order_id)
    WHERE NOT o.voided AND r.value <> '' GROUP BY o.encounter_id
)
SELECT encounter_id, patient_id, encounter_datetime, weight, height, systolic, diastolic, foot_exam,
       coalesce(prescribed, []) AS drugs, rbs, fbs, hb1ac, creatinine
FROM live_contact
LEFT JOIN measured USING (encounter_id) LEFT JOIN treated USING (encounter_id) LEFT JOIN tested USING (encounter_id)
WHERE recency <= 15 AND (coalesce(weight, height, systolic, diastolic) IS NOT NULL OR prescribed IS NOT NULL
                         OR coalesce(foot_exam, rbs, fbs, hb1ac, creatinine) IS NOT NULL)
