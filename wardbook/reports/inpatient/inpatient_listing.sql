-- The stays discharged in 2019, with the latest height and weight.
WITH stay AS (
    SELECT visit_id, patient_id, min(moved_at) FILTER (is_admission) AS admitted_at,
           max(moved_at) FILTER (is_discharge) AS discharged_at
    FROM movement GROUP BY ALL
),
measured AS (
    SELECT visit_id, arg_max(value_numeric, turn) FILTER (asked = 'height') AS height,
           arg_max(value_numeric, turn) FILTER (asked = 'weight') AS weight
    FROM live_obs JOIN live_contact USING (encounter_id) WHERE value_numeric IS NOT NULL GROUP BY visit_id
)
SELECT s.*, p.identifier, p.patient_name, p.gender, p.address1, p.city_village, p.caste, p.education, m.height, m.weight
FROM stay s LEFT JOIN patient p ON p.person_id = s.patient_id LEFT JOIN measured m USING (visit_id)
WHERE s.admitted_at IS NOT NULL AND year(s.discharged_at) = 2019
