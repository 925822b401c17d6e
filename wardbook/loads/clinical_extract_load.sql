-- The rows of the four fact tables per month and outcome.
WITH fact AS (
    SELECT 'visit' AS source, patient_id, date_started AS dated, voided,
           CASE WHEN date_stopped < date_started THEN 'ends_before_start' END AS fault FROM visit
    UNION ALL SELECT 'encounter', patient_id, encounter_datetime, voided, NULL FROM encounter
    UNION ALL SELECT 'obs', person_id, obs_datetime, voided, NULL FROM obs
    UNION ALL SELECT 'clinical_orders', patient_id, date_created, voided,
           CASE WHEN order_action = 'DISCONTINUE' AND previous_order_id IS NULL THEN 'no_target' END
               FROM clinical_orders
)
SELECT f.source, date_trunc('month', f.dated)::DATE AS month,
       CASE WHEN p.person_id IS NULL THEN 'unknown_patient' WHEN f.dated::DATE < p.birthdate THEN 'before_birth'
            ELSE coalesce(f.fault, 'loaded') END AS outcome,
       count(*) AS row_count, count(*) FILTER (NOT f.voided) AS live_count
FROM fact f LEFT JOIN person p ON p.person_id = f.patient_id
GROUP BY ALL
