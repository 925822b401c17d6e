-- The discharge summary of every admitted visit. arg_min and arg_max pass over rows without the value.
WITH stay AS (
    SELECT visit_id, patient_id, min(moved_at) FILTER (is_admission) AS admitted_at,
           max(moved_at) FILTER (is_discharge) AS discharged_at
    FROM movement GROUP BY ALL
),
noted AS (
    SELECT visit_id,
           arg_min(value_numeric, turn) FILTER (asked = 'weight') AS first_weight,
           arg_max(value_numeric, turn) FILTER (asked = 'weight') AS last_weight,
           arg_max(value_text, turn) FILTER (asked = 'discharge summary') AS summary,
           arg_max(value_text, turn) FILTER (asked = 'additional advice on discharge') AS advice,
           arg_max(value_datetime, turn) FILTER (asked = 'follow up date') AS follow_up,
           list(answer) FILTER (asked = 'coded diagnosis') AS diagnoses
    FROM live_obs JOIN live_contact USING (encounter_id) GROUP BY visit_id
),
treated AS (SELECT visit_id, list(drug_name) AS drugs
    FROM prescription JOIN live_contact USING (encounter_id) GROUP BY 1),
tested AS (
    SELECT visit_id, list(full_name) AS lab_tests
    FROM (
        SELECT * FROM current_result WINDOW w AS (PARTITION BY visit_id)
        QUALIFY (accession_time, accession_id) = min((accession_time, accession_id)) OVER w
             OR (accession_time, accession_id) = max((accession_time, accession_id)) OVER w
    ) JOIN concept USING (concept_id) GROUP BY visit_id
)
SELECT s.visit_id, p.identifier, p.patient_name, s.admitted_at, s.discharged_at,
       first_weight, last_weight, summary, advice, follow_up,
       list_sort(list_distinct(coalesce(diagnoses, []))) AS diagnoses,
       list_sort(list_distinct(coalesce(drugs, []))) AS drugs,
       list_sort(list_distinct(coalesce(lab_tests, []))) AS lab_tests
FROM stay s LEFT JOIN patient p ON p.person_id = s.patient_id
LEFT JOIN noted USING (visit_id) LEFT JOIN treated USING (visit_id) LEFT JOIN tested USING (visit_id)
WHERE s.admitted_at IS NOT NULL
