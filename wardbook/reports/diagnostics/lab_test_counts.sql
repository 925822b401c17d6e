-- The filled results last saved in 2019 per active test.
SELECT c.concept_id, c.lab_test.section AS department, c.full_name AS test, count(r.result_id) AS total_count,
       if(list_contains(c.lab_test.result_types, 'D'), count(*) FILTER (r.result_type = 'D' AND NOT r.abnormal), NULL)
           AS positive,
       if(list_contains(c.lab_test.result_types, 'D'), count(*) FILTER (r.result_type = 'D' AND r.abnormal), NULL)
           AS negative
FROM concept c
LEFT JOIN current_result r ON r.concept_id = c.concept_id AND r.value <> '' AND year(r.lastupdated) = 2019
WHERE c.lab_test.is_active = 'Y' AND c.lab_test.section IS NOT NULL
GROUP BY c.concept_id, c.lab_test, c.full_name
