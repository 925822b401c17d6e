-- An example of a laboratory report file, in Spark SQL: the filled results last saved in the period, per test.
WITH last_save AS (
    SELECT max_by(struct(concept_id, result_type, value, abnormal, lastupdated), lastupdated) AS saved
    FROM lab_result WHERE lastupdated >= #startDate# GROUP BY result_id
),
counted AS (
    SELECT saved.concept_id,
           count(*) AS total_count,
           count_if(saved.result_type = 'D' AND NOT saved.abnormal) AS positive,
           count_if(saved.result_type = 'D' AND saved.abnormal) AS negative
    FROM last_save WHERE saved.lastupdated < #endDate# + 1 AND saved.value <> ''
    GROUP BY saved.concept_id
)
SELECT concept_id, lab_test.section AS department, full_name AS test, coalesce(total_count, 0) AS total_count,
       if(array_contains(lab_test.result_types, 'D'), coalesce(positive, 0), NULL) AS positive,
       if(array_contains(lab_test.result_types, 'D'), coalesce(negative, 0), NULL) AS negative
FROM concept LEFT JOIN counted USING (concept_id)
WHERE lab_test.is_active = 'Y' AND lab_test.section IS NOT NULL;
