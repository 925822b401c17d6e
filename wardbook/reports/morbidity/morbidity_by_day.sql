-- Each reportable diagnosis by day, for every month of 2019. A month ends as its last day begins.
WITH line AS (
    SELECT concept_id, full_name AS diagnosis, make_date(2019, unnest(range(1, 13)), 1) AS month
    FROM set_member WHERE set_name = 'reportable diagnoses'
),
answer AS (SELECT o.value_coded, e.encounter_datetime AS seen_at FROM obs o JOIN encounter e USING (encounter_id)),
mark AS (
    SELECT l.month, l.diagnosis, 'day_' || day(a.seen_at) AS cell,
           count(a.seen_at) OVER (PARTITION BY l.month, l.diagnosis) AS total
    FROM line l LEFT JOIN answer a ON a.value_coded = l.concept_id AND a.seen_at BETWEEN l.month AND last_day(l.month)
)
SELECT * EXCLUDE (total), total
FROM mark PIVOT (count(*) FOR cell IN (
    day_1, day_2, day_3, day_4, day_5, day_6, day_7, day_8, day_9, day_10, day_11,
    day_12, day_13, day_14, day_15, day_16, day_17, day_18, day_19, day_20, day_21, day_22,
    day_23, day_24, day_25, day_26, day_27, day_28, day_29, day_30, day_31))
