-- The diabetes and hypertension clinic's summary for 2019.
WITH follow_up AS (
    SELECT n.patient_id, o.person_id, p.gender, o.asked = 'diabetes follow up form' AS is_diabetes
    FROM any_obs o JOIN encounter e USING (encounter_id) JOIN person p USING (person_id)
    JOIN patient_program n ON n.episode_id = e.episode_id AND NOT n.voided
    WHERE o.asked IN ('diabetes follow up form', 'hypertension form') AND year(o.obs_datetime) = 2019
      AND p.gender IN ('M', 'F')
),
enrollment AS (
    SELECT program, year(date_enrolled) = 2019 AS is_new,
           year(date_enrolled) <= 2019 AND coalesce(year(date_completed), 2019) = 2019 AS is_counted
    FROM patient_program WHERE NOT voided
)
SELECT (SELECT count(*) FROM enrollment WHERE program = 'Diabetes' AND is_counted) AS diabetes_total,
       (SELECT count(*) FROM enrollment WHERE program = 'Hypertension' AND is_counted) AS hypertension_total,
       (SELECT count(*) FROM enrollment WHERE program = 'Diabetes' AND is_new) AS diabetes_new,
       (SELECT count(*) FROM enrollment WHERE program = 'Hypertension' AND is_new) AS hypertension_new,
       count(*) FILTER (is_diabetes AND gender = 'M') AS diabetes_male,
       count(*) FILTER (is_diabetes AND gender = 'F') AS diabetes_female,
       count(*) FILTER (NOT is_diabetes AND gender = 'M') AS hypertension_male,
       count(*) FILTER (NOT is_diabetes AND gender = 'F') AS hypertension_female,
       count(*) FILTER (NOT is_diabetes AND person_id IN (SELECT patient_id FROM follow_up WHERE is_diabetes))
           AS both_followups,
       count(*) + (SELECT count(*) FROM enrollment WHERE program IN ('Diabetes', 'Hypertension') AND is_new)
           AS consultations
FROM follow_up
