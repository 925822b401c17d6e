-- Each blood pressure form, and whether it has a posture without a pressure.
SELECT *, posture_filled AND NOT posture_enabled AS violation
FROM (
    SELECT f.obs_id AS form_id, f.person_id,
           count(*) FILTER (m.asked IN ('systolic', 'diastolic') AND m.value_numeric <> 0) > 0 AS posture_enabled,
           count(m.value_coded) FILTER (m.asked = 'posture') > 0 AS posture_filled
    FROM live_obs f LEFT JOIN form_member m ON m.form_id = f.obs_id AND m.level <= 2
    WHERE f.asked = 'blood pressure' GROUP BY ALL
)
