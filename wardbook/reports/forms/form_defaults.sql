-- Each Safe Abortion form as a typed record with defaults. arg_max passes over rows without the value.
WITH entered AS (
    SELECT f.obs_id AS form_id, f.person_id,
           arg_max(c.value_numeric, c.turn) FILTER (c.asked = 'number of living children') AS children,
           list(DISTINCT c.answer ORDER BY c.answer)
               FILTER (c.asked = 'accepted family planning methods' AND c.answer IS NOT NULL) AS chosen,
           arg_max(c.answered = 'true', c.turn)
               FILTER (c.asked = 'pain management given' AND c.answered IN ('true', 'false')) AS relieved,
           arg_max(c.value_text, c.turn) FILTER (c.asked = 'safe abortion, remarks') AS remark
    FROM live_obs f LEFT JOIN live_obs c ON c.obs_group_id = f.obs_id
    WHERE f.asked = 'safe abortion' GROUP BY ALL
)
SELECT form_id, person_id, coalesce(children, 1) AS living_children, coalesce(chosen, ['Condoms', 'Pills']) AS methods,
       coalesce(relieved, true) AS pain_management, coalesce(remark, 'Remarks') AS remarks,
       (children IS NULL)::INTEGER + (chosen IS NULL)::INTEGER + (relieved IS NULL)::INTEGER + (remark IS NULL)::INTEGER
           AS defaults_used
FROM entered
