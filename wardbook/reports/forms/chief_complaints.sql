-- Each chief complaint, coded or typed. arg_max passes over rows without the value.
SELECT entry_id, person_id, obs_datetime, coalesce(coded, typed) AS complaint, coded IS NOT NULL AS is_coded, duration
FROM (
    SELECT g.obs_id AS entry_id, g.person_id, g.obs_datetime,
           arg_max(c.answer, c.turn) FILTER (c.asked = 'chief complaint') AS coded,
           arg_max(c.value_text, c.turn)
               FILTER (c.asked = 'non-coded chief complaint' AND trim(c.value_text, ' ') <> '') AS typed,
           arg_max(c.value_numeric, c.turn) FILTER (c.asked = 'chief complaint duration') AS duration
    FROM live_obs g JOIN live_obs c ON c.obs_group_id = g.obs_id
    WHERE g.asked = 'chief complaint data' GROUP BY ALL
)
WHERE coded IS NOT NULL OR typed IS NOT NULL
