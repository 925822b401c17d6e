-- Each patient's diagnoses, with the state of the latest entry of each.
WITH entry AS (
    SELECT h.obs_id AS entry_id, h.person_id, h.obs_datetime, h.turn,
           arg_max(c.answer, c.turn) FILTER (c.asked = 'coded diagnosis') AS coded,
           arg_max(c.value_text, c.turn)
               FILTER (c.asked = 'non-coded diagnosis' AND trim(c.value_text, ' ') <> '') AS free_text,
           arg_max(c.answer, c.turn) FILTER (c.asked = 'diagnosis order') AS diagnosis_order,
           arg_max(c.answer, c.turn) FILTER (c.asked = 'diagnosis certainty') AS certainty,
           count(*) FILTER (c.answered = 'ruled out diagnosis') > 0 AS is_inactive
    FROM live_obs h JOIN live_obs c ON c.obs_group_id = h.obs_id
    WHERE h.asked = 'visit diagnoses'
    GROUP BY ALL HAVING count(*) FILTER (c.asked = 'diagnosis revised' AND c.answered = 'true') = 0
)
SELECT person_id, coalesce(coded, free_text) AS diagnosis, coded IS NOT NULL AS is_coded, count(*) AS entries,
       min(obs_datetime) AS first_at, max(obs_datetime) AS last_at, last(entry_id ORDER BY turn) AS entry_id,
       last(diagnosis_order ORDER BY turn) AS diagnosis_order, last(certainty ORDER BY turn) AS certainty,
       last(is_inactive ORDER BY turn) AS is_inactive
FROM entry WHERE coalesce(coded, free_text) IS NOT NULL GROUP BY 1, 2, 3
