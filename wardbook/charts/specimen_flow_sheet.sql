-- Each patient's specimens by the date of collection.
WITH specimen AS (
    SELECT s.obs_id AS specimen_id, s.person_id, arg_max(c.value_datetime, c.turn)::DATE AS collected_on
    FROM live_obs s JOIN live_obs c ON c.obs_group_id = s.obs_id
    WHERE s.asked = 'bacteriology concept set' AND c.asked = 'specimen collection date' AND c.value_datetime IS NOT NULL
    GROUP BY ALL
),
shown_once AS (
    SELECT s.person_id, s.collected_on, c.asked, c.shown, min(c.obs_id) AS first_id
    FROM specimen s JOIN live_obs c ON c.obs_group_id = s.specimen_id GROUP BY ALL
)
SELECT person_id, collected_on, specimens,
       string_agg(shown, ',' ORDER BY first_id) FILTER (asked = 'specimen id') AS specimen_ids,
       string_agg(shown, ',' ORDER BY first_id) FILTER (asked = 'smear result') AS smear_results
FROM (SELECT person_id, collected_on, count(*) AS specimens FROM specimen GROUP BY ALL)
JOIN shown_once USING (person_id, collected_on)
GROUP BY ALL
