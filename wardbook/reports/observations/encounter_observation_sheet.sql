-- The observation listing as one line per encounter, with a cell per heading.
WITH shown_once AS (
    SELECT encounter_id, heading, shown, min(obs_id) AS first_id FROM live_obs
    WHERE year(obs_datetime) = 2019 AND heading IS NOT NULL
      AND (value_numeric BETWEEN 0 AND 20 OR value_numeric >= 100 OR answered = 'true')
    GROUP BY ALL
),
cell AS (SELECT encounter_id, heading, string_agg(shown, ',' ORDER BY first_id) AS joined FROM shown_once GROUP BY ALL)
SELECT e.encounter_id, e.patient_id, e.visit_id, e.encounter_datetime,
       list({'heading': c.heading, 'value': c.joined} ORDER BY c.heading) AS cells
FROM cell c JOIN live_contact e USING (encounter_id)
WHERE e.visit_type IN ('OPD', 'PHARMACY VISIT')
GROUP BY ALL
