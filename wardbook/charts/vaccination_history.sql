-- All doses, ranked from the highest per patient and vaccine. arg_max passes over rows without the value.
WITH dose AS (
    SELECT d.obs_id AS dose_id, d.person_id,
           arg_max(c.answer, c.turn) FILTER (c.asked = 'vaccine') AS vaccine,
           floor(arg_max(c.value_numeric, c.turn) FILTER (c.asked = 'vaccination sequence'))::BIGINT AS sequence_no,
           arg_max(c.value_datetime::DATE, c.turn) FILTER (c.asked = 'vaccination date') AS given_on,
           arg_max(c.value_text, c.turn) FILTER (c.asked = 'vaccine manufacturer') AS manufacturer,
           arg_max(c.value_text, c.turn) FILTER (c.asked = 'vaccine lot') AS lot_number,
           arg_max(c.value_datetime::DATE, c.turn) FILTER (c.asked = 'vaccine expiry') AS expires_on
    FROM live_obs d JOIN live_obs c ON c.obs_group_id = d.obs_id WHERE d.asked = 'vaccination' GROUP BY ALL
)
SELECT dose_id, person_id, vaccine,
       row_number() OVER (PARTITION BY person_id, vaccine ORDER BY sequence_no DESC NULLS LAST, dose_id DESC)::INTEGER
           AS display_rank,
       sequence_no,
       CASE WHEN sequence_no < 10 THEN sequence_no::VARCHAR
           WHEN sequence_no > 10 THEN 'Booster ' || (sequence_no - 10) END
           AS dose_label,
       given_on, manufacturer, lot_number, expires_on
FROM dose WHERE vaccine IS NOT NULL
