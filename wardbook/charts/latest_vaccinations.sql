-- Each patient's highest dose of each vaccine. arg_max passes over rows without the value.
WITH dose AS (
    SELECT d.obs_id AS dose_id, d.person_id,
           arg_max(c.answer, c.turn) FILTER (c.asked = 'vaccine') AS vaccine,
           floor(arg_max(c.value_numeric, c.turn) FILTER (c.asked = 'vaccination sequence'))::BIGINT AS sequence_no,
           arg_max(c.value_datetime::DATE, c.turn) FILTER (c.asked = 'vaccination date') AS given_on
    FROM live_obs d JOIN live_obs c ON c.obs_group_id = d.obs_id WHERE d.asked = 'vaccination' GROUP BY ALL
)
SELECT DISTINCT ON (person_id, vaccine) person_id, vaccine, dose_id, sequence_no,
       CASE WHEN sequence_no < 10 THEN sequence_no::VARCHAR
           WHEN sequence_no > 10 THEN 'Booster ' || (sequence_no - 10) END
           AS dose_label,
       given_on
FROM dose WHERE vaccine IS NOT NULL
ORDER BY person_id, vaccine, sequence_no DESC NULLS LAST, dose_id DESC
