-- Coded answers per month as they stood on 2019-12-01, and as they stand now.
SELECT date_trunc('month', obs_datetime)::DATE AS month, concept_id, value_coded,
       count(*) FILTER (date_created < DATE '2019-12-01' AND (NOT voided OR date_voided >= DATE '2019-12-01'))
           AS count_before,
       count(*) FILTER (NOT voided) AS count_after
FROM obs WHERE value_coded IS NOT NULL
GROUP BY ALL HAVING count_before > 0 OR count_after > 0
