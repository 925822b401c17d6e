-- How often four questions had each value in 2019.
SELECT question, shown AS value, count(*) AS observations
FROM live_obs
JOIN (SELECT unnest(['Albumin', 'MCH', 'Date of Operation', 'Posture']) AS question) ON lower(question) = asked
WHERE year(obs_datetime) = 2019 AND shown IS NOT NULL
GROUP BY ALL
