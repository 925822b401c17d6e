-- The observations of 2019 per radiology concept.
SELECT concept_id, c.full_name AS concept_name, count(*) AS observations
FROM live_obs o JOIN concept c USING (concept_id)
WHERE c.class_name = 'Radiology' AND year(o.obs_datetime) = 2019
GROUP BY ALL
