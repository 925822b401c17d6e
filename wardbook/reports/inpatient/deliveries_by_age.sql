-- The deliveries of 2019 by the mother's age in days.
SELECT count(*) FILTER (age_days BETWEEN 5114 AND 6940) AS age_15_19,
       count(*) FILTER (age_days BETWEEN 6941 AND 8766) AS age_20_24,
       count(*) FILTER (age_days BETWEEN 8767 AND 17897) AS age_25_49
FROM (
    SELECT o.obs_datetime::DATE - p.birthdate AS age_days
    FROM live_obs o JOIN person p USING (person_id)
    WHERE o.asked = 'immediate post partum record' AND year(o.obs_datetime) = 2019 AND p.gender = 'F'
)
WHERE age_days < 17898
HAVING count(*) > 0
