-- The coded diagnoses of 2019 in every set that encloses them.
WITH RECURSIVE enclosed AS (
    SELECT concept_id, set_name FROM set_member
    UNION
    SELECT e.concept_id, m.set_name FROM enclosed e JOIN set_member m ON lower(m.full_name) = e.set_name
)
SELECT e.set_name, count(*) AS observations, count(DISTINCT o.person_id) AS patients,
       count(DISTINCT o.value_coded) AS diagnoses
FROM live_obs o JOIN enclosed e ON e.concept_id = o.value_coded
WHERE o.asked = 'coded diagnosis' AND year(o.obs_datetime) = 2019
GROUP BY e.set_name
