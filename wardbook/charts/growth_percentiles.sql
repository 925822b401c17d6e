-- The weights of each patient's 20 latest visits against the growth table.
WITH weighed AS (
    SELECT o.obs_id, o.person_id, o.value_numeric AS weight, p.gender,
           (o.obs_datetime::DATE - p.birthdate) / 30.4375::DOUBLE AS age_months
    FROM live_obs o JOIN live_contact e USING (encounter_id) LEFT JOIN person p USING (person_id)
    WHERE o.asked = 'weight' AND o.value_numeric IS NOT NULL AND e.recency <= 20
),
standard AS (SELECT *, max(age) OVER (PARTITION BY gender) AS oldest FROM growth_reference)
SELECT DISTINCT ON (w.obs_id) w.obs_id, w.person_id, w.weight, w.age_months, g.age AS reference_age, g.p50 AS median,
       if(g.age IS NULL, NULL, len([p FOR p IN [g.p3, g.p15, g.p50, g.p85, g.p97] IF p <= w.weight]))::INTEGER AS band
FROM weighed w LEFT JOIN standard g ON g.gender = w.gender AND w.age_months BETWEEN g.age AND g.oldest
ORDER BY w.obs_id, g.age DESC
