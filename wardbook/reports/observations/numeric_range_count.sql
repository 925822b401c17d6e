-- The haemoglobin readings of 2019 by value band and age band.
WITH reading AS (
    SELECT o.value_numeric, year(age(o.obs_datetime::DATE, p.birthdate)) AS years
    FROM live_obs o JOIN person p USING (person_id)
    WHERE o.asked = 'haemoglobin' AND year(o.obs_datetime) = 2019 AND p.birthdate <= o.obs_datetime
),
cell AS (
    SELECT *, unnest([('under_5', 0, 5), ('child', 5, 15), ('adult', 15, 50), ('older', 50, 150)]) AS ages
    FROM (VALUES ('severe', 0, 7), ('moderate', 7, 10), ('mild', 10, 12), ('normal', 12, 25)) v(value_band, low, high)
)
SELECT value_band, ages[1] AS age_band,
       (SELECT count(*) FROM reading
        WHERE value_numeric >= low AND value_numeric < high AND years >= ages[2] AND years < ages[3]) AS observations
FROM cell
