-- The eye clinic's summary for 2019.
WITH of_year AS (SELECT * FROM live_obs WHERE year(obs_datetime) = 2019),
purpose AS (
    SELECT label,
           count(*) + if(label = 'Followup', (SELECT count(*) FROM any_obs WHERE asked = 'eye pmt/acceptance form'), 0)
               AS total
    FROM of_year JOIN person USING (person_id)
    JOIN (SELECT unnest(['New', 'Followup', 'Medical certificate']) AS label) ON lower(label) = answered
    WHERE asked = 'eye form, purpose of visit' GROUP BY label
)
SELECT 1 AS ordering, label, total FROM purpose WHERE label <> 'Medical certificate'
UNION ALL
SELECT 2, 'Total Cases Examined in OPD', CAST(coalesce(sum(total), 0) AS BIGINT) FROM purpose
UNION ALL
SELECT 3, label, count(*)
FROM of_year JOIN (SELECT unnest(['Admitted', 'Referred Out']) AS label) ON lower(label) = answered
WHERE asked = 'eye, admitted/referred out' GROUP BY label
UNION ALL
SELECT 4, 'Total no. of Minor Surgeries', count(*) FROM of_year WHERE asked = 'eye, minor surgeries'
UNION ALL
SELECT 5, 'Total number of all disease patients', count(*) FROM of_year
WHERE value_coded IN (SELECT concept_id FROM set_member WHERE set_name = 'diseases of the eye')
