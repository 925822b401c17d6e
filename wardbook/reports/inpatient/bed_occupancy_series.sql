-- Monthly inpatient days against the days of beds in service, each day counted on its own.
WITH stay AS (
    SELECT date_started::DATE AS begins, coalesce(date_stopped::DATE, DATE '2020-01-15') AS ends
    FROM visit WHERE NOT voided AND visit_type = 'IPD'
),
loss AS (
    SELECT date_created::DATE AS begins, coalesce(date_stopped::DATE, DATE '2020-01-15') AS ends
    FROM (SELECT unnest(tags, recursive := true) FROM listed_bed) WHERE name = 'Lost'
),
calendar AS (
    SELECT first_day, first_day + CAST(unnest(range(last_day - first_day + 1)) AS INTEGER) AS this_day
    FROM (SELECT min(begins) AS first_day, max(ends) AS last_day FROM stay)
),
counted AS (
    SELECT this_day,
           (SELECT count(*) FROM stay WHERE begins BETWEEN first_day AND this_day)
               - (SELECT count(*) FROM stay WHERE ends BETWEEN first_day AND this_day) AS inpatients,
           if(this_day <= DATE '2019-11-01', 53, (SELECT count(*) FROM listed_bed))
               - (SELECT nullif(count(*), 0) FROM loss WHERE begins BETWEEN first_day AND this_day)
               + (SELECT count(*) FROM loss WHERE ends BETWEEN first_day AND this_day) AS in_service
    FROM calendar
)
SELECT date_trunc('month', this_day)::DATE AS month,
       CAST(sum(inpatients) AS BIGINT) AS inpatient_days, CAST(sum(in_service) AS BIGINT) AS bed_days,
       100 * CAST(sum(inpatients) AS DOUBLE) / nullif(sum(in_service), 0) AS occupancy_rate
FROM counted GROUP BY 1
