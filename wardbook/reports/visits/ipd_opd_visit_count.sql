-- The inpatient and outpatient visits of 2019.
SELECT count(*) FILTER (visit_type = 'IPD') AS ipd_visits, count(*) FILTER (visit_type = 'OPD') AS opd_visits
FROM live_visit WHERE year(date_started) = 2019
