-- The current results of each patient's ten latest visits, per visit and accession.
WITH line AS (
    SELECT v.visit_id, r.accession_id, v.patient_id, min(r.accession_time) AS accession_time,
           count(*) FILTER (r.abnormal) AS abnormal_count,
           list({'result_id': r.result_id, 'test': c.full_name, 'value': r.value, 'abnormal': r.abnormal,
                 'referred_out': r.referred_out} ORDER BY r.result_id) AS results
    FROM current_result r
    JOIN live_visit v ON v.visit_id = r.visit_id AND v.recency <= 10
    LEFT JOIN concept c ON c.concept_id = r.concept_id
    GROUP BY v.visit_id, r.accession_id, v.patient_id
)
SELECT visit_id, accession_id, patient_id, accession_time,
       row_number() OVER (PARTITION BY visit_id ORDER BY accession_time, accession_id) = 1 AS is_initial,
       row_number() OVER (PARTITION BY visit_id ORDER BY accession_time DESC, accession_id DESC) = 1 AS is_latest,
       abnormal_count, results
FROM line
