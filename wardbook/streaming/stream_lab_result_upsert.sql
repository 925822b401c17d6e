-- Each result's last save and the time of its first, once everything has arrived.
SELECT result_id, order_id, patient_id, concept_id, value, abnormal, lastupdated,
       (SELECT min(s.lastupdated) FROM lab_result s WHERE s.result_id = r.result_id) AS first_saved
FROM current_result r
