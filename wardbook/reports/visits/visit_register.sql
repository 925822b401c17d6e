-- One line per live visit and day of entry.
SELECT v.uuid AS visit_uuid, e.entry_date, p.uuid AS person_uuid, p.identifier, p.child_number,
       p.main_name.given_name || ' ' || p.main_name.middle_name || ' ' || coalesce(p.main_name.family_name, '')
           AS full_name,
       p.gender, strftime(v.date_started, '%A-%d-%b-%Y %I:%M:%S %p') AS visit_date,
       (SELECT strftime(min(r.encounter_datetime), '%d-%b-%Y') FROM encounter r
        WHERE r.patient_id = v.patient_id AND r.encounter_type = 'REG' AND NOT r.voided) AS registration_date
FROM live_visit v
JOIN patient p ON p.person_id = v.patient_id AND NOT p.voided
JOIN (SELECT DISTINCT visit_id, date_created::DATE AS entry_date FROM live_contact) e USING (visit_id)
