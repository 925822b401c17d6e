-- The terms that the SQL statements of the jobs share, in DuckDB SQL over the input tables.
WITH
-- An attribute is the value of the last live entry of its name. A coded one shows its concept's name.
person_attribute AS (
    SELECT e.person_id, e.entry.name AS name,
           CASE WHEN e.entry.format = 'Concept' THEN c.full_name ELSE e.entry.value END AS value
    FROM (SELECT person_id, unnest(attributes) AS entry, generate_subscripts(attributes, 1) AS place FROM person) e
    LEFT JOIN concept c ON CAST(c.concept_id AS VARCHAR) = e.entry.value
    WHERE NOT e.entry.voided
    QUALIFY row_number() OVER (PARTITION BY e.person_id, e.entry.name ORDER BY e.place DESC) = 1
),
-- The main entry of a list is the first live preferred one, else the first live one.
person_main AS (
    SELECT *,
           ([e FOR e IN names IF e.preferred AND NOT e.voided] || [e FOR e IN names IF NOT e.voided])[1] AS main_name,
           ([e FOR e IN identifiers IF e.preferred AND NOT e.voided]
               || [e FOR e IN identifiers IF NOT e.voided])[1] AS main_identifier,
           ([e FOR e IN addresses IF e.preferred AND NOT e.voided]
               || [e FOR e IN addresses IF NOT e.voided])[1] AS main_address
    FROM person
),
patient AS (
    SELECT p.*, p.main_identifier.identifier AS identifier,
           p.main_name.given_name || ' ' || coalesce(p.main_name.family_name, '') AS patient_name,
           p.main_address.address1 AS address1, p.main_address.address2 AS address2,
           p.main_address.address3 AS address3, p.main_address.city_village AS city_village,
           p.main_address.county_district AS county_district, p.main_address.postal_code AS postal_code,
           a.* EXCLUDE (person_id)
    FROM person_main p
    LEFT JOIN (
        SELECT person_id,
               max(value) FILTER (name = 'caste') AS caste,
               max(value) FILTER (name = 'class') AS patient_class,
               max(value) FILTER (name = 'education') AS education,
               max(value) FILTER (name = 'occupation') AS occupation,
               max(value) FILTER (name = 'primaryContact') AS primary_contact,
               max(value) FILTER (name = 'Child Number') AS child_number,
               max(value) FILTER (name = 'Birth Notification') AS birth_notification,
               max(value) FILTER (name = 'Phone Number') AS phone_number,
               max(value) FILTER (name = 'NonResidentialBhutaneseType') AS nationality
        FROM person_attribute GROUP BY person_id
    ) a ON a.person_id = p.person_id
),
-- Every visit with its two usual attributes.
any_visit AS (
    SELECT *,
           [e.value FOR e IN attributes IF e.name = 'Visit Status' AND NOT e.voided][-1] AS visit_status,
           [e.value FOR e IN attributes IF e.name = 'Admission Status' AND NOT e.voided][-1] AS admission_status
    FROM visit
),
-- Live visits, numbered from each patient's latest.
live_visit AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY date_started DESC, visit_id DESC) AS recency
    FROM any_visit WHERE NOT voided
),
-- Live encounters of live visits.
live_contact AS (
    SELECT e.*, v.patient_id AS visit_patient_id, v.visit_type, v.visit_status, v.recency
    FROM encounter e JOIN live_visit v ON v.visit_id = e.visit_id WHERE NOT e.voided
),
-- All encounters of live visits as ward movements of the visit's patient.
movement AS (
    SELECT e.encounter_id, e.visit_id, v.patient_id, e.location_id, e.encounter_datetime AS moved_at, e.date_voided,
           e.encounter_type = 'ADMISSION' AND NOT e.voided AS is_admission,
           e.encounter_type = 'TRANSFER' AND NOT e.voided AS is_transfer,
           e.encounter_type = 'DISCHARGE' AND NOT e.voided AS is_discharge,
           e.encounter_type = 'DISCHARGE' AND coalesce(e.void_reason = 'Undo Discharge', false) AS is_undone
    FROM encounter e JOIN visit v ON v.visit_id = e.visit_id AND NOT v.voided
),
-- Every observation with its question and answer in lower case, their names as stored, and its shown value.
any_obs AS (
    SELECT o.*, lower(q.full_name) AS asked, q.full_name AS question_name,
           coalesce(q.short_name, q.full_name) AS heading,
           lower(a.full_name) AS answered, a.full_name AS answer, a.class_name AS answer_class,
           coalesce(a.full_name, CAST(CAST(CAST(o.value_numeric AS VARCHAR) AS DECIMAL(38, 2)) AS VARCHAR),
                    o.value_text, strftime(o.value_datetime, '%Y-%m-%d %H:%M:%S')) AS shown,
           row_number() OVER (ORDER BY o.obs_datetime, o.obs_id) AS turn
    FROM obs o
    LEFT JOIN concept q ON q.concept_id = o.concept_id
    LEFT JOIN concept a ON a.concept_id = o.value_coded
),
live_obs AS (SELECT * FROM any_obs WHERE NOT voided),
-- Live observations one to three levels below a form, reached through live parents.
form_member AS (
    SELECT a.obs_group_id AS form_id, 1 AS level, a.* FROM live_obs a
    UNION ALL
    SELECT a.obs_group_id, 2, b.* FROM live_obs a JOIN live_obs b ON b.obs_group_id = a.obs_id
    UNION ALL
    SELECT a.obs_group_id, 3, c.*
    FROM live_obs a JOIN live_obs b ON b.obs_group_id = a.obs_id JOIN live_obs c ON c.obs_group_id = b.obs_id
),
-- The other live observations at any depth below a live head, reached through live parents.
descendant AS (
    WITH RECURSIVE below AS (
        SELECT obs_id AS head_id, obs_id FROM obs WHERE NOT voided
        UNION
        SELECT b.head_id, o.obs_id FROM below b JOIN obs o ON o.obs_group_id = b.obs_id AND NOT o.voided
    )
    SELECT b.head_id, o.* FROM below b JOIN live_obs o USING (obs_id) WHERE b.head_id <> b.obs_id
),
confirmed_diagnosis AS (
    SELECT d.* FROM live_obs d
    JOIN live_obs head ON head.obs_id = d.obs_group_id AND head.asked = 'visit diagnoses'
    WHERE d.answer_class = 'Diagnosis'
      AND EXISTS (SELECT 1 FROM live_obs s WHERE s.obs_group_id = head.obs_id AND s.answered = 'confirmed')
      AND NOT EXISTS (
          SELECT 1 FROM live_obs s WHERE s.obs_group_id = head.obs_id
             AND (s.answered = 'ruled out diagnosis' OR (s.asked = 'diagnosis revised' AND s.answered = 'true')))
),
withdrawn_group AS (
    SELECT DISTINCT obs_group_id FROM any_obs
    WHERE obs_group_id IS NOT NULL
      AND CASE WHEN voided THEN asked = 'diagnosis revised'
               ELSE asked = 'diagnosis status' AND answered = 'ruled out diagnosis' END
),
set_member AS (
    SELECT DISTINCT concept_id, full_name, short_name, lower(parent) AS set_name
    FROM (SELECT *, unnest(member_of) AS parent FROM concept)
),
standing_order AS (
    SELECT * FROM clinical_orders o
    WHERE NOT voided AND NOT EXISTS (
        SELECT 1 FROM clinical_orders d WHERE d.order_action = 'DISCONTINUE' AND d.previous_order_id = o.order_id)
),
prescription AS (
    SELECT * FROM (
        SELECT order_id, patient_id, encounter_id, concept_id, drug.name AS drug_name, drug.dose AS dose,
               drug.dose_units AS dose_units, drug.route AS route, drug.frequency AS frequency,
               drug.start_date AS start_date, drug.date_stopped AS date_stopped,
               least(drug.end_date, drug.date_stopped) AS last_day
        FROM clinical_orders WHERE NOT voided AND order_type = 'Drug Order' AND order_action <> 'DISCONTINUE')
    WHERE start_date IS NOT NULL AND (last_day IS NULL OR start_date <= last_day)
),
current_result AS (
    SELECT DISTINCT * FROM lab_result r
    WHERE lastupdated = (SELECT max(lastupdated) FROM lab_result s WHERE s.result_id = r.result_id)
),
current_document AS (
    SELECT kind, document_id, max(fetched_at) AS fetched_at, arg_max(body, fetched_at) AS body
    FROM billing_document
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
    GROUP BY kind, document_id
),
listed_bed AS (
    SELECT b.bed.bed_id AS bed_id, b.bed.bed_number AS bed_number, b.bed.tags AS tags, w.name AS ward
    FROM (SELECT parent_location, unnest(beds) AS bed FROM care_location) b
    LEFT JOIN care_location w ON w.location_id = b.parent_location
),
bed_stay AS (SELECT encounter_id, patient_id, unnest(bed_stays, recursive := true) FROM encounter),
-- Bed spells begun in 2019, with open stays counted up to 2020-01-15.
bed_spell AS (
    SELECT patient_id, date_started AS admitted_at, max(date_stopped) AS discharged_at,
           CAST(CASE WHEN max(date_stopped)::DATE = date_started::DATE THEN 1
                     ELSE sum(coalesce(date_stopped::DATE, DATE '2020-01-15') - date_started::DATE) END AS BIGINT)
               AS stay_days
    FROM bed_stay WHERE year(date_started) = 2019 GROUP BY patient_id, date_started
),
-- The live state entries of live enrollments.
program_state AS (
    SELECT patient_program_id, patient_id, program, CAST(place AS INTEGER) AS entry_no,
           entry.state AS state, entry.start_date AS start_date, entry.end_date AS end_date
    FROM (SELECT *, unnest(states) AS entry, generate_subscripts(states, 1) AS place
          FROM patient_program WHERE NOT voided)
    WHERE NOT entry.voided
)
