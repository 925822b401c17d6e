-- One profile per live person.
WITH enrolled AS (
    SELECT DISTINCT ON (patient_id) patient_id,
           [a.value FOR a IN attributes IF a.name = 'ID_Number' AND NOT a.voided][-1] AS id_number,
           [a.value FOR a IN attributes IF a.name = 'Doctor' AND NOT a.voided][-1] AS doctor,
           [a.value FOR a IN attributes IF a.name = 'Stage' AND NOT a.voided][-1] AS stage
    FROM patient_program WHERE NOT voided
    ORDER BY patient_id, date_enrolled DESC NULLS LAST, patient_program_id DESC
)
SELECT person_id, if(trim(id_number, ' ') <> '', id_number, identifier) AS preferred_identifier,
       [i.identifier FOR i IN identifiers IF i.identifier_type = 'National ID' AND NOT i.voided][1] AS national_id,
       patient_name, gender,
       if(birthdate <= DATE '2020-01-15', year(age(DATE '2020-01-15', birthdate)), NULL)::INTEGER AS age,
       address1, address2, city_village, county_district, patient_class, caste, doctor, stage
FROM patient LEFT JOIN enrolled ON patient_id = person_id
WHERE NOT voided
