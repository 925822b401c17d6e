-- The live persons registered in 2019.
SELECT person_id, date_created::DATE AS registered_on, identifier, patient_name, gender, birthdate,
       if(birthdate <= date_created, year(age(date_created::DATE, birthdate)), NULL)::INTEGER AS age,
       city_village, county_district
FROM patient WHERE NOT voided AND year(date_created) = 2019
