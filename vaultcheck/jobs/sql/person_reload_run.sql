WITH persons AS (
    SELECT id AS record_source_person_id, first_name, last_name, birth_date, date_of_death::DATE AS death_date,
           country_of_birth AS birth_country,
           CASE current_gender WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' WHEN 'UNK' THEN 'Unknown' ELSE 'None' END AS current_gender,
           CASE birth_gender WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' WHEN 'UNK' THEN 'Unknown' ELSE 'None' END AS birth_gender
    FROM src_person),
loaded AS (
    SELECT record_source_person_id, first_name, last_name, birth_date, death_date, birth_country, current_gender, birth_gender
    FROM sat_person_profile WHERE effective_end_dt IS NULL AND record_source = 'epitrax' AND record_owner = 'CDB')
SELECT *, CASE WHEN record_source_person_id IN (SELECT record_source_person_id FROM loaded WHERE record_source_person_id IS NOT NULL)
               THEN 'replace' ELSE 'insert' END AS action
FROM (SELECT * FROM persons EXCEPT SELECT * FROM loaded)
