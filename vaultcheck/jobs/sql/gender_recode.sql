SELECT id,
       CASE birth_gender WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' WHEN 'UNK' THEN 'Unknown'
            ELSE 'None' END AS birth_gender_label
FROM src_person
