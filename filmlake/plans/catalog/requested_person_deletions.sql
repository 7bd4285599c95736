SELECT *, if(credit_count + nomination_count > 0, 'refused', 'deleted') AS outcome
FROM (SELECT person_id,
             (SELECT count(*) FROM filmography WHERE filmography.person_id = persons.person_id) AS credit_count,
             (SELECT count(*) FROM nominations WHERE nominations.person_id = persons.person_id) AS nomination_count
      FROM persons WHERE birthday < DATE '1940-01-01')
