-- missing_restrictions
SELECT * FROM otr WHERE id NOT IN (SELECT id FROM ntr)
