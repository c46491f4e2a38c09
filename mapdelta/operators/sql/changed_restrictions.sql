-- changed_restrictions
SELECT * FROM changed
