-- modified_restrictions
SELECT * FROM changedlines WHERE id NOT IN (SELECT id FROM unchanged)
