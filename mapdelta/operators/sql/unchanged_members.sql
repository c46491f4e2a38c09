-- unchanged_members
SELECT * FROM unchanged
