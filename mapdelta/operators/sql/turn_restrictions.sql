-- turn_restrictions
SELECT 'old' AS snapshot, * FROM otr UNION ALL SELECT 'new', * FROM ntr
