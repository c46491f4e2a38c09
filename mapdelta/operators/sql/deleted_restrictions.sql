-- deleted_restrictions
SELECT t.id, t.version, t.user_id, t.tags, m.member_id, m.member_role, r.linestring
FROM otr t JOIN omem m ON m.relation_id = t.id JOIN oroad r ON r.id = m.member_id
WHERE t.id NOT IN (SELECT id FROM ntr)
