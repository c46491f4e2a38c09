-- restriction_members
SELECT t.id, t.version, t.user_id, t.tags, m.member_id, m.member_role
FROM otr t JOIN omem m ON m.relation_id = t.id WHERE t.id NOT IN (SELECT id FROM ntr)
