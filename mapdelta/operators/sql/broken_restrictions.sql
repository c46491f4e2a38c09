-- broken_restrictions
, members AS (
  SELECT 'old' AS snapshot, relation_id, member_role AS role, member_type AS type, member_id AS id
  FROM old_relation_members WHERE member_role IN ('from', 'via', 'to')
  UNION
  SELECT 'new', relation_id, member_role, member_type, member_id
  FROM new_relation_members WHERE member_role IN ('from', 'via', 'to')
),
on_way AS (SELECT 'old' AS snapshot, way_id, node_id FROM own UNION ALL SELECT 'new', way_id, node_id FROM nwn),
road AS (SELECT 'old' AS snapshot, id FROM oroad UNION ALL SELECT 'new', id FROM nroad),
restriction AS (SELECT 'old' AS snapshot, * FROM otr UNION ALL SELECT 'new', * FROM ntr),
via AS (
  SELECT snapshot, relation_id, id AS node_id FROM members WHERE role = 'via' AND type = 'N'
  UNION
  SELECT m.snapshot, m.relation_id, w.node_id FROM members m
  JOIN on_way w ON w.snapshot = m.snapshot AND w.way_id = m.id WHERE m.role = 'via' AND m.type = 'W'
),
judged AS (
  SELECT m.*, m.role <> 'via' AND (m.type <> 'W' OR r.id IS NULL) AS off_road,
         m.role <> 'via' AND NOT EXISTS (
           SELECT 1 FROM on_way w JOIN via v ON v.snapshot = w.snapshot AND v.node_id = w.node_id
           WHERE w.snapshot = m.snapshot AND w.way_id = m.id AND v.relation_id = m.relation_id) AS apart
  FROM members m LEFT JOIN road r ON r.snapshot = m.snapshot AND r.id = m.id
),
faults AS (
  SELECT t.snapshot, t.id, any_value(t.version) AS version, any_value(t.user_id) AS user_id, any_value(t.tags) AS tags,
         CASE WHEN count(DISTINCT j.role) < 3 THEN 'missing_member'
              WHEN bool_or(j.off_road) THEN 'not_a_road'
              WHEN bool_or(j.apart) THEN 'not_joined' END AS fault
  FROM restriction t LEFT JOIN judged j ON j.snapshot = t.snapshot AND j.relation_id = t.id
  GROUP BY t.snapshot, t.id
)
SELECT n.id, n.version, n.user_id, n.tags, n.fault, o.fault IS NOT NULL AS was_broken
FROM faults n LEFT JOIN faults o ON o.id = n.id AND o.snapshot = 'old'
WHERE n.snapshot = 'new' AND n.fault IS NOT NULL
