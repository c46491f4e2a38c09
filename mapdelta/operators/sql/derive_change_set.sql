-- derive_change_set
, lists AS (
  SELECT 'old' AS snapshot, relation_id AS id,
         list({'type': member_type, 'id': member_id, 'role': member_role} ORDER BY sequence_id) AS members
  FROM omem GROUP BY relation_id
  UNION ALL
  SELECT 'new', relation_id, list({'type': member_type, 'id': member_id, 'role': member_role} ORDER BY sequence_id)
  FROM (SELECT DISTINCT ON (relation_id, sequence_id) * FROM new_relation_members) GROUP BY relation_id
),
entity AS (
  SELECT 'old' AS snapshot, 'node' AS kind, id, version, user_id, tstamp, changeset_id, tags, geom, NULL::BIGINT[] AS nodes,
         NULL::STRUCT(type VARCHAR, id BIGINT, role VARCHAR)[] AS members FROM onod
  UNION ALL SELECT 'new', 'node', id, version, user_id, tstamp, changeset_id, tags, geom, NULL, NULL FROM nnod
  UNION ALL SELECT 'old', 'way', id, version, user_id, tstamp, changeset_id, tags, NULL, nodes, NULL FROM ow
  UNION ALL SELECT 'new', 'way', id, version, user_id, tstamp, changeset_id, tags, NULL, nodes, NULL FROM nw
  UNION ALL SELECT 'old', 'relation', r.id, version, user_id, tstamp, changeset_id, tags, NULL, NULL, coalesce(members, [])
  FROM orel r LEFT JOIN lists l ON l.id = r.id AND l.snapshot = 'old'
  UNION ALL SELECT 'new', 'relation', r.id, version, user_id, tstamp, changeset_id, tags, NULL, NULL, coalesce(members, [])
  FROM nrel r LEFT JOIN lists l ON l.id = r.id AND l.snapshot = 'new'
)
SELECT coalesce(o.kind, n.kind) AS kind,
       CASE WHEN o.id IS NULL THEN 'create' WHEN n.id IS NULL THEN 'delete' ELSE 'modify' END AS action,
       coalesce(o.id, n.id) AS id, n.version, n.user_id, n.tstamp, n.changeset_id, n.tags, n.geom, n.nodes, n.members
FROM (SELECT * FROM entity WHERE snapshot = 'old') o
FULL JOIN (SELECT * FROM entity WHERE snapshot = 'new') n ON n.kind = o.kind AND n.id = o.id
WHERE o.id IS NULL OR n.id IS NULL
   OR (o.version, o.user_id, o.tstamp, o.changeset_id, o.geom, o.nodes, o.members, list_sort(map_entries(o.tags)))
      IS DISTINCT FROM
      (n.version, n.user_id, n.tstamp, n.changeset_id, n.geom, n.nodes, n.members, list_sort(map_entries(n.tags)))
