-- dangling_references
, refs AS (
  SELECT 'old' AS snapshot, 'way_node' AS source, way_id AS owner_id, sequence_id, 'N' AS target_type, node_id AS target_id
  FROM own WHERE node_id NOT IN (SELECT id FROM old_nodes)
  UNION ALL
  SELECT 'new', 'way_node', way_id, sequence_id, 'N', node_id
  FROM nwn WHERE node_id NOT IN (SELECT id FROM new_nodes)
  UNION ALL
  SELECT 'old', 'member', relation_id, sequence_id, member_type, member_id FROM omem m
  WHERE NOT EXISTS (SELECT 1 FROM old_nodes n WHERE m.member_type = 'N' AND n.id = m.member_id)
    AND NOT EXISTS (SELECT 1 FROM old_ways w WHERE m.member_type = 'W' AND w.id = m.member_id)
    AND NOT EXISTS (SELECT 1 FROM old_relations r WHERE m.member_type = 'R' AND r.id = m.member_id)
  UNION ALL
  SELECT 'new', 'member', relation_id, sequence_id, member_type, member_id
  FROM (SELECT DISTINCT ON (relation_id, sequence_id) * FROM new_relation_members) m
  WHERE NOT EXISTS (SELECT 1 FROM new_nodes n WHERE m.member_type = 'N' AND n.id = m.member_id)
    AND NOT EXISTS (SELECT 1 FROM new_ways w WHERE m.member_type = 'W' AND w.id = m.member_id)
    AND NOT EXISTS (SELECT 1 FROM new_relations r WHERE m.member_type = 'R' AND r.id = m.member_id)
)
SELECT * FROM refs
