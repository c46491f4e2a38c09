-- restore_lost_features
, loss AS (
  SELECT n.id, 'name' AS key FROM nroad n JOIN oroad o ON o.id = n.id
  WHERE map_contains(o.tags, 'name') AND n.tags['name'] IS NULL
    AND NOT coalesce(n.highway IN ('motorway_link', 'trunk_link', 'primary_link', 'secondary_link', 'tertiary_link',
                                   'service', 'track', 'road') OR n.tags['junction'] = 'roundabout', false)
  UNION ALL
  SELECT id_verify, unnest(['destination', 'destination:ref', 'destination:street']) FROM lost
),
restored AS (
  SELECT l.id, list({'key': l.key, 'value': o.tags[l.key]}) AS entries
  FROM loss l JOIN ow o ON o.id = l.id JOIN nw n ON n.id = l.id
  WHERE n.tags[l.key] IS NULL AND o.tags[l.key] <> '' GROUP BY l.id
)
SELECT 'way' AS kind, 'modify' AS action, n.id, n.version,
       map_from_entries(list_concat(
         list_filter(map_entries(n.tags), lambda e: NOT list_contains(list_transform(r.entries, lambda x: x.key), e.key)),
         r.entries)) AS tags,
       n.nodes, NULL::STRUCT(type VARCHAR, id BIGINT, role VARCHAR)[] AS members
FROM restored r JOIN nw n ON n.id = r.id
UNION ALL
SELECT 'relation', 'create', t.id, NULL, any_value(t.tags), NULL,
       list({'type': m.member_type, 'id': m.member_id, 'role': m.member_role} ORDER BY m.sequence_id)
FROM otr t JOIN omem m ON m.relation_id = t.id
WHERE t.id NOT IN (SELECT id FROM nrel)
GROUP BY t.id
HAVING bool_and(CASE m.member_type WHEN 'N' THEN m.member_id IN (SELECT id FROM nnod)
                                   WHEN 'W' THEN m.member_id IN (SELECT id FROM nw)
                                   WHEN 'R' THEN m.member_id IN (SELECT id FROM nrel) ELSE false END)
