-- editor_activity
, edits AS (
  SELECT n.user_id, 'node' AS kind, coalesce(o.id IS NULL AND n.version = 1, false)::BIGINT AS created,
         coalesce(CASE WHEN o.id IS NULL THEN n.version > 1 ELSE n.version <> o.version END, false)::BIGINT AS modified
  FROM nnod n LEFT JOIN onod o ON o.id = n.id
  UNION ALL
  SELECT n.user_id, 'way', coalesce(o.id IS NULL AND n.version = 1, false)::BIGINT, coalesce(CASE WHEN o.id IS NULL THEN n.version > 1 ELSE n.version <> o.version END, false)::BIGINT
  FROM nw n LEFT JOIN ow o ON o.id = n.id
  UNION ALL
  SELECT n.user_id, 'relation', coalesce(o.id IS NULL AND n.version = 1, false)::BIGINT, coalesce(CASE WHEN o.id IS NULL THEN n.version > 1 ELSE n.version <> o.version END, false)::BIGINT
  FROM nrel n LEFT JOIN orel o ON o.id = n.id
),
counts AS (
  SELECT user_id, kind, sum(created) AS created, sum(modified) AS modified FROM edits
  GROUP BY user_id, kind HAVING sum(created) + sum(modified) > 0
)
SELECT c.user_id, u.name, c.kind, c.created::BIGINT AS created, c.modified::BIGINT AS modified
FROM counts c LEFT JOIN (SELECT DISTINCT ON (id) * FROM new_users) u ON u.id = c.user_id
