-- deleted_roads
SELECT id, highway, linestring FROM missing
WHERE linestring IS NOT NULL AND id NOT IN (SELECT id FROM neighbours)
