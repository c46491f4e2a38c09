-- navigable_roads
SELECT 'old' AS snapshot, id, tags, highway AS fc, linestring FROM oroad
UNION ALL SELECT 'new', id, tags, highway, linestring FROM nroad
