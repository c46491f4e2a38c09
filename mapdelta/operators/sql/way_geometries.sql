-- way_geometries
SELECT 'old' AS snapshot, w.id, l.linestring FROM ow w LEFT JOIN oline l ON l.id = w.id
UNION ALL SELECT 'new', w.id, l.linestring FROM nw w LEFT JOIN nline l ON l.id = w.id
