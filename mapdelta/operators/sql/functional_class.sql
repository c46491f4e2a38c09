-- functional_class
SELECT 'old' AS snapshot, id, tags, fc, linestring FROM oroad
UNION ALL SELECT 'new', id, tags, fc, linestring FROM nroad
