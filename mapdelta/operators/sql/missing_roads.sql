-- missing_roads
SELECT id, fc, highway, linestring FROM missing
