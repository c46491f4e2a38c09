-- on_ramps
SELECT id, tags, linestring FROM onramp
