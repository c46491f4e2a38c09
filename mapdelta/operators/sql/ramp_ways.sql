-- ramp_ways
SELECT id, tags, linestring, highway IN ('motorway_link', 'trunk_link') AS major
FROM oroad WHERE highway LIKE '%link'
