-- deleted_names
SELECT id, tags, fc, linestring FROM nroad
WHERE tags['name'] IS NULL
  AND NOT coalesce(highway IN ('motorway_link', 'trunk_link', 'primary_link', 'secondary_link', 'tertiary_link',
                               'service', 'track', 'road') OR tags['junction'] = 'roundabout', false)
  AND id IN (SELECT id FROM oroad WHERE map_contains(tags, 'name'))
