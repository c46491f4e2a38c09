-- off_ramps
SELECT way_id, way_tags, node_tags, linestring FROM offramp
