-- surface_road_nodes
SELECT node_id FROM surfnode
