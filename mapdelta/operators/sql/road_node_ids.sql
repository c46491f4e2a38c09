-- road_node_ids
SELECT snapshot, node_id FROM rnode
