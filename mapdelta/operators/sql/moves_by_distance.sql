-- moves_by_distance
SELECT * FROM modroads ORDER BY dist DESC NULLS FIRST, node_id, way_id
