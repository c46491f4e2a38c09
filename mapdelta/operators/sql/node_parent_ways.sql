-- node_parent_ways
SELECT node_id, st_x, st_y, st_x_2, st_y_2, way_id FROM parents
