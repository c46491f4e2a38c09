-- paired_nodes
SELECT node_id, st_x, st_y, st_x_2, st_y_2 FROM paired
