-- node_coordinates
SELECT snapshot, node_id, st_x, st_y FROM coords
