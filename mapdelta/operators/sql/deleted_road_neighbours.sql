-- deleted_road_neighbours
SELECT id, highway, new_id, new_highway, distance FROM neighbours
