-- junction_nodes
SELECT id, tags FROM junction
