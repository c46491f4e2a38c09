-- modified_roads
SELECT * FROM modroads
