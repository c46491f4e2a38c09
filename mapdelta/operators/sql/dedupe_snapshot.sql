-- dedupe_snapshot
SELECT 'old_nodes' AS "table", (SELECT count(*) FROM old_nodes) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM old_nodes)) AS rows_out
UNION ALL
SELECT 'old_ways' AS "table", (SELECT count(*) FROM old_ways) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM old_ways)) AS rows_out
UNION ALL
SELECT 'old_way_nodes' AS "table", (SELECT count(*) FROM old_way_nodes) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM old_way_nodes)) AS rows_out
UNION ALL
SELECT 'old_relations' AS "table", (SELECT count(*) FROM old_relations) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM old_relations)) AS rows_out
UNION ALL
SELECT 'old_relation_members' AS "table", (SELECT count(*) FROM old_relation_members) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM old_relation_members)) AS rows_out
UNION ALL
SELECT 'old_users' AS "table", (SELECT count(*) FROM old_users) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM old_users)) AS rows_out
UNION ALL
SELECT 'new_nodes' AS "table", (SELECT count(*) FROM new_nodes) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM new_nodes)) AS rows_out
UNION ALL
SELECT 'new_ways' AS "table", (SELECT count(*) FROM new_ways) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM new_ways)) AS rows_out
UNION ALL
SELECT 'new_way_nodes' AS "table", (SELECT count(*) FROM new_way_nodes) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM new_way_nodes)) AS rows_out
UNION ALL
SELECT 'new_relations' AS "table", (SELECT count(*) FROM new_relations) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM new_relations)) AS rows_out
UNION ALL
SELECT 'new_relation_members' AS "table", (SELECT count(*) FROM new_relation_members) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM new_relation_members)) AS rows_out
UNION ALL
SELECT 'new_users' AS "table", (SELECT count(*) FROM new_users) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM new_users)) AS rows_out
