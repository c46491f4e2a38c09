-- Shared views over the raw snapshot tables: copies removed, way lines built,
-- roads classified, turn restrictions selected, moved road nodes measured.
WITH RECURSIVE
ow AS (SELECT DISTINCT ON (id) * FROM old_ways),
nw AS (SELECT DISTINCT ON (id) * FROM new_ways),
own AS (SELECT DISTINCT ON (way_id, sequence_id) * FROM old_way_nodes),
nwn AS (SELECT DISTINCT ON (way_id, sequence_id) * FROM new_way_nodes),
onod AS (SELECT DISTINCT ON (id) * FROM old_nodes),
nnod AS (SELECT DISTINCT ON (id) * FROM new_nodes),
orel AS (SELECT DISTINCT ON (id) * FROM old_relations),
nrel AS (SELECT DISTINCT ON (id) * FROM new_relations),
omem AS (SELECT DISTINCT ON (relation_id, sequence_id) * FROM old_relation_members),
oline AS (
  SELECT wn.way_id AS id,
         CASE WHEN count(*) >= 2 THEN list({'x': n.geom.x, 'y': n.geom.y} ORDER BY wn.sequence_id) END AS linestring
  FROM own wn JOIN onod n ON n.id = wn.node_id GROUP BY wn.way_id
),
nline AS (
  SELECT wn.way_id AS id,
         CASE WHEN count(*) >= 2 THEN list({'x': n.geom.x, 'y': n.geom.y} ORDER BY wn.sequence_id) END AS linestring
  FROM nwn wn JOIN nnod n ON n.id = wn.node_id GROUP BY wn.way_id
),
navigable(cls) AS (
  VALUES ('motorway'), ('motorway_link'), ('trunk'), ('trunk_link'), ('primary'), ('primary_link'),
         ('secondary'), ('secondary_link'), ('tertiary'), ('tertiary_link'), ('residential'),
         ('unclassified'), ('service'), ('construction'), ('proposed')
),
oroad AS (
  SELECT w.id, w.tags, w.tags['highway'] AS highway,
         CASE WHEN w.tags['route'] = 'ferry' THEN '5'
              WHEN w.tags['highway'] IN ('motorway', 'motorway_link') THEN '1'
              WHEN w.tags['highway'] IN ('trunk', 'trunk_link', 'primary', 'primary_link') THEN '2'
              WHEN w.tags['highway'] IN ('secondary', 'secondary_link') THEN '3'
              WHEN w.tags['highway'] IN ('tertiary', 'tertiary_link') THEN '4'
              WHEN w.tags['highway'] IN ('residential', 'unclassified', 'service') THEN '5'
              ELSE w.tags['highway'] END AS fc,
         l.linestring
  FROM ow w LEFT JOIN oline l ON l.id = w.id
  WHERE w.tags['highway'] IN (SELECT cls FROM navigable)
),
nroad AS (
  SELECT w.id, w.tags, w.tags['highway'] AS highway,
         CASE WHEN w.tags['route'] = 'ferry' THEN '5'
              WHEN w.tags['highway'] IN ('motorway', 'motorway_link') THEN '1'
              WHEN w.tags['highway'] IN ('trunk', 'trunk_link', 'primary', 'primary_link') THEN '2'
              WHEN w.tags['highway'] IN ('secondary', 'secondary_link') THEN '3'
              WHEN w.tags['highway'] IN ('tertiary', 'tertiary_link') THEN '4'
              WHEN w.tags['highway'] IN ('residential', 'unclassified', 'service') THEN '5'
              ELSE w.tags['highway'] END AS fc,
         l.linestring
  FROM nw w LEFT JOIN nline l ON l.id = w.id
  WHERE w.tags['highway'] IN (SELECT cls FROM navigable)
),
otr AS (SELECT id, version, user_id, tags FROM orel WHERE tags['type'] = 'restriction'),
ntr AS (SELECT id, version, user_id, tags FROM nrel WHERE tags['type'] = 'restriction'),
rnode AS (
  SELECT DISTINCT 'old' AS snapshot, node_id FROM own WHERE way_id IN (SELECT id FROM oroad)
  UNION ALL
  SELECT DISTINCT 'new' AS snapshot, node_id FROM own WHERE way_id IN (SELECT id FROM nroad)
),
coords AS (
  SELECT r.snapshot, r.node_id, n.geom.x AS st_x, n.geom.y AS st_y
  FROM rnode r JOIN onod n ON n.id = r.node_id WHERE r.snapshot = 'old'
  UNION ALL
  SELECT r.snapshot, r.node_id, n.geom.x AS st_x, n.geom.y AS st_y
  FROM rnode r JOIN nnod n ON n.id = r.node_id WHERE r.snapshot = 'new'
),
paired AS (
  SELECT o.node_id, o.st_x, o.st_y, n.st_x AS st_x_2, n.st_y AS st_y_2
  FROM coords o JOIN coords n ON n.node_id = o.node_id AND o.snapshot = 'old' AND n.snapshot = 'new'
),
parents AS (
  SELECT p.*, pw.way_id FROM paired p JOIN (SELECT DISTINCT node_id, way_id FROM own) pw USING (node_id)
),
-- Vincenty's inverse formula on WGS 84, iterated until lambda changes p2y at most 1e-12.
vin0 AS (
  SELECT node_id, radians(st_x_2 - st_x) AS big_l,
         atan((1 - 1 / 298.257223563) * tan(radians(st_y))) AS u1,
         atan((1 - 1 / 298.257223563) * tan(radians(st_y_2))) AS u2
  FROM paired
),
vin(node_id, k, big_l, su1, cu1, su2, cu2, lam, done, ss, cs, sg, csa, c2m) AS (
  SELECT node_id, 0, big_l, sin(u1), cos(u1), sin(u2), cos(u2), big_l, false, 0.0::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE FROM vin0
  UNION ALL
  SELECT node_id, k, big_l, su1, cu1, su2, cu2, lam2, done2, ss2, cs2, sg2, csa2, c2m2 FROM (
    SELECT node_id, k + 1 AS k, big_l, su1, cu1, su2, cu2, lam,
           sin(lam) AS sl, cos(lam) AS cl,
           sqrt(pow(cu2 * sl, 2) + pow(cu1 * su2 - su1 * cu2 * cl, 2)) AS ss2,
           su1 * su2 + cu1 * cu2 * cl AS cs2,
           atan2(ss2, cs2) AS sg2,
           CASE WHEN ss2 = 0 THEN 0.0 ELSE cu1 * cu2 * sl / ss2 END AS sa,
           1 - sa * sa AS csa2,
           CASE WHEN csa2 = 0 THEN 0.0 ELSE cs2 - 2 * su1 * su2 / csa2 END AS c2m2,
           (1 / 298.257223563) / 16 * csa2 * (4 + (1 / 298.257223563) * (4 - 3 * csa2)) AS cc,
           big_l + (1 - cc) * (1 / 298.257223563) * sa
             * (sg2 + cc * ss2 * (c2m2 + cc * cs2 * (-1 + 2 * c2m2 * c2m2))) AS lam2,
           (ss2 = 0 OR abs(lam2 - lam) <= 1e-12) AS done2
    FROM vin WHERE NOT done AND k < 60
  )
),
vlast AS (
  SELECT node_id, arg_max({'ss': ss, 'cs': cs, 'sg': sg, 'csa': csa, 'c2m': c2m}, k) AS s FROM vin GROUP BY node_id
),
vdist AS (
  SELECT node_id, CASE WHEN s.ss = 0 THEN 0.0 ELSE bb * big_a * (s.sg - dsig) END AS dist FROM (
    SELECT node_id, s,
           6378137.0 * (1 - 1 / 298.257223563) AS bb,
           s.csa * (6378137.0 * 6378137.0 - bb * bb) / (bb * bb) AS usq,
           1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq))) AS big_a,
           usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq))) AS big_b,
           big_b * s.ss * (s.c2m + big_b / 4 * (s.cs * (-1 + 2 * s.c2m * s.c2m)
             - big_b / 6 * s.c2m * (-3 + 4 * s.ss * s.ss) * (-3 + 4 * s.c2m * s.c2m))) AS dsig
    FROM vlast
  )
),
disp AS (
  SELECT p.node_id, p.st_x, p.st_y, p.st_x_2, p.st_y_2, p.way_id,
         p.st_x - p.st_x_2 AS diff_x, p.st_y - p.st_y_2 AS diff_y,
         CASE WHEN p.st_x = p.st_x_2 AND p.st_y = p.st_y_2 THEN 0.0 ELSE d.dist END AS dist
  FROM parents p JOIN vdist d USING (node_id)
),
moves AS (
  SELECT node_id, st_x, st_y, st_x_2, st_y_2, way_id, diff_x, diff_y, dist,
         [{'x': st_x, 'y': st_y}, {'x': st_x_2, 'y': st_y_2}] AS line
  FROM disp WHERE NOT coalesce(dist = 0, false)
),
classified AS (
  SELECT m.node_id, m.st_x, m.st_y, m.st_x_2, m.st_y_2, m.diff_x, m.diff_y, m.way_id, m.dist, m.line,
         w.tags['highway'] AS fc
  FROM moves m JOIN ow w ON w.id = m.way_id
),
modroads AS (
  SELECT * FROM classified
  WHERE NOT coalesce(dist <= CASE
      WHEN fc IN ('motorway', 'motorway_link', 'trunk', 'trunk_link') THEN 75
      WHEN fc IN ('primary', 'primary_link', 'secondary', 'secondary_link', 'tertiary', 'tertiary_link') THEN 50
      ELSE 30 END, false)
),
missing AS (
  SELECT id, fc, highway, linestring FROM oroad WHERE id NOT IN (SELECT id FROM nroad)
),
-- Brute-force least planar distance between each missing OLD road and each NEW road.
oseg AS (
  SELECT id, highway, linestring[i].x AS p1x, linestring[i].y AS p1y, linestring[i + 1].x AS p2x, linestring[i + 1].y AS p2y
  FROM (SELECT id, highway, linestring, unnest(range(1, len(linestring))) AS i FROM missing WHERE linestring IS NOT NULL)
),
nseg AS (
  SELECT id AS new_id, highway AS new_highway, linestring[i].x AS q1x, linestring[i].y AS q1y,
         linestring[i + 1].x AS q2x, linestring[i + 1].y AS q2y
  FROM (SELECT id, highway, linestring, unnest(range(1, len(linestring))) AS i FROM nroad WHERE linestring IS NOT NULL)
),
segpair AS (
  SELECT id, highway, new_id, new_highway,
         CASE WHEN sign((p2x - p1x) * (q1y - p1y) - (p2y - p1y) * (q1x - p1x)) * sign((p2x - p1x) * (q2y - p1y) - (p2y - p1y) * (q2x - p1x)) < 0
               AND sign((q2x - q1x) * (p1y - q1y) - (q2y - q1y) * (p1x - q1x)) * sign((q2x - q1x) * (p2y - q1y) - (q2y - q1y) * (p2x - q1x)) < 0
              THEN 0.0
              ELSE least(
                sqrt(pow(p1x - (q1x + t1 * (q2x - q1x)), 2) + pow(p1y - (q1y + t1 * (q2y - q1y)), 2)),
                sqrt(pow(p2x - (q1x + t2 * (q2x - q1x)), 2) + pow(p2y - (q1y + t2 * (q2y - q1y)), 2)),
                sqrt(pow(q1x - (p1x + t3 * (p2x - p1x)), 2) + pow(q1y - (p1y + t3 * (p2y - p1y)), 2)),
                sqrt(pow(q2x - (p1x + t4 * (p2x - p1x)), 2) + pow(q2y - (p1y + t4 * (p2y - p1y)), 2)))
         END AS d
  FROM (
    SELECT *,
      (q2x - q1x) * (q2x - q1x) + (q2y - q1y) * (q2y - q1y) AS lq,
      (p2x - p1x) * (p2x - p1x) + (p2y - p1y) * (p2y - p1y) AS lo,
      CASE WHEN lq = 0 THEN 0.0 ELSE least(greatest(((p1x - q1x) * (q2x - q1x) + (p1y - q1y) * (q2y - q1y)) / lq, 0.0), 1.0) END AS t1,
      CASE WHEN lq = 0 THEN 0.0 ELSE least(greatest(((p2x - q1x) * (q2x - q1x) + (p2y - q1y) * (q2y - q1y)) / lq, 0.0), 1.0) END AS t2,
      CASE WHEN lo = 0 THEN 0.0 ELSE least(greatest(((q1x - p1x) * (p2x - p1x) + (q1y - p1y) * (p2y - p1y)) / lo, 0.0), 1.0) END AS t3,
      CASE WHEN lo = 0 THEN 0.0 ELSE least(greatest(((q2x - p1x) * (p2x - p1x) + (q2y - p1y) * (p2y - p1y)) / lo, 0.0), 1.0) END AS t4
    FROM oseg, nseg
    WHERE least(q1x, q2x) <= greatest(p1x, p2x) + 0.0001 AND greatest(q1x, q2x) >= least(p1x, p2x) - 0.0001
      AND least(q1y, q2y) <= greatest(p1y, p2y) + 0.0001 AND greatest(q1y, q2y) >= least(p1y, p2y) - 0.0001
  )
),
neighbours AS (
  SELECT id, any_value(highway) AS highway, new_id, any_value(new_highway) AS new_highway, min(d) AS distance
  FROM segpair WHERE d <= 0.0001 GROUP BY id, new_id
),
firstnode AS (SELECT way_id, node_id FROM own WHERE sequence_id = 0),
surfnode AS (
  SELECT wn.node_id FROM own wn JOIN ow w ON w.id = wn.way_id
  WHERE w.tags['highway'] IN ('primary', 'secondary', 'tertiary', 'residential', 'unclassified', 'service')
),
onramp AS (
  SELECT r.id, r.tags, r.linestring FROM oroad r JOIN firstnode f ON f.way_id = r.id
  WHERE r.highway IN ('motorway_link', 'trunk_link') AND f.node_id IN (SELECT node_id FROM surfnode)
),
junction AS (SELECT id, tags FROM nnod WHERE tags['highway'] = 'motorway_junction'),
offramp AS (
  SELECT r.id AS way_id, r.tags AS way_tags, j.tags AS node_tags, r.linestring
  FROM oroad r JOIN firstnode f ON f.way_id = r.id JOIN junction j ON j.id = f.node_id
  WHERE r.highway LIKE '%link'
),
signedoff AS (
  SELECT way_id AS id, way_tags AS tags, linestring FROM offramp
  WHERE (map_contains(way_tags, 'destination') OR map_contains(way_tags, 'destination:ref')
         OR map_contains(way_tags, 'destination:ref:to') OR map_contains(way_tags, 'destination:street'))
    AND (map_contains(node_tags, 'exit_to') OR map_contains(node_tags, 'exit_to:left') OR map_contains(node_tags, 'exit_to:right')
         OR map_contains(node_tags, 'ref') OR map_contains(node_tags, 'ref:left') OR map_contains(node_tags, 'ref:right')
         OR map_contains(node_tags, 'noref'))
),
signs AS (
  SELECT DISTINCT ON (id) * FROM (SELECT * FROM onramp UNION ALL SELECT * FROM signedoff)
  WHERE map_contains(tags, 'destination') OR map_contains(tags, 'destination:ref')
     OR map_contains(tags, 'destination:ref:to') OR map_contains(tags, 'destination:street')
),
lost AS (
  SELECT w.id AS id_public, l.linestring AS linestring_public, w.tags AS tags_public,
         s.id AS id_verify, s.tags AS tags_verify, s.linestring AS linestring_verify
  FROM signs s JOIN nw w ON w.id = s.id LEFT JOIN nline l ON l.id = w.id
  WHERE (map_contains(s.tags, 'destination') AND w.tags['destination'] IS NULL)
     OR (map_contains(s.tags, 'destination:ref') AND w.tags['destination:ref'] IS NULL)
     OR (map_contains(s.tags, 'destination:street') AND w.tags['destination:street'] IS NULL)
),
changed AS (
  SELECT n.id, n.version, n.user_id, n.tags FROM ntr n JOIN otr o ON o.id = n.id WHERE n.version <> o.version
),
changedlines AS (
  SELECT c.id, c.version, c.user_id, c.tags, m.member_id, m.member_role, r.linestring
  FROM changed c JOIN omem m ON m.relation_id = c.id JOIN oroad r ON r.id = m.member_id
),
unchanged AS (
  SELECT c.id, c.version, c.user_id, c.tags, c.member_id, c.member_role, c.linestring
  FROM changedlines c JOIN nroad r ON r.linestring = c.linestring
)
