-- Weakly connected component (smallest node id) and its size per edge end.
WITH RECURSIVE e AS (SELECT u, v FROM {{directed_road_edges}} d),
und AS (SELECT u AS a, v AS b FROM e UNION SELECT v AS a, u AS b FROM e),
reach(node, label) AS (
  SELECT a, a FROM und
  UNION
  SELECT und.b, reach.label FROM reach JOIN und ON und.a = reach.node
),
lab AS (SELECT node, min(label) AS component FROM reach GROUP BY node),
sz AS (SELECT component, count(*) AS size FROM lab GROUP BY component)
SELECT lab.node AS node_id, lab.component, sz.size FROM lab JOIN sz USING (component)
