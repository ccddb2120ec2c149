-- In/out degree, distinct neighbours and endpoint flag of every edge end.
WITH e AS (SELECT * FROM {{directed_road_edges}}),
ends AS (
  SELECT u AS node_id, 0 AS i, 1 AS o, v AS nb, u = v AS loop FROM e
  UNION ALL
  SELECT v AS node_id, 1 AS i, 0 AS o, u AS nb, u = v AS loop FROM e
), per AS (
  SELECT node_id, CAST(sum(i) AS INTEGER) AS in_edges, CAST(sum(o) AS INTEGER) AS out_edges,
    CAST(count(DISTINCT nb) FILTER (WHERE nb <> node_id) AS INTEGER) AS neighbours,
    bool_or(loop) AS self_loop
  FROM ends GROUP BY node_id
)
SELECT node_id, in_edges, out_edges, neighbours,
  NOT (NOT self_loop AND in_edges >= 1 AND out_edges >= 1 AND neighbours = 2
       AND in_edges + out_edges IN (2, 4)) AS endpoint
FROM per
