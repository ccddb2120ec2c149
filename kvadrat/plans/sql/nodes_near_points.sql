-- Every (query, node) pair with the node inside the query's 1000 m box.
WITH p AS (SELECT query_id, lat, lon FROM {{location_points}} lp WHERE status IN ('coordinates', 'geocoded')),
n AS (SELECT DISTINCT ON (node_id) node_id, lat, lon FROM osm_nodes)
SELECT p.query_id, n.node_id
FROM p JOIN n
  ON abs(n.lat - p.lat) <= degrees(1000.0 / 6371009.0)
 AND abs(n.lon - p.lon) <= degrees(1000.0 / 6371009.0) / cos(radians(p.lat))
