-- Directed edges between consecutive nodes of drivable ways, haversine length (R = 6371009 m).
WITH w AS (SELECT DISTINCT ON (way_id) way_id, node_ids, tags FROM osm_ways),
n AS (SELECT DISTINCT ON (node_id) node_id, lat, lon FROM osm_nodes),
t AS (
  SELECT way_id, node_ids,
    list_filter(tags, lambda x: x.key = 'highway')[1].value AS highway,
    list_filter(tags, lambda x: x.key = 'name')[1].value AS name,
    list_filter(tags, lambda x: x.key = 'area')[1].value AS area,
    list_filter(tags, lambda x: x.key = 'access')[1].value AS access,
    list_filter(tags, lambda x: x.key = 'motor_vehicle')[1].value AS motor_vehicle,
    list_filter(tags, lambda x: x.key = 'motorcar')[1].value AS motorcar,
    list_filter(tags, lambda x: x.key = 'service')[1].value AS service,
    list_filter(tags, lambda x: x.key = 'oneway')[1].value AS oneway,
    list_filter(tags, lambda x: x.key = 'junction')[1].value AS junction
  FROM w
), d AS (
  SELECT way_id, node_ids, highway, name,
    CASE WHEN oneway IN ('yes', 'true', '1') OR junction = 'roundabout' THEN 'forward'
         WHEN oneway IN ('-1', 'reverse') THEN 'backward'
         ELSE 'both' END AS direction
  FROM t
  WHERE highway IS NOT NULL
    AND area IS DISTINCT FROM 'yes'
    AND access IS DISTINCT FROM 'private'
    AND motor_vehicle IS DISTINCT FROM 'no'
    AND motorcar IS DISTINCT FROM 'no'
    AND highway NOT IN ('abandoned', 'bridleway', 'bus_guideway', 'construction', 'corridor', 'cycleway',
                        'elevator', 'escalator', 'footway', 'no', 'path', 'pedestrian', 'planned', 'platform',
                        'proposed', 'raceway', 'razed', 'service', 'steps', 'track')
    AND (service IS NULL OR service NOT IN ('alley', 'driveway', 'emergency_access', 'parking', 'parking_aisle', 'private'))
), i AS (
  SELECT way_id, node_ids, highway, name, direction, unnest(range(1, len(node_ids))) AS i FROM d
), p AS (
  SELECT way_id, highway, name, direction, CAST(i - 1 AS INTEGER) AS pos, node_ids[i] AS a, node_ids[i + 1] AS b FROM i
), g AS (
  SELECT p.*, na.lat AS a_lat, na.lon AS a_lon, nb.lat AS b_lat, nb.lon AS b_lon,
    2 * 6371009.0 * asin(least(sqrt(
      pow(sin((radians(nb.lat) - radians(na.lat)) / 2), 2)
      + cos(radians(na.lat)) * cos(radians(nb.lat)) * pow(sin((radians(nb.lon) - radians(na.lon)) / 2), 2)
    ), 1.0)) AS length
  FROM p JOIN n na ON na.node_id = p.a JOIN n nb ON nb.node_id = p.b
  WHERE p.a <> p.b
)
SELECT way_id, pos, a AS u, b AS v, length, name, highway FROM g WHERE direction IN ('forward', 'both')
UNION ALL
SELECT way_id, pos, b AS u, a AS v, length, name, highway FROM g WHERE direction IN ('backward', 'both')
