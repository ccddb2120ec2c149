-- Public roads open to cars, with travel direction.
WITH w AS (SELECT DISTINCT ON (way_id) way_id, tags FROM osm_ways),
t AS (
  SELECT way_id,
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
)
SELECT way_id, highway, name,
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
