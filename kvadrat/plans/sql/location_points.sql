-- Status and point of every location query.
WITH ws AS (SELECT '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]' AS c),
num AS (SELECT '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?' AS r),
q AS (
  SELECT query_id, query, string_split(query, ',') AS parts FROM location_queries
), s AS (
  SELECT *,
    regexp_replace(parts[1], '^' || (SELECT c FROM ws) || '+|' || (SELECT c FROM ws) || '+$', '', 'g') AS p1,
    regexp_replace(parts[2], '^' || (SELECT c FROM ws) || '+|' || (SELECT c FROM ws) || '+$', '', 'g') AS p2
  FROM q
), n AS (
  SELECT *,
    CASE WHEN regexp_full_match(p1, (SELECT r FROM num)) THEN TRY_CAST(p1 AS DOUBLE) END AS lat1,
    CASE WHEN regexp_full_match(p2, (SELECT r FROM num)) THEN TRY_CAST(p2 AS DOUBLE) END AS lon1
  FROM s
), k AS (
  SELECT query_id, query, lat1, lon1,
    CASE
      WHEN query IS NULL OR regexp_full_match(query, (SELECT c FROM ws) || '*') THEN 'empty'
      WHEN strpos(query, ',') > 0 THEN
        CASE WHEN len(parts) = 2 AND lat1 IS NOT NULL AND lon1 IS NOT NULL
                  AND lat1 BETWEEN -90 AND 90 AND lon1 BETWEEN -180 AND 180
             THEN 'coordinates' ELSE 'bad_coordinates' END
      ELSE 'address'
    END AS kind
  FROM n
), g AS (
  SELECT trim(regexp_replace(lower(address), (SELECT c FROM ws) || '+', ' ', 'g')) AS norm, lat, lon, rank
  FROM gazetteer WHERE lat IS NOT NULL AND lon IS NOT NULL
), best AS (
  SELECT norm, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY norm ORDER BY rank IS NULL, rank, lat, lon) AS rn FROM g
  ) WHERE rn = 1
), coded AS (
  SELECT k.query_id, best.lat, best.lon
  FROM k LEFT JOIN best ON best.norm = trim(regexp_replace(lower(k.query), (SELECT c FROM ws) || '+', ' ', 'g'))
  WHERE k.kind = 'address'
)
SELECT k.query_id,
  CASE WHEN k.kind = 'coordinates' THEN 'coordinates'
       WHEN k.kind = 'address' AND coded.lat IS NOT NULL THEN 'geocoded'
       WHEN k.kind = 'address' THEN 'not_found'
       ELSE k.kind END AS status,
  CASE WHEN k.kind = 'coordinates' THEN k.lat1 ELSE coded.lat END AS lat,
  CASE WHEN k.kind = 'coordinates' THEN k.lon1 ELSE coded.lon END AS lon
FROM k LEFT JOIN coded USING (query_id)
