-- Geocoding of address queries, comma text that is not all numbers included.
WITH ws AS (SELECT '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]' AS c),
num AS (SELECT '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?' AS r),
q AS (
  SELECT query_id, query,
    list_transform(string_split(query, ','),
      lambda p: regexp_replace(p, '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS parts
  FROM location_queries
  WHERE query IS NOT NULL AND NOT regexp_full_match(query, (SELECT c FROM ws) || '*')
), k AS (
  SELECT query_id, query, parts,
    list_bool_and(list_transform(parts, lambda p: regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS all_numeric
  FROM q
), pair AS (
  SELECT *,
    CASE WHEN all_numeric AND len(parts) = 2 THEN TRY_CAST(parts[1] AS DOUBLE) END AS lat1,
    CASE WHEN all_numeric AND len(parts) = 2 THEN TRY_CAST(parts[2] AS DOUBLE) END AS lon1
  FROM k
), addr AS (
  SELECT query_id, query FROM pair
  WHERE strpos(query, ',') = 0 OR NOT all_numeric
), g AS (
  SELECT trim(regexp_replace(lower(address), (SELECT c FROM ws) || '+', ' ', 'g')) AS norm, lat, lon, rank
  FROM gazetteer WHERE lat IS NOT NULL AND lon IS NOT NULL
), best AS (
  SELECT norm, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY norm ORDER BY rank IS NULL, rank, lat, lon) AS rn FROM g
  ) WHERE rn = 1
)
SELECT addr.query_id, best.lat, best.lon, best.lat IS NOT NULL AS found
FROM addr LEFT JOIN best
  ON best.norm = trim(regexp_replace(lower(addr.query), (SELECT c FROM ws) || '+', ' ', 'g'))
