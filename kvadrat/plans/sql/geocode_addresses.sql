-- Best gazetteer point of every address query (normalised exact match).
WITH ws AS (SELECT '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]' AS c),
q AS (
  SELECT query_id, query FROM location_queries
  WHERE query IS NOT NULL AND strpos(query, ',') = 0
    AND NOT regexp_full_match(query, (SELECT c FROM ws) || '*')
), qn AS (
  SELECT query_id, trim(regexp_replace(lower(query), (SELECT c FROM ws) || '+', ' ', 'g')) AS norm FROM q
), g AS (
  SELECT trim(regexp_replace(lower(address), (SELECT c FROM ws) || '+', ' ', 'g')) AS norm, lat, lon, rank
  FROM gazetteer WHERE lat IS NOT NULL AND lon IS NOT NULL
), best AS (
  SELECT norm, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY norm ORDER BY rank IS NULL, rank, lat, lon) AS rn FROM g
  ) WHERE rn = 1
)
SELECT qn.query_id, best.lat, best.lon, best.lat IS NOT NULL AS found
FROM qn LEFT JOIN best USING (norm)
