-- Kind and parsed point of every location query.
-- Unicode white space: U+0009-000D, U+0020, U+0085, U+00A0, U+1680,
-- U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WITH q AS (
  SELECT query_id, query, string_split(query, ',') AS parts
  FROM location_queries
), s AS (
  SELECT query_id, query, parts,
    regexp_replace(parts[1], '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS p1,
    regexp_replace(parts[2], '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS p2
  FROM q
), n AS (
  SELECT *,
    CASE WHEN regexp_full_match(p1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(p1 AS DOUBLE) END AS lat1,
    CASE WHEN regexp_full_match(p2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(p2 AS DOUBLE) END AS lon1
  FROM s
), k AS (
  SELECT query_id, query, lat1, lon1,
    CASE
      WHEN query IS NULL OR regexp_full_match(query, '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN 'empty'
      WHEN strpos(query, ',') > 0 THEN
        CASE WHEN len(parts) = 2 AND lat1 IS NOT NULL AND lon1 IS NOT NULL
                  AND lat1 BETWEEN -90 AND 90 AND lon1 BETWEEN -180 AND 180
             THEN 'coordinates' ELSE 'bad_coordinates' END
      ELSE 'address'
    END AS kind
  FROM n
)
SELECT query_id, kind,
  CASE WHEN kind = 'coordinates' THEN lat1 END AS lat,
  CASE WHEN kind = 'coordinates' THEN lon1 END AS lon,
  CASE WHEN kind = 'address' THEN query END AS address
FROM k
