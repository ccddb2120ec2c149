-- Usability reason, replay count and lateness of every snapshot.
WITH g AS (
  SELECT snapshot_id, any_value(url) AS url, any_value(fetched_at) AS fetched_at, any_value(status) AS status,
    any_value(html) AS html, count(*) - 1 AS replays, bool_or(html IS NULL) AS html_null
  FROM page_snapshots GROUP BY snapshot_id
)
SELECT snapshot_id, url, fetched_at, status,
  CASE WHEN html_null THEN 'no_page'
       WHEN regexp_full_match(html, '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN 'empty_page'
       WHEN status >= 400 THEN 'http_error' END AS reason,
  replays,
  coalesce(max(fetched_at) OVER (ORDER BY snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           > fetched_at + INTERVAL 24 HOURS, false) AS late
FROM g
