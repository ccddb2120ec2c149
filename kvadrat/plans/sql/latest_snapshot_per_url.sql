-- Latest snapshot (greatest fetched_at, snapshot_id) of every URL.
WITH d AS (SELECT DISTINCT ON (snapshot_id) * FROM page_snapshots),
cnt AS (SELECT url, count(*) AS n_snapshots FROM d GROUP BY url),
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, snapshot_id DESC) AS rn FROM d)
SELECT r.url, r.snapshot_id, r.fetched_at, r.status, r.html, cnt.n_snapshots
FROM r JOIN cnt USING (url) WHERE rn = 1
