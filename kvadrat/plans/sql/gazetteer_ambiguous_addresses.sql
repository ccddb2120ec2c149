-- Normalised addresses whose best rank is shared by several placed candidates.
WITH ws AS (SELECT '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]' AS c),
g AS (
  SELECT trim(regexp_replace(lower(address), (SELECT c FROM ws) || '+', ' ', 'g')) AS address, rank
  FROM gazetteer WHERE lat IS NOT NULL AND lon IS NOT NULL
), per AS (
  SELECT address, min(rank) AS best_rank, count(*) AS n_candidates FROM g GROUP BY address
)
SELECT per.address, per.best_rank,
  count(*) FILTER (WHERE g.rank IS NOT DISTINCT FROM per.best_rank) AS n_best,
  per.n_candidates
FROM per JOIN g USING (address)
GROUP BY per.address, per.best_rank, per.n_candidates
HAVING count(*) FILTER (WHERE g.rank IS NOT DISTINCT FROM per.best_rank) > 1
