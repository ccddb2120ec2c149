-- Per way: references, references to missing nodes and usability reason.
WITH w AS (SELECT DISTINCT ON (way_id) way_id, node_ids, tags FROM osm_ways),
n AS (SELECT DISTINCT node_id FROM osm_nodes),
refs AS (SELECT way_id, unnest(node_ids) AS node_id FROM w),
miss AS (
  SELECT refs.way_id, count(*) AS missing_refs
  FROM refs LEFT JOIN n USING (node_id) WHERE n.node_id IS NULL GROUP BY refs.way_id
)
SELECT w.way_id, CAST(len(w.node_ids) AS INTEGER) AS n_refs,
  CAST(coalesce(miss.missing_refs, 0) AS INTEGER) AS missing_refs,
  CASE WHEN len(list_distinct(w.node_ids)) < 2 THEN 'too_short'
       WHEN coalesce(miss.missing_refs, 0) > 0 THEN 'missing_nodes' END AS reason,
  list_filter(w.tags, lambda x: x.key = 'highway')[1].value AS highway
FROM w LEFT JOIN miss USING (way_id)
