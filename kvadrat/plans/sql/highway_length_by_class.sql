-- Directed drivable length per road class.
SELECT highway, count(*) AS n_edges, sum(length) AS total_length
FROM {{directed_road_edges}} e
GROUP BY highway
