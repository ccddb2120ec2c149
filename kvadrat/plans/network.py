"""The street side of the engine as one object of lazily built tables.

``Network(spark, tables_dir)`` holds the deduplicated node and way extracts,
the drivable ways, directed edges, junction classes and the simplified
network (built once per version of the extract and stored in the shared
work folder), plus the
location queries with their parsed and geocoded points.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import graph, locations, roads, spatial
from ..sources.tables import read_gazetteer, read_location_queries, read_road_network, table_path
from ..storage import source_fingerprint, stored


class Network:
    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @cached_property
    def _key(self) -> str:
        """Version key of the street extract for stored tables."""
        return source_fingerprint(
            self.spark, table_path(self.tables_dir, "osm_nodes"), table_path(self.tables_dir, "osm_ways")
        )

    @cached_property
    def _extract(self) -> tuple[DataFrame, DataFrame]:
        return read_road_network(self.spark, self.tables_dir)

    @property
    def nodes(self) -> DataFrame:
        return self._extract[0]

    @property
    def ways(self) -> DataFrame:
        return self._extract[1]

    @cached_property
    def drivable(self) -> DataFrame:
        return roads.drivable_ways(self.ways)

    @cached_property
    def directed(self) -> DataFrame:
        return stored(self.spark, "directed_edges", self._key,
                      lambda: roads.directed_road_edges(self.nodes, self.drivable))

    @cached_property
    def junctions(self) -> DataFrame:
        return roads.road_junctions(self.directed)

    @cached_property
    def simplified(self) -> DataFrame:
        return stored(self.spark, "simplified_edges", self._key,
                      lambda: graph.simplify_edges(self.directed, self.junctions))

    @cached_property
    def located_edges(self) -> DataFrame:
        """Simplified edges with the coordinates of both ends, for box joins."""
        return stored(self.spark, "located_edges", self._key,
                      lambda: spatial.edge_endpoints(self.simplified, self.nodes))

    # -- location queries ---------------------------------------------------
    @cached_property
    def gazetteer(self) -> DataFrame:
        return read_gazetteer(self.spark, self.tables_dir)

    @cached_property
    def queries(self) -> DataFrame:
        return read_location_queries(self.spark, self.tables_dir)

    @cached_property
    def parsed_queries(self) -> DataFrame:
        return locations.location_parsing(self.queries)

    def points(self, comma_addresses: bool = False) -> DataFrame:
        return locations.location_points(self.parsed_queries, self.gazetteer, comma_addresses)
