"""A link graph that is parsed, shuffled and sorted once, then reused across joins.

The pages and each adjacency view are stored as bucketed, sorted Parquet tables in the session catalog, so joins can
read them without a shuffle. Hubs stay sharded, and sharded tables include the shard in their bucket key, which spreads
each hub across buckets.

The tables are external, and a metadata file stored with them lets later sessions register them again. Spark uses the
bucketing if there are at least as many buckets as shuffle partitions, and the sort order if `session.SORTED_BUCKETS`
is set.
"""

import json
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.graph.adjacency import Adjacency, LinkGraph
from tallyline.operators.joins import broadcast_if_small
from tallyline.session import get_shuffle_partitions
from tallyline.storage import files

GRAPH_METADATA_FILE = "_GRAPH"

# Maps each adjacency view to the link direction used to count its hubs.
_VIEW_DIRECTIONS = {
    "as_written": "outbound",
    "forward": "outbound",
    "backward": "inbound",
    "undirected": "both",
}


def graph_exists(spark: SparkSession, path: str) -> bool:
    """Return whether `store_graph` has written a graph to `path`."""
    return files.is_folder(spark, path) and files.exists(
        spark, f"{path}/{GRAPH_METADATA_FILE}"
    )


def store_graph(
    graph: LinkGraph, path: str, num_buckets: int | None = None
) -> "BucketedGraph":
    """Write the graph atomically to a new directory. Defaults to one bucket per shuffle partition."""
    spark = graph.lists.sparkSession
    num_buckets = get_shuffle_partitions(spark) if num_buckets is None else num_buckets
    if num_buckets < 1:
        raise ValueError(f"buckets must be positive, not {num_buckets}")
    tables = {"pages": (graph.pages, ["page"])}
    for view in _VIEW_DIRECTIONS:
        adjacency: Adjacency = getattr(graph, view)
        tables[view] = adjacency.lists, adjacency.key
        if adjacency.hubs is not None:
            tables[f"{view}_hubs"] = adjacency.hubs, ["page"]

    with files.staged(spark, path) as staging_path:
        for name, (df, key) in tables.items():
            # Use one partition per bucket so that each bucket is written as a single, fully sorted file.
            writer = (
                df.repartition(num_buckets, *key)
                .write.bucketBy(num_buckets, *key)
                .sortBy(*key)
            )
            temp_table = f"link_graph_{uuid.uuid4().hex}"
            writer.saveAsTable(
                temp_table, format="parquet", path=f"{staging_path}/{name}"
            )
            spark.sql(f"DROP TABLE {temp_table}")
        metadata = {
            "id": uuid.uuid4().hex,
            "buckets": num_buckets,
            "links_per_shard": graph.links_per_shard,
            "totals": graph.totals,
            "tables": {
                name: {"columns": df.dtypes, "key": key}
                for name, (df, key) in tables.items()
            },
        }
        files.write_note(
            spark, f"{staging_path}/{GRAPH_METADATA_FILE}", json.dumps(metadata)
        )
    return BucketedGraph(spark, path)


class BucketedGraph(LinkGraph):
    """A `LinkGraph` backed by the tables that `store_graph` wrote. Works with every graph operator."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = files.qualify_path(spark, path)
        self._note = json.loads(
            files.read_text(spark, f"{self._folder}/{GRAPH_METADATA_FILE}")
        )
        self._prefix = (
            f"link_graph_{uuid.uuid5(uuid.UUID(self._note['id']), self._folder).hex}"
        )
        super().__init__(
            self._table("as_written").select("page", "targets"),
            self._note["links_per_shard"],
        )

    def unregister(self) -> None:
        """Drop the graph's tables from the catalog without deleting the data files."""
        for name in self._note["tables"]:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._prefix}_{name}")

    @cached_property
    def _census(self) -> tuple[DataFrame, dict[str, int]]:
        return self._table("pages"), self._note["totals"]

    @cached_property
    def as_written(self) -> Adjacency:
        return self._view("as_written")

    @cached_property
    def forward(self) -> Adjacency:
        return self._view("forward")

    @cached_property
    def backward(self) -> Adjacency:
        return self._view("backward")

    @cached_property
    def undirected(self) -> Adjacency:
        return self._view("undirected")

    def _view(self, view: str) -> Adjacency:
        num_hubs = self._note["totals"][_VIEW_DIRECTIONS[view]]
        return Adjacency(
            self._table(view),
            (
                broadcast_if_small(self._table(f"{view}_hubs"), num_hubs)
                if num_hubs
                else None
            ),
        )

    def _table(self, name: str) -> DataFrame:
        table_spec = self._note["tables"][name]
        schema_ddl = ", ".join(map(" ".join, table_spec["columns"]))
        key = ", ".join(table_spec["key"])
        location = f"{self._folder}/{name}".replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._prefix}_{name} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self._note['buckets']} BUCKETS LOCATION '{location}'"
        )
        return self._spark.table(f"{self._prefix}_{name}")


def compute_link_profiles(graph: LinkGraph) -> DataFrame:
    """Return the pages with counts of distinct ``sources``, ``targets`` and ``neighbours``, excluding self-links."""
    profiles = graph.pages
    views = {
        "sources": graph.backward,
        "targets": graph.forward,
        "neighbours": graph.undirected,
    }
    for name, adjacency in views.items():
        profiles = profiles.join(
            adjacency.sizes().toDF("page", name).hint("merge"), "page", "left"
        )
    return profiles.fillna(dict.fromkeys(views, 0))
