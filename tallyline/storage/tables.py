"""Parquet tables with atomic batch updates.

A batch's data files and commit manifest are published together as the store's next ``batch-<n>`` directory, making the
commit atomic across tables. Keyed tables are range-partitioned by ID or time: a batch reads and rewrites only the
affected partitions, and the manifest records which batch last wrote each one. Tables without a key are append-only.
"""

import json
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.functions.draws import lot
from tallyline.functions.search import constant_array, bucket_index
from tallyline.storage import files
from tallyline.storage.scratch import (
    IterationCheckpointer,
    cleaned,
    materialize_with_metrics,
    write_table,
)
from tallyline.storage.versions import COMMIT_MARKER

# The target partition size is a fraction of the table, bounded by a minimum row count and a maximum size in bytes.
# A partition is split when it reaches twice the target.
PARTITION_FRACTION = 1 / 100
MIN_PARTITION_ROWS = 1024
MAX_PARTITION_BYTES = 128 * 2**20

_SAMPLES_PER_PARTITION = 32

# Applies one batch of rows as changes to a store.
Merge = Callable[["Change", DataFrame], object]

_Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table definition in a store. Rows with the same `key` share a partition and are replaced together.

    The table is range-partitioned by `place`, an integer expression over the key that defaults to a hash. Keys that
    arrive together should map to nearby values, as timestamps and sequential IDs do.

    Tables without a key are append-only. Their files are sorted by `date_column`, if set, so Parquet statistics allow
    a batch to skip dates it does not need.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    place: str | None = None
    date_column: str | None = None

    def scan(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read `paths` with the table schema, or return an empty DataFrame if none are given."""
        if not paths:
            return spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{self.schema}>>)) LIMIT 0"
            )
        return spark.read.schema(self.schema).parquet(*paths)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of `df` to match the table schema."""
        return df.select(
            *(
                F.col(field.name).cast(field.dataType)
                for field in self.scan(df.sparkSession).schema
            )
        )

    def places(self) -> Column:
        """Return the range partitioning expression."""
        return (
            F.expr(self.place).cast("bigint") if self.place else F.xxhash64(*self.key)
        )


@dataclass(frozen=True)
class PartitionLayout:
    """Partition boundaries, locations and size statistics for a keyed table.

    ``cuts[i]`` is the inclusive lower bound of partition i + 1. `homes` holds each partition's location as
    (batch number, directory name), or None if the partition is empty. `rows` is the table's total row count.
    """

    cuts: Sequence[int] = ()
    homes: Sequence[tuple[int, str] | None] = (None,)
    rows: int = 0
    bytes_per_row: float = 0.0

    def number(self, table: Table) -> Column:
        """Return an expression for each row's partition ID."""
        return bucket_index(
            table.places(),
            constant_array(json.dumps(self.cuts), "bigint"),
            len(self.cuts),
        )


class Snapshot:
    """A store's keyed tables as of a given batch, with any custom metadata that merges saved in `remarks`."""

    def __init__(self, store: "Store", manifest: dict):
        self.store = store
        self.batch = manifest["batch"]
        self.remarks = manifest["remarks"]
        self._tables = manifest["tables"]

    def parts(self, table: Table) -> PartitionLayout:
        """Return the table's partition layout."""
        return PartitionLayout(**self._tables.get(table.name, {}))

    def read(
        self, table: Table, partition_ids: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        locations = self.parts(table).homes
        selected = filter(
            None,
            (
                locations
                if partition_ids is None
                else (locations[i] for i in partition_ids)
            ),
        )
        return table.scan(
            self.store.spark,
            *(f"{self._folder(batch)}/{table.name}/{name}" for batch, name in selected),
        )

    def lookup(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df`, using partition pruning. `keys_df` is evaluated twice."""
        partition_ids = keys_df.agg(
            F.collect_set(self.parts(table).number(table))
        ).first()[0]
        return _filter_by_keys(
            self.read(table, partition_ids), keys_df.select(*table.key)
        )

    def _folder(self, batch: int) -> str:
        return self.store.folder(batch)


class Store:
    """Tables under one root directory. Assumes a single writer. `part_rows` overrides the target partition size."""

    def __init__(self, spark: SparkSession, root: str, part_rows: int | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.part_rows = part_rows

    def folder(self, batch: int) -> str:
        """Return a batch's directory. Batch numbers start at 1."""
        return f"{self.root}/batch-{batch:06d}"

    def batches(self) -> int:
        """Return the number of committed batches."""
        return files.count_numbered_paths(self.spark, self.folder)

    def snapshot(self, batch: int | None = None) -> Snapshot:
        """Return the snapshot at `batch` (default: latest). Older snapshots need their `superseded` partitions."""
        return Snapshot(self, self._note(self.batches() if batch is None else batch))

    def read(self, table: Table) -> DataFrame:
        """Read the current contents of a table."""
        if table.key:
            return self.snapshot().read(table)
        pattern = f"{self.root}/batch-*/{table.name}"
        return (
            table.scan(self.spark, pattern)
            if files.glob_exists(self.spark, pattern)
            else table.scan(self.spark)
        )

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction for the next batch. It commits on success and leaves the tables unchanged on failure."""
        manifest = self._note(self.batches())
        manifest["batch"] += 1
        with files.staged(
            self.spark, self.folder(manifest["batch"])
        ) as staging_path, cleaned():
            yield Change(self, manifest, staging_path)
            files.write_note(
                self.spark, f"{staging_path}/{COMMIT_MARKER}", json.dumps(manifest)
            )

    def superseded(self) -> list[str]:
        """List the partition directories replaced by later batches, for retention cleanup."""
        latest_batch = self.batches()
        tables = self._note(latest_batch)["tables"]
        live_partitions = {
            (table, *location)
            for table, layout in tables.items()
            for location in layout["homes"]
            if location
        }
        return [
            f"{self.folder(batch)}/{table}/{name}"
            for table in tables
            for batch in range(1, latest_batch)
            for name in _list_partitions(self.spark, f"{self.folder(batch)}/{table}")
            if (table, batch, name) not in live_partitions
        ]

    def _note(self, batch: int) -> dict:
        if not batch:
            return {"batch": 0, "tables": {}, "remarks": {}}
        return json.loads(
            files.read_text(self.spark, f"{self.folder(batch)}/{COMMIT_MARKER}")
        )


class Change(Snapshot):
    """A batch transaction that writes each table at most once.

    It reads its own writes, which are not visible through `store` until commit.
    """

    def __init__(self, store: Store, manifest: dict, staging_path: str):
        super().__init__(store, manifest)
        self._draft = staging_path

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to a table without a key. Return the written rows so callers can avoid recomputing them."""
        df = table.conform(df)
        sorted_df = (
            df.sortWithinPartitions(table.date_column) if table.date_column else df
        )
        return write_table(sorted_df, f"{self._draft}/{table.name}")

    def replace(self, table: Table, df: DataFrame) -> None:
        """Upsert `df`, replacing all existing rows with matching keys."""
        self._revise(table, df, lambda _, incoming_df: incoming_df)

    def merge(
        self,
        table: Table,
        df: DataFrame,
        combine: _Transform,
        keep: str = "true",
        reach: _Transform | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Merge `df` with the existing rows for its keys, retaining results that satisfy the `keep` predicate.

        `combine` reduces rows by key and is first used to pre-aggregate the incoming batch. If it also combines rows
        across keys, `reach` must return every key the batch can affect. Return the rows for the affected keys before
        and after the merge.
        """
        return self._revise(
            table,
            combine(df),
            lambda old_df, new_df: combine(old_df.union(new_df)).filter(keep),
            reach,
        )

    def add_up(self, table: Table, deltas_df: DataFrame, keep: str = "true") -> None:
        """Merge `deltas_df` into the table by summing all non-key columns."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in deltas_df.columns
            if name not in table.key
        ]
        self.merge(
            table, deltas_df, lambda df: df.groupBy(*table.key).agg(*sum_exprs), keep
        )

    def _revise(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        reach: _Transform | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        layout = self.parts(table)
        checkpointer = IterationCheckpointer()
        partition_ids_expr = F.collect_set(layout.number(table))
        incoming_df = checkpointer.save(
            table.conform(df), touched=partition_ids_expr, rows=F.count("*")
        )
        keys_df, key_metrics = (
            materialize_with_metrics(reach(incoming_df), touched=partition_ids_expr)
            if reach
            else (incoming_df, checkpointer.figures)
        )
        keys_df = keys_df.select(*table.key)
        existing_df = self.read(table, key_metrics["touched"])
        if not key_metrics["touched"]:
            return existing_df, existing_df

        total_rows = layout.rows + checkpointer.figures["rows"]
        bytes_per_row = (
            layout.rows * layout.bytes_per_row + checkpointer.size()
        ) / total_rows
        target_rows = min(
            max(PARTITION_FRACTION * total_rows, MIN_PARTITION_ROWS),
            MAX_PARTITION_BYTES / bytes_per_row,
        )
        bounds, existing_count = _split_oversized_partitions(
            table,
            layout.cuts,
            existing_df,
            incoming_df,
            self.store.part_rows or target_rows,
        )

        matched_df = _filter_by_keys(existing_df, keys_df)
        merged_df = _filter_by_keys(existing_df, keys_df, "left_anti").union(
            table.conform(merge_fn(matched_df, incoming_df))
        )
        new_locations, written_count = self._write(
            table, merged_df.withColumn("part", PartitionLayout(bounds).number(table))
        )

        rewritten_ids = set(key_metrics["touched"])
        old_ids = (0, *(bisect_right(layout.cuts, bound) for bound in bounds))
        locations = [
            (
                new_locations.get(new_id)
                if old_id in rewritten_ids
                else layout.homes[old_id]
            )
            for new_id, old_id in enumerate(old_ids)
        ]
        self._tables[table.name] = asdict(
            PartitionLayout(
                bounds,
                locations,
                layout.rows + written_count - existing_count,
                bytes_per_row,
            )
        )
        metrics.record(
            f"{table.name}.rewritten_share", existing_count / max(1, layout.rows)
        )
        return matched_df, _filter_by_keys(self.read(table, new_locations), keys_df)

    def _write(
        self, table: Table, df: DataFrame
    ) -> tuple[dict[int, tuple[int, str]], int]:
        """Write `df` partitioned by ``part``. Return the non-empty partitions' locations and the row count."""
        folder = f"{self._draft}/{table.name}"
        observation = Observation()
        df.hint("rebalance", "part").observe(
            observation, F.count("*").alias("rows")
        ).write.parquet(folder, None, "part")
        names = _list_partitions(self.store.spark, folder)
        return {
            int(name.removeprefix("part=")): (self.batch, name) for name in names
        }, observation.get["rows"]

    def _folder(self, batch: int) -> str:
        return self._draft if batch == self.batch else self.store.folder(batch)


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    aliased_keys_df = keys_df.toDF(*(f"_{name}" for name in keys_df.columns))
    return df.join(
        aliased_keys_df,
        [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys_df.columns],
        how,
    )


def _split_oversized_partitions(
    table: Table,
    bounds: Sequence[int],
    existing_df: DataFrame,
    incoming_df: DataFrame,
    part_rows: float,
) -> tuple[list[int], int]:
    """Split oversized partitions based on a key sample. Return the updated boundaries and the existing row count."""
    sample_interval = max(1, int(part_rows / _SAMPLES_PER_PARTITION))
    sampled_value = F.when(
        F.pmod(lot(1, *table.key), F.lit(sample_interval)) == 0, table.places()
    )
    keys_df = existing_df.selectExpr(*table.key, "true AS _old").union(
        incoming_df.selectExpr(*table.key, "false")
    )
    counts = keys_df.select(sampled_value, "_old").toDF("place", "old").groupBy("place")
    counts = counts.agg(F.count_if("old"), F.count_if(~F.col("old"))).collect()

    sample = sorted(
        (value, sample_interval * max(n_old, n_new))
        for value, n_old, n_new in counts
        if value is not None
    )
    new_bounds = []
    for _, entries in groupby(sample, lambda entry: bisect_right(bounds, entry[0])):
        entries = list(entries)
        accumulated_rows = 0
        remaining_rows = sum(row_count for _, row_count in entries)
        for value, row_count in entries:
            if min(accumulated_rows, remaining_rows) >= part_rows:
                new_bounds.append(value)
                accumulated_rows = 0
            accumulated_rows = accumulated_rows + row_count
            remaining_rows = remaining_rows - row_count
    return sorted([*bounds, *new_bounds]), sum(n_old for _, n_old, _ in counts)


def _list_partitions(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in files.names(spark, folder) if name.startswith("part=")]
