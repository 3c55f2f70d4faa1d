"""Upserts on plain Parquet directories, with a cost that scales with batch size rather than table size.

A table is partitioned by key. As in an LSM tree, each partition is a short stack of layers, with the
oldest and largest as the base, and a key's row in the highest layer takes precedence. An upsert adds one
layer to each affected partition and compacts it with the layers below that are not much larger. A row is
therefore rewritten only a logarithmic number of times, and a base layer only once the accumulated
changes are comparable to it in size.

Each level alternates between two directories (slots). A write goes to the inactive slot and is committed
once the manifest references it. An interrupted write therefore leaves the previous version intact, and
storage does not grow with the number of versions. A table supports one writer at a time, and a read stays
valid until the second subsequent write. Reopen a table to see commits made by another writer.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_first,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from beatbook.core.folders import join_path, glob_paths, read_file, write_file
from beatbook.core.frames import create_local_df, stage_to_disk

# An existing layer is compacted into a new one if it has at most this many times as many rows.
LAYER_RATIO = 4


@dataclass(frozen=True)
class Partitioning:
    """Assigns keys to ``parts`` partitions, by hash or in ranges of ``ids_per_run`` consecutive integers.

    With ranges, a batch of recent ids touches few partitions. A table's partitioning is fixed at creation.
    """

    parts: int = 1
    ids_per_run: int | None = None

    def part(self, keys: Sequence[str]) -> Column:
        bucket = (
            expr(f"`{keys[0]}` div {self.ids_per_run}")
            if self.ids_per_run
            else xxhash64(*keys)
        )
        return pmod(bucket, self.parts).cast("int").alias("part")


class Layer(NamedTuple):
    """Metadata for one layer. Level h uses slots 2h and 2h + 1; ``version`` is the table version that wrote it."""

    part: int
    slot: int
    rows: int
    version: int


class KeyedTable:
    """A table with one row per key. Upserting a row that fails the ``keep`` predicate deletes it. Keys may be null."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        keep: Column | None = None,
        partitioning: Partitioning = Partitioning(),
    ):
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._spark = spark
        self._location = location
        self._schema = schema
        self._keep = lit(True) if keep is None else keep
        self._version = None
        self._partitioning = partitioning
        self._layers = []
        if manifest := _read_latest_manifest(spark, location):
            self._version = manifest["version"]
            self._partitioning = Partitioning(**manifest["partitioning"])
            self._layers = [Layer(*layer) for layer in manifest["layers"]]
        self._manifest_no = manifest["number"] if manifest else 0

    def is_loaded(self) -> bool:
        """Return whether the table has a committed version."""
        return self._version is not None

    def version(self) -> int:
        """Return the version of the latest upsert, or 0 if there has been none."""
        return self._version or 0

    def load(self, df: DataFrame) -> None:
        """Write the initial load as version 0. No-op if the table is already loaded."""
        if not self.is_loaded():
            self._write(self._stamped(df, 0).withColumn("slot", lit(0)), "static")
            row_counts = (
                self._reader()
                .parquet(join_path(self._location, "rows"))
                .groupBy("part")
                .count()
                .collect()
            )
            self._commit([Layer(part, 0, count, 0) for part, count in row_counts], 0)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df`` (one row per key) as ``version``, by default the next one. Replaying the latest version is a no-op."""
        version = self.version() + 1 if version is None else version
        if version < self.version():
            raise ValueError(
                f"{self._location} is at version {self._version}, not {version}; is its checkpoint new?"
            )
        if version == self._version:
            return
        changes_df = stage_to_disk(self._stamped(df, version))
        retained_layers, layers_to_compact, new_layers = self._plan(
            dict(changes_df.groupBy("part").count().collect()), version
        )
        if layers_to_compact:
            changes_df = self._highest(
                self._scan(layers_to_compact).unionByName(
                    changes_df, allowMissingColumns=True
                )
            ).drop("slot")
        if new_layers:
            slots_df = create_local_df(
                self._spark, [layer[:2] for layer in new_layers], "part int, slot int"
            )
            # Tombstones are only needed above the base layer. Keep this version's too, so no layer ends up empty.
            should_write = (
                self._keep | (col("slot") > 1) | (col("written_by") == version)
            )
            self._write(
                changes_df.join(broadcast(slots_df), "part")
                .filter(should_write)
                .hint("rebalance", "part"),
                "dynamic",
            )
        if layers_to_compact:
            row_counts = dict(self._scan(new_layers).groupBy("part").count().collect())
            new_layers = [
                layer._replace(rows=row_counts[layer.part]) for layer in new_layers
            ]
        self._commit(retained_layers + new_layers, version)

    def add(self, increments_df: DataFrame, count_col: str, version: int) -> None:
        """Add each key's ``count_col`` in ``increments_df`` to its stored count and upsert the totals."""
        changes_df = stage_to_disk(increments_df.filter(col(count_col) != 0))
        totals_df = (
            self.read_keys(changes_df)
            .unionByName(changes_df)
            .groupBy(*self.keys)
            .agg(F.sum(count_col).alias(count_col))
        )
        self.upsert(totals_df, version)

    def read(self) -> DataFrame:
        """Return the current snapshot. Single-layer partitions are read directly, without a join."""
        delta_layers = [layer for layer in self._layers if layer.slot > 1]
        parts_with_deltas = {layer.part for layer in delta_layers}
        df = self._scan(
            layer for layer in self._layers if layer.part not in parts_with_deltas
        )
        if delta_layers:
            delta_df = self._scan(delta_layers)
            base_df = self._scan(
                layer
                for layer in self._layers
                if layer.part in parts_with_deltas and layer.slot <= 1
            )
            df = df.union(self._by_key(base_df, delta_df, "left_anti")).union(
                self._highest(delta_df)
            )
        return df.filter(self._keep).select(self.columns)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, scanning only their partitions."""
        if not self._layers:
            return self.read()
        parts = {
            row.part
            for row in keys_df.select(self._partitioning.part(self.keys))
            .distinct()
            .collect()
        }
        df = self._scan(layer for layer in self._layers if layer.part in parts)
        return (
            self._highest(self._by_key(df, keys_df, "left_semi"))
            .filter(self._keep)
            .select(self.columns)
        )

    def latest_changes(self) -> DataFrame:
        """Return the rows written by the latest version."""
        layers = (layer for layer in self._layers if layer.version == self._version)
        return (
            self._scan(layers)
            .filter(col("written_by") == self.version())
            .select(self.columns)
        )

    def _plan(
        self, incoming_counts: dict[int, int], version: int
    ) -> tuple[list[Layer], list[Layer], list[Layer]]:
        """Return the layers to retain, compact and create, given the incoming row count per partition."""
        retained_layers = []
        layers_to_compact = []
        new_layers = {
            part: Layer(part, 0, count, version)
            for part, count in incoming_counts.items()
        }
        pending_parts = set(new_layers)
        for layer in sorted(self._layers, reverse=True):
            new_layer = new_layers[layer.part] if layer.part in pending_parts else None
            if new_layer and layer.rows <= LAYER_RATIO * new_layer.rows:
                layers_to_compact.append(layer)
                new_layers[layer.part] = new_layer._replace(
                    slot=layer.slot ^ 1, rows=new_layer.rows + layer.rows
                )
                continue
            retained_layers.append(layer)
            if new_layer:
                new_layers[layer.part] = new_layer._replace(
                    slot=max(new_layer.slot, (layer.slot | 1) + 1)
                )
                pending_parts.remove(layer.part)
        return retained_layers, layers_to_compact, list(new_layers.values())

    def _highest(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row from the highest layer. Rows with a null slot take precedence."""
        layer_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc_nulls_first("slot"))
        )
        return (
            df.withColumn("_depth", layer_rank)
            .filter(col("_depth") == 1)
            .drop("_depth")
        )

    def _by_key(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        join_key = struct(*self.keys)
        return left_df.join(
            right_df.select(join_key.alias("_key")), join_key == col("_key"), how
        )

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        written_by = lit(version).cast("bigint").alias("written_by")
        return df.select(*self.columns, written_by, self._partitioning.part(self.keys))

    def _scan(self, layers: Iterable[Layer]) -> DataFrame:
        paths = [
            join_path(
                self._location, "rows", f"part={layer.part}", f"slot={layer.slot}"
            )
            for layer in layers
        ]
        return (
            self._reader().parquet(*paths)
            if paths
            else create_local_df(self._spark, [], self._stored_schema())
        )

    def _reader(self) -> DataFrameReader:
        return self._spark.read.schema(self._stored_schema()).option(
            "basePath", join_path(self._location, "rows")
        )

    def _stored_schema(self) -> str:
        return f"{self._schema}, written_by bigint, part int, slot int"

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy("part", "slot").parquet(join_path(self._location, "rows"))

    def _commit(self, layers: list[Layer], version: int) -> None:
        manifest_no = self._manifest_no + 1
        manifest = {
            "number": manifest_no,
            "version": version,
            "partitioning": vars(self._partitioning),
            "layers": layers,
        }
        write_file(
            self._spark,
            join_path(self._location, f"manifest-{manifest_no % 2}.json"),
            json.dumps(manifest) + "\n",
        )
        self._manifest_no, self._version, self._layers = manifest_no, version, layers


def _read_latest_manifest(spark: SparkSession, location: str) -> dict | None:
    """Return the newer of the two alternating manifests, if any. Files without a trailing newline are ignored as truncated."""
    contents = [
        read_file(spark, path)
        for path in glob_paths(spark, location, "manifest-?.json")
    ]
    manifests = [json.loads(text) for text in contents if text.endswith("\n")]
    return max(manifests, key=lambda manifest: manifest["number"], default=None)
