"""Versioned, append-only tables on plain Parquet directories.

Each write goes to its own directory and becomes visible once its commit marker exists. An interrupted
write therefore leaves the previous version readable, and committed data is never rewritten. Writing
the latest version again is a no-op, which makes replays idempotent.

A table supports one writer at a time. An instance lists the versions once and then tracks its own writes,
so the cost per batch stays constant however long a stream runs. Reopen a table to see commits made by
another writer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook.core.folders import join_path, glob_paths, write_file
from beatbook.core.frames import create_local_df

COMMIT_MARKER = "_COMMITTED"


class AppendOnlyTable:
    """An append-only table stored as numbered ``versions``."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.columns = StructType.fromDDL(schema).names
        self._spark = spark
        self._location = location
        self._schema = schema
        markers = glob_paths(spark, location, f"version=*/{COMMIT_MARKER}")
        self.versions = sorted(
            int(marker.split("/")[-2].removeprefix("version=")) for marker in markers
        )

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df`` as ``version``. Replaying the latest version is a no-op."""
        latest_version = self.versions[-1] if self.versions else -1
        if version < latest_version:
            raise ValueError(
                f"{self._location} is at version {latest_version}, not {version}; was its checkpoint replaced?"
            )
        if version > latest_version:
            df.select(self.columns).write.mode("overwrite").parquet(
                self._folder(version)
            )
            write_file(self._spark, join_path(self._folder(version), COMMIT_MARKER))
            self.versions.append(version)

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self.read_versions(self.versions).drop("version")

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Return the rows of the given committed versions, with a ``version`` column."""
        schema = f"{self._schema}, version bigint"
        if not versions:
            return create_local_df(self._spark, [], schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._location)
            .parquet(*map(self._folder, versions))
        )

    def _folder(self, version: int) -> str:
        return join_path(self._location, f"version={version}")
