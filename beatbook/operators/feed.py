"""Change data capture (CDC) for the records system's feed of new, amended and withdrawn incidents.

An incident's latest message determines its state, regardless of arrival order. Withdrawn incidents
are kept as tombstones, so a late-arriving older message cannot restore them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, when
from pyspark.sql.types import StructType

from beatbook.core.folders import join_path
from beatbook.core.frames import create_local_df, stage_to_disk, deduplicate_stream
from beatbook.core.ranking import top_n_per_group
from beatbook.sources.keyed import KeyedTable, Partitioning
from beatbook.sources.tables import INCIDENT_FIELDS, get_schema

# IDs are assigned in load order, so a batch's incidents mostly fall within a few ID ranges.
STATE_TABLE_PARTITIONS = 4096
IDS_PER_RANGE = 1 << 22


def is_active() -> Column:
    """Return whether a state row is an active incident rather than a tombstone."""
    return ~col("kind").eqNullSafe("void")


def new_reports(feed: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` from "open" messages, deduplicated by ``message_id`` however late duplicates arrive."""
    return deduplicate_stream(
        feed.filter(col("kind") == "open").select("message_id", *columns),
        ["message_id"],
    )


def latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each incident."""
    return top_n_per_group(
        feed, ["incident_id"], [desc("sent_at"), desc("message_id")], 1, "age"
    ).drop("age")


def merge_feed(incidents: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply ``feed`` to ``incidents`` without persisting the result. ``is_new`` marks inserted incidents."""
    existing = incidents.withColumn("is_new", lit(False))
    latest = latest_messages(feed)
    upserts = latest.filter(is_active()).join(
        existing.select("incident_id", "is_new"), "incident_id", "left"
    )
    return existing.join(latest, "incident_id", "left_anti").union(
        upserts.fillna(True, "is_new").select(existing.columns)
    )


class IncidentStateTable:
    """Persists the ``fields`` of each incident along with its latest message.

    With ``keep_before``, each row also stores its previous field values, or null if the incident was not active.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        fields: Sequence[str] = INCIDENT_FIELDS,
        keep_before: bool = False,
        partitioning: Partitioning = Partitioning(
            STATE_TABLE_PARTITIONS, IDS_PER_RANGE
        ),
    ):
        self.fields = list(fields)
        self._schema = get_schema(
            "incident_feed", ["message_id", "incident_id", "kind", "sent_at", *fields]
        )
        if keep_before:
            self._schema += f", before struct<{get_schema('incident_feed', fields)}>"
        self.table = KeyedTable(
            spark, location, self._schema, ["incident_id"], partitioning=partitioning
        )

    def load(self, incidents: DataFrame) -> None:
        """Initialize the table from stored incidents, which any message overrides. No-op if already loaded."""
        empty_df = create_local_df(incidents.sparkSession, [], self._schema)
        self.table.load(empty_df.unionByName(incidents, allowMissingColumns=True))

    def merge(self, feed: DataFrame) -> None:
        """Upsert each incident's latest message in ``feed`` if it is newer than the stored one.

        Only the partitions that contain the feed's incidents are read, and only once.
        """
        latest = stage_to_disk(
            latest_messages(
                feed.select(
                    "message_id", "incident_id", "kind", "sent_at", *self.fields
                )
            )
        )
        sequence_key = struct("sent_at", "message_id")
        existing = self.table.read_keys(latest).select(
            "incident_id",
            sequence_key.alias("decided_by"),
            when(is_active(), struct(*self.fields)).alias("before"),
        )
        is_newer = col("decided_by").isNull() | (sequence_key > col("decided_by"))
        self.table.upsert(latest.join(existing, "incident_id", "left").filter(is_newer))

    def incidents(self) -> DataFrame:
        """Return the active incidents with their latest ``message_id``, which is null if they have no message."""
        return (
            self.table.read()
            .filter(is_active())
            .select("incident_id", *self.fields, "message_id")
        )

    def latest_moves(self) -> DataFrame:
        """Return the latest version's deltas: new field values with ``weight`` 1 and previous values with -1."""
        after_image = when(is_active(), struct(*self.fields)).alias("after")
        changes = self.table.latest_changes().select(after_image, "before")
        deltas = changes.selectExpr(
            "stack(2, after, 1, before, -1) AS (fields, weight)"
        )
        return deltas.filter(col("fields").isNotNull()).select("fields.*", "weight")


class FeedCounts:
    """Persisted counts of active incidents, updated incrementally from each feed batch.

    ``count_fn`` takes the incidents' ``fields`` and sums their ``weight`` by the keys in ``key_schema``.
    A changed incident contributes -1 for its old state and +1 for its new one, avoiding a full recount.

    The counts record the state table version that they reflect. If a run stops between the two
    writes, the next run applies the pending deltas before continuing.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        fields: Sequence[str],
        key_schema: str,
        count_fn: Callable[[DataFrame], DataFrame],
        parts: int = STATE_TABLE_PARTITIONS,
    ):
        keys = StructType.fromDDL(key_schema).names
        schema = f"{key_schema}, incidents bigint"
        self.counts = KeyedTable(
            spark,
            join_path(base_path, "counts"),
            schema,
            keys,
            keep=col("incidents") > 0,
        )
        self.states = IncidentStateTable(
            spark,
            join_path(base_path, "states"),
            fields,
            True,
            Partitioning(parts, IDS_PER_RANGE),
        )
        self._count = count_fn

    def load(self, incidents: DataFrame) -> None:
        """Initialize the states and counts from stored incidents. If already loaded, ``incidents`` is not read."""
        self.states.load(incidents)
        if not self.counts.is_loaded():
            self.counts.load(self._count(self.states.latest_moves()))

    def apply(self, feed: DataFrame) -> None:
        """Merge a feed batch and update the counts."""
        self._catch_up()
        self.states.merge(feed)
        self._catch_up()

    def _catch_up(self) -> None:
        if self.counts.version() < self.states.table.version():
            self.counts.add(
                self._count(self.states.latest_moves()),
                "incidents",
                self.states.table.version(),
            )
