"""A readings table whose set of active files is defined by commit manifests."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from motionlake.functions.json_text import is_blank
from motionlake.operators.codec import decode
from motionlake.operators.ordering import with_rank
from motionlake.schema import READING_SCHEMA
from motionlake.storage.scratch import materialize
from motionlake.storage.tables import AppendTable

_MANIFEST_ORDER = ["written_at", "manifest_name"]
_CHANGE_SCHEMA = "written_at timestamp, manifest_name string, file_name string, change int, load long"


class CommittedReadings:
    """Applies manifests in ``written_at`` and name order. Within one, removals take precedence.

    A sync first stages the readings of added files, which are not yet visible to readers. It then
    atomically appends to the change log: +1 per added file, -1 per removed file, and a marker row
    with no file name per applied manifest. Readers therefore never see a partial commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        load_fields = (
            StructType.fromDDL("load long, file_name string").fields
            + READING_SCHEMA.fields
        )
        self._loads = AppendTable(spark, f"{path}/loads", StructType(load_fields))
        self._changes = AppendTable(
            spark, f"{path}/changes", StructType.fromDDL(_CHANGE_SCHEMA)
        )

    def read(self) -> DataFrame:
        """Return the readings of the currently active files, each with its ``file_name``."""
        return (
            self._loads.read()
            .join(self._held(), ["file_name", "load"], "semi")
            .drop("load")
        )

    def sync(self, manifests: DataFrame, lines: DataFrame) -> None:
        """Apply the manifests that are newer than the last one applied."""
        last_applied_df = self._changes.read().agg(
            F.max(struct(*_MANIFEST_ORDER)).alias("last")
        )
        last_applied = last_applied_df.scalar()
        pending = manifests.filter(
            last_applied.isNull() | (struct(*_MANIFEST_ORDER) > last_applied)
        )
        load_version = self._loads.next_version()
        changes = materialize(self._changes_by(pending, load_version), "changes")
        if changes.isEmpty():
            return
        added_files = changes.filter(
            "change = 1 AND NOT file_name RLIKE '^[_.]'"
        ).select("file_name")
        non_blank_lines = lines.join(added_files, "file_name", "semi").filter(
            ~is_blank("line_text")
        )
        readings = decode(non_blank_lines, "line_text").withColumn(
            "load", lit(load_version).cast("long")
        )
        self._loads.append(readings.select(*self._loads.schema.names), load_version)
        self._changes.append(changes, self._changes.next_version())

    def history(self) -> DataFrame:
        """Count added, removed and total readings per manifest and label present before or after it."""
        changes = self._changes.read()
        manifests = with_rank(
            changes.select(*_MANIFEST_ORDER).distinct(), _MANIFEST_ORDER, "place"
        )
        counts = self._loads.read().groupBy("file_name", "load", "gt").count()
        deltas = (
            changes.join(counts, ["file_name", "load"])
            .join(manifests.select("manifest_name", "place"), "manifest_name")
            .groupBy("gt", "place")
            .agg(
                _sum_change_counts(1).alias("added_count"),
                _sum_change_counts(-1).alias("removed_count"),
            )
        )
        label_window = Window.partitionBy("gt").orderBy("place")
        running_total = F.sum(col("added_count") - col("removed_count")).over(
            label_window
        )
        last_unchanged_rank = coalesce(
            lead("place").over(label_window) - 1, lit(manifests.count())
        )
        end_rank = when(running_total > 0, last_unchanged_rank).otherwise(col("place"))
        delta_columns = ["added_count", "removed_count"]
        return (
            deltas.withColumns(
                {
                    "reading_count": running_total,
                    "until": end_rank,
                    "since": col("place"),
                }
            )
            .withColumn("place", explode(sequence("since", "until")))
            .withColumns(
                {name: expr(f"if(place = since, {name}, 0)") for name in delta_columns}
            )
            .join(manifests, "place")
            .select("manifest_name", "gt", *delta_columns, "reading_count")
        )

    def _held(self) -> DataFrame:
        changes_by_file = self._changes.read().groupBy("file_name")
        totals = changes_by_file.agg(
            F.sum("change").alias("held"), F.max("load").alias("load")
        )
        return totals.filter("held > 0").drop("held")

    def _changes_by(self, manifests: DataFrame, load_version: int) -> DataFrame:
        added_files, removed_files = (
            manifests.select(
                *_MANIFEST_ORDER,
                explode(column).alias("file_name"),
                is_active.alias("held"),
            )
            for column, is_active in (
                ("added_files", lit(1)),
                ("removed_files", lit(0)),
            )
        )
        file_actions = added_files.unionByName(removed_files).filter(
            "file_name IS NOT NULL"
        )
        file_window = Window.partitionBy("file_name").orderBy(*_MANIFEST_ORDER)
        was_active = coalesce(
            lag("held").over(file_window), col("load").isNotNull().cast("int")
        )
        # A removal refers to the stored load, unless the file was added earlier in this sync.
        added_in_sync = F.max("change").over(file_window) == 1
        changes = (
            file_actions.groupBy(*_MANIFEST_ORDER, "file_name")
            .agg(F.min("held").alias("held"))
            .join(self._held(), "file_name", "left")
            .withColumn("change", col("held") - was_active)
            .filter("change != 0")
            .withColumn(
                "load", when(added_in_sync, load_version).otherwise(col("load"))
            )
        )
        changes_with_markers = changes.unionByName(
            manifests.select(*_MANIFEST_ORDER), allowMissingColumns=True
        )
        return changes_with_markers.select(*self._changes.schema.names)


def _sum_change_counts(change: int) -> Column:
    return F.sum(when(col("change") == change, col("count")).otherwise(0))
