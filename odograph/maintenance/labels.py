"""Storage for travel diary labels, including the updates, inserts and deletes that users submit later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.sources.cleaning import LABEL_COLUMNS
from odograph.sources.tables import SCHEMAS
from odograph.storage.stored_table import BatchId, StoredTable

EDIT_KINDS = ("upsert", "delete")


class DiaryStore:
    """Stores the latest edit per label. Deletes are kept as tombstones so that an older edit cannot undo them."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, SCHEMAS["label_edits"], ["label_id"])

    def load(self, batch_id: BatchId, labels: DataFrame) -> None:
        """Load the original labels, including invalid ones, as upserts that predate all other edits."""
        self.apply(batch_id, labels.selectExpr(*LABEL_COLUMNS, "'upsert' AS edit_kind"))

    def apply(self, batch_id: BatchId, edits: DataFrame) -> None:
        """Merge a batch of edits, keeping the latest ``edited_at`` per label. The largest ``edit_id`` breaks ties."""
        valid_edits = edits.where(F.col("edit_kind").isin(*EDIT_KINDS))
        existing = self.table.read().join(
            valid_edits.select("label_id").distinct(), "label_id", "left_semi"
        )
        latest_edit = F.max(
            F.struct("edited_at", "edit_id", "edit_kind", *LABEL_COLUMNS)
        )
        versions = existing.unionByName(valid_edits, allowMissingColumns=True)
        self.table.merge(
            batch_id,
            versions.groupBy("label_id")
            .agg(latest_edit.alias("edit"))
            .select("edit.*"),
        )

    def labels(self) -> DataFrame:
        """Return the non-deleted labels, each with the ``edit_id`` of its latest edit, if any."""
        return (
            self.table.read()
            .where("edit_kind = 'upsert'")
            .select(*LABEL_COLUMNS, "edit_id")
        )
