"""The streaming SCD Type 2 equipment dimension. Snapshot rows may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultmart import schemas
from faultmart.operators.histories import rebuild_history
from faultmart.sources.scratch import materialize
from faultmart.streaming.base import MergingTable


class LiveDimension(MergingTable):
    """Rebuilds the history of each id in a batch; a late row splits the version it falls in.

    Only new or changed versions are upserted. They keep their source row's `run_date` as a
    tiebreaker against rows that arrive later.
    """

    name = "live_dim_equipment"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("equipment_id IS NOT NULL")

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        ids_df = materialize(batch_df.select("equipment_id").distinct())
        # The semi join is pushed down through the view, so only these ids' versions are shuffled.
        existing_df = materialize(
            super().read().join(ids_df, "equipment_id", "left_semi")
        )
        rebuilt_df = rebuild_history(existing_df, batch_df)
        changed_df = rebuilt_df.exceptAll(existing_df.select(rebuilt_df.columns))
        return changed_df.withColumn("revision", F.lit(batch_id))

    def read(self) -> DataFrame:
        return super().read().select(schemas.DIMENSION.names)
