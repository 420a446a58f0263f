"""Streaming job that incrementally updates a cross-section grid as samples arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from limbwise.functions.axes import ALTITUDE_2KM, LONGITUDE, Axis
from limbwise.functions.moments import aggregate_statistics
from limbwise.operators.binning import assign_bins
from limbwise.operators.grids import CELL_KEY
from limbwise.operators.selection import clean_measures, all_not_null
from limbwise.storage.outputs import publish
from limbwise.streaming.job import StreamJob


class LiveGrid(StreamJob):
    """Overwrites the ``grid`` table after each micro-batch. State holds one aggregate per cell."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        x: Axis = LONGITUDE,
        y: Axis = ALTITUDE_2KM,
    ) -> None:
        super().__init__(spark, output)
        self._x, self._y = x, y

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.output}/grid")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        binned = assign_bins(
            clean_measures(stream).filter(all_not_null("temp")),
            x_bin=self._x,
            y_bin=self._y,
        )
        cells = binned.groupBy(*CELL_KEY).agg(*aggregate_statistics())
        return cells.writeStream.outputMode("complete").foreachBatch(self._publish)

    def _publish(self, cells: DataFrame, _batch_id: int) -> None:
        # Don't skip replayed batches: the write is idempotent, and running it commits the state.
        publish(cells, f"{self.output}/grid")
