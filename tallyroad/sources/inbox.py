"""File stream sources for input tables, and replay of static tables as file streams."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lpad, percentile_approx

from tallyroad.functions.dates import periods_since_epoch
from tallyroad.sources import files
from tallyroad.sources.schemas import INPUT_COLUMNS, to_ddl
from tallyroad.sources.scratch import create_scratch_dir


def read_file_stream(
    spark: SparkSession, folder: str, name: str, **options: str
) -> DataFrame:
    """Stream an input table's Parquet files as they arrive in ``folder`` or its subdirectories."""
    reader = spark.readStream.schema(to_ddl(INPUT_COLUMNS[name])).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(folder)


class TableReplay:
    """Replay a table as a file stream in similarly sized batches, ordered by an arrival time column.

    Rows with the same arrival time go in the same batch. Each batch is a directory of any
    number of files, written and read in parallel.
    """

    def __init__(
        self, rows: DataFrame, name: str, arrival_col: str, deliveries: int = 3
    ):
        self._spark = rows.sparkSession
        self._outbox = f"{create_scratch_dir(self._spark, 'outbox')}/rows"
        self._inbox = create_scratch_dir(self._spark, "inbox")

        epoch_seconds = periods_since_epoch(arrival_col, timedelta(seconds=1))
        percentiles = [n / deliveries for n in range(1, deliveries + 1)]
        (boundaries,) = rows.agg(
            percentile_approx(epoch_seconds, percentiles, 100)
        ).first()
        batch_id = sum(
            (
                (epoch_seconds > boundary).cast("int")
                for boundary in (boundaries or [])[:-1]
            ),
            lit(0),
        )
        batched_rows = rows.withColumn(
            "delivery", lpad(batch_id.cast("string"), 6, "0")
        )
        batched_rows.write.partitionBy("delivery").parquet(self._outbox)

        self._waiting = files.list_names(self._spark, self._outbox, "delivery=")
        self.stream = read_file_stream(self._spark, self._inbox, name)

    def deliver(self) -> bool:
        """Move the next batch into the stream's source directory. Return False if there is no pending batch."""
        if not self._waiting:
            return False
        partition_dir = self._waiting.pop(0)
        files.move(
            self._spark,
            f"{self._outbox}/{partition_dir}",
            f"{self._inbox}/{partition_dir.removeprefix('delivery=')}",
        )
        return True
