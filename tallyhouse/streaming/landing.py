"""Landing zones for streams whose input batches must arrive atomically."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.sources import files
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.tables import read_validated_stream


class LandingZone:
    """A directory where a producer writes loads of one table, each in its own subdirectory.

    A load is written under a hidden name and then renamed, so on a file system with atomic
    renames a micro-batch never contains a partial load, however many files it has.
    """

    def __init__(self, spark: SparkSession, path: str, table: str):
        self._spark = spark
        self._folder = path
        self._schema = SCHEMAS[table]
        files.make_folder(spark, path)

    def deliver(self, df: DataFrame) -> None:
        """Publish ``df`` to the stream atomically."""
        dir_name = uuid4().hex
        df.write.parquet(f"{self._folder}/_{dir_name}")
        files.move(
            self._spark, f"{self._folder}/_{dir_name}", f"{self._folder}/{dir_name}"
        )

    def stream(self) -> DataFrame:
        """Read the loads as a stream. No rate limit is set, since it could split a load."""
        return read_validated_stream(
            self._spark, self._folder, self._schema, recursiveFileLookup=True
        )


def split_backfill_batches(
    archive_df: DataFrame, load_id_col: str, count: int = 2
) -> list[DataFrame]:
    """Split an archive into at most ``count`` backfill batches of complete loads, oldest first.

    The range of ``load_id_col`` is divided evenly between the batches. An empty archive
    returns one empty batch.
    """
    min_id, max_id = archive_df.agg(F.min(load_id_col), F.max(load_id_col)).first()
    if min_id is None:
        return [archive_df]
    step = (max_id - min_id) // count + 1
    starts = range(min_id, max_id + 1, step)
    return [
        archive_df.filter(
            col(load_id_col).between(start, min(start + step - 1, max_id))
        )
        for start in starts
    ]
