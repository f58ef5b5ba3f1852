"""Intermediate tables in the shared folder, and Arrow column helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from codeloom.session import new_work_dir, read_table

__all__ = ["new_work_dir", "read_table", "stored"]


#: Rows that Python tasks get at once while a table is stored. Texts are long, and a batch of them
#: is held several times over on its way.
BATCH_ROWS = 2_500
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new folder on shared storage and read it back.

    The copy outlives lost executors, cuts the lineage, and has a known size, so a join with
    it is broadcast only when it fits under the session's broadcast threshold.
    """
    path, settings = new_work_dir(df.sparkSession, purpose), df.sparkSession.conf
    rows = settings.get(_BATCH_SETTING)
    settings.set(_BATCH_SETTING, str(min(int(rows), BATCH_ROWS) if int(rows) > 0 else BATCH_ROWS))
    try:
        df.write.parquet(path)
    finally:
        settings.set(_BATCH_SETTING, rows)
    return df.sparkSession.read.schema(df.schema).parquet(path)
