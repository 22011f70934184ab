"""Written intermediate tables: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from replaywatch.session import job_folder

# While a table is written: shuffle files go once they are read, and Python workers get few texts at a time.
_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return the stored table.

    The shuffle files of the write are released once it is done, so a job of
    several stored steps needs disk for its largest step, not for all of them.
    """
    spark = df.sparkSession
    folder = job_folder(spark, name)
    before = {name: spark.conf.get(name, None) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(folder)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(folder)
