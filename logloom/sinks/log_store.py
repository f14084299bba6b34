"""A dated log store that is loaded one arrival day at a time.

The store holds each distinct record once.  It is partitioned by the record's date and,
below that, by the day it arrived, so a load replaces only the folders of its own day:
late records join their own date without anything else being read or written.  Since copies
of a record agree in every column, arrival time included, they always meet in one folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from logloom.functions.columns import record_digest, utc_date
from logloom.functions.storage import path_exists

PARTITIONS = ["date", "loaded_on"]


class LogStore:
    """Log records under `path`; `loads` beside them names the days whose load is complete."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._records = os.path.join(path, "records")
        self._loads = os.path.join(path, "loads")

    def last_day(self) -> dt.date | None:
        """The latest arrival day that was loaded completely."""
        if not path_exists(self._spark, self._loads):
            return None
        return self._spark.read.schema("day date").parquet(self._loads).agg(F.max("day")).first()[0]

    def read(self, columns: StructType) -> DataFrame:
        """The stored records with the given `columns`, `date` and `loaded_on` (the arrival day)."""
        schema = StructType([*columns.fields, *[StructField(p, DateType()) for p in PARTITIONS]])
        if not path_exists(self._spark, self._records):
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).parquet(self._records)

    def load_day(self, logs: DataFrame, day: dt.date) -> None:
        """Add the records of `logs` that arrived on `day` (UTC) to those stored for that day.

        Records equal in all but `record_id` are stored once, under the smallest one, so a
        day may be loaded again, or in parts."""
        arrived = logs.where(utc_date("observed_ts") == F.lit(day))
        arrived = arrived.withColumns({"date": utc_date(F.coalesce("ts", "observed_ts")), "loaded_on": F.lit(day)})
        both = arrived.unionByName(self.read(logs.schema).where(F.col("loaded_on") == F.lit(day)))
        copies = Window.partitionBy("date", "_digest").orderBy("record_id")
        numbered = both.withColumn("_digest", record_digest(logs.schema, but="record_id")).withColumn("_copy", F.row_number().over(copies))
        once = numbered.where("_copy = 1").drop("_digest", "_copy").hint("rebalance", "date")
        once.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(self._records)
        done = self._spark.range(1).select(F.lit(day).alias("day"))
        done.coalesce(1).write.mode("append").parquet(self._loads)

    def load_new_days(self, logs: DataFrame) -> None:
        """Load every arrival day from the last one loaded on, oldest first.  That day itself is
        loaded again, because more of its records may have arrived since."""
        last = self.last_day()
        arrivals = logs.select(utc_date("observed_ts").alias("day"))
        if last is not None:
            arrivals = arrivals.where(F.col("day") >= F.lit(last))
        for row in arrivals.distinct().orderBy("day").collect():  # one row a day
            self.load_day(logs, row["day"])
