"""Write parsed lines and quarantine malformed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.storage import files
from tallyline.storage.scratch import write_table

# Partition directories created by each load.
RECORDS = "table=records"
QUARANTINE = "table=quarantine"


def write_with_quarantine(
    parsed_df: DataFrame, folder: str, *, keep_line: bool = False
) -> DataFrame:
    """Write valid rows to `RECORDS` and malformed rows, with a ``reason``, to `QUARANTINE`. Return the valid rows.

    A single partitioned write avoids parsing the feed twice. Valid rows retain the raw line only if `keep_line` is set.
    """
    spark = parsed_df.sparkSession
    df = parsed_df.withColumnRenamed("defect", "reason")
    if not keep_line:
        df = df.withColumn("line", F.expr("IF(reason IS NULL, NULL, line)"))
    partition_col = F.expr("IF(reason IS NULL, 'records', 'quarantine')")
    df.withColumn("table", partition_col).write.partitionBy("table").parquet(
        folder, mode="errorifexists"
    )
    for missing_partition in {RECORDS, QUARANTINE} - set(files.names(spark, folder)):
        write_table(df.limit(0), f"{folder}/{missing_partition}")
    valid_df = (
        spark.read.schema(df.schema).parquet(f"{folder}/{RECORDS}").drop("reason")
    )
    return valid_df if keep_line else valid_df.drop("line")
