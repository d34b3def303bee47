"""Data quality metrics for delivered lines with the schema (source, verdict, line_id, delivered_at, text)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import clock


def count_by_verdict(lines: DataFrame) -> DataFrame:
    """Return the line count, distinct text count and minimum line id per source and verdict."""
    return lines.groupBy("source", "verdict").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("text").alias("distinct_lines"),
        F.min("line_id").alias("first_line_id"),
    )


def count_by_date(lines: DataFrame) -> DataFrame:
    """Count total lines, malformed lines and well-formed duplicates of earlier lines per source and delivery date."""
    text_counts = lines.groupBy(
        "source",
        F.expr("IF(verdict = 'ok', text, NULL) AS text"),
        clock.date_of("delivered_at").alias("delivery_date"),
    ).count()
    first_delivery_date = F.min("delivery_date").over(
        Window.partitionBy("source", "text")
    )
    return (
        text_counts.withColumn(
            "originals", (F.col("delivery_date") == first_delivery_date).cast("int")
        )
        .groupBy("source", "delivery_date")
        .agg(
            F.sum("count").alias("line_count"),
            F.expr("sum(IF(text IS NULL, count, 0)) AS malformed"),
            F.expr("sum(IF(text IS NULL, 0, count - originals)) AS resent"),
        )
    )
