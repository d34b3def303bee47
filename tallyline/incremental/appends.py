"""Deduplicate a batch against previously appended rows, pruning reads to the relevant dates."""

from pyspark.sql import DataFrame

from tallyline.storage.scratch import materialize
from tallyline.storage.tables import Change, Table

# If a batch covers more dates than this, the table is scanned without a date filter.
MAX_DATES_IN_FILTER = 5_000


def append_new_rows(
    change: Change, table: Table, df: DataFrame, identity: str
) -> DataFrame:
    """Append and return the distinct rows whose `identity` key is not yet in the table.

    Rows with the same key must be equal in all of the table's columns, so duplicates always share a date.
    """
    deduplicated = materialize(table.conform(df).distinct())
    existing_keys = read_batch_dates(change, table, deduplicated).select(identity)
    return change.append(table, deduplicated.join(existing_keys, identity, "left_anti"))


def read_batch_dates(
    change: Change, table: Table, batch: DataFrame, margin: int = 0
) -> DataFrame:
    """Read the existing rows dated within `margin` days of any date in `batch`. May also return other rows."""
    existing = change.store.read(table)
    date_col = table.date_column
    offsets = (
        batch.select(date_col)
        .distinct()
        .selectExpr(f"explode(sequence(-{margin}, {margin})) AS shift", date_col)
    )
    days = (
        offsets.selectExpr(f"unix_date({date_col}) + shift")
        .distinct()
        .take(MAX_DATES_IN_FILTER + 1)
    )
    if len(days) > MAX_DATES_IN_FILTER:
        return existing
    dates_sql = ", ".join(f"date_from_unix_date({day})" for (day,) in days)
    return (
        existing.filter(f"{date_col} IN ({dates_sql})") if days else existing.limit(0)
    )
