"""Line formats and sort orders for the text reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.formats import mean_to_tenths, unpadded_time
from tallyline.sinks.reports import write_report, write_short_report

# Word statistic labels, and format strings for report lines that are not plain tab-separated values.
STATISTIC_LABELS = ("Mean", "Sum", "Min", "Max", "Var")
PUNCTUALITY_LINE = "%d\t%d %d %s %d %s %s"
TAG_LINE = "%s \t %d  %s  |  %d  %s"
WEEKDAY_HOUR_KEY = "%s %02d"
BEST_DAY_AVERAGE = "%.6f"


def write_word_counts(counts: DataFrame, folder: str) -> None:
    """Write ``word<TAB>count`` lines, sorted by word."""
    write_report(counts, folder, ["word", "occurrences"], ["word"])


def write_top_list(top_n: DataFrame, folder: str) -> None:
    """Write ``key<TAB>count`` lines, sorted by position."""
    write_short_report(top_n, folder, top_n.drop("position").columns, ["position"])


def write_word_stats(stats: DataFrame, folder: str) -> None:
    """Write one ``label<TAB>value`` line per statistic."""
    lines = F.array(
        *(
            F.concat_ws("\t", F.lit(label), f"count_{label.lower()}")
            for label in STATISTIC_LABELS
        )
    )
    write_short_report(stats.select(F.posexplode(lines)), folder, ["col"], ["pos"])


def write_pages(pages: DataFrame, folder: str) -> None:
    """Write one page id per line, sorted numerically."""
    write_report(pages, folder, ["page"], ["page"])


def write_league(league_ranks: DataFrame, folder: str) -> None:
    """Write ``id<TAB>rank`` lines, sorted by ascending in-degree."""
    write_report(league_ranks, folder, ["page", "rank"], ["in_degree", "page"])


def write_ranks(ranks: DataFrame, folder: str) -> None:
    """Write ``id<TAB>rank`` lines, sorted by ascending rank."""
    write_report(ranks, folder, ["page", "rank"], ["rank", "page"])


def write_sample(sample: DataFrame, folder: str) -> None:
    """Write the raw lines, sorted lexicographically. The id in the sort key spreads duplicate lines across tasks."""
    write_report(sample, folder, ["line"], ["line", "line_id"])


def history_line() -> Column:
    """Format ``visitor<TAB>first<TAB>last<TAB>visits``, with unpadded times."""
    return F.concat_ws(
        "\t", "visitor", unpadded_time("first_ts"), unpadded_time("last_ts"), "visits"
    )


def write_history(history: DataFrame, folder: str) -> None:
    """Write one `history_line` per visitor, sorted by name."""
    write_report(history, folder, ["report_line"], ["visitor"])


def punctuality_line() -> Column:
    """Format ``hour<TAB>planned late delay early earliness error``, with the means to one decimal place."""
    avg_delay = mean_to_tenths("-minutes_late", "late", undefined="0.0")
    avg_early = mean_to_tenths("minutes_early", "early", undefined="0.0")
    mean_abs_error = mean_to_tenths(
        "minutes_late + minutes_early", "planned", undefined="0.0"
    )
    return F.format_string(
        PUNCTUALITY_LINE,
        "hour",
        "planned",
        "late",
        avg_delay,
        "early",
        avg_early,
        mean_abs_error,
    )


def write_punctuality(hourly_stats: DataFrame, folder: str) -> None:
    """Write one `punctuality_line` per hour, sorted by hour."""
    write_short_report(hourly_stats, folder, ["report_line"], ["hour"])


def tag_line() -> Column:
    """Format a tag with the count and mean answers of its solved and unsolved threads. An empty group's mean is NaN."""
    avg_solved, avg_unsolved = (
        mean_to_tenths(f"answers_{status}", status, undefined="NaN")
        for status in ("solved", "unsolved")
    )
    return F.format_string(
        TAG_LINE, "tag", "solved", avg_solved, "unsolved", avg_unsolved
    )


def write_tags(tags: DataFrame, folder: str) -> None:
    """Write one `tag_line` per tag, sorted by descending solved count."""
    write_report(tags, folder, ["report_line"], [F.desc("solved"), "tag"])


def weekday_hour_key() -> Column:
    """Format the weekday and hour as a report key, e.g. ``MONDAY 05``."""
    return F.format_string(WEEKDAY_HOUR_KEY, F.upper("weekday"), "hour")


def write_tip_averages(averages: DataFrame, folder: str) -> None:
    """Write ``WEEKDAY hour<TAB>average`` lines, sorted lexicographically by report key."""
    write_short_report(averages, folder, ["report_key", "avg_tip"], ["report_key"])


def write_best_days(best_days: DataFrame, folder: str) -> None:
    """Write ``hour<TAB>WEEKDAY<TAB>average`` lines, sorted by hour."""
    average = F.format_string(BEST_DAY_AVERAGE, "avg_tip")
    write_short_report(
        best_days, folder, ["hour", F.upper("weekday"), average], ["hour"]
    )
