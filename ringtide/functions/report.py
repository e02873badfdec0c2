"""The leaderboard text block printed for each window's ranking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leaderboard wording: "window end time" (with a full-width colon), "question"
# and "popularity", and the rule widths of the top and bottom lines.
END_TIME_LABEL = "窗口结束时间："
ITEM_LABEL = "问题"
COUNT_LABEL = "热门度"
TOP_RULE = "=" * 35
BOTTOM_RULE = "=" * 31
END_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


def leaderboard_text(window_end_ms: Column, ranked: Column) -> Column:
    """One report block from a window end and an array of struct(rnk, item_id, cnt).

    Lines: the top rule, the window end in the session time zone, one line per
    rank in rank order, the bottom rule; every line ends with a newline and the
    block with one more.
    """
    in_order = F.array_sort(ranked)
    rank_lines = F.transform(
        in_order,
        lambda r: F.format_string(
            f"NO %d: {ITEM_LABEL} = %s {COUNT_LABEL} = %d\n",
            r.getField("rnk"),
            r.getField("item_id"),
            r.getField("cnt"),
        ),
    )
    return F.concat(
        F.lit(TOP_RULE + "\n" + END_TIME_LABEL),
        F.date_format(F.timestamp_millis(window_end_ms), END_TIME_FORMAT),
        F.lit("\n"),
        F.array_join(rank_lines, ""),
        F.lit(BOTTOM_RULE + "\n\n"),
    )
