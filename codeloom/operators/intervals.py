"""Spans that lie within each other, such as functions and blocks, matched by a sweep over each file.

Starts and ends are put in order together with the points asked for. A running count of open spans
gives the depth at any place, and the span started last at that depth is the innermost one around
it. That takes two sorted passes, where a join on positions would compare every span with every point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_END, _START, _POINT = range(3)


def _events(spans: DataFrame, within: list[str], payload: list[str]) -> DataFrame:
    """A row for each start and end of spans (`start`, `stop`) with their place in the sweep. Of
    spans that start together, the longest comes first."""
    carried = F.struct(*payload).alias("span")
    size = spans.schema["stop"].dataType
    starts = spans.select(*within, F.struct(F.col("start").alias("at"), F.lit(_START).alias("kind")).alias("place"), F.col("stop").alias("until"), carried)
    ends = spans.select(*within, F.struct(F.col("stop").alias("at"), F.lit(_END).alias("kind")).alias("place"), F.lit(None).cast(size).alias("until"), F.lit(None).cast(starts.schema["span"].dataType).alias("span"))
    return starts.unionByName(ends)


def _with_depth(events: DataFrame, within: list[str]) -> DataFrame:
    step = F.when(F.col("place.kind") == _START, 1).when(F.col("place.kind") == _END, -1).otherwise(0)
    so_far = Window.partitionBy(*within).orderBy("place", F.desc("until")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("depth", F.sum(step).over(so_far))


def innermost_spans(spans: DataFrame, points: DataFrame, within: list[str]) -> DataFrame:
    """Each point that lies in a span, with the innermost one around it as the struct `span`.

    Spans have `start` and `stop` (exclusive), points have `at`, all of one orderable type; `within`
    names the columns that say which file they are in. Spans of a file may lie within each other but
    not overlap otherwise. The other columns of spans go to `span`, those of points stay.
    """
    own = [c for c in points.columns if c not in (*within, "at")]
    events = _events(spans, within, [c for c in spans.columns if c not in within])
    asked = points.select(*within, F.struct("at", F.lit(_POINT).alias("kind")).alias("place"), F.struct("at", *own).alias("point"))
    swept = _with_depth(events.unionByName(asked, allowMissingColumns=True), within).filter(F.col("place.kind") != _END)
    at_depth = Window.partitionBy(*within, "depth").orderBy("place", F.desc("until")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    around = swept.withColumn("span", F.last("span", ignorenulls=True).over(at_depth))
    return around.filter((F.col("place.kind") == _POINT) & (F.col("depth") > 0)).select(*within, "point.*", "span")


def outermost_spans(spans: DataFrame, within: list[str]) -> DataFrame:
    """The spans that lie in no other span of their file."""
    swept = _with_depth(_events(spans, within, [c for c in spans.columns if c not in within]), within)
    return swept.filter((F.col("place.kind") == _START) & (F.col("depth") == 1)).select(*within, "span.*")
