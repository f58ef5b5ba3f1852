"""Compare two snapshots of files by the ids of their published events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.operators.graph_build import CodeGraph, read_sources


def version_event_ids(graph: CodeGraph) -> DataFrame:
    """(file_id, event_id) sets: node ids, edge ids, and metadata:<path> or error:<path>."""
    nodes = graph.node_events().select("file_id", F.col("element_id").alias("event_id"))
    edges = graph.edge_events().select("file_id", F.col("edge_id").alias("event_id"))
    parsed = graph.facts.filter(F.col("fact") == "node").select("file_id").distinct()
    paths = graph.files.select("file_id", "file_path")
    meta = parsed.join(paths, "file_id").select("file_id", F.concat(F.lit("metadata:"), "file_path").alias("event_id"))
    errs = graph.facts.filter(F.col("fact") == "error").select("file_id").join(paths, "file_id").select(
        "file_id", F.concat(F.lit("error:"), "file_path").alias("event_id")
    )
    return nodes.unionByName(edges).unionByName(meta).unionByName(errs).distinct()


def replay_snapshot_diff(pairs: DataFrame, repos: DataFrame) -> DataFrame:
    """Per file pair: ids before and after, added, removed and stable, with notes.

    The old text is parsed under the new path so that unchanged code keeps its ids. A side
    without text (a new or deleted file) contributes no ids; a side that fails to parse
    contributes its error id; both are noted.
    """
    sides = pairs.select(
        "pair_id", "repo", "file_path", F.coalesce("before_path", "file_path").alias("before_file"),
        F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.col("before_text").alias("text")),
            F.struct(F.lit(1).alias("side"), F.col("after_text").alias("text")),
        )).alias("s"),
    ).select("pair_id", "repo", "file_path", "before_file", "s.side", "s.text")
    present = sides.filter(F.col("text").isNotNull())
    sources = present.select(
        (F.col("pair_id") * 2 + F.col("side")).alias("file_id"), "repo",
        F.when(F.col("side") == 0, F.lit("before")).otherwise(F.lit("after")).alias("commit_sha"), "file_path", "text",
    )
    graph = CodeGraph(read_sources(sources, repos))
    ids = version_event_ids(graph).select(
        F.floor(F.col("file_id") / 2).alias("pair_id"), (F.col("file_id") % 2).alias("side"), "event_id"
    )
    per_id = ids.groupBy("pair_id", "event_id").agg(
        F.max(F.col("side") == 0).alias("b"), F.max(F.col("side") == 1).alias("a")
    )
    b, a = F.col("b"), F.col("a")
    counts = per_id.groupBy("pair_id").agg(
        F.count_if(b).alias("before_events"), F.count_if(a).alias("after_events"),
        F.count_if(a & ~b).alias("added_events"), F.count_if(b & ~a).alias("removed_events"),
        F.count_if(a & b).alias("stable_event_ids"),
    )
    errors = graph.facts.filter(F.col("fact") == "error").select(
        F.floor(F.col("file_id") / 2).alias("pair_id"), (F.col("file_id") % 2).alias("side"), "error_type"
    ).groupBy("pair_id").agg(
        F.max(F.when(F.col("side") == 0, F.col("error_type"))).alias("before_error"),
        F.max(F.when(F.col("side") == 1, F.col("error_type"))).alias("after_error"),
    )
    notes = F.array_compact(F.array(
        F.when(F.col("before_text").isNull(), F.lit("before: no previous version")),
        F.when(F.col("after_text").isNull(), F.lit("after: file deleted")),
        F.when(F.col("before_error").isNotNull(), F.concat(F.lit("before failed to parse: "), F.col("before_error"))),
        F.when(F.col("after_error").isNotNull(), F.concat(F.lit("after failed to parse: "), F.col("after_error"))),
    ))
    out = pairs.join(counts, "pair_id", "left").join(errors, "pair_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "pair_id", "repo",
        *[F.coalesce(c, zero).alias(c) for c in ["before_events", "after_events", "added_events", "removed_events", "stable_event_ids"]],
        F.col("file_path").alias("changed_file"), F.coalesce("before_path", "file_path").alias("before_file"),
        F.col("file_path").alias("after_file"), notes.alias("notes"),
    )
