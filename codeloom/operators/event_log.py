"""Operators over the keyed code-graph event log (topic, msg_key, value, log position).

Every operator parses each record's JSON value once (as a VARIANT) and reads typed fields
from it; malformed records are filtered or quarantined, never fatal. Per-key selections use
`max_by` aggregates, which combine map-side, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeloom.functions import events as E
from codeloom.functions import hashing as H
from codeloom.operators.graph_queries import reachable_from
from codeloom.operators.ordering import top_k_per_group
from codeloom.session import cut_lineage

LOG_COLUMNS = ["topic", "msg_key", "value", "log_partition", "log_offset", "log_ts"]


def parse_records(log: DataFrame) -> DataFrame:
    """Attach the parsed value, well-formedness flag and parsed event time to each record."""
    parsed = E.with_variant(log.select(*LOG_COLUMNS))
    return parsed.withColumn("well_formed", E.well_formed()).withColumn(
        "event_ts", E.parse_event_time(E.json_str("$.event_time"))
    )


def well_formed_records(log: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Well-formed records (known topic, JSON object, string repo/path and id fields)."""
    df = parse_records(log)
    cond = F.col("well_formed")
    if topics is not None:
        cond = cond & F.col("topic").isin(topics)
    return df.filter(cond)


def event_core(log: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Well-formed records with the fields most operators need, one row per record."""
    df = well_formed_records(log, topics)
    return df.select(
        "topic", "msg_key", "log_partition", "log_offset", "log_ts", "event_ts", E.VARIANT_COL,
        E.json_str("$.repo").alias("repo"),
        E.json_str("$.file_path").alias("file_path"),
        E.json_str("$.commit_sha").alias("commit_sha"),
        E.json_str("$.element_id").alias("element_id"),
        E.json_str("$.edge_id").alias("edge_id"),
        E.json_str("$.source_id").alias("source_id"),
        E.json_str("$.target_id").alias("target_id"),
        E.json_str("$.edge_type").alias("edge_type"),
        E.json_str("$.kind").alias("kind"),
    )


# ---------------------------------------------------------------- quarantine and decoding


def quarantine_events(log: DataFrame) -> DataFrame:
    """Records that cannot be applied, with the first failing reason."""
    parsed = E.with_variant(log.select(*LOG_COLUMNS))
    return (
        parsed.withColumn("reason", E.reject_reason())
        .filter(F.col("reason").isNotNull())
        .select("log_partition", "log_offset", "topic", "msg_key", "value", "reason")
    )


def _span_field(name: str) -> Column:
    return E.json_int(f"$.span.{name}", "int").alias(name)


def decode_node_events(log: DataFrame) -> DataFrame:
    """Node records as typed columns; span flattened, properties dropped; repeats kept."""
    df = well_formed_records(log, [E.TOPIC_NODES])
    return df.select(
        "log_partition", "log_offset", *E.envelope_columns(),
        E.json_str("$.element_id").alias("element_id"),
        E.json_str("$.kind").alias("kind"),
        E.json_str("$.qualname").alias("qualname"),
        E.json_str("$.label").alias("label"),
        _span_field("lineno"), _span_field("col_offset"), _span_field("end_lineno"), _span_field("end_col_offset"),
    )


def _properties_map() -> Column:
    t = E.json_type("$.properties")
    empty = F.create_map().cast("map<string,string>")
    return F.when(t.isNull() | (t == "VOID"), empty).otherwise(E.json_string_map("$.properties"))


def decode_edge_events(log: DataFrame) -> DataFrame:
    """Edge records as typed columns with the properties as a string map."""
    df = well_formed_records(log, [E.TOPIC_EDGES])
    return df.select(
        "log_partition", "log_offset", *E.envelope_columns(),
        E.json_str("$.edge_id").alias("edge_id"),
        E.json_str("$.source_id").alias("source_id"),
        E.json_str("$.target_id").alias("target_id"),
        E.json_str("$.edge_type").alias("edge_type"),
        _properties_map().alias("properties"),
    )


def metadata_columns() -> list[Column]:
    return [
        E.json_int("$.file_size_bytes").alias("file_size_bytes"),
        E.json_int("$.line_count").alias("line_count"),
        E.json_str("$.content_hash").alias("content_hash"),
        *[E.json_int(f"$.{c}").alias(c) for c in E.METADATA_COUNT_FIELDS],
    ]


def decode_metadata_events(log: DataFrame) -> DataFrame:
    """Metadata records as the sixteen typed columns a metadata sink expects."""
    df = well_formed_records(log, [E.TOPIC_METADATA])
    return df.select("log_partition", "log_offset", *E.envelope_columns(), *metadata_columns())


def decode_error_events(log: DataFrame) -> DataFrame:
    """Parser error records: envelope, error type, message, reported line and offset."""
    df = well_formed_records(log, [E.TOPIC_ERRORS])
    return df.select(
        "log_partition", "log_offset", *E.envelope_columns(),
        E.json_str("$.error_type").alias("error_type"),
        E.json_str("$.message").alias("message"),
        E.json_int("$.properties.lineno", "int").alias("lineno"),
        E.json_int("$.properties.offset", "int").alias("offset"),
    )


def node_records(log: DataFrame) -> DataFrame:
    """Node events wrapped in the record shape a graph node sink consumes."""
    df = well_formed_records(log, [E.TOPIC_NODES])
    event = F.struct(
        E.json_str("$.element_id").alias("element_id"),
        E.json_str("$.kind").alias("kind"),
        E.json_str("$.file_path").alias("file_path"),
        E.json_str("$.repo").alias("repo"),
        E.json_str("$.commit_sha").alias("commit_sha"),
        _properties_map().alias("properties"),
    )
    return df.select("log_partition", "log_offset", event.alias("event"))


def edge_records(log: DataFrame) -> DataFrame:
    """Edge events wrapped in the record shape a graph edge sink consumes."""
    df = well_formed_records(log, [E.TOPIC_EDGES])
    event = F.struct(
        E.json_str("$.edge_id").alias("edge_id"),
        E.json_str("$.source_id").alias("source_id"),
        E.json_str("$.target_id").alias("target_id"),
        E.json_str("$.edge_type").alias("edge_type"),
        E.json_str("$.file_path").alias("file_path"),
        E.json_str("$.repo").alias("repo"),
        E.json_str("$.commit_sha").alias("commit_sha"),
        _properties_map().alias("properties"),
    )
    return df.select("log_partition", "log_offset", event.alias("event"))


def verify_edge_ids(log: DataFrame) -> DataFrame:
    """Recompute each edge record's content id and flag records whose id does not match."""
    edges = decode_edge_events(log)
    expected = F.when(
        F.col("edge_type").isNotNull(),
        H.edge_id("repo", "file_path", "edge_type", "source_id", "target_id", H.canonical_properties_json("properties")),
    )
    return edges.select(
        "log_partition", "log_offset", "edge_id", expected.alias("expected_id"),
    ).withColumn("matches", F.coalesce(F.col("edge_id") == F.col("expected_id"), F.lit(False)))


def read_event_log(log: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, unchanged, malformed values included."""
    return log.filter(F.col("topic") == F.lit(topic)).select("topic", "msg_key", "value", "log_partition", "log_offset")


def event_log_lines(log: DataFrame) -> DataFrame:
    """Well-formed records as JSON lines {topic, key, value} with the value nested, not quoted."""
    df = well_formed_records(log)
    line = F.to_json(
        F.struct(F.col("topic"), F.col("msg_key").alias("key"), F.col(E.VARIANT_COL).alias("value")),
        {"ignoreNullFields": "false"},
    )
    return df.select("topic", line.alias("line"))


# ---------------------------------------------------------------- profiles and versions


def event_profile(log: DataFrame) -> DataFrame:
    """Records and distinct files per topic, and per edge type for edges."""
    core = event_core(log).withColumn(
        "edge_type", F.when(F.col("topic") == E.TOPIC_EDGES, F.col("edge_type"))
    )
    return core.groupBy("topic", "edge_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("repo", "file_path").alias("files"),
    )


def top_node_kinds(log: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent node kinds, ranked by count then kind (null last)."""
    counts = event_core(log, [E.TOPIC_NODES]).groupBy("kind").agg(F.count(F.lit(1)).alias("events"))
    order = [F.desc("events"), F.asc_nulls_last("kind")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "kind", "events")


def file_event_summary(log: DataFrame) -> DataFrame:
    """Per published file version: node and edge events, and whether metadata or an error exists."""
    core = event_core(log)
    t = F.col("topic")
    return core.groupBy("repo", "file_path", "commit_sha").agg(
        F.count_if(t == E.TOPIC_NODES).alias("node_events"),
        F.count_if(t == E.TOPIC_EDGES).alias("edge_events"),
        F.max(t == E.TOPIC_METADATA).alias("has_metadata"),
        F.max(t == E.TOPIC_ERRORS).alias("has_error"),
    )


def _event_id_column() -> Column:
    t = F.col("topic")
    return (
        F.when(t == E.TOPIC_NODES, F.col("element_id"))
        .when(t == E.TOPIC_EDGES, F.col("edge_id"))
        .when(t == E.TOPIC_METADATA, F.concat(F.lit("metadata:"), F.col("file_path")))
        .when(t == E.TOPIC_ERRORS, F.concat(F.lit("error:"), F.col("file_path")))
    )


def event_ids(log: DataFrame) -> DataFrame:
    """Distinct event ids per published file version (repo, file_path, commit_sha)."""
    core = event_core(log)
    return core.select("repo", "file_path", "commit_sha", _event_id_column().alias("event_id")).distinct()


def version_order(ts: str, commit: str) -> Column:
    return F.struct(F.col(ts).isNotNull(), F.coalesce(F.col(ts), F.lit(0).cast("timestamp")), F.coalesce(F.col(commit), F.lit("")))


def commit_id_diff(log: DataFrame) -> DataFrame:
    """Per file published at two or more commits: ids added, removed and stable between the
    earliest and the latest version (version time = earliest parsable event_time)."""
    core = event_core(log).select("repo", "file_path", "commit_sha", "event_ts", _event_id_column().alias("event_id"))
    ids = core.groupBy("repo", "file_path", "commit_sha", "event_id").agg(F.min("event_ts").alias("t"))
    versions = ids.groupBy("repo", "file_path", "commit_sha").agg(F.min("t").alias("version_ts"))
    ends = (
        versions.groupBy("repo", "file_path")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min_by("commit_sha", version_order("version_ts", "commit_sha")).alias("before_commit"),
            F.max_by("commit_sha", version_order("version_ts", "commit_sha")).alias("after_commit"),
        )
        .filter(F.col("n_versions") >= 2)
    )
    tagged = ids.join(ends, ["repo", "file_path"]).select(
        "repo", "file_path", "before_commit", "after_commit", "event_id",
        F.col("commit_sha").eqNullSafe(F.col("before_commit")).alias("in_before"),
        F.col("commit_sha").eqNullSafe(F.col("after_commit")).alias("in_after"),
    ).filter(F.col("in_before") | F.col("in_after"))
    per_id = tagged.groupBy("repo", "file_path", "before_commit", "after_commit", "event_id").agg(
        F.max("in_before").alias("b"), F.max("in_after").alias("a")
    )
    b, a = F.col("b"), F.col("a")
    return per_id.groupBy("repo", "file_path", "before_commit", "after_commit").agg(
        F.count_if(b).alias("before_events"),
        F.count_if(a).alias("after_events"),
        F.count_if(a & ~b).alias("added_events"),
        F.count_if(b & ~a).alias("removed_events"),
        F.count_if(a & b).alias("stable_event_ids"),
    )


def file_versions(core: DataFrame) -> DataFrame:
    """The versions of each (repo, file_path) in `event_core` rows, numbered from the latest (age 0),
    with whether they have a metadata record. Their order is that of `commit_id_diff`."""
    versions = core.groupBy("repo", "file_path", "commit_sha").agg(
        F.min("event_ts").alias("version_ts"), F.max(F.col("topic") == E.TOPIC_METADATA).alias("has_metadata")
    )
    newest_first = Window.partitionBy("repo", "file_path").orderBy(version_order("version_ts", "commit_sha").desc())
    return versions.select("repo", "file_path", "commit_sha", "has_metadata", (F.row_number().over(newest_first) - 1).alias("age"))


def _of_versions(core: DataFrame, versions: DataFrame) -> DataFrame:
    """The records of the given versions, with the versions' columns."""
    same = versions.withColumnRenamed("commit_sha", "_commit")
    return core.join(same, ["repo", "file_path"]).filter(F.col("commit_sha").eqNullSafe(F.col("_commit"))).drop("_commit")


def files_to_republish(log: DataFrame, nodes: DataFrame, edges: DataFrame, docs: DataFrame) -> DataFrame:
    """Files whose latest published version is not completely stored: how many of its nodes and
    edges are missing, and whether its metadata document is there. Files that failed to parse
    have no such document and are left out."""
    key = ["repo", "file_path"]
    # Stored, so that each record is parsed once for the versions and for both kinds of ids.
    core = cut_lineage(event_core(log).select(*key, "commit_sha", "event_ts", "element_id", "edge_id", "topic"))
    latest = cut_lineage(file_versions(core).filter("age = 0 AND has_metadata").select(*key, "commit_sha"))
    ids, missing = _of_versions(core, latest), latest
    for topic, column, store, name in ((E.TOPIC_NODES, "element_id", nodes, "missing_nodes"), (E.TOPIC_EDGES, "edge_id", edges, "missing_edges")):
        lost = ids.filter(F.col("topic") == topic).select(*key, column).distinct().join(store.select(column), column, "left_anti")
        missing = missing.join(lost.groupBy(key).agg(F.count(F.lit(1)).alias(name)), key, "left").fillna(0, [name])
    stored = docs.select(*key, "commit_sha").distinct().withColumn("_stored", F.lit(True))
    checked = missing.join(stored, [*key, "commit_sha"], "left").withColumn("has_metadata", F.col("_stored").isNotNull()).drop("_stored")
    return checked.filter("missing_nodes > 0 OR missing_edges > 0 OR NOT has_metadata")


def change_impact(log: DataFrame) -> DataFrame:
    """Functions of each file's latest version that differ from the version before (hops 0) or reach
    such a function through calls within the file, with the fewest calls needed."""
    key = ["repo", "file_path"]
    fields = [E.json_str("$.qualname").alias("scope"), E.json_str("$.label").alias("label")]
    core = cut_lineage(event_core(log).select("*", *fields).drop(E.VARIANT_COL, "msg_key", "log_ts", "log_partition", "log_offset"))
    versions = cut_lineage(file_versions(core).filter("age < 2"))
    changed_files = versions.filter("age = 1").select(*key)
    recent = _of_versions(core, versions.select(*key, "commit_sha", "age").join(changed_files, key)).select(
        *key, "age", "topic", "element_id", "source_id", "target_id", "edge_type",
        "scope", F.when(F.col("kind").isin("FunctionDef", "AsyncFunctionDef"), F.concat("scope", F.lit("."), "label")).alias("name"),
    )
    recent = cut_lineage(recent.filter(F.col("topic").isin(E.TOPIC_NODES, E.TOPIC_EDGES)))
    nodes = recent.filter(F.col("topic") == E.TOPIC_NODES)
    per_id = nodes.filter("name IS NOT NULL").groupBy(*key, "name", "element_id").agg(F.max(F.col("age") == 0).alias("new"), F.max(F.col("age") == 1).alias("old"))
    functions = per_id.groupBy(*key, "name").agg(F.max("new").alias("new"), F.max(F.col("new") != F.col("old")).alias("changed")).filter("new")
    functions = cut_lineage(functions.select(F.struct(*key, "name").alias("id"), "changed"))
    now = nodes.filter("age = 0")
    callers = now.filter("scope IS NOT NULL").select(*key, F.col("element_id").alias("source_id"), F.col("scope").alias("caller")).distinct()
    callees = now.filter("name IS NOT NULL").select(*key, F.col("element_id").alias("target_id"), F.col("name").alias("callee")).distinct()
    calls = recent.filter((F.col("topic") == E.TOPIC_EDGES) & (F.col("edge_type") == "CALLS") & (F.col("age") == 0)).select(*key, "source_id", "target_id").distinct()
    arcs = calls.join(callers, [*key, "source_id"]).join(callees, [*key, "target_id"]).select(
        F.struct(*key, F.col("callee").alias("name")).alias("src"), F.struct(*key, F.col("caller").alias("name")).alias("dst")
    ).join(functions.select(F.col("id").alias("dst")), "dst", "left_semi")
    reached = reachable_from(functions.filter("changed").select("id"), arcs)
    return reached.select("id.repo", "id.file_path", F.col("id.name").alias("function_name"), F.col("depth").cast("int").alias("hops"))


METADATA_OUTPUT = [
    "repo", "file_path", "commit_sha", "schema_version", "event_time", "file_size_bytes", "line_count",
    "content_hash", *E.METADATA_COUNT_FIELDS,
]


def metadata_records(log: DataFrame) -> DataFrame:
    """Decoded metadata records keyed by (repo, file_path), with their newest-first order key."""
    df = well_formed_records(log, [E.TOPIC_METADATA])
    return df.select(
        *E.envelope_columns(), *metadata_columns(), "log_partition", "log_offset",
        E.newest_order("event_ts").alias("_order"),
    )


def latest_metadata_by_key(log: DataFrame) -> DataFrame:
    """Newest metadata record per (repo, file_path), as a compacted topic keeps it."""
    recs = metadata_records(log)
    payload = F.struct(*[F.col(c) for c in METADATA_OUTPUT if c not in ("repo", "file_path")], "log_partition", "log_offset")
    latest = recs.groupBy("repo", "file_path").agg(F.max_by(payload, "_order").alias("r"))
    return latest.select("repo", "file_path", "r.*")


# ---------------------------------------------------------------- approximate and ranked


def approx_distinct_ids(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null message keys per topic (HyperLogLog++), exact record count."""
    return log.groupBy("topic").agg(
        F.approx_count_distinct("msg_key", rsd).cast("double").alias("distinct_keys"),
        F.count(F.lit(1)).alias("records"),
    )


def approx_file_size_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of file size per repository over the latest metadata."""
    latest = latest_metadata_by_key(log).filter(F.col("file_size_bytes").isNotNull())
    q = F.percentile_approx("file_size_bytes", [0.5, 0.9, 0.99], accuracy)
    return latest.groupBy("repo").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "repo", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary over Arrow batches: at most `counters` entries, each
    an under-estimate by at most (partition records)/(counters+1). Emits the partition total too."""

    def run(batches):
        import pandas as pd

        summary: dict[str, int] = {}
        total = 0
        for pdf in batches:
            total += len(pdf)
            for name, n in pdf["callee"].value_counts().items():
                summary[name] = summary.get(name, 0) + int(n)
            if len(summary) > counters:
                cut = sorted(summary.values(), reverse=True)[counters]
                summary = {k: v - cut for k, v in summary.items() if v > cut}
        rows = [(k, v, False) for k, v in summary.items()] + [(None, total, True)]
        yield pd.DataFrame(rows, columns=["callee", "n", "is_total"])

    return run


def approx_top_callees(log: DataFrame, k: int = 20, counters: int = 4000) -> DataFrame:
    """Most called names over call edge events in one pass with bounded memory per task.

    Each task keeps a Misra-Gries summary of `counters` entries; summaries are merged by key.
    Estimates are under-counts by at most M/(counters+1); callees estimated above
    M/20 - M/(counters+1) are reported, up to k of them by estimate.
    """
    calls = parse_records(log).filter(
        (F.col("topic") == E.TOPIC_EDGES) & E.is_json_object() & (E.json_str("$.edge_type") == "CALLS") & E.json_str("$.properties.callee").isNotNull()
    ).select(E.json_str("$.properties.callee").alias("callee"))
    # Stored, since the total and the names are read apart: the log itself is read once.
    sketches = cut_lineage(calls.mapInPandas(_misra_gries(counters), "callee string, n long, is_total boolean"))
    merged = sketches.filter(~F.col("is_total")).groupBy("callee").agg(F.sum("n").alias("n"))
    # Exactly one row (a global aggregate), so broadcasting it is bounded.
    total = sketches.filter(F.col("is_total")).agg(F.sum("n").alias("m")).withColumn("_k", F.lit(1))
    cands = merged.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    slack = F.col("m") / F.lit(counters + 1)
    keep = cands.filter(F.col("n") >= F.col("m") / 20 - slack)
    order = [F.desc("n"), F.asc("callee")]
    return keep.orderBy(*order).limit(k).select("callee", F.col("n").cast("bigint").alias("est_calls"))


def largest_files(log: DataFrame, k: int = 10) -> DataFrame:
    """The k files with the most syntax nodes per repository, from the latest metadata."""
    latest = latest_metadata_by_key(log).filter(F.col("ast_node_count").isNotNull()).select(
        "repo", "file_path", "ast_node_count", "line_count"
    )
    ranked = top_k_per_group(latest, ["repo"], [F.desc("ast_node_count"), F.asc("file_path")], k)
    return ranked.select("repo", "rank", "file_path", "ast_node_count", "line_count")


def repo_metrics_rollup(log: DataFrame) -> DataFrame:
    """Size totals per (repo, top-level directory), per repo, and overall."""
    latest = latest_metadata_by_key(log)
    top_dir = F.when(F.col("file_path").startswith("/"), F.lit("")).otherwise(F.split(F.col("file_path"), "/", 2)[0])
    agg = latest.withColumn("top_dir", top_dir).rollup("repo", "top_dir").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("ast_node_count"), F.lit(0)).alias("nodes"),
        F.coalesce(F.sum("function_count"), F.lit(0)).alias("functions"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "dir").when(F.col("_gid") == 1, "repo").otherwise("all")
    return agg.select(level.alias("level"), "repo", "top_dir", "files", "lines", "nodes", "functions")
