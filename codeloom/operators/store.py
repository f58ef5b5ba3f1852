"""Keyed merges of event records into the graph stores and the metadata collection.

The stores are tables keyed by id (nodes, edges) or by (repo, file_path) (metadata). A merge
picks the newest record per key with a `max_by` aggregate (combined map-side, so hot keys do
not gather in one task) and joins it with the stored rows. Re-applying the same records gives
the same rows, because the newest record of a key does not change when copies are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeloom.functions import events as E
from codeloom.functions import paths as P
from codeloom.operators import event_log as L
from codeloom.session import cut_lineage

NODE_FIELDS = ["kind", "label", "file_path", "repo", "commit_sha"]
EDGE_FIELDS = ["source_id", "target_id", "edge_type", "file_path", "repo", "commit_sha"]


def _element_records(log: DataFrame) -> DataFrame:
    """Node and edge records that can be applied, decoded in one pass: topic, ids, fields and their
    newest-first order. `properties` and `_props_type` are those of nodes."""
    topic = F.col("topic")
    df = E.with_variant(log.select(*L.LOG_COLUMNS)).filter(
        ((topic == E.TOPIC_NODES) & E.node_key_ok()) | ((topic == E.TOPIC_EDGES) & E.edge_key_ok()))
    names = ["element_id", "edge_id", "qualname", *dict.fromkeys([*NODE_FIELDS, *EDGE_FIELDS])]
    return df.select(
        "topic", *[E.json_str(f"$.{c}").alias(c) for c in names],
        E.json_type("$.properties").alias("_props_type"),
        E.json_string_map("$.properties").alias("properties"),
        E.parse_event_time(E.json_str("$.event_time")).alias("event_ts"),
        "log_ts", "log_offset", "log_partition",
    ).withColumn("_order", E.newest_order("event_ts"))


def node_records(log: DataFrame) -> DataFrame:
    """cpg.nodes records with a string element_id, decoded, with their newest-first order."""
    return _element_records(log.filter(F.col("topic") == E.TOPIC_NODES)).drop("topic", "edge_id", "source_id", "target_id", "edge_type")


def edge_records(log: DataFrame) -> DataFrame:
    """cpg.edges records with string edge_id, source_id and target_id, decoded."""
    return _element_records(log.filter(F.col("topic") == E.TOPIC_EDGES)).select(
        "edge_id", *EDGE_FIELDS, "event_ts", "log_ts", "log_offset", "log_partition", "_order")


def _stored_records(log: DataFrame, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """Node ids, and edge records with `fields`, from records decoded once and stored."""
    records = cut_lineage(_element_records(log).select("topic", "element_id", *fields))
    nodes = records.filter(F.col("topic") == E.TOPIC_NODES).select("element_id")
    return nodes, records.filter(F.col("topic") == E.TOPIC_EDGES).select(*fields)


def _newest(records: DataFrame, key: str, fields: list[str]) -> DataFrame:
    payload = F.struct(*[F.col(c) for c in fields])
    return records.groupBy(key).agg(F.max_by(payload, "_order").alias("r")).select(key, *[F.col(f"r.{c}").alias(c) for c in fields])


def upsert_graph_nodes(node_state: DataFrame, log: DataFrame) -> DataFrame:
    """Stored nodes merged with node records by element_id; the newest record's fields win."""
    newest = _newest(node_records(log), "element_id", NODE_FIELDS).withColumn("from_event", F.lit(True))
    stored = node_state.select("element_id", *NODE_FIELDS)
    kept = stored.join(newest.select("element_id"), "element_id", "left_anti").withColumn("from_event", F.lit(False))
    return newest.unionByName(kept)


def _attachable(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Edges whose two endpoints are among `ids`."""
    return edges.join(ids.withColumnRenamed("element_id", "source_id"), "source_id", "left_semi").join(
        ids.withColumnRenamed("element_id", "target_id"), "target_id", "left_semi")


def upsert_graph_edges(node_state: DataFrame, edge_state: DataFrame, log: DataFrame) -> DataFrame:
    """Stored edges merged with edge records whose endpoints exist after the node merge."""
    nodes, edges = _stored_records(log, ["edge_id", *EDGE_FIELDS, "_order"])
    ids = node_state.select("element_id").union(nodes).distinct()
    newest = _newest(_attachable(edges, ids), "edge_id", EDGE_FIELDS).withColumn("from_event", F.lit(True))
    stored = edge_state.select("edge_id", *EDGE_FIELDS)
    kept = stored.join(newest.select("edge_id"), "edge_id", "left_anti").withColumn("from_event", F.lit(False))
    return newest.unionByName(kept)


def attach_edges(node_state: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct edge records split by whether each endpoint node exists after the node merge."""
    nodes, edges = _stored_records(log, ["edge_id", "source_id", "target_id"])
    ids, edges = node_state.select("element_id").union(nodes).distinct().withColumn("_present", F.lit(True)), edges.distinct()
    src = ids.select(F.col("element_id").alias("source_id"), F.col("_present").alias("source_present"))
    dst = ids.select(F.col("element_id").alias("target_id"), F.col("_present").alias("target_present"))
    out = edges.join(src, "source_id", "left").join(dst, "target_id", "left")
    sp = F.coalesce("source_present", F.lit(False))
    tp = F.coalesce("target_present", F.lit(False))
    return out.select("edge_id", "source_id", "target_id", sp.alias("source_present"), tp.alias("target_present"), (sp & tp).alias("attached"))


def merge_node_properties(node_state: DataFrame, log: DataFrame) -> DataFrame:
    """Overlay each record's properties on the stored map, oldest to newest: per key, the
    newest record holding that key wins; keys no record holds keep their stored value."""
    recs = node_records(log)
    ids = recs.select("element_id").distinct()
    entries = recs.filter(F.col("_props_type").startswith("OBJECT")).select(
        "element_id", "_order", F.explode("properties").alias("k", "v")
    )
    newest = entries.groupBy("element_id", "k").agg(F.max_by(F.struct(F.col("v").alias("v")), "_order").alias("nv"))
    overlay = newest.groupBy("element_id").agg(F.map_from_entries(F.collect_list(F.struct("k", "nv"))).alias("overlay"))
    stored = node_state.select("element_id", F.col("properties").alias("stored"))
    all_ids = stored.select("element_id").union(ids).distinct()
    merged = all_ids.join(stored, "element_id", "left").join(overlay, "element_id", "left")
    empty_s = F.create_map().cast("map<string,string>")
    empty_o = F.create_map().cast("map<string,struct<v:string>>")
    props = F.map_zip_with(
        F.coalesce("stored", empty_s), F.coalesce("overlay", empty_o),
        lambda _k, a, b: F.when(b.isNull(), a).otherwise(b["v"]),
    )
    return merged.select("element_id", props.alias("properties"))


def dangling_edges(node_state: DataFrame, edge_state: DataFrame) -> DataFrame:
    """Stored edges whose source or target is not a stored node."""
    ids = node_state.select("element_id").withColumn("_p", F.lit(True))
    e = edge_state.select("edge_id", "edge_type", "source_id", "target_id")
    out = e.join(ids.select(F.col("element_id").alias("source_id"), F.col("_p").alias("sp")), "source_id", "left").join(
        ids.select(F.col("element_id").alias("target_id"), F.col("_p").alias("tp")), "target_id", "left"
    )
    return out.filter(F.col("sp").isNull() | F.col("tp").isNull()).select(
        "edge_id", "edge_type", F.col("sp").isNull().alias("missing_source"), F.col("tp").isNull().alias("missing_target")
    )


def graph_counts(node_state: DataFrame, edge_state: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct nodes and edges after ingesting the log, checked by ingesting it a second time.

    The second ingest starts from the stored ids of the first; a difference in either count raises
    an error instead of returning numbers. The log is decoded once. Empty tables count zero.
    """
    new_nodes, new_edges = _stored_records(log, ["edge_id", "source_id", "target_id"])

    def ingest(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
        nodes = cut_lineage(nodes.union(new_nodes).distinct())
        return nodes, cut_lineage(edges.union(_attachable(new_edges, nodes).select("edge_id")).distinct())

    first = ingest(node_state.select("element_id"), edge_state.select("edge_id"))
    counted = None
    for name, ids in zip(("n1", "e1", "n2", "e2"), (*first, *ingest(*first))):
        one = ids.select(F.lit(name).alias("name"))
        counted = one if counted is None else counted.union(one)
    both = counted.agg(*[F.count_if(F.col("name") == name).alias(name) for name in ("n1", "e1", "n2", "e2")])
    same = (F.col("n1") == F.col("n2")) & (F.col("e1") == F.col("e2"))
    return both.select(
        F.when(same, F.col("n1")).otherwise(F.raise_error(F.lit("re-ingesting the log changed the graph counts")).cast("bigint")).alias("nodes"),
        F.col("e1").alias("edges"))


def prune_stale_graph(node_state: DataFrame, edge_state: DataFrame, log: DataFrame) -> DataFrame:
    """Stored or logged ids of a file that its latest published version no longer contains.

    A version's time is its newest record; only files whose latest version has node records
    are pruned (a latest version with only an error or metadata keeps everything).
    """
    parsed = E.with_variant(log.select(*L.LOG_COLUMNS))
    t = F.col("topic")
    valid = (
        ((t == E.TOPIC_NODES) & E.node_key_ok())
        | ((t == E.TOPIC_EDGES) & E.edge_key_ok())
        | (t.isin(E.TOPIC_METADATA, E.TOPIC_ERRORS))
    ) & E.metadata_key_ok()
    recs = parsed.filter(valid).select(
        "topic",
        E.json_str("$.repo").alias("repo"), E.json_str("$.file_path").alias("file_path"),
        E.json_str("$.commit_sha").alias("commit_sha"),
        F.when(t == E.TOPIC_NODES, E.json_str("$.element_id")).when(t == E.TOPIC_EDGES, E.json_str("$.edge_id")).alias("id"),
        F.when(t == E.TOPIC_NODES, F.lit("node")).when(t == E.TOPIC_EDGES, F.lit("edge")).alias("entity"),
        E.newest_order(E.parse_event_time(E.json_str("$.event_time"))).alias("_order"),
    )
    versions = recs.groupBy("repo", "file_path", "commit_sha").agg(
        F.max("_order").alias("vt"), F.max(F.col("topic") == E.TOPIC_NODES).alias("has_nodes")
    )
    latest = versions.groupBy("repo", "file_path").agg(
        F.max_by(F.struct("commit_sha", "has_nodes"), "vt").alias("lv")
    ).filter(F.col("lv.has_nodes")).select("repo", "file_path", F.col("lv.commit_sha").alias("live_commit"))
    logged = recs.filter(F.col("id").isNotNull()).select("entity", "id", "repo", "file_path", "commit_sha")
    live = logged.join(latest, ["repo", "file_path"]).filter(F.col("commit_sha").eqNullSafe(F.col("live_commit"))).select(
        "entity", "id"
    ).distinct()
    stored = node_state.select(F.lit("node").alias("entity"), F.col("element_id").alias("id"), "repo", "file_path").unionByName(
        edge_state.select(F.lit("edge").alias("entity"), F.col("edge_id").alias("id"), "repo", "file_path")
    )
    candidates = stored.unionByName(logged.drop("commit_sha")).join(latest.select("repo", "file_path"), ["repo", "file_path"], "left_semi")
    return candidates.select("entity", "id", "repo", "file_path").distinct().join(live, ["entity", "id"], "left_anti")


def apply_prune(node_state: DataFrame, edge_state: DataFrame, pruned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the listed ids from both stores."""
    dead_nodes = pruned.filter(F.col("entity") == "node").select(F.col("id").alias("element_id"))
    dead_edges = pruned.filter(F.col("entity") == "edge").select(F.col("id").alias("edge_id"))
    return node_state.join(dead_nodes, "element_id", "left_anti"), edge_state.join(dead_edges, "edge_id", "left_anti")


# ---------------------------------------------------------------- metadata collection

COLLECTION_COLUMNS = [
    "repo", "file_path", "commit_sha", "schema_version", "event_time", "file_size_bytes", "line_count",
    "content_hash", *E.METADATA_COUNT_FIELDS,
]


def newest_metadata_by_key(metadata_records: DataFrame) -> DataFrame:
    """Newest decoded metadata record per (repo, file_path); input from `event_log.metadata_records`."""
    payload = F.struct(*[F.col(c) for c in COLLECTION_COLUMNS[2:]], F.col("_order"))
    return metadata_records.groupBy("repo", "file_path").agg(F.max_by(payload, "_order").alias("r")).select(
        "repo", "file_path", *[F.col(f"r.{c}").alias(c) for c in COLLECTION_COLUMNS[2:]], F.col("r._order").alias("_order")
    )


def latest_stored_document(docs: DataFrame) -> DataFrame:
    """One stored document per (repo, file_path): latest updated_at, then greatest doc_id."""
    payload = F.struct(*[F.col(c) for c in COLLECTION_COLUMNS[2:]])
    return docs.groupBy("repo", "file_path").agg(
        F.max_by(payload, F.struct("updated_at", "doc_id")).alias("r")
    ).select("repo", "file_path", *[F.col(f"r.{c}").alias(c) for c in COLLECTION_COLUMNS[2:]])


def upsert_file_metrics(collection: DataFrame, metadata_records: DataFrame) -> DataFrame:
    """Replace-or-insert one document per (repo, file_path) from the newest metadata record.

    `collection` holds the current documents (at most one per key, with `from_event` and
    `_order` columns when it came from an earlier merge); keys without records keep theirs.
    A stored row that came from an event keeps winning against older records, so merging
    batches one after another equals merging them all at once.
    """
    incoming = newest_metadata_by_key(metadata_records).withColumn("from_event", F.lit(True))
    if "_order" not in collection.columns:
        collection = collection.withColumn("_order", F.lit(None).cast(incoming.schema["_order"].dataType))
    if "from_event" not in collection.columns:
        collection = collection.withColumn("from_event", F.lit(False))
    both = collection.select(*COLLECTION_COLUMNS, "from_event", "_order").unionByName(incoming.select(*COLLECTION_COLUMNS, "from_event", "_order"))
    rank = F.struct(F.col("_order").isNotNull().alias("has"), F.col("_order").alias("o"))
    payload = F.struct(*[F.col(c) for c in COLLECTION_COLUMNS[2:]], "from_event", "_order")
    return both.groupBy("repo", "file_path").agg(F.max_by(payload, rank).alias("r")).select(
        "repo", "file_path", "r.*"
    )


def dedupe_metadata_docs(docs: DataFrame, repos: DataFrame) -> DataFrame:
    """One document per (repo, repository-relative path): keep the latest updated, list the rest."""
    roots = repos.select(F.col("repo_name").alias("repo"), "root_path")
    rel = docs.join(roots, "repo", "left").withColumn("rel_path", P.repo_relative("file_path", "root_path"))
    grouped = rel.groupBy("repo", "rel_path").agg(
        F.max_by("doc_id", F.struct("updated_at", "doc_id")).alias("kept_doc_id"),
        F.count(F.lit(1)).alias("n_docs"),
        F.collect_list("doc_id").alias("_all"),
    )
    return grouped.select(
        "repo", F.col("rel_path").alias("file_path"), "kept_doc_id", "n_docs",
        F.array_sort(F.filter("_all", lambda d: d != F.col("kept_doc_id"))).alias("dropped_doc_ids"),
    )
