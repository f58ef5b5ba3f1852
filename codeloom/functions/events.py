"""Decoding of code-graph event records (topic, msg_key, JSON value) with typed fields.

Values are parsed once into a VARIANT; every field is read with a type guard, so a field that
is absent or holds another JSON type decodes to null, exactly as a fixed schema demands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOPIC_NODES = "cpg.nodes"
TOPIC_EDGES = "cpg.edges"
TOPIC_METADATA = "source.metadata"
TOPIC_ERRORS = "parser.errors"
KNOWN_TOPICS = [TOPIC_NODES, TOPIC_EDGES, TOPIC_METADATA, TOPIC_ERRORS]

# Id fields each topic must carry as strings, besides repo and file_path.
ID_FIELDS = {
    TOPIC_NODES: ["element_id"],
    TOPIC_EDGES: ["edge_id", "source_id", "target_id"],
    TOPIC_METADATA: [],
    TOPIC_ERRORS: [],
}

ENVELOPE_FIELDS = ["schema_version", "event_time", "repo", "commit_sha", "file_path"]
METADATA_COUNT_FIELDS = [
    "ast_node_count", "ast_edge_count", "cfg_edge_count", "dfg_edge_count",
    "call_edge_count", "class_count", "function_count", "import_count",
]

# Accepted event_time spellings: 'T' or space, optional fraction, 'Z', '+00:00' or no zone.
EVENT_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?\d*(?:Z|\+00:00)?$"

VARIANT_COL = "_v"


def with_variant(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse the JSON value once; malformed text gives a null variant.

    As a plain column, Spark would parse the value anew for each field that a later filter reads.
    It doesn't move filters in front of an `explode` whose output they use.
    """
    return df.select("*", F.explode(F.array(F.try_parse_json(F.col(value_col)))).alias(VARIANT_COL))


def _v() -> Column:
    return F.col(VARIANT_COL)


def json_type(path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(_v(), path, "variant"))


def json_str(path: str) -> Column:
    """String field at a JSON path; null when absent or not a JSON string."""
    return F.when(json_type(path) == "STRING", F.try_variant_get(_v(), path, "string"))


def json_int(path: str, spark_type: str = "bigint") -> Column:
    """Integer field at a JSON path; null when absent, not an integer, or out of range."""
    return F.when(json_type(path) == "BIGINT", F.try_variant_get(_v(), path, spark_type))


def json_string_map(path: str) -> Column:
    """A JSON object as a string map: strings as is, other values as their JSON text."""
    m = F.try_variant_get(_v(), path, "map<string,variant>")
    return F.transform_values(
        m,
        lambda _k, x: F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))
        .when(F.is_variant_null(x), F.lit(None).cast("string"))
        .otherwise(F.to_json(x)),
    )


def is_json_object() -> Column:
    return F.coalesce(F.startswith(F.schema_of_variant(_v()), F.lit("OBJECT")), F.lit(False))


def _fields_are_strings(fields: list[str]) -> Column:
    cond = F.lit(True)
    for name in fields:
        cond = cond & F.coalesce(json_type(f"$.{name}") == "STRING", F.lit(False))
    return cond


def well_formed(topic_col: str = "topic") -> Column:
    """Known topic, a JSON object value, string repo and file_path and the topic's id fields."""
    t = F.col(topic_col)
    base = _fields_are_strings(["repo", "file_path"])
    cond = F.lit(False)
    for topic, ids in ID_FIELDS.items():
        cond = F.when(t == topic, base & _fields_are_strings(ids)).otherwise(cond)
    return F.coalesce(cond, F.lit(False))


def reject_reason(topic_col: str = "topic") -> Column:
    """First failing reason of a record, or null when it is well formed."""
    t = F.col(topic_col)
    return (
        F.when(~F.coalesce(t.isin(KNOWN_TOPICS), F.lit(False)), F.lit("unknown_topic"))
        .when(~is_json_object(), F.lit("not_json_object"))
        .when(~well_formed(topic_col), F.lit("missing_field"))
    )


def node_key_ok() -> Column:
    """A node record applies to a store when element_id is a string."""
    return _fields_are_strings(["element_id"])


def edge_key_ok() -> Column:
    """An edge record applies to a store when edge_id, source_id and target_id are strings."""
    return _fields_are_strings(["edge_id", "source_id", "target_id"])


def metadata_key_ok() -> Column:
    """A metadata record applies to the collection when repo and file_path are strings."""
    return _fields_are_strings(["repo", "file_path"])


def envelope_columns() -> list[Column]:
    return [
        json_int("$.schema_version", "int").alias("schema_version"),
        json_str("$.event_time").alias("event_time"),
        json_str("$.repo").alias("repo"),
        json_str("$.commit_sha").alias("commit_sha"),
        json_str("$.file_path").alias("file_path"),
    ]


def parse_event_time(col: Column | str) -> Column:
    """event_time as a UTC timestamp; null when it is not one of the accepted spellings."""
    c = F.col(col) if isinstance(col, str) else col
    iso = F.concat(
        F.regexp_extract(c, EVENT_TIME_PATTERN, 1), F.lit("T"), F.regexp_extract(c, EVENT_TIME_PATTERN, 2),
        F.regexp_extract(c, EVENT_TIME_PATTERN, 3), F.lit("Z"),
    )
    return F.when(c.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X")))


def newest_order(ts_col: Column | str = "event_ts") -> Column:
    """Order key where larger is newer: parsed event_time (unparseable oldest), log_ts,
    log_offset, then log_partition as a last, deterministic tie-break."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.struct(
        ts.isNotNull().alias("has_ts"),
        F.coalesce(ts, F.lit(0).cast("timestamp")).alias("ts"),
        F.col("log_ts"),
        F.col("log_offset"),
        F.col("log_partition"),
    )
