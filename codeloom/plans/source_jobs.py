"""Jobs over the source table `source_files` (with `code_repos` for checkout roots):
reading, text metrics, copies, and the code graph with its per-file results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.operators import graph_build as B
from codeloom.operators import text as T
from codeloom.session import read_table


def _sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "source_files")


def read_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.read_sources(_sources(spark, tables_dir), read_table(spark, tables_dir, "code_repos"))


def code_graph(spark: SparkSession, tables_dir: str, *want: str) -> B.CodeGraph:
    """The graph of the source table, or as much of it as the kinds of facts in `want` give."""
    return B.CodeGraph(read_sources(spark, tables_dir), want or B.GRAPH_FACTS)


def normalize_source_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.normalize_source_text(_sources(spark, tables_dir))


def text_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.text_metrics(read_sources(spark, tables_dir))


def duplicate_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.duplicate_sources(_sources(spark, tables_dir))


def near_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.near_duplicate_files(_sources(spark, tables_dir))


def syntax_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.syntax_facts(read_sources(spark, tables_dir))


def graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct graph nodes (one row per file and content id) with their fields."""
    g = code_graph(spark, tables_dir, "node", "bind", "call")
    nodes = g.node_events().join(g.files.select("file_id", "repo", "commit_sha", "file_path"), "file_id")
    first = nodes.groupBy("file_id", "element_id").agg(F.min_by(F.struct(*[c for c in nodes.columns if c not in ("file_id", "element_id")]), "seq").alias("n"))
    return first.select("file_id", "element_id", "n.repo", "n.commit_sha", "n.file_path", "n.kind", "n.qualname", "n.label", "n.span", "n.properties")


def scope_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = code_graph(spark, tables_dir, "node", "bind", "call")
    return g.node_events().select("file_id", "seq", "element_id", "kind", "label", "qualname")


def ast_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_graph(spark, tables_dir, "ast").ast_edges().drop("props_json")


def cfg_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_graph(spark, tables_dir, "stmt").cfg_edges().drop("props_json")


def bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_graph(spark, tables_dir, "bind").bindings()


def definition_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_graph(spark, tables_dir, "def").definition_edges().drop("props_json")


def def_use_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_graph(spark, tables_dir, "bind", "read").def_use_edges().drop("props_json")


def call_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_graph(spark, tables_dir, "bind", "call").call_edges().drop("props_json")


def external_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_graph(spark, tables_dir, "bind", "call").external_symbols()


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_graph(spark, tables_dir, "ast", "stmt", "bind", "read", "call", "def").edge_events()


def graph_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_graph(spark, tables_dir).graph_metrics()


def declaration_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = code_graph(spark, tables_dir)
    return g.declaration_counts().join(g.files.select("file_id", "file_path"), "file_id").select(
        "file_id", "file_path", "class_count", "function_count", "import_count"
    )


def call_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_graph(spark, tables_dir).call_sites()


def parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_graph(spark, tables_dir).parse_errors().select("file_id", "file_path", "error_type", "lineno", "offset", "message")


def file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: node and edge events, and whether it produced metadata or an error."""
    g = code_graph(spark, tables_dir)
    metrics = g.graph_metrics().select(
        "file_id", "ast_node_count",
        (F.col("ast_edge_count") + F.col("cfg_edge_count") + F.col("dfg_edge_count") + F.col("call_edge_count")).alias("edges"),
    )
    errors = g.parse_errors().select("file_id", F.lit(True).alias("has_error"))
    return g.files.select("file_id", "repo", "commit_sha", "file_path").join(metrics, "file_id", "left").join(errors, "file_id", "left").select(
        "file_id", "repo", "commit_sha", "file_path",
        F.coalesce("ast_node_count", F.lit(0)).alias("node_events"),
        F.coalesce("edges", F.lit(0)).alias("edge_events"),
        F.col("ast_node_count").isNotNull().alias("has_metadata"),
        F.coalesce("has_error", F.lit(False)).alias("has_error"),
    )


def run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of a parse run: files, node events, edge events, metadata rows and errors."""
    summary = file_summary(spark, tables_dir)
    return summary.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("node_events").alias("node_events"),
        F.sum("edge_events").alias("edge_events"),
        F.count_if("has_metadata").alias("metadata_rows"),
        F.count_if("has_error").alias("errors"),
    )
