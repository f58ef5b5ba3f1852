"""Code property graph of a table of Python source files, derived with Spark.

`syntax_facts` flattens each file in a Spark task (see `syntax_walk`); everything else is
DataFrame work over those facts, partitioned by file:

* nodes: first emissions of syntax elements, plus one placeholder per unresolved call;
* AST_CHILD edges: parent-to-child links; CFG_* edges: `lag` over each statement block;
* DFG edges: assignment statement to target, and latest visible binding to each read;
* CALLS edges: latest visible binding of the full dotted callee, else of its last segment.

Name lookup is an as-of join: each read or call is exploded over its scope chain, unioned
with the bindings of those scopes, and `last(binding, ignorenulls)` over (file, scope, name)
ordered by visit position gives the latest earlier binding per scope; the latest of those
across the chain wins. Window partitions are bounded by one file, whatever the key skew.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeloom.functions import hashing as H
from codeloom.functions import paths as P
from codeloom.operators.syntax_walk import FACT_SCHEMA_DDL, GRAPH_FACTS, HASHED, fact_batches
from codeloom.session import cut_lineage

#: Source text for one parsing task.
TASK_BYTES = 2_000_000

EDGE_COLUMNS = ["file_id", "source_id", "target_id", "edge_type", "properties", "props_json"]


def _empty_props() -> Column:
    return F.create_map().cast("map<string,string>")


def _fingerprint(shown: Column) -> tuple[Column, Column]:
    """Key and value of a node's property: `fingerprint` holds its structural text, `fingerprint_sha1`
    the hash of a long one."""
    hashed = F.startswith(shown, F.lit(HASHED))
    return F.when(hashed, "fingerprint_sha1").otherwise("fingerprint"), F.when(hashed, F.substring(shown, len(HASHED) + 1, 40)).otherwise(shown)


def read_sources(sources: DataFrame, repos: DataFrame) -> DataFrame:
    """Source rows in one readable form: repository-relative path, LF line ends, a status."""
    roots = repos.select(F.col("repo_name").alias("repo"), "root_path")
    joined = sources.join(roots, "repo", "left")
    return joined.select(
        "file_id", "repo", "commit_sha",
        P.repo_relative("file_path", "root_path").alias("file_path"),
        H.unify_line_ends("text").alias("text"),
        F.when(F.col("text").isNull(), F.lit("missing")).otherwise(F.lit("ok")).alias("status"),
    )


def syntax_facts(read: DataFrame, want: tuple[str, ...] = GRAPH_FACTS) -> DataFrame:
    """Ordered syntax facts of every file, of the kinds in `want` (see `syntax_walk.file_facts`).

    Parsing costs far more than its input's size suggests, so files are dealt out over a fixed
    number of tasks by the amount of text, which adaptive execution doesn't merge again.
    """
    inp = read.select("file_id", "repo", "file_path", H.module_name("file_path").alias("module_name"), "text")
    size = read.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(read.sparkSession.sparkContext.defaultParallelism, math.ceil(size / TASK_BYTES))
    return inp.repartition(tasks, "file_id").mapInArrow(fact_batches(want), FACT_SCHEMA_DDL)


class CodeGraph:
    """The graph of one set of source files, derived lazily from one stored set of facts.

    `want` names the kinds of facts that will be used, where these aren't all: no others are made.
    Those of a single kind are read once and therefore not stored.
    """

    def __init__(self, read: DataFrame, want: tuple[str, ...] = GRAPH_FACTS):
        self.read, self.want = read, want
        self.files = read.select("file_id", "repo", "commit_sha", "file_path", "text")

    @cached_property
    def facts(self) -> DataFrame:
        facts = syntax_facts(self.read, self.want)
        return facts if len(self.want) == 1 else cut_lineage(facts)

    # ------------------------------------------------------------ facts by type
    def _f(self, fact: str) -> DataFrame:
        return self.facts.filter(F.col("fact") == fact)

    def bindings(self) -> DataFrame:
        """Which node each name is bound to, in which scope instance and at which visit position."""
        return self._f("bind").select("file_id", "seq", "scope_id", "name", "qualified_name", F.col("element_id").alias("target_id"))

    # ------------------------------------------------------------ resolution
    def _latest_binding(self, lookups: DataFrame, keys: Column) -> DataFrame:
        """lookups: (file_id, seq, scope_path, key, lookup_kind). Returns (file_id, seq,
        lookup_kind, target_id) for lookups that found a visible earlier binding."""
        binds = self._f("bind").select(
            "file_id", "scope_id", F.explode(keys).alias("key"), "seq", F.col("element_id").alias("target_id")
        ).select("file_id", "scope_id", "key", "seq", "target_id", F.col("seq").alias("bseq"),
                 F.lit(None).cast("int").alias("lookup_kind"), F.lit(False).alias("is_lookup"))
        asks = lookups.select(
            "file_id", F.explode("scope_path").alias("scope_id"), "key", "seq",
            F.lit(None).cast("string").alias("target_id"), F.lit(None).cast("int").alias("bseq"),
            "lookup_kind", F.lit(True).alias("is_lookup"),
        )
        w = Window.partitionBy("file_id", "scope_id", "key").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        found = (
            binds.unionByName(asks)
            .withColumn("found", F.last("target_id", ignorenulls=True).over(w))
            .withColumn("found_seq", F.last("bseq", ignorenulls=True).over(w))
            .filter(F.col("is_lookup") & F.col("found").isNotNull())
        )
        return found.groupBy("file_id", "seq", "lookup_kind").agg(F.max_by("found", "found_seq").alias("target_id"))

    # ------------------------------------------------------------ nodes
    def _syntax_nodes(self) -> DataFrame:
        props = F.map_concat(
            F.create_map(F.lit("node_type"), F.col("kind"), F.lit("line_text"), F.col("line_text"), *_fingerprint(F.col("fingerprint"))),
            F.when(F.col("role").isNotNull(), F.create_map(F.lit("role"), F.col("role"))).otherwise(_empty_props()),
            F.when(F.col("arg").isNotNull(), F.create_map(F.lit("arg"), F.col("arg"))).otherwise(_empty_props()),
        )
        span = F.struct("lineno", "col_offset", "end_lineno", "end_col_offset")
        return self._f("node").select(
            "file_id", "seq", "element_id", "kind", "qualname", "label", span.alias("span"), props.alias("properties")
        )

    @cached_property
    def _calls(self) -> DataFrame:
        """Each call with what its callee resolves to; stored, since nodes, edges and metrics need it."""
        calls = self._f("call").select("file_id", "seq", "scope_path", "callee", "qualname", "element_id",
                                       "placeholder_id", "placeholder_fingerprint")
        full = calls.select("file_id", "seq", "scope_path", F.col("callee").alias("key"), F.lit(0).alias("lookup_kind"))
        last = calls.filter(F.col("callee").contains(".")).select(
            "file_id", "seq", "scope_path", F.substring_index("callee", ".", -1).alias("key"), F.lit(1).alias("lookup_kind")
        )
        found = self._latest_binding(full.unionByName(last), F.array_distinct(F.array("name", "qualified_name")))
        by_kind = found.groupBy("file_id", "seq").agg(
            F.max(F.when(F.col("lookup_kind") == 0, F.col("target_id"))).alias("t_full"),
            F.max(F.when(F.col("lookup_kind") == 1, F.col("target_id"))).alias("t_last"),
        )
        return cut_lineage(calls.join(by_kind, ["file_id", "seq"], "left").select(
            "file_id", "seq", "callee", "qualname", F.col("element_id").alias("call_id"), "placeholder_id",
            "placeholder_fingerprint", F.coalesce("t_full", "t_last").alias("resolved_id"),
        ))

    def external_symbols(self) -> DataFrame:
        """A placeholder Constant node for each call that resolves to no visible binding."""
        unresolved = self._calls.filter(F.col("resolved_id").isNull())
        props = F.create_map(
            F.lit("node_type"), F.lit("Constant"), F.lit("line_text"), F.lit(""),
            *_fingerprint(F.col("placeholder_fingerprint")), F.lit("role"), F.lit("external_symbol"),
        )
        span = F.struct(*[F.lit(None).cast("int").alias(c) for c in ["lineno", "col_offset", "end_lineno", "end_col_offset"]])
        return unresolved.select(
            "file_id", "seq", F.col("placeholder_id").alias("element_id"), F.lit("Constant").alias("kind"), "qualname",
            F.col("callee").alias("label"), span.alias("span"), props.alias("properties"),
        )

    def node_events(self) -> DataFrame:
        """Node events per file, duplicates by content id included (the bag of emissions)."""
        return self._syntax_nodes().unionByName(self.external_symbols())

    # ------------------------------------------------------------ edges
    @staticmethod
    def _edge(df: DataFrame, edge_type: Column, props: Column, props_json: Column) -> DataFrame:
        return df.select("file_id", "seq", "source_id", "target_id", edge_type.alias("edge_type"),
                         props.alias("properties"), props_json.alias("props_json"))

    def ast_edges(self) -> DataFrame:
        df = self._f("ast").select("file_id", "seq", F.col("parent_id").alias("source_id"), F.col("element_id").alias("target_id"))
        return self._edge(df, F.lit("AST_CHILD"), _empty_props(), F.lit("{}"))

    def cfg_edges(self) -> DataFrame:
        w = Window.partitionBy("file_id", "block_id").orderBy("block_pos")
        stmts = self._f("stmt").select("file_id", "seq", "block_id", "block_kind", "block_pos", "element_id")
        df = stmts.withColumn("source_id", F.lag("element_id").over(w)).filter(F.col("source_id").isNotNull()).select(
            "file_id", "seq", "source_id", F.col("element_id").alias("target_id"), "block_kind"
        )
        return self._edge(df, F.col("block_kind"), _empty_props(), F.lit("{}"))

    def definition_edges(self) -> DataFrame:
        df = self._f("def").select("file_id", "seq", F.col("parent_id").alias("source_id"), F.col("element_id").alias("target_id"), "name")
        props = F.create_map(F.lit("name"), F.col("name"), F.lit("role"), F.lit("definition"))
        return self._edge(df, F.lit("DFG"), props, H.canonical_properties_json(props))

    @cached_property
    def _uses(self) -> DataFrame:
        """Each read of a name with what it is bound to; stored, since edges and metrics need it."""
        reads = self._f("read").select("file_id", "seq", "scope_path", F.col("name").alias("key"), F.lit(0).alias("lookup_kind"),
                                       F.col("element_id").alias("reader_id"), "name")
        found = self._latest_binding(reads.drop("reader_id", "name"), F.array("name"))
        return cut_lineage(reads.join(found, ["file_id", "seq"]).select(
            "file_id", "seq", F.col("target_id").alias("source_id"), F.col("reader_id").alias("target_id"), "name"
        ))

    def def_use_edges(self) -> DataFrame:
        props = F.create_map(F.lit("name"), F.col("name"))
        return self._edge(self._uses, F.lit("DFG"), props, H.canonical_properties_json(props))

    def call_edges(self) -> DataFrame:
        calls = self._calls.select(
            "file_id", "seq", F.col("call_id").alias("source_id"),
            F.coalesce("resolved_id", "placeholder_id").alias("target_id"), "callee",
        )
        props = F.create_map(F.lit("callee"), F.col("callee"))
        return self._edge(calls, F.lit("CALLS"), props, H.canonical_properties_json(props))

    def edge_events(self) -> DataFrame:
        """All edge events with content ids; duplicates by id included (the bag of emissions)."""
        edges = (
            self.ast_edges().unionByName(self.cfg_edges()).unionByName(self.definition_edges())
            .unionByName(self.def_use_edges()).unionByName(self.call_edges())
        )
        ctx = self.files.select("file_id", "repo", "file_path")
        return edges.join(ctx, "file_id").withColumn(
            "edge_id", H.edge_id("repo", "file_path", "edge_type", "source_id", "target_id", "props_json")
        ).drop("props_json")

    # ------------------------------------------------------------ per-file results
    def parse_errors(self) -> DataFrame:
        facts = self.facts if "facts" in self.__dict__ else syntax_facts(self.read, ())
        errs = facts.filter("fact = 'error'").select("file_id", "error_type", "message", F.col("lineno"), F.col("col_offset").alias("offset"))
        return self.files.select("file_id", "repo", "commit_sha", "file_path").join(errs, "file_id")

    def graph_metrics(self) -> DataFrame:
        """Per parsed file: node events and AST, CFG, DFG and call edge events (duplicates included)."""
        fact = F.col("fact")
        counts = self.facts.groupBy("file_id").agg(
            F.count_if(fact == "node").alias("nodes"), F.count_if(fact == "ast").alias("ast_edge_count"),
            # A statement is linked to the one before it, which the first of a block lacks.
            F.count_if((fact == "stmt") & (F.col("block_pos") > 0)).alias("cfg_edge_count"), F.count_if(fact == "def").alias("definitions"),
        ).filter("nodes > 0")
        uses = self._uses.groupBy("file_id").agg(F.count(F.lit(1)).alias("uses"))
        calls = self._calls.groupBy("file_id").agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("resolved_id").isNull()).alias("placeholders"))
        joined = counts.join(uses, "file_id", "left").join(calls, "file_id", "left").fillna(0)
        return joined.select(
            "file_id", (F.col("nodes") + F.col("placeholders")).alias("ast_node_count"), "ast_edge_count", "cfg_edge_count",
            (F.col("definitions") + F.col("uses")).alias("dfg_edge_count"), F.col("calls").alias("call_edge_count"))

    def declaration_counts(self) -> DataFrame:
        """Per parsed file: class definitions, function definitions (async, nested and methods
        included) and import statements."""
        k = F.col("kind")
        parsed = self._f("node") if "facts" in self.__dict__ else syntax_facts(self.read, ("declaration",)).filter("fact IN ('file', 'declaration')")
        return parsed.groupBy("file_id").agg(
            F.count_if(k == "ClassDef").alias("class_count"),
            F.count_if(k.isin("FunctionDef", "AsyncFunctionDef")).alias("function_count"),
            F.count_if(k.isin("Import", "ImportFrom")).alias("import_count"),
        )

    def call_sites(self) -> DataFrame:
        """Every call outside callee expressions and parameter annotations, with its dotted callee
        name and start position."""
        return syntax_facts(self.read, ("site",)).filter("fact = 'site'").select("file_id", "lineno", "col_offset", "callee")

    def file_metadata(self) -> DataFrame:
        """Metadata of each parsed file: text size, lines, content hash, graph and declaration counts."""
        text = self.files.select(
            "file_id", "repo", "commit_sha", "file_path",
            F.octet_length("text").cast("bigint").alias("file_size_bytes"),
            H.line_count("text").alias("line_count"),
            H.content_hash("file_path", "text").alias("content_hash"),
        )
        return text.join(self.graph_metrics(), "file_id").join(self.declaration_counts(), "file_id")
