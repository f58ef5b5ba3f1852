"""The history of code graphs: between which versions of its file each node and edge held.

A row covers an unbroken run of versions, so an element that stays for a thousand commits takes one
row, and the graph as of any commit is read from the history without the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeloom.functions import events as E
from codeloom.operators.event_log import event_core, version_order
from codeloom.session import cut_lineage

FILE = ["repo", "file_path"]


def graph_history(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The versions of each file (repo, file_path, commit_sha, number from 1 on), and the history:
    repo, file_path, id_type (node or edge), event_id, from_commit, to_commit (the version after
    the run, null if it lasts) and the same as numbers, from_number and to_number.

    Records without a commit are left out. Repeated records change nothing.
    """
    kind = F.when(F.col("topic") == E.TOPIC_NODES, "node").when(F.col("topic") == E.TOPIC_EDGES, "edge")
    held = event_core(log).filter("commit_sha IS NOT NULL").withColumn("id_type", kind).withColumn(
        "event_id", F.when(F.col("id_type") == "node", F.col("element_id")).when(F.col("id_type") == "edge", F.col("edge_id")))
    # Records of other topics have no id, but their version counts. Stored, since it is read twice.
    held = cut_lineage(held.groupBy(*FILE, "commit_sha", "id_type", "event_id").agg(F.min("event_ts").alias("at")))
    in_order = Window.partitionBy(*FILE).orderBy(version_order("at", "commit_sha"))
    versions = held.groupBy(*FILE, "commit_sha").agg(F.min("at").alias("at")).select(
        *FILE, "commit_sha", F.row_number().over(in_order).alias("number"), F.lead("commit_sha").over(in_order).alias("next"))
    versions = cut_lineage(versions)

    # Within an unbroken run, the version's number and the number of the id's row grow alike.
    by_id = Window.partitionBy(*FILE, "id_type", "event_id").orderBy("number")
    numbered = held.filter("id_type IS NOT NULL").join(versions, [*FILE, "commit_sha"]).withColumn("run", F.col("number") - F.row_number().over(by_id))
    runs = numbered.groupBy(*FILE, "id_type", "event_id", "run").agg(
        F.min_by("commit_sha", "number").alias("from_commit"), F.max_by("next", "number").alias("to_commit"),
        F.min("number").alias("from_number"), (F.max("number") + 1).alias("last"))
    return versions.drop("next"), runs.select(
        *FILE, "id_type", "event_id", "from_commit", "to_commit", "from_number", F.when(F.col("to_commit").isNotNull(), F.col("last")).alias("to_number"))


def graph_as_of(versions: DataFrame, history: DataFrame, commits: DataFrame) -> DataFrame:
    """The ids that the files hold at the given commits (repo, file_path, commit_sha)."""
    wanted = versions.join(commits.select(*FILE, "commit_sha").distinct(), [*FILE, "commit_sha"])
    covers = (F.col("from_number") <= F.col("number")) & (F.col("to_number").isNull() | (F.col("to_number") > F.col("number")))
    return history.join(wanted, FILE).filter(covers).select(*FILE, "commit_sha", "id_type", "event_id")
