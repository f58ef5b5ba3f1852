"""Cluster files by the shape of their metrics to spot generated or vendored code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHAPE_FEATURES = ["log_size", "nodes_per_line", "ast_share", "cfg_share", "dfg_share", "call_share", "decls_per_100_lines"]


def shape_features(latest_metadata: DataFrame) -> DataFrame:
    """Scale-free features of each file's latest metadata (nulls and zero sizes handled)."""
    m = latest_metadata.filter(F.col("ast_node_count").isNotNull() & F.col("line_count").isNotNull())
    edges = F.coalesce("ast_edge_count", F.lit(0)) + F.coalesce("cfg_edge_count", F.lit(0)) + F.coalesce("dfg_edge_count", F.lit(0)) + F.coalesce("call_edge_count", F.lit(0))
    lines = F.greatest(F.col("line_count"), F.lit(1))
    total = F.greatest(edges, F.lit(1))
    return m.select(
        "repo", "file_path",
        F.log1p(F.coalesce("file_size_bytes", F.lit(0))).alias("log_size"),
        (F.col("ast_node_count") / lines).alias("nodes_per_line"),
        (F.coalesce("ast_edge_count", F.lit(0)) / total).alias("ast_share"),
        (F.coalesce("cfg_edge_count", F.lit(0)) / total).alias("cfg_share"),
        (F.coalesce("dfg_edge_count", F.lit(0)) / total).alias("dfg_share"),
        (F.coalesce("call_edge_count", F.lit(0)) / total).alias("call_share"),
        ((F.coalesce("class_count", F.lit(0)) + F.coalesce("function_count", F.lit(0)) + F.coalesce("import_count", F.lit(0))) * 100.0 / lines).alias("decls_per_100_lines"),
    )


def file_shape_clusters(latest_metadata: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """k-means (Spark MLlib) over standardized shape features; one row per file with its
    cluster, the cluster's size and the file's distance to the cluster centre."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = shape_features(latest_metadata)
    assembled = VectorAssembler(inputCols=SHAPE_FEATURES, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    n = scaled.count()
    if n == 0:
        return feats.select("repo", "file_path", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("cluster_size"), F.lit(0.0).alias("distance"))
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    centers = model.clusterCenters()
    out = model.transform(scaled)
    center_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    dist = F.sqrt(F.aggregate(
        F.arrays_zip(vector_to_array("features").alias("x"), F.element_at(center_col, F.col("cluster") + 1).alias("c")),
        F.lit(0.0), lambda acc, p: acc + (p["x"] - p["c"]) * (p["x"] - p["c"]),
    ))
    sizes = out.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return out.select("repo", "file_path", "cluster", dist.alias("distance")).join(sizes, "cluster").select(
        "repo", "file_path", "cluster", "cluster_size", "distance"
    )
