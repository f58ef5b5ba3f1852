"""codeloom: code property graphs of Python code bases, built and kept current with Spark.

The package turns tables of Python source files into graph nodes, graph edges,
per-file metrics and parse errors, decodes and compacts keyed event logs of those
graphs, keeps graph and metadata stores current with idempotent upserts (batch and
Structured Streaming), and answers graph questions over the stored graph.

Layout:
    functions/  column expressions (hashes, text normalization, paths, JSON decoding)
    sources/    readers and writers (directory listings, source rows, event logs, brokers)
    operators/  DataFrame-to-DataFrame operators
    plans/      jobs over a folder of tables, composed from the operators
    streaming/  Structured Streaming jobs
"""

__all__ = ["session"]
