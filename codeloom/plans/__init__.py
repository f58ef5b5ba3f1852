"""Jobs over a folder of Parquet tables, composed from the operators.

Each job takes (spark, tables_dir) and returns a lazy DataFrame; the table names are those
of the code-graph warehouse: code_repos, tree_entries, source_files, source_pairs,
cpg_events, cpg_node_state, cpg_edge_state and file_metadata_docs.
"""
