"""Jobs that discover Python files in the directory listings of registered repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codeloom.operators import code_quality as Q
from codeloom.operators import discovery as D
from codeloom.operators import imports as I
from codeloom.session import read_table


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tree_entries")


def _repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "code_repos")


def discovered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.discover_python_files(_listing(spark, tables_dir), _repos(spark, tables_dir))


def discover_python_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discovered_files(spark, tables_dir)


def discover_with_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.discover_python_files(_listing(spark, tables_dir), _repos(spark, tables_dir), include_tests=True)


def exclude_dirs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.exclude_dirs(_listing(spark, tables_dir))


def exclude_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.exclude_tests(_listing(spark, tables_dir))


def exclude_top_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.exclude_top_level(_listing(spark, tables_dir), _repos(spark, tables_dir))


def exclude_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.exclude_patterns(_listing(spark, tables_dir), _repos(spark, tables_dir))


def discovery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.discovery_summary(discovered_files(spark, tables_dir), _repos(spark, tables_dir))


def sort_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.sort_paths(discovered_files(spark, tables_dir))


def sample_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.sample_paths(discovered_files(spark, tables_dir))


def module_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.module_names(discovered_files(spark, tables_dir))


def import_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of each checkout that import each other in a circle."""
    return I.import_cycles(read_table(spark, tables_dir, "checkout_files"), _repos(spark, tables_dir))


def link_calls_across_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls of imported functions and classes, with the files that define them."""
    return I.calls_across_files(read_table(spark, tables_dir, "checkout_files"), _repos(spark, tables_dir))


def tests_to_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test files that import each file of a checkout, directly or not."""
    return I.tests_to_run(read_table(spark, tables_dir, "checkout_files"), _repos(spark, tables_dir))


def function_complexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branching complexity and calls of each function."""
    return Q.function_complexity(read_table(spark, tables_dir, "checkout_files"), _repos(spark, tables_dir))


def copied_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Functions and blocks that several files hold, at their largest extent."""
    return Q.copied_code(read_table(spark, tables_dir, "checkout_files"), _repos(spark, tables_dir))


def unused_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Functions and classes that nothing in their repository uses."""
    return Q.unused_definitions(read_table(spark, tables_dir, "checkout_files"), _repos(spark, tables_dir))
