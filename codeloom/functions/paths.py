"""Path expressions: normalization, components, repository-relative paths, path order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_listing_path(path: Column | str) -> Column:
    """Collapse repeated '/' and drop a leading './'."""
    collapsed = F.regexp_replace(_col(path), "/{2,}", "/")
    return F.regexp_replace(collapsed, r"\A\./", "")


def components(path: Column | str) -> Column:
    """The '/'-separated components of a path."""
    return F.split(_col(path), "/", -1)


def file_name(path: Column | str) -> Column:
    return F.element_at(components(path), -1)


def top_level(path: Column | str) -> Column:
    """First component; a root-level file is its own top level."""
    return F.element_at(components(path), 1)


def path_order_key(path: Column | str) -> Column:
    """Sort key comparing paths component by component in code-point order.

    Spark compares arrays element-wise and strings by UTF-8 bytes (code-point order),
    and a shorter array that is a prefix sorts first, so 'a/b.py' precedes 'a.py'.
    """
    return components(path)


def repo_relative(file_path: Column | str, root_path: Column | str) -> Column:
    """Remove a leading '<root_path>/' from a path; other paths are unchanged."""
    fp, root = _col(file_path), _col(root_path)
    prefix = F.concat(root, F.lit("/"))
    return F.when(root.isNotNull() & fp.startswith(prefix), F.substring(fp, F.length(prefix) + 1, 1 << 30)).otherwise(fp)
