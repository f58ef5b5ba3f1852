import os

import pytest
from codeloom.operators import discovery_sql as S
from codeloom.plans import discovery_jobs as J
from tests.compare import assert_same
from tests.conftest import data_root

NAMES = ["exclude_dirs", "exclude_tests", "exclude_top_level", "exclude_patterns", "discover_python_files",
         "discover_with_tests", "sort_paths", "sample_paths", "module_names", "discovery_summary"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_discovery_matches_reference_sql(spark, folder, name):
    tables = os.path.join(data_root(), folder)
    assert_same(getattr(J, name)(spark, tables), getattr(S, name.upper() + "_SQL"), tables)
