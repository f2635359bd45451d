"""Every query with a SQL cross-check agrees with DuckDB's reading of that SQL on the same tables.

The SQL files beside the jobs compute each result densely (filled panels, row_number, recursive
walks), independently of the sparse Spark plans.
"""

import pytest

from oracle import SQL_DIR, compare
from jevons.plans import jobs

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_dir, name, folder):
    diffs = compare(spark, getattr(jobs, name), str(data_dir / folder), name, tol=1e-9)
    assert not diffs, diffs
