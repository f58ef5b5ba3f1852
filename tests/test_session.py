from pathlib import Path

from codeloom.session import cut_lineage, shared_dir


def test_stored_steps_take_less_room_than_their_rows(spark):
    folder = Path(shared_dir(spark).removeprefix("file:"))
    size = lambda: sum(p.stat().st_size for p in folder.rglob("*") if p.is_file())
    before = size()
    stored = cut_lineage(spark.range(100_000).selectExpr("id", "concat('repository/package/module_', id % 100, '.py') AS path"))
    assert stored.count() == 100_000 and stored.filter("path LIKE '%module_7.py'").count() == 1_000
    assert size() - before < 1_000_000  # the paths alone are 3 MB
