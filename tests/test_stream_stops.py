"""A stream that is stopped between any two of its writes and started again."""

from orderlake import checking, duckdb_sql
from orderlake.plans.store import PartSet
from orderlake.session import work_dir
from orderlake.sources.landed import landed_before, landed_from, read_raw
from orderlake.streaming import feeds


def test_daily_revenue_survives_a_stop_at_every_write(spark, small_dir, monkeypatch):
    root, tables = work_dir(spark, "test-stops"), {"orders": "purchase_orders", "lines": "order_lines"}
    landed = {name: read_raw(spark, small_dir, table) for name, table in tables.items()}
    spans = ["2018-01-01", "2020-01-01", "2021-01-01", "2030-01-01"]
    calls, write, commit = [], PartSet.write, PartSet.commit

    def stopping_write(self, df):
        calls.append("write")
        if len(calls) in (4, 6, 9):  # the first, second and third write of the second batch
            raise RuntimeError("stopped before a write")
        return write(self, df)

    def stopping_commit(self, changed, tag=None):
        commit(self, changed, tag)
        if tag == 1:
            raise RuntimeError("stopped after the commit")

    monkeypatch.setattr(PartSet, "write", stopping_write)
    monkeypatch.setattr(PartSet, "commit", stopping_commit)
    stops = 0
    for first, last in zip(spans, spans[1:], strict=False):
        for name, rows in landed.items():
            landed_before(landed_from(rows, first), last).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        while True:
            query = feeds.daily_revenue_stream(spark, f"{root}/orders", f"{root}/lines", landed["orders"].schema, landed["lines"].schema, f"{root}/out", f"{root}/progress")
            try:
                query.awaitTermination()
                break
            except Exception as stopped:
                assert "stopped" in str(stopped)
                stops += 1
    assert stops == 4
    result = PartSet(spark, f"{root}/out").read("daily")
    assert checking.compare(result, checking.duckdb_result(small_dir, duckdb_sql.RUNNING_DAILY_VALUE)) == []
