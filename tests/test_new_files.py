"""Loading new and changed landed files into staging tables."""

import os

from orderlake.plans.new_files import FileStaging
from orderlake.plans.store import PartSet

HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state,loaded_at"
TURNED = "LOADED_AT,Seller_State , SELLER_CITY,seller_zip_code_prefix,seller_id"


def write(path, header, *rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *rows]) + "\n")


def outcome(report):
    return {r["file"]: (r["action"], r["rows"]) for r in report.collect()}


def sellers(staging):
    return sorted((r["seller_id"], r["seller_city"], str(r["loaded_at"])) for r in staging.read("sellers").collect())


def test_only_new_and_changed_files_are_loaded(spark, tmp_path):
    landing = tmp_path / "landing"
    write(landing / "sellers/a+b 1.csv", HEADER, "s1,01000,lyon,sp,2020-01-02 03:04:05", "s1,01000,lyon,sp,2020-01-02 03:04:05")
    write(landing / "sellers/b=[2].csv", TURNED, "2020-02-01 00:00:00,rj,oslo,02000,s2")
    write(landing / "sellers/empty.csv", HEADER)
    (landing / "sellers/nothing.csv").write_text("")
    staging = FileStaging(spark, f"{tmp_path}/staging")
    none = {"empty.csv": ("skipped", 0), "nothing.csv": ("skipped", 0)}
    assert outcome(staging.load(str(landing))) == {"a+b 1.csv": ("loaded", 2), "b=[2].csv": ("loaded", 1), "empty.csv": ("loaded", 0), "nothing.csv": ("loaded", 0)}
    first = [("s1", "lyon", "2020-01-02 03:04:05")] * 2 + [("s2", "oslo", "2020-02-01 00:00:00")]
    assert sellers(staging) == first

    # The same rows in another order of columns are no change; one row less is.
    write(landing / "sellers/b=[2].csv", HEADER, "s2,02000,oslo,rj,2020-02-01 00:00:00")
    write(landing / "sellers/a+b 1.csv", HEADER, "s1,01000,lyon,sp,2020-01-02 03:04:05")
    assert outcome(staging.load(str(landing))) == {"a+b 1.csv": ("replaced", 1), "b=[2].csv": ("skipped", 0)} | none
    assert sellers(staging) == first[1:]
    commits = staging.parts.last_commit()
    assert {action for action, _ in outcome(staging.load(str(landing))).values()} == {"skipped"}
    assert staging.parts.last_commit() == commits


def test_a_changed_part_of_a_folder_is_found(spark, tmp_path):
    part = tmp_path / "landing/sellers/2020-01/part-2.csv"
    write(part.with_name("part-1.csv"), HEADER, "s1,01000,lyon,sp,2020-01-02 03:04:05")
    write(part, HEADER, "s2,02000,oslo,rj,2020-01-03 00:00:00")
    staging = FileStaging(spark, f"{tmp_path}/staging")
    assert outcome(staging.load(str(tmp_path / "landing"))) == {"2020-01": ("loaded", 2)}
    before = part.stat().st_mtime
    write(part, HEADER, "s2,02000,rome,rj,2020-01-03 00:00:00")
    os.utime(part, (before + 5, before + 5))  # of the same size, only later
    assert outcome(staging.load(str(tmp_path / "landing"))) == {"2020-01": ("replaced", 2)}
    assert [city for _, city, _ in sellers(staging)] == ["lyon", "rome"]
    part.write_text("")
    assert outcome(staging.load(str(tmp_path / "landing"))) == {"2020-01": ("replaced", 1)}


def test_a_run_that_stops_before_its_commit_loads_nothing(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    write(landing / "sellers/a.csv", HEADER, "s1,01000,lyon,sp,2020-01-02 03:04:05")
    staging = FileStaging(spark, f"{tmp_path}/staging")
    with monkeypatch.context() as stopped:
        stopped.setattr(PartSet, "commit", lambda *_: 1 / 0)
        try:
            staging.load(str(landing))
        except ZeroDivisionError:
            pass
    again = FileStaging(spark, f"{tmp_path}/staging")
    assert again.read("sellers") is None
    assert outcome(again.load(str(landing))) == {"a.csv": ("loaded", 1)}
    assert len(sellers(again)) == 1
