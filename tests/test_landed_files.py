"""Raw exam files read in blocks, and added once as they land."""

import pytest

from vitalspark.sources import files
from vitalspark.streaming import landed_files

# A made-up valid exam line.
LINE = "57,0,3,128,219,0,1,163,0,1.4,2,0,3,0"


def test_line_numbers_hold_at_any_block_size(spark, tmp_path):
    lines = [f"{i}," * (i % 7) for i in range(500)]
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    wanted = sorted((name, i + 1, line) for name in ("a.txt", "b.txt") for i, line in enumerate(lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for block in ("100", "999", size):
            spark.conf.set("spark.sql.files.maxPartitionBytes", block)
            assert sorted(map(tuple, files.lines_of_files(spark, str(tmp_path)).collect())) == wanted
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_files_are_added_once_even_after_a_failure(spark, tmp_path, monkeypatch):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    sites = spark.createDataFrame([("aa1",), ("bb2",)], "site_code string")
    (landing / "notes.txt").write_text("nothing\n")
    with pytest.raises(FileNotFoundError):
        landed_files.add_landed_files(spark, str(landing), sites, out)
    (landing / "processed.aa1.000.data").write_text(f"{LINE}\n# note\n\n{LINE}\n")
    assert landed_files.add_landed_files(spark, str(landing), sites, out).count() == 2
    assert landed_files.add_landed_files(spark, str(landing), sites, out).count() == 2
    (landing / "processed.bb2.000.data").write_text(f"x\n{LINE}\r\n")
    append = landed_files.append_new_rows

    def fail_after_exams(spark, rows, path, *rest):
        if path.endswith("quarantine"):
            raise OSError("made-up failure between the two writes")
        append(spark, rows, path, *rest)
    monkeypatch.setattr(landed_files, "append_new_rows", fail_after_exams)
    with pytest.raises(Exception, match="made-up failure"):
        landed_files.add_landed_files(spark, str(landing), sites, out)
    monkeypatch.undo()
    rows = landed_files.add_landed_files(spark, str(landing), sites, out).collect()
    assert "added_in" not in rows[0]
    assert sorted((r.site_code, r.line_no) for r in rows) == [("aa1", 1), ("aa1", 4), ("bb2", 2)]
    rejected = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r.file_name, r.line_no, r.reason) for r in rejected) == [
        ("notes.txt", 1, "field_count"), ("processed.aa1.000.data", 2, "comment"),
        ("processed.aa1.000.data", 3, "blank"), ("processed.bb2.000.data", 1, "field_count")]
