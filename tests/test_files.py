from vitalspark.sources import exam_files, files


def test_scoring_csv_binds_by_name(spark, tmp_path):
    # A made-up scoring file: byte-order mark, own column order, a target column.
    text = ("﻿target,oldpeak,exang,thalach,restecg,fbs,chol,trestbps,cp,sex,age\n"
            "1,.7,0,150,0,0,?,130,2,1,63\n"
            "0,1.0,1,140,1,1,250,,3,0,45")
    (tmp_path / "requests.csv").write_text(text, encoding="utf-8")
    rows = files.read_scoring_csv(spark, str(tmp_path / "requests.csv")).collect()
    assert rows[0].asDict() == {"age": 63.0, "sex": 1.0, "cp": 2.0, "trestbps": 130.0, "chol": None, "fbs": 0.0,
                                "restecg": 0.0, "thalach": 150.0, "exang": 0.0, "oldpeak": 0.7}
    assert rows[1].trestbps is None and rows[1].chol == 250.0


def test_raw_files_become_numbered_lines(spark, tmp_path):
    # Made-up raw exam files in the headerless positional layout.
    (tmp_path / "processed.aa1.000.data").write_text(
        "57,0,3,128,219,0,1,163,0,1.4,2,0,3,0\n# note\n57,0,3,128,219,0,1,163,0,2.3,?,?,?,1\n")
    (tmp_path / "processed.bb2.000.data").write_text("45.0,0,2,120,220,0,0,170,0,0,?,?,?,0")
    lines = files.lines_of_files(spark, str(tmp_path / "processed.*"))
    got = sorted((r.file_name, r.line_no) for r in lines.collect())
    assert got == [("processed.aa1.000.data", 1), ("processed.aa1.000.data", 2), ("processed.aa1.000.data", 3),
                   ("processed.bb2.000.data", 1)]
    typed = exam_files.typed_records(exam_files.classify_lines(lines)).collect()
    assert sorted((r.site_code, r.line_no) for r in typed) == [("aa1", 1), ("aa1", 3), ("bb2", 1)]
