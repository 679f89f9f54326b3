import pytest
from vitalspark.sources import exam_files


# Made-up raw exam lines covering the dirty variants.
RAW_LINES = [
    ("processed.aa1.000.data", 1, "57,0,3,128,219,0,1,163,0,1.4,2,0,3,0"),
    ("processed.aa1.000.data", 2, "57.0, 0.0, 3.0, 128.0, 219.0, 0.0, 1.0, 163.0, 0.0, .7, ?, ?, ?, 1\r"),
    ("processed.aa1.000.data", 3, "57,0,3,128,219,0,1,163,0,-.5,3,0,6"),
    ("processed.aa1.000.data", 4, "57;0;3;128;219;0;1;163;0;1.4;2;0;3;0"),
    ("processed.aa1.000.data", 5, "age,sex,cp,trestbps,chol,fbs,restecg,thalach,exang,oldpeak,slope,ca,thal,target"),
    ("processed.aa1.000.data", 6, "# comment"),
    ("processed.aa1.000.data", 7, "   "),
    ("processed.aa1.000.data", 8, "NA,NA,NA"),
    ("processed.aa1.000.data", 9, "57,0,n/a,128,219,0,1,163,0,1.4,2,0,3,0"),
    ("processed.aa1.000.data", 10, "﻿"),
    ("processed.bb2.001.data", 1, "57,0,3,128,219,0,1,163,0,1.4,2,0,3,0"),
]


def test_exam_line_classification(spark):
    lines = spark.createDataFrame(RAW_LINES, "file_name string, line_no long, line string")
    classified = exam_files.classify_lines(lines)
    rows = {(r.file_name, r.line_no): r for r in exam_files.typed_records(classified).collect()}
    assert sorted(rows) == [("processed.aa1.000.data", 1), ("processed.aa1.000.data", 2),
                            ("processed.bb2.001.data", 1)]
    two = rows[("processed.aa1.000.data", 2)]
    assert (two.site_code, two.oldpeak, two.slope, two.target) == ("aa1", 0.7, None, 1.0)
    reasons = {r.line_no: r.reason for r in exam_files.rejected_lines(classified).collect()}
    assert reasons == {3: "field_count", 4: "field_count", 5: "not_numeric", 6: "comment", 7: "blank",
                       8: "field_count", 9: "not_numeric", 10: "field_count"}


# A made-up text log covering kept and skipped entry variants.
LOG = """Timestamp: 2024-01-01 09:00:00
Model version: 1.0
Context: baseline_validation
Input shape: (4, 10)
Predictions: [0, 1, 1, 1]
Probabilities: [[0.9, 0.1], [0.4, 0.6], [0.2, 0.8], [0.3, 0.7]]
True labels: [0, 0, 1, 1]

Timestamp: 2024-01-01 09:00:00
Predictions: [1, 1]
True labels: [1, 1]
Context: first
Context: second
--------
\t
Timestamp: 2024-01-02 10:00:00\r
Predictions: [0, 1]

Timestamp: yesterday
Predictions: [0]
True labels: [0]

Timestamp: 2024-01-03 10:00:00
Predictions: [0, 1, 1
True labels: [0, 1, 1]

Timestamp: 2024-01-04 10:00:00
Predictions: [0, 1]
True labels: [0]

Timestamp: 2024-01-05 10:00:00
Predictions: []
True labels: []

Timestamp: 2024-01-06 10:00:00
Predictions: [1, 0, 0]
Probabilities: [[0.1, 0.9]]
True labels: [1, 1, 0]"""
