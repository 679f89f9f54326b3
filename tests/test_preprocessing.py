import pytest
from pyspark.sql import Row

from oracle import assert_matches_sql
from vitalspark.operators import features
from vitalspark.plans import preprocessing as P

CASES = [
    (P.impute_median, P.IMPUTE_MEDIAN_SQL, ["feature"]),
    (P.standardize, P.STANDARDIZE_SQL, ["feature"]),
    (P.impute_mode, P.IMPUTE_MODE_SQL, ["feature"]),
    (P.ordinal_encode, P.ORDINAL_ENCODE_SQL, ["feature", "value"]),
    (P.preprocess_scoring_rows, P.PREPROCESS_SCORING_ROWS_SQL, ["request_id"]),
    (P.predict_with_coefficients, P.PREDICT_WITH_COEFFICIENTS_SQL, ["request_id"]),
    (P.check_transform, P.CHECK_TRANSFORM_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_preprocessing_matches_sql(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql, key=key, rel=1e-9, abs_=1e-9)


FIVE = [  # five made-up patients: five continuous then five categorical values
    (48.0, 118.0, 204.0, 161.0, 0.6, 0.0, 2.0, 0.0, 1.0, 0.0),
    (67.0, 152.0, None, 128.0, 1.8, 1.0, 4.0, 1.0, 0.0, 1.0),
    (41.0, 126.0, 232.0, 174.0, None, 1.0, 3.0, 0.0, 0.0, 0.0),
    (59.0, 138.0, 276.0, 139.0, 2.6, 0.0, 4.0, 0.0, 2.0, 1.0),
    (52.0, 132.0, 248.0, 155.0, 0.2, 1.0, 1.0, 1.0, 0.0, 0.0),
]
COLS = ["age", "trestbps", "chol", "thalach", "oldpeak", "sex", "cp", "fbs", "restecg", "exang"]


@pytest.fixture(scope="module")
def five(spark):
    return spark.createDataFrame(FIVE, ", ".join(f"{c} double" for c in COLS))


def test_five_row_statistics(spark, five):
    med = {r.feature: r.median for r in features.median_table(five, COLS[:5]).collect()}
    assert med == {"age": 52, "trestbps": 132, "chol": 240, "thalach": 155, "oldpeak": pytest.approx(1.2)}
    model = features.fit_preprocessing(five, COLS[:5], COLS[5:])
    scaler = model.stages[1].statistics()
    assert scaler["age"][0] == pytest.approx(53.4)
    assert scaler["age"][1] == pytest.approx(8.9577, abs=1e-4)
    assert scaler["chol"][1] == pytest.approx(23.3238, abs=1e-4)
    assert scaler["oldpeak"][1] == pytest.approx(0.8542, abs=1e-4)
    assert model.stages[2].statistics() == {"sex": 1.0, "cp": 4.0, "fbs": 0.0, "restecg": 0.0, "exang": 0.0}
    out = model.transform(five).select("cp").collect()
    assert [r.cp for r in out] == [1.0, 3.0, 2.0, 3.0, 0.0]


def test_unseen_category_and_numeric_order(spark):
    train = spark.createDataFrame([(2.0,), (10.0,), (10.0,)], "c double")
    model = features.OrdinalCoder(inputCols=["c"]).fit(train)
    test = spark.createDataFrame([(2.0,), (10.0,), (7.0,)], "c double")
    assert [r.c for r in model.transform(test).collect()] == [0.0, 1.0, -1.0]


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (float("nan"),)], "x double")
    model = features.fit_preprocessing(df, ["x"], [])
    assert [r.x for r in model.transform(df).collect()] == [0.0, 0.0, 0.0]


def test_all_missing_feature_is_an_error(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "x double, y double")
    with pytest.raises(Exception, match="x"):
        features.median_table(df, ["x", "y"]).collect()


def test_stages_save_and_load(spark, five, tmp_path):
    from pyspark.ml import PipelineModel
    model = features.fit_preprocessing(five, COLS[:5], COLS[5:])
    model.write().overwrite().save(str(tmp_path / "pre"))
    again = PipelineModel.load(str(tmp_path / "pre"))
    a = [tuple(r) for r in model.transform(five).collect()]
    b = [tuple(r) for r in again.transform(five).collect()]
    assert a == b


def test_scoring_rows_do_not_affect_each_other(spark, mid_dir):
    full = {r.request_id: tuple(r) for r in P.preprocess_scoring_rows(spark, mid_dir).collect()}
    model = P.fitted_preprocessing(spark, mid_dir)
    from vitalspark.sources.tables import read_table
    some = read_table(spark, mid_dir, "scoring_batches").filter("request_id % 7 = 3").select("request_id", *COLS)
    for r in model.transform(some).select("request_id", *COLS).collect():
        assert tuple(r) == full[r.request_id]
