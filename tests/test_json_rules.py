"""What counts as one JSON object and as a float."""

from pyspark.sql import functions as F

from playstar.functions.json_values import convert, is_single_object, numeric_value, parse_record
from pyspark.sql.types import FloatType, StructField


def test_only_one_object_passes(spark):
    texts = ['{"a":1}', ' {"a":[1,2]} ', '{"a":1}]', '{"a":1}],[{"a":2}', '{"a":1}{"a":2}', '{"a":1},{"a":2}', "[1]"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    ok = df.where(is_single_object(F.col("t"), parse_record(F.col("t")))).select("i").collect()
    assert sorted(r[0] for r in ok) == [0, 1]


def test_floats_need_number_syntax_and_a_finite_value(spark):
    field = StructField("length", FloatType())
    texts = ["12.5", " 3 ", "-1e3", ".5", "12f", "NaN", "Infinity", "1e39", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    made = convert(F.col("t"), numeric_value(F.col("t"), field), field)
    rows = {r[0]: (r[1], r[2] is None) for r in df.select("i", made.value, made.reason).collect()}
    assert [rows[i][0] for i in range(4)] == [12.5, 3.0, -1000.0, 0.5]
    assert all(rows[i] == (None, False) for i in range(4, 8)) and all(rows[i] == (None, True) for i in (8, 9))
