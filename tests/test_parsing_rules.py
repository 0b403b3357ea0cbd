"""Input that only looks valid. All values are made up for the tests."""

from pyspark.sql import functions as F

from shoplens.functions.jsontext import spaced_json


def column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_json_is_spaced_outside_strings_only(spark):
    compact = '{"a":[1,2,{"b":"x,y:\\\\\\"z,"}],"c":{}}'
    assert column(spark, [compact]).select(spaced_json(F.col("v"))).first()[0] == '{"a": [1, 2, {"b": "x,y:\\\\\\"z,"}], "c": {}}'
