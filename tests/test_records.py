from pyspark.sql import functions as F

from tallyml.functions.records import plain_number
from tallyml.operators.records import status_of_pieces


def test_nothing_may_follow_a_number(spark):
    pieces = ["39", "-1.5", "39\r", "39\n", "39\u0085", "39\u2028", "4O", ""]
    df = spark.createDataFrame([(x,) for x in pieces], "x string")
    assert [r[0] for r in df.select(plain_number("x")).collect()] == [39.0, -1.5] + [None] * 6


def test_other_defects_of_a_long_line(spark):
    df = spark.createDataFrame([(["4O", "yes", "?"],), (["40", "maybe", "?"],), (["40", "yes", "?"],)], "p array<string>")
    for allow_long, expected in ((False, ["long"] * 3), (True, ["bad_number", "bad_label", "ok"])):
        status = status_of_pieces(F.lit("x"), F.col("p"), [0], 1, ["yes"], 2, allow_long)
        assert [r[0] for r in df.select(status).collect()] == expected
