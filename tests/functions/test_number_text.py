import math
from random import Random

from pyspark.sql.functions import col

from meterloom.functions.number_text import shortest_text, two_decimals


def format_numbers(spark, numbers, formatter):
    df = spark.createDataFrame([(number,) for number in numbers], "number double")
    return [row[0] for row in df.select(formatter(col("number"))).collect()]


def test_shortest_text_matches_python_repr(spark):
    numbers = [
        1001.0,
        -1.0,
        6553.5,
        -0.001,
        -0.0005,
        -0.00012,
        -1e-5,
        -2.5e-300,
        1e7,
        12345678.25,
    ]
    numbers += [1e15, 1e16, 1.5e22, math.inf, -math.inf]
    assert format_numbers(spark, numbers, shortest_text) == [
        repr(number) for number in numbers
    ]


def test_two_decimals_matches_python_format(spark):
    rng = Random(0)
    numbers = [rng.randrange(-(10**7), 10**7) / 1000 for _ in range(2000)] + [
        6.0,
        -math.inf,
    ]
    assert format_numbers(spark, numbers, two_decimals) == [
        f"{number:.2f}" for number in numbers
    ]
