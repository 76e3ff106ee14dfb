from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from meterloom.operators.hot_keys import TASK_ROWS_OPTION
from meterloom.operators.runs import with_run_numbers
from meterloom.plans.readings import device_series
from tests.builders import make_readings_df, sample
from tests.compare import collect_sorted_rows


def test_partition_count_scales_with_input_to_bound_partition_size(spark, set_option):
    set_option("spark.sql.shuffle.partitions", 2)
    set_option(TASK_ROWS_OPTION, 100)
    samples = (
        sample(n, device_id=f"d{n // 4}", state=str(n // 2)) for n in range(1200)
    )
    runs_df = with_run_numbers(
        device_series(make_readings_df(spark, *samples)), "state", "run"
    )
    partition_stats_df = runs_df.groupBy(spark_partition_id()).agg(
        count("*"), F.max("run")
    )
    assert max(row_count for _, row_count, _ in partition_stats_df.collect()) <= 200
    assert collect_sorted_rows(runs_df.groupBy("run").count()) == [(1, 600), (2, 600)]
