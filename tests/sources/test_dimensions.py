import pytest
from pyspark.errors import PySparkException

from meterloom.plans.fleet.registry import with_prices
from meterloom.sources.dimensions import read_devices, read_rate_card
from tests.builders import at
from tests.compare import collect_sorted_rows

HEADER = "device_id,site_id,device_type,expected_interval_s,commissioned_at\n"


def test_csv_columns_are_resolved_by_name_and_values_are_preserved(spark, tmp_path):
    (tmp_path / "devices.csv").write_text(
        "note,commissioned_at,device_id,site_id,device_type,expected_interval_s\n"
        'x,2025-09-30T00:00:00.000123Z,d1 ," süd, ""3""\n\\",pump,300.0\n'
        ',,#2,"",Pump,\n',
        encoding="utf-8",
    )
    (tmp_path / "rate_card.csv").write_text(
        "device_type,unit_price,currency\r\npump,NaN,EUR\r\n"
    )
    priced_devices = with_prices(
        read_devices(spark, str(tmp_path)), read_rate_card(spark, str(tmp_path))
    )
    assert collect_sorted_rows(priced_devices) == [
        ("#2", None, "Pump", None, None, None, None, False),
        ("d1 ", ' süd, "3"\n\\', "pump", 300, at(0.000123), None, "EUR", True),
    ]


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path, set_option):
    set_option("spark.sql.files.maxPartitionBytes", 1000)
    rows = "".join(
        f'd{device_index},"a, ""b""",pump,60,\n' for device_index in range(300)
    )
    (tmp_path / "devices.csv").write_text(HEADER + rows)
    devices = read_devices(spark, str(tmp_path))
    assert devices.rdd.getNumPartitions() > 5
    assert collect_sorted_rows(devices.groupBy("site_id").count()) == [('a, "b"', 300)]


def test_missing_column_raises_error(spark, tmp_path):
    (tmp_path / "devices.csv").write_text(HEADER.replace("site_id,", ""))
    with pytest.raises(ValueError, match="lacks the columns site_id"):
        read_devices(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("row", "column"),
    [("d,s,t,60,soon", "commissioned_at"), ("d,s,t,1.5,", "expected_interval_s")],
)
def test_unparseable_field_raises_error(spark, tmp_path, row, column):
    (tmp_path / "devices.csv").write_text(HEADER + row)
    with pytest.raises(PySparkException, match=f"unreadable {column}"):
        read_devices(spark, str(tmp_path)).collect()
