"""Raw-file readers and writers, checked by round trips on invented files."""

import datetime as dt

from pyspark.sql import functions as F

from wearcast.operators.registry import clean_registry
from wearcast.sources import raw_files, sinks


def test_day_folders_and_missing_days(spark, tmp_path):
    root = tmp_path / "days"
    for day, dev in (("20250304", "AABBCCDDEEFF"), ("20250305", "AABBCCDDEEFF"), ("20250305", "112233445566")):
        d = root / day / dev
        d.mkdir(parents=True)
        (d / "all_data.csv").write_text(
            "Time,Acc_X (mg),Acc_Y (mg),Acc_Z (mg),Temperature (C)\n"
            f"{day[:4]}-{day[4:6]}-{day[6:]} 01:02:03.250,1.0,2.0,3.0,38.5\n")
    df = raw_files.read_day_folders(spark, str(root), ["20250305", "20250306"])
    got = sorted((r["device_id"], r["ts"], r["file_path"]) for r in df.collect())
    assert got == [("112233445566", dt.datetime(2025, 3, 5, 1, 2, 3, 250000), "20250305/112233445566/all_data.csv"),
                   ("aabbccddeeff", dt.datetime(2025, 3, 5, 1, 2, 3, 250000), "20250305/AABBCCDDEEFF/all_data.csv")]


def test_device_series_epoch_millis(spark, tmp_path):
    (tmp_path / "AABBCCDDEEFF.csv").write_text(
        "Time;Acc_X (mg);Acc_Y (mg);Acc_Z (mg);Temperature (C)\n1741050000123;1;2;3;38.5\n")
    r = raw_files.read_device_series(spark, str(tmp_path)).collect()[0]
    assert (r["device_id"], r["ts"], r["acc_x"]) == ("aabbccddeeff", dt.datetime(2025, 3, 4, 1, 0, 0, 123000), 1.0)


def test_registry_csv_quotes_and_row_numbers(spark, tmp_path):
    header = ",".join(f"c{i}" for i in range(19))
    # Made-up sheet for the test: a quoted comment with a comma and doubled quotes.
    body = [
        '0041,AABBCCDDEEFF,1,3/2/25 2:00 PM,9/2/25 9:00 AM,,,,Single,,,,,,None,"a ""b"", c",none,,',
        '0041A,AABBCCDDEEFF,1,10/2/25 2:00 PM,12/2/25 9:00 AM,,,,Single,,,,,,None,plain,none,,',
    ]
    (tmp_path / "sheet.csv").write_text(header + "\n" + "\n".join(body) + "\n")
    rows = raw_files.read_registry_csv(spark, str(tmp_path / "sheet.csv"))
    got = {r["subject_id"]: (r["row_no"], r["comments"]) for r in rows.collect()}
    assert got == {"0041": (2, 'a "b", c'), "0041A": (3, "plain")}
    assert clean_registry(rows).count() == 2


def test_partitioned_write_overwrites_only_its_partitions(spark, tmp_path):
    out = str(tmp_path / "series")
    a = spark.createDataFrame([("s1", 1), ("s2", 2)], "series_id string, v int")
    sinks.write_partitioned(a, out, "series_id", "v")
    sinks.write_partitioned(spark.createDataFrame([("s2", 5)], "series_id string, v int"), out, "series_id", "v")
    sinks.write_partitioned(spark.createDataFrame([("s2", 5)], "series_id string, v int"), out, "series_id", "v")
    got = sorted((r["series_id"], r["v"]) for r in spark.read.parquet(out).collect())
    assert got == [("s1", 1), ("s2", 5)]
