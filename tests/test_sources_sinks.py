import csv
import glob
import os
import tempfile

from pyspark.sql import functions as F

from paddock.plans import forcing as fz
from paddock.sources.sinks import write_forcing_csv, write_forcing_per_sensor, write_table_csv


def _write(path, header, rows, encoding="utf-8"):
    with open(path, "w", newline="", encoding=encoding) as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)


def test_station_file_without_rain_column_leaves_rain_to_the_backup(spark):
    # Made-up logger files: the main station's lacks the rain column, the backup's has an empty field.
    from paddock.plans.weather import merge_station_files
    d = tempfile.mkdtemp(prefix="paddock-csv-")
    os.mkdir(f"{d}/in")
    time, temp, rain = "Time", "Air Temperature Secondary (°C)", "Calculated Fallen Rain (mm)"
    _write(f"{d}/in/M1.csv", [temp, time], [["10", "2025-01-01T10:00:00Z"], ["12", "2025-01-02T10:00:00Z"]])
    _write(f"{d}/in/B1.csv", [time, rain, temp], [["2025-01-01T09:00:00Z", "3.5", "99"], ["2025-01-03T09:00:00Z", "", "9"]])
    _write(f"{d}/in/M2.csv", [time, rain], [["2025-01-01T09:00:00Z", ""]])
    _write(f"{d}/in/B2.csv", [time, rain], [["2025-01-01T09:00:00Z", "8"]])
    stations = spark.createDataFrame([("M1", 1, "main"), ("B1", 1, "backup"), ("M2", 2, "main"), ("B2", 2, "backup")],
                                     "station_id string, site_id long, role string")
    merged = merge_station_files(spark, f"{d}/in", stations, f"{d}/out")
    got = merged.select("site_id", F.unix_micros("datetime_utc") / 86_400_000_000 - 20089, "air_temp_c", "fallen_rain_mm").collect()
    assert sorted(map(tuple, got)) == [(1, 0.0, 10.0, 3.5), (1, 1.0, 12.0, None), (1, 2.0, 9.0, 0.0), (2, 0.0, None, 0.0)]
    [part] = glob.glob(f"{d}/out/site_id=1/part-*.csv")
    assert [line.split(",")[6] for line in open(part).read().splitlines()] == ["fallen_rain_mm", "3.5", "NA", "0.0"]


def test_forcing_csv_has_index_headers_and_empty_missing(spark):
    import datetime as dt
    d = tempfile.mkdtemp(prefix="paddock-out-")
    rows = [(dt.date(2025, 1, 2), 1.0, None, 5.0, 9.0, 1.2, 2.0), (dt.date(2025, 1, 1), 0.0, None, 4.0, 8.0, None, 1.0)]
    daily = spark.createDataFrame(rows, "date date, precipitation double, runoff double, minimum_temperature double, "
                                        "maximum_temperature double, vp_eff double, u_avg double")
    write_forcing_csv(fz.forcing_layout(daily), f"{d}/forcing")
    [part] = glob.glob(f"{d}/forcing/part-*.csv")
    lines = open(part).read().splitlines()
    assert lines[0] == "," + ",".join(fz.FORCING_HEADERS)
    assert lines[1].startswith("0,2025-01-01,0.0,,4.0,8.0,,,,,1.0,")
    assert lines[2].startswith("1,2025-01-02,1.0,")


def test_per_sensor_forcing_files_and_na_csv(spark):
    import datetime as dt
    d = tempfile.mkdtemp(prefix="paddock-out-")
    rows = [("S1", dt.date(2025, 1, 1), 1.0), ("S1", dt.date(2025, 1, 2), 2.0), ("S2", dt.date(2025, 1, 1), None)]
    df = spark.createDataFrame(rows, "sensor string, date date, precipitation double")
    write_forcing_per_sensor(fz.forcing_layout(df, ["sensor"]), f"{d}/per_sensor")
    assert sorted(n for n in os.listdir(f"{d}/per_sensor") if n.startswith("sensor=")) == ["sensor=S1", "sensor=S2"]
    [part] = glob.glob(f"{d}/per_sensor/sensor=S1/part-*.csv")
    assert [ln.split(",")[:3] for ln in open(part).read().splitlines()[1:]] == [["0", "2025-01-01", "1.0"],
                                                                               ["1", "2025-01-02", "2.0"]]
    write_table_csv(df, f"{d}/table")
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{d}/table/part-*.csv")))
    assert "S2,2025-01-01,NA" in text


def test_writers_keep_existing_output_unless_asked(spark):
    import pytest
    d = tempfile.mkdtemp(prefix="paddock-out-")
    df = spark.createDataFrame([(1, None)], "a int, b double")
    write_table_csv(df, f"{d}/t")
    with pytest.raises(Exception):
        write_table_csv(df, f"{d}/t")
    write_table_csv(df, f"{d}/t", mode="overwrite")
