"""Bursts and restored records found in a stream equal those of the whole feed, whatever the
batches and restarts. The changes are made up for the tests."""

import datetime as dt
import random

import pytest

from plantlake.streaming.changes import change_stream
from plantlake.streaming.series import bursts, follow_bursts, follow_restored, restored_records

SCHEMA = "cambio_id bigint, origen_datos string, id_registro bigint, operacion string, fecha_cambio timestamp_ntz, fecha_llegada timestamp_ntz"
START = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def feed():
    """Changes in order of arrival, shuffled a little: late ones, some too late, and repeated ones."""
    draw = random.Random(3)
    rows = []
    for k in range(900):
        record = draw.choice([1, 1, 1, *range(2, 60)])
        happened = START + dt.timedelta(hours=draw.randrange(24 * 300))
        late = dt.timedelta(days=draw.choice([0, 0, 0, 0, 3, 12, 29.9, 30, 31, 45]))
        rows.append((k, "peru", record, draw.choice("IUUDD"), happened, happened + late))
    rows += [rows[k] for k in range(0, 900, 17)]
    return sorted(rows, key=lambda row: row[5] + dt.timedelta(hours=draw.randrange(40)))


def stream(spark, tmp, feed, parts, follow):
    """Feed the changes in several files, starting anew for each."""
    size = len(feed) // parts + 1
    for part in range(parts):
        spark.createDataFrame(feed[part * size : (part + 1) * size], SCHEMA).coalesce(1).write.parquet(f"{tmp}/inbox/{part}")
        source = change_stream(spark, f"{tmp}/inbox/*", spark.createDataFrame([], SCHEMA).schema)
        follow(source, f"{tmp}/state", f"{tmp}/checkpoint")


def by_record(feed):
    records = {}
    for row in sorted({row for row in feed if row[5] <= row[4] + dt.timedelta(days=30)}, key=lambda row: (row[4], row[0])):
        records.setdefault(row[2], []).append(row)
    return records


@pytest.mark.parametrize("parts", [1, 6])
def test_bursts(spark, tmp, feed, parts):
    expected = []
    for record, rows in by_record(feed).items():
        series = [[rows[0][4]]]
        for row in rows[1:]:
            if row[4] - series[-1][-1] <= dt.timedelta(days=7):
                series[-1].append(row[4])
            else:
                series.append([row[4]])
        expected += [("peru", record, each[0], each[-1], len(each)) for each in series if len(each) > 1]
    stream(spark, tmp, feed, parts, follow_bursts)
    assert sorted(map(tuple, bursts(spark, f"{tmp}/state").select("origen_datos", "id_registro", "inicio", "fin", "n_cambios").collect())) == sorted(expected)
    place = max((spark.read.parquet(f"{tmp}/state/progress-{k}").first()[0], k) for k in range(min(parts, 2)))[1]
    kept = spark.read.parquet(f"{tmp}/state/series-{place}")
    oldest = max(row[5] for row in feed if row[5] - row[4] <= dt.timedelta(days=30)) - dt.timedelta(days=39)
    assert kept.count() < len(expected) and kept.where(f"fin < timestamp_ntz'{oldest}'").isEmpty()


@pytest.mark.parametrize("parts", [1, 6])
def test_restored_records(spark, tmp, feed, parts):
    expected = []
    for record, rows in by_record(feed).items():
        last = None
        for row in rows:
            if row[3] in "IU" and last and last[3] == "D" and row[4] - last[4] <= dt.timedelta(days=30):
                expected.append((row[0], "peru", record, row[3], row[4], last[0], last[4]))
            last = row if row[3] in "ID" else last
    stream(spark, tmp, feed, parts, follow_restored)
    assert len(expected) > 50
    assert sorted(map(tuple, restored_records(spark, f"{tmp}/state").collect())) == sorted(expected)


def test_a_batch_that_stopped_half_way_runs_again(spark, tmp, feed):
    """Everything but the note of progress was written when the batch stopped."""
    import shutil

    stream(spark, tmp, feed[:600], 2, follow_restored)
    expected = sorted(map(tuple, restored_records(spark, f"{tmp}/state").collect()))
    shutil.copytree(f"{tmp}/inbox", f"{tmp}/again/inbox")
    source = change_stream(spark, f"{tmp}/again/inbox/0", spark.createDataFrame([], SCHEMA).schema)
    follow_restored(source, f"{tmp}/again/state", f"{tmp}/again/checkpoint")
    spark.createDataFrame([], "batch bigint, newest timestamp_ntz").write.mode("overwrite").parquet(f"{tmp}/again/state/progress-0")
    assert restored_records(spark, f"{tmp}/again/state").count() == 0
    source = change_stream(spark, f"{tmp}/again/inbox/*", spark.createDataFrame([], SCHEMA).schema)
    follow_restored(source, f"{tmp}/again/state", f"{tmp}/again/anew")
    assert sorted(map(tuple, restored_records(spark, f"{tmp}/again/state").collect())) == expected


def test_nothing_streamed(spark, tmp):
    stream(spark, tmp, [], 1, follow_bursts)
    assert bursts(spark, f"{tmp}/state").count() == 0 == restored_records(spark, f"{tmp}/none").count()
