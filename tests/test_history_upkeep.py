"""Tests for table diffs, curation, import and export, using synthetic corrupt and edge-case data."""

import csv
import gzip
import math
import random
import sys
from collections import Counter
from uuid import uuid4

import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.sql.functions import col, expr

from motionlake import cli
from motionlake.analyses.curation import compare_versions, curate
from motionlake.functions.times import DAY_MS, MILLISECOND
from motionlake.operators import joins
from motionlake.operators.multisets import compare_multisets
from motionlake.schema import READING_SCHEMA
from motionlake.session import create_inline_df
from motionlake.sources.dataset import Dataset
from motionlake.sources.exchange import CsvFolder, OrcFolder
from tests.awkward import make_reading
from tests.comparing import assert_same_rows, to_tuples

TEXT_FRAGMENTS = [
    *"a,\"\\\n\r\t #é'\x00\N{BYTE ORDER MARK}\U0001f600",
    "null",
    "\r\n",
    '""',
    "NaN",
]
EDGE_CASE_FLOATS = [
    None,
    0.0,
    -0.0,
    math.nan,
    math.inf,
    -math.inf,
    5e-324,
    sys.float_info.max,
    0.1 + 0.2,
]


def counted(rows) -> Counter:
    """Count occurrences of each row, treating NaNs as equal. 0.0 and -0.0 already compare equal."""
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in rows
    )


def test_version_diff_matches_counter_arithmetic(
    spark, tmp_path, awkward_tables, as_readings
):
    rng, old = random.Random(1), awkward_tables["readings"]
    edge_case_rows = [
        make_reading(device="swapped"),
        make_reading(x=0.0),
        make_reading(x=math.nan),
    ]
    new = [row for row in old if rng.random() < 0.99] + rng.sample(old, 9)
    new += [
        make_reading(model="swapped"),
        make_reading(x=-0.0),
        make_reading(x=-math.nan),
    ]
    old, new = as_readings(old + edge_case_rows), as_readings(rng.sample(new, len(new)))
    before = counted(to_tuples(old))
    after = counted(to_tuples(new))

    for _ in range(2):
        differences, report = compare_versions(old, new, str(tmp_path))
    changed = [
        (*row, before[row], after[row]) for row in (before - after) + (after - before)
    ]
    assert counted(to_tuples(differences.drop("change"))) == Counter(changed)
    assert {row.change for row in differences.collect()} == {
        "added",
        "removed",
        "recounted",
    }
    expected = before - after, after - before, before & after
    assert to_tuples(report) == [tuple(counts.total() for counts in expected)]
    comparison = compare_multisets(old, new, [col("device"), col("gt")])
    actual = comparison.only_old(), comparison.only_new(), comparison.in_both()
    assert tuple(counted(to_tuples(df)) for df in actual) == expected


@pytest.mark.parametrize(
    "broadcast_bytes, compared", [(10**6, 1_100), (200, 2_000), (0, 10_000)]
)
def test_comparison_skips_identical_buckets(
    spark, monkeypatch, broadcast_bytes, compared
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    old = spark.range(9_000)
    new = spark.range(10_000).filter("id >= 1000 OR id % 100 != 0")
    bucket_levels = [expr("id div 1000"), expr("id div 10")]
    comparison = compare_multisets(old, new, bucket_levels)
    assert (comparison.counted.count(), comparison.differences().count()) == (
        compared,
        1_010,
    )
    assert (
        compare_multisets(old, old.repartition(3), bucket_levels)
        .differences()
        .isEmpty()
    )


def test_curation_accounts_for_every_row_after_rerun(spark, awkward_dir, tmp_path):
    history = Dataset(spark, awkward_dir).history()
    for _ in range(2):
        curated_df, quarantine, report = curate(history, str(tmp_path))
    counts = dict(report.collect())
    assert counts.keys() == {"kept", "incomplete", "superseded", "spike"}
    assert (
        sum(counts.values())
        == history.count()
        == curated_df.count() + quarantine.count()
    )
    remaining = counted(to_tuples(history)) - counted(
        to_tuples(quarantine.drop("reason"))
    )
    curated_keys = to_tuples(curated_df.select("creation_time", "device"))
    assert sorted(row[1:3] for row in remaining.elements()) == sorted(curated_keys)
    assert all("/day=" in file for file in curated_df.inputFiles())


def test_clock_skew_is_corrected_only_when_ahead_or_days_behind(as_readings, tmp_path):
    max_lag = 3 * DAY_MS
    delays = {
        "ahead": [-1, 9],
        "right": [0],
        "slow": [max_lag],
        "off": [max_lag + 1],
        "mute": [None],
    }
    rows = [
        dict(
            device=device,
            creation_time=time_ms * MILLISECOND,
            x=1.0,
            y=1.0,
            z=1.0,
            gt=" NULL ",
        )
        | dict(arrival_time=delay and time_ms + delay, model=" MÉ1\t")
        for device, device_delays in delays.items()
        for time_ms, delay in enumerate(device_delays)
    ]
    curated_df = curate(as_readings(rows), str(tmp_path)).kept
    offsets = dict(curated_df.select("device", "offset_ms").collect())
    assert offsets == {
        "ahead": -1,
        "right": 0,
        "slow": 0,
        "off": max_lag + 1,
        "mute": 0,
    }
    assert set(to_tuples(curated_df.select("gt", "model"))) == {(None, "mÉ1\t")}


def make_edge_case_rows(count: int) -> list[tuple]:
    rng = random.Random(2)

    def rand_str() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(TEXT_FRAGMENTS, k=n)) for n in range(5)]]
        )

    def rand_long() -> int | None:
        return rng.choice([None, 0, -(2**63), 2**63 - 1, 1_707_091_200_123_456_789])

    rows = [
        (
            rand_long(),
            rand_long(),
            rand_str(),
            rand_long(),
            rand_str(),
            rand_str(),
            rand_str(),
            *rng.choices(EDGE_CASE_FLOATS, k=3),
        )
        for _ in range(count)
    ]
    return [
        *rows,
        *rows[:9],
        (None,) * 10,
        (*rows[0][:6], "long " * 300_000, *rows[0][7:]),
    ]


@pytest.mark.parametrize("kind", [CsvFolder, OrcFolder])
def test_exports_with_different_schemas_round_trip_and_are_idempotent(
    spark, tmp_path, kind
):
    rows = make_edge_case_rows(3_000)
    folder = kind(spark, str(tmp_path / "folder"))
    base_df = create_inline_df(spark, rows, READING_SCHEMA.toDDL())
    extended_df = base_df.select(
        col("device").alias("note"), *reversed(READING_SCHEMA.names)
    )
    for is_first_run in (True, False):
        assert (
            folder.deliver(base_df, "plain")
            == folder.deliver(extended_df, "no [te]d")
            == is_first_run
        )
        folder.deliver(base_df.limit(0), "empty")
        loaded, quarantine = folder.load(str(tmp_path / "table"))
    assert (
        loaded.columns == [*READING_SCHEMA.names, "note"] and quarantine.collect() == []
    )
    expected = [(*row, note) for row in rows for note in (None, row[2])]
    assert Counter(map(repr, to_tuples(loaded))) == Counter(map(repr, expected))


def test_exported_csv_is_readable_by_python_csv_module(spark, tmp_path):
    rows = make_edge_case_rows(3_000)[:-1]
    CsvFolder(spark, str(tmp_path)).deliver(
        create_inline_df(spark, rows, READING_SCHEMA.toDDL()), "out"
    )
    records = []
    for file in (tmp_path / "out").glob("part-*"):
        with file.open(newline="", encoding="utf-8") as lines:
            records += [
                (row["device"], row["gt"]) for row in csv.DictReader(lines, strict=True)
            ]
    assert Counter(records) == Counter((row[2] or "", row[6] or "") for row in rows)


def test_loads_external_csv_and_quarantines_malformed_records(spark, tmp_path):
    files = {
        "a b.csv": 'x,gt\n1,"two\nlines"\nsoon,"a,b"\n3\n4,walk,more\n\n5,\n',
        "windows.csv": '\N{BYTE ORDER MARK}"GT",battery\r\n"",80\r\n',
        "empty.csv": "",
    }
    (tmp_path / "in").mkdir()
    assert (
        OrcFolder(spark, str(tmp_path / "in"))
        .load(str(tmp_path / "none"))
        .rows.isEmpty()
    )
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    loaded, quarantine = CsvFolder(spark, str(tmp_path / "in")).load(
        str(tmp_path / "table")
    )
    valid_rows = [(1.0, "two\nlines", None), (5.0, None, None), (None, "", "80")]
    assert_same_rows(to_tuples(loaded.select("x", "gt", "battery")), valid_rows)
    assert sorted(to_tuples(quarantine)) == [
        ("a b.csv", "3", "wrong number of fields"),
        ("a b.csv", "4,walk,more", "wrong number of fields"),
        ("a b.csv", 'soon,"a,b"', "mistyped value"),
    ]


def test_quarantines_only_files_with_invalid_headers(spark, tmp_path):
    # Intentionally invalid headers.
    headers = {
        "twice": "x,X",
        "gap": "x,",
        "open": '"x,y',
        "zip": "PK\x03\x04",
        "own": "x,sound",
    }
    (tmp_path / "in").mkdir()
    for name, header in {**headers, "good": "x,y"}.items():
        (tmp_path / "in" / name).write_text(f"{header}\n1,2\n")
    loaded, quarantine = CsvFolder(spark, str(tmp_path / "in")).load(
        str(tmp_path / "table")
    )
    assert loaded.columns == READING_SCHEMA.names and to_tuples(
        loaded.select("x", "y")
    ) == [(1.0, 2.0)]
    lines = [
        (name, line) for name, header in headers.items() for line in (header, "1,2")
    ]
    assert_same_rows(
        to_tuples(quarantine), [(*line, "unusable header") for line in lines]
    )


def count_stages(spark, action) -> int:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    return sum(
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    )


def test_csv_header_discovery_runs_no_spark_stages(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,gt\n1,sit\n")
    (tmp_path / "b.csv").write_text("y\n2\n")
    assert count_stages(spark, CsvFolder(spark, str(tmp_path))._read) == 0


def test_load_parses_and_writes_records_in_one_stage(spark, tmp_path):
    # Synthetic input that interleaves duplicate, malformed and null records.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("x,gt\n" + "1,sit\nsoon,sit\n,\n" * 50)
    folder = CsvFolder(spark, str(tmp_path / "in"))
    results = []
    stage_count = count_stages(
        spark, lambda: results.append(folder.load(str(tmp_path / "table")))
    )
    assert_same_rows(
        to_tuples(results[0].rows.select("x", "gt")), [(1.0, "sit"), (None, None)] * 50
    )
    assert (
        to_tuples(results[0].quarantine)
        == [("a.csv", "soon,sit", "mistyped value")] * 50
    )
    assert len(list((tmp_path / "table").rglob("*.parquet"))) == 2
    assert stage_count == 1


def test_csv_header_discovery_handles_compressed_empty_hidden_and_malformed_files(
    spark, tmp_path
):
    # Synthetic files, some intentionally malformed.
    files = {
        "packed.csv.gz": gzip.compress(b"gt,x\nsit,1\nsit,1\n,\n"),
        "empty.csv.gz": b"",
        "blank.csv.gz": gzip.compress(b""),
        "mark.csv": "\N{BYTE ORDER MARK}".encode(),
        "_metadata.json": b"hidden\n1\n",
        "no line end.csv": b"x,battery",
        "in/50% + [a]#.csv": b"x,v\xe9lo\n2,\n",
        "late header.csv": b"\nx\n",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    loaded, quarantine = CsvFolder(spark, str(tmp_path / "in")).load(
        str(tmp_path / "table")
    )
    assert loaded.columns == [
        *READING_SCHEMA.names,
        "battery",
        "v\N{REPLACEMENT CHARACTER}lo",
    ]
    valid_rows = [(1.0, "sit"), (1.0, "sit"), (None, None), (2.0, None)]
    assert_same_rows(to_tuples(loaded.select("x", "gt")), valid_rows)
    invalid_rows = [("late header.csv", line, "unusable header") for line in ("", "x")]
    assert_same_rows(to_tuples(quarantine), invalid_rows)


def test_orc_load_casts_mismatched_types_and_quarantines_corrupt_files(spark, tmp_path):
    files = {
        "usual": {"x": [1.5], "reading_index": [1], "battery": [80]},
        "narrow": {
            "x": pa.array([0.1], pa.float32()),
            "reading_index": pa.array([2], pa.int8()),
        },
        "texts": {"x": ["NaN", "soon", None], "battery": ["low", "full", None]},
        "fractions": {"reading_index": [2.5]},
    }
    (tmp_path / "in").mkdir()
    for name, columns in files.items():
        orc.write_table(pa.table(columns), tmp_path / "in" / name)
    # Intentionally truncated file.
    (tmp_path / "in" / "cut short").write_bytes(
        (tmp_path / "in" / "usual").read_bytes()[:-9]
    )
    (tmp_path / "in" / "notes").write_text("This is no ORC file.")
    loaded, quarantine = OrcFolder(spark, str(tmp_path / "in")).load(
        str(tmp_path / "table")
    )
    assert loaded.drop("battery").schema == READING_SCHEMA
    valid_rows = [
        (1.5, 1, "80"),
        (0.1, 2, None),
        (float("nan"), None, "low"),
        (None, None, None),
    ]
    assert_same_rows(
        to_tuples(loaded.select("x", "reading_index", "battery")), valid_rows
    )
    assert sorted(to_tuples(quarantine)) == [
        ("cut short", None, "unreadable file"),
        ("fractions", '{"reading_index":2.5}', "mistyped value"),
        ("notes", None, "unreadable file"),
        ("texts", '{"x":"soon","battery":"full"}', "mistyped value"),
    ]


def test_cli_exports_imports_diffs_and_curates(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "open_session", lambda: spark)
    history_path = f"{awkward_dir}/readings.parquet"
    export_dir = str(tmp_path / "files")
    cli.main(["export", "csv", history_path, export_dir, "--name", "first"])
    cli.main(["import", "csv", export_dir, "--output", str(tmp_path / "back")])
    cli.main(
        [
            "diff",
            history_path,
            f"{tmp_path}/back/version=0",
            "--output",
            f"{tmp_path}/diff",
        ]
    )
    row_count = Dataset(spark, awkward_dir).history().count()
    assert f"|0|0|{row_count}|" in capsys.readouterr().out.replace(" ", "")
    cli.main(["curate", history_path, "--output", str(tmp_path / "curated")])
    assert "superseded" in capsys.readouterr().out
