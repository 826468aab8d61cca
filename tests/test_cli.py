"""End-to-end tests for the CLI subcommands, from raw files to predictions."""

import os

import pytest

from jamflow.cli import main
from jamflow.plans.cleaning.staging import StagingArea
from jamflow.plans.lifetimes.options import LifetimeOptions
from jamflow.sources.csv_files import read_csv_columns
from jamflow.sources.tables import load_table
from jamflow.streaming.backfill import BackfilledLifetimes
from jamflow.streaming.lifetimes import LifetimeStream
from tests.compare import read_csv_rows, collect_sorted_rows
from tests.tables import START, time_at, snapshot_text, write_files


@pytest.fixture(scope="module")
def archive(spark, small_dir, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    files_df = load_table(spark, small_dir, "archive_files").select(
        "file_path", "file_text"
    )
    write_files(archive_dir, dict(files_df.collect()) | {"2024/01/empty.json": ""})
    return archive_dir / "2024"


def run(*args):
    main([str(arg) for arg in args])


def test_pipeline_from_raw_files_to_predictions(spark, archive, tmp_path):
    lifetimes_dir = tmp_path / "lifetimes"
    model_dir = tmp_path / "model"
    run(
        "lifetimes",
        archive / "*",
        archive / "*/*",
        archive / "*/*/*",
        "-o",
        lifetimes_dir,
    )
    run("train", lifetimes_dir, "-o", model_dir, "--epochs", 2, "--seed", 3)
    networks_dir = model_dir / "network"
    run("score", lifetimes_dir, "--networks", networks_dir, "-o", tmp_path / "scores")
    run("bounds", lifetimes_dir, "-o", tmp_path / "bounds", "--epochs", 2, "--seed", 3)
    run("watch", archive, "-o", tmp_path / "live")

    jam_count = len(read_csv_rows(lifetimes_dir))
    assert jam_count > 0 and len(read_csv_rows(model_dir / "history")) == 2
    holdout_sets = [
        read_csv_rows(folder / "held_out")
        for folder in (model_dir, tmp_path / "bounds")
    ]
    assert {row["uuid"] for row in holdout_sets[0]} == {
        row["uuid"] for row in holdout_sets[1]
    }
    assert (
        holdout_sets[0][0]["predicted_seconds"] and holdout_sets[1][0]["upper_seconds"]
    )
    assert spark.read.parquet(f"{tmp_path}/scores").count() == jam_count
    assert LifetimeStream(spark, f"{tmp_path}/live").result().count() == jam_count


def test_watch_and_backfill_apply_same_options_as_batch(spark, tmp_path):
    jams = [{"uuid": "a", "heading": 90}, {"uuid": "a", "heading": 45}, {"uuid": "b"}]
    contents = {
        f"{n}.json": snapshot_text(f"{time_at(n)}Z", jam) for n, jam in enumerate(jams)
    }
    write_files(input_dir := tmp_path / "inbox", contents)
    os.utime(input_dir / "1.json", (1e9, 1e9))
    options = LifetimeOptions(("uuid", "tiempo", "heading"), "iso-z", strict=True)
    flags = ["--time-format", options.time_format, "--strict", "-c", *options.keys]
    run("lifetimes", input_dir / "*", "-o", tmp_path / "once", *flags)
    run("watch", input_dir, "-o", tmp_path / "live", *flags)
    run("backfill", input_dir, "-o", tmp_path / "both", "--cutoff", START, *flags)

    expected = [
        ("a", time_at(0), 90, time_at(0), time_at(1)),
        ("b", time_at(2), None, time_at(2), time_at(2)),
    ]
    streamed_df = LifetimeStream(spark, f"{tmp_path}/live", options).result()
    backfilled_df = BackfilledLifetimes(
        spark, f"{tmp_path}/both", START, options
    ).result()
    for df in (
        streamed_df,
        backfilled_df,
        read_csv_columns(spark, f"{tmp_path}/once", streamed_df.schema),
    ):
        assert [row[:5] for row in collect_sorted_rows(df)] == expected


def test_cleaning_commands(spark, archive, tmp_path):
    for command in ("audit", "clean", "stage"):
        run(command, archive, "-o", tmp_path / command)
    run("join", tmp_path / "clean/snapshots", "-o", tmp_path / "join")

    assert len(read_csv_rows(tmp_path / "audit")) == sum(
        path.is_file() for path in archive.rglob("*")
    )
    sighting_count = len(read_csv_rows(tmp_path / "clean/joined"))
    assert len(read_csv_rows(tmp_path / "join")) == sighting_count
    assert (
        0
        < StagingArea(spark, f"{tmp_path}/stage").sightings.read().count()
        <= sighting_count
    )


def test_chain_command(spark, small_dir, tmp_path):
    run("chain", f"{small_dir}/feed_snapshots.parquet", "-o", tmp_path, "--epochs", 2)
    assert spark.read.parquet(f"{tmp_path}/predictions").count() > 0


def test_invalid_input_exits_with_error_message(spark, archive, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("lifetimes", archive / "*/*", "-o", tmp_path, "-c", "uuid", "colour")
    assert "No jam has a key named colour" in capsys.readouterr().err
