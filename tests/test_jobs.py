"""End-to-end tests for the batch jobs and CLI, from JSON Lines exports to output directories."""

import json
from pathlib import Path

import pytest

from highstreet import catalog
from highstreet.cli import main
from highstreet.plans import business_job, conversions, refresh
from highstreet.plans.publishing import Publisher
from highstreet.sources import sinks
from tests.support.awkward import TEXTS
from tests.support.comparing import rows
from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    snapshot_files,
    listing,
    profile,
    review,
    table,
    tip,
    visits,
    write_export,
)

EXPORTS = {
    "business": [
        listing("a"),
        listing("b", city="Brook", stars=2),
        listing("shut", is_open=0),
    ],
    "checkin": [
        visits("a", DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP, "junk"),
        {"business_id": "b"},
    ],
    "user": [profile("u", *"abcdefghij"), profile("lonely")],
    "tip": [tip("lovely"), tip("awful"), tip("old", date="2012-01-01")],
    "review": [review("r"), review("r"), review("silent", text=None)],
}
EXPECTED_REFRESH_COUNTS = [
    ("business", 3, 2, 7),
    ("checkin", 2, 3, 9),
    ("user", 2, 1, 3),
]


class SimulatedInterruption(Exception):
    pass


@pytest.fixture
def inputs(tmp_path):
    folders = {entity: tmp_path / "in" / entity for entity in EXPORTS}
    for entity, folder in folders.items():
        write_export(folder / "part.json", EXPORTS[entity])
    return {entity: str(folder) for entity, folder in folders.items()}


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(spark, inputs, out, tmp_path):
    """Run a CLI command with a locations config file and return its exit code."""
    lines = [
        f"output_root = '{out}'",
        "[inputs]",
        *(f"{k} = '{v}'" for k, v in inputs.items()),
    ]
    config_path = tmp_path / "locations.toml"
    config_path.write_text("\n".join(lines))
    return lambda *args: main([*args, "--locations", str(config_path)])


def read_saved_rows(folder: Path) -> list[dict]:
    lines = (
        line
        for path in folder.rglob("*.json")
        for line in path.read_text().splitlines()
    )
    return [json.loads(line) for line in sorted(lines)]


def test_business_job_is_idempotent(run, out):
    assert run("job", "business") == 0
    first_output = read_saved_rows(out / "business")
    assert run("job", "business") == 0
    assert read_saved_rows(out / "business") == first_output

    cleaned = [row for row in first_output if "business_id" in row]
    ranked = [row for row in first_output if "popularity_rank_city" in row]
    assert (len(cleaned), len(ranked), len(first_output)) == (2, 2, 7)
    assert cleaned[0]["hours"] == {"monday": "9:0-17:0"}
    dropped_columns = {
        "address",
        "attributes",
        "business_id",
        "hours",
        "is_open",
        "review_count",
    }
    assert cleaned[0].keys() - ranked[0].keys() == dropped_columns


def test_separate_flag_replaces_combined_output_with_one_directory_per_result(run, out):
    run("job", "user")
    run("job", "user", "--separate")
    assert len(read_saved_rows(out / "user")) == 3
    assert [
        row["user_count"] for row in read_saved_rows(out / "user" / "result=tiers")
    ] == [1]


@pytest.mark.parametrize(
    ("job", "sizes"),
    [
        ("tip", {"tips": 2, "tip_counts": 1}),
        ("review", {"reviews": 1}),
        ("checkin_trends", {"total": 1, "monthly": 2, "hourly": 2}),
        ("user_tiers", {"users": 1, "tiers": 1}),
    ],
)
def test_export_jobs_do_not_overwrite_existing_output(run, out, job, sizes):
    assert run("job", job) == 0
    assert {
        folder.name: len(read_saved_rows(folder)) for folder in (out / job).iterdir()
    } == sizes
    before = snapshot_files(out)
    assert run("job", job) == 1
    assert snapshot_files(out) == before


def test_job_writes_nothing_if_last_output_directory_exists(run, out):
    (out / "tip" / "tip_counts").mkdir(parents=True)
    assert run("job", "tip") == 1
    assert snapshot_files(out) == {}


def test_filtered_export_overwrites_existing_output(run, out):
    write_export(out / "filtered_business" / "stale.json", [{"business_id": "stale"}])
    assert run("job", "filtered_business") == 0
    actual = [(row["business_id"], row["attributes"]) for row in read_saved_rows(out)]
    assert actual == [("a", {"wifi": "'free'"}), ("b", {"wifi": "'free'"})]


@pytest.mark.parametrize("job", ["business", "filtered_business"])
def test_all_fields_flag_preserves_fields_not_in_schema(run, inputs, out, job):
    extra_fields = {
        "hours": {"Monday": "9:0-17:0"},
        "attributes": {"Dogs": "True"},
        "owner": "Kim",
    }
    listings = [
        listing("a", **extra_fields),
        listing("lost", latitude="NaN", **extra_fields),
    ]
    write_export(Path(inputs["business"], "part.json"), listings)
    assert run("job", job, "--all-fields") == 0
    (saved_row,) = [row for row in read_saved_rows(out) if "business_id" in row]
    assert saved_row == saved_row | extra_fields | {"latitude": 40.0}


def test_filtered_export_can_log_write_errors_instead_of_raising(spark, inputs, out):
    out.touch()
    assert (
        business_job.export_filtered_businesses(spark, inputs, out, on_error="log")
        is None
    )
    with pytest.raises(sinks.WriteError, match="filtered_business"):
        business_job.export_filtered_businesses(spark, inputs, out)


def test_jobs_reject_output_path_overlapping_input(spark, inputs, tmp_path):
    before = snapshot_files(tmp_path)
    with pytest.raises(ValueError, match="overlaps"):
        business_job.run_business_job(spark, inputs["business"], tmp_path / "in")
    with pytest.raises(ValueError, match="overlaps"):
        refresh.run_full_refresh(spark, inputs, tmp_path / "in")
    assert snapshot_files(tmp_path) == before


@pytest.mark.parametrize(
    ("writes", "run_id", "redone"),
    [(1, None, {"business", "checkin", "user"}), (5, "monday", {"user"})],
)
def test_interrupted_refresh_recovers_on_restart(
    spark, inputs, out, writes, run_id, redone
):
    written = []

    def record_write(folder):
        written.append(Path(folder).name)
        if len(written) == writes:
            raise SimulatedInterruption

    with pytest.raises(SimulatedInterruption):
        refresh.run_full_refresh(
            spark, inputs, out, run_id, Publisher(on_write=record_write)
        )
    refresh.run_full_refresh(
        spark, inputs, out, run_id, Publisher(on_write=record_write)
    )
    assert set(written[writes:]) == redone
    assert rows(refresh.refresh_report(spark, inputs, out)) == EXPECTED_REFRESH_COUNTS


def test_refresh_runs_from_cli(run, out):
    assert run("refresh", "--separate", "--run-id", "2024/01/01") == 0
    assert [
        len(read_saved_rows(out / entity)) for entity, *_ in EXPECTED_REFRESH_COUNTS
    ] == [row[3] for row in EXPECTED_REFRESH_COUNTS]


def test_parquet_conversion_is_lossless(spark, tmp_path):
    reviews = [
        review(str(i), text=text, date="junk") for i, text in enumerate([*TEXTS, None])
    ]
    source = write_export(tmp_path / "in.json", reviews * 2)
    converted_df = conversions.convert_to_parquet(
        spark, source, "review", tmp_path / "out"
    )
    assert rows(converted_df) == rows(table(spark, "reviews", reviews * 2))
    with pytest.raises(sinks.OutputExistsError):
        conversions.convert_to_parquet(spark, source, "review", tmp_path / "out")


def test_archive_preserves_all_raw_lines(run, inputs, out):
    # These lines are synthetic and deliberately malformed.
    lines = [
        "",
        "  ",
        '{"cut": "of',
        '{"cut": "of',
        "back\\slash\t😀",
        "carriage\rreturn\r",
    ]
    Path(inputs["tip"], "part.json").write_bytes(
        "".join(f"{line}\n" for line in lines).encode()
    )
    assert run("archive", "--entity", "tip") == 0
    archived = b"".join(
        path.read_bytes() for path in (out / "archive" / "tip").glob("*.txt")
    )
    assert sorted(archived.decode().split("\n")[:-1]) == sorted(lines)
    assert run("archive", "--entity", "tip") == 1


def test_report_runs_on_converted_exports(spark, run, out):
    assert run("convert", "--entity", "business") == 0
    command = ["report", "business_top_suggestions", "--tables", str(out / "tables")]
    command += ["--output", str(out / "top"), "--format", "json"]

    assert main([*command, "--set", "top=0"]) == 0
    assert read_saved_rows(out / "top") == []
    assert main(command) == 1
    assert main([*command, "--overwrite", "--set", "nonsense=1"]) == 1
    assert main([*command, "--overwrite"]) == 0
    assert len(read_saved_rows(out / "top")) == 4


def test_stream_runs_from_cli(spark, run, out):
    assert run("stream", "tip_labels") == 0
    labelled_df = spark.read.parquet(str(out / "streams" / "tip_labels" / "result"))
    assert rows(labelled_df, "text", "sentiment_score") == [
        ("awful", -1),
        ("lovely", 1),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("output_root = 'out'\ninputs = {}", "No input is configured for: tip"),
        ("output_root = 'out'\ninputs = {tips = 'in'}", "Unknown inputs ['tips']"),
        ("inputs = {tip = 'in'}", "output_root"),
    ],
)
def test_invalid_locations_config_logs_error(
    spark, tmp_path, caplog, content, complaint
):
    (tmp_path / "locations.toml").write_text(content)
    assert main(["job", "tip", "--locations", str(tmp_path / "locations.toml")]) == 1
    assert complaint in caplog.text


def test_every_report_is_listed(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.reports())
