"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from meterfold.cli import JOBS, main
from meterfold.plans import get_named_queries
from tests.builders import make_april_row, label, make_measurement_line, write_text
from tests.comparison import assert_same_rows

APRIL_GAS_ARGS = (
    "--channel GDT --start 2016-04-01T00:00:00+02:00 --end 2016-05-01T00:00:00+02:00"
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @ to the test's temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split(), spark)


def test_loads_text_files_then_prints_and_saves_rollups(spark, at, run, capsys):
    write_text(at("export.csv"), "a,GDT,zipCode,1", "a,GDT,region,north")
    write_text(
        at("lines.csv"), make_measurement_line("a", 1), make_measurement_line("a", 2)
    )
    common_args = (
        f"--measurements @daily --tags @tags {APRIL_GAS_ARGS} --strict --show 0"
    )
    commands = [
        "load-tags --export @export.csv --tags @tags --quarantine @bad --show 0",
        "load-measurements --lines @lines.csv --measurements @daily --strict --show 0",
        f"days-to-text {common_args} --tree @tree",
        f"month-to-table {common_args} --consolidations @table --excluded-key region --save @result",
        "read-day-rollups --tree @tree --tag-key region --strict",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    assert f"|{label(2)}|region |north" in capsys.readouterr().out
    assert_same_rows(
        spark.read.parquet(at("result")), [make_april_row("1", 20.0, counter=8)]
    )

    assert run(commands[0]) == 1
    assert "already exists" in capsys.readouterr().err


def test_every_command_has_help_and_is_documented(run, capsys):
    repo_root = Path(__file__).parents[1]
    readme, query_docs = (
        (repo_root / name).read_text(encoding="utf-8")
        for name in ["README.md", "docs/queries.md"]
    )
    assert [name for name in get_named_queries() if f"`{name}`" not in query_docs] == []
    for command in (job.__name__.replace("_", "-") for job in JOBS):
        assert f"`{command}`" in readme
        with pytest.raises(SystemExit, match="0"):
            run(f"{command} --help")
        assert f"meterfold {command}" in capsys.readouterr().out


def test_named_query_accepts_scope_override(spark, at, run, snapshots):
    scope_args = APRIL_GAS_ARGS.replace("GDT", "ELC")
    assert (
        run(
            f"query month_rollup --folder {snapshots['sample']} {scope_args} --save @power"
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(at("power")).select("channel").distinct(), [("ELC",)]
    )


@pytest.mark.parametrize(
    "command",
    [
        "load-tags --export @a --strict",
        "load-tags --export @a --tags @b",
        "query month_rollup --folder @a --channel ELC",
        f"query month_rollup --folder @a {APRIL_GAS_ARGS.replace('05-01', '03-01')}",
    ],
)
def test_rejects_incomplete_or_conflicting_options(run, command):
    with pytest.raises(SystemExit, match="2"):
        run(command)
