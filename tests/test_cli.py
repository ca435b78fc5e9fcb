"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from rollbook import cli
from rollbook.catalog import catalog
from tests.college import at, student

pytestmark = pytest.mark.usefixtures("spark")


def test_passes_options_to_job_and_writes_result(college, tmp_path):
    staff = [
        {
            "staff_id": n,
            "appointments": [{"a_grade": "TE", "a_end": at(f"202{n}-07-31")}],
        }
        for n in (5, 6)
    ]
    source = college(staff=staff)
    output = str(tmp_path / "teachers")
    assert (
        cli.main(
            [
                "appointed_teachers",
                "--source",
                source,
                "--as-of",
                "2026-01-01",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert pq.read_table(output)["staff_id"].to_pylist() == [6]


def test_prints_result_when_output_path_is_omitted(college, capsys):
    source = college(
        students=[
            student(
                1, applications=[{"sa_reference": "23/7"}, {"sa_reference": "24/8"}]
            )
        ]
    )
    cli.main(["applications_for_year", "--source", source, "--pattern", "23/[0-9]"])
    stdout = capsys.readouterr().out
    assert "23/7" in stdout and "24/8" not in stdout


def test_validation_error_returns_dedicated_exit_code(college, capsys):
    assert (
        cli.main(
            [
                "refresh_teacher_timetable",
                "--source",
                college(),
                "--as-of",
                "1999-01-01",
            ]
        )
        == cli.EXIT_VALIDATION_ERROR
    )
    assert "1999-01-01 is in 0 weeks" in capsys.readouterr().err


def test_every_job_has_help(capsys):
    for arguments in (["--help"], *([name, "--help"] for name in catalog())):
        with pytest.raises(SystemExit, match="0"):
            cli.main(arguments)
    assert "learner_enrolment_form" in capsys.readouterr().out
