"""Tests for the command-line interface."""

import pytest

from formloom.cli import main
from formloom.jobs.registry import JOBS
from tests.samples import make_award, make_deliveries, make_element, write_table
from tests.support import assert_same_rows


def test_build_with_config_file(spark, warehouse, tmp_path, capsys):
    source_path = tmp_path / "raw.parquet"
    config_path = tmp_path / "award.toml"
    write_table(
        source_path,
        make_deliveries(
            make_award("cli-u", "A", 1, make_element("size", "7", "slider"))
        ),
    )
    config_path.write_text('[widget_types]\nslider = "number"\n')
    main(
        [
            "build",
            f"--source={source_path}",
            f"--warehouse={warehouse.root}",
            f"--config={config_path}",
            "--register",
        ]
    )
    assert "published ANALYTICS_CLI_U" in capsys.readouterr().out
    assert_same_rows(spark.table("analytics_cli_u.fact_award").select("size"), [(7,)])


def test_unused_lists_superseded_paths_after_rebuild_from_table(raw, warehouse, capsys):
    for version in (1, 2):
        rows = make_deliveries(
            make_award("t", "A", version, make_element("x", version))
        )
        raw(rows).select("raw").createOrReplaceTempView("cli_source")
        main(["build", "--table=cli_source", f"--warehouse={warehouse.root}"])
    capsys.readouterr()
    main(["unused", f"--warehouse={warehouse.root}"])
    unused_tables = [
        path.split("/")[-3:-1] for path in capsys.readouterr().out.splitlines()
    ]
    assert [
        table for namespace, table in unused_tables if namespace == "ANALYTICS_T"
    ] == [
        "fact_award",
        "inter_fact_award",
    ]


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)
