"""End-to-end CLI tests, from file ingestion to time travel queries."""

import pyarrow.parquet as pq
import pytest

from lastleg.cli import main
from tests.samples import event, write_landing_file


@pytest.fixture
def lastleg(spark, capsys):
    def run_cli(*args: object) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_warehouse_commands_end_to_end(lastleg, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, event("s1", "created", 0))
    lastleg("run", warehouse_dir, landing_dir, "--clock", "2024-01-02T22:00")
    assert "AT_RISK" in lastleg(
        "sql", warehouse_dir, "SELECT sla_status, count(*) FROM sla_monitor GROUP BY 1"
    )

    write_landing_file(landing_dir, event("s1", "delivered", 1))
    assert "STATE_REPEATED" in lastleg("check", warehouse_dir)
    assert "merge_action" in lastleg("replay", warehouse_dir)
    assert "state_action" in lastleg("withdraw", warehouse_dir, "carrier_id = 'nobody'")
    lastleg("run", warehouse_dir, landing_dir, "--rebuild", "--hint", "depot=string")
    assert "depot" in lastleg("show", warehouse_dir, "clean")
    lastleg("compact", warehouse_dir)
    assert "num_files" in lastleg("detail", warehouse_dir, "clean")
    assert "DELIVERED" in lastleg(
        "show", warehouse_dir, "state", "--where", "shipment_id = 's1'"
    )
    assert "CREATED" in lastleg("show", warehouse_dir, "state", "--version", 1)
    assert "s1" not in lastleg("show", warehouse_dir, "state", "--at", "2020-01-01")

    assert (
        lastleg("restore", warehouse_dir, "state", 1)
        == "version 1 restored as version 4\n"
    )
    assert "restored_version -> 1" in lastleg("history", warehouse_dir, "state")
    assert len(lastleg("expire", warehouse_dir, "state", "--keep", 1).splitlines()) == 2
    with pytest.raises(SystemExit, match="has expired"):
        lastleg("show", warehouse_dir, "state", "--version", 2)


def test_runs_job_with_parameters(lastleg, datasets, tmp_path):
    assert "most_urgent(clock, count)" in lastleg("jobs")
    job_args = ("job", "most_urgent", datasets["sf0.001"])
    lastleg(
        *job_args,
        "--set",
        "count=3",
        "--set",
        "clock=2024-01-20",
        "--save",
        tmp_path / "urgent"
    )
    assert pq.read_table(tmp_path / "urgent")["urgency_rank"].to_pylist() == [1, 2, 3]
    with pytest.raises(SystemExit, match="it takes: clock, count"):
        lastleg(*job_args, "--set", "size=3")
