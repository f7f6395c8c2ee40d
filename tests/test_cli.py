"""Tests for the CLI and its settings files."""

import json
from pathlib import Path

import pytest

from tests.support import at_minute, make_batch, make_item, items, values
from tidemark import Settings
from tidemark.cli import main, parse_arguments
from tidemark.operators.shape import live_rows
from tidemark.plans import runner

EXAMPLES = Path(__file__).parent.parent / "examples"


class Deployment:
    """Test harness that configures a Parquet source and runs CLI commands against it."""

    def __init__(self, spark, home: Path):
        self.spark = spark
        self.config = home / "items.json"
        column_config = {"key": "id", "watermark_col": "changed", "delete_flag": "gone"}
        self.document = {
            "source": {
                "path": f"{home}/source",
                "table": "items",
                "unique_keys": True,
                **column_config,
            },
            "target": {
                "path": f"{home}/lake",
                "partition": "day",
                "partition_from": "created",
                "load_time_col": "loaded",
            },
            "state_path": f"{home}/watermark.json",
        }

    @property
    def settings(self) -> Settings:
        self.config.write_text(json.dumps(self.document))
        return Settings.from_file(self.config)

    def source_holds(self, *rows) -> None:
        items(self.spark, *rows).write.parquet(
            self.settings.source.path, mode="overwrite"
        )

    def run(self, *args: str) -> int:
        return main([*args, "--config", str(self.config)])

    def lake(self) -> dict:
        return values(self.settings.open_replica(self.spark).read())


@pytest.fixture
def site(spark, tmp_path) -> Deployment:
    deployment = Deployment(spark, tmp_path)
    deployment.source_holds(
        make_item(1, "a", 1), make_item(2, "b", 1, day=2), make_item(3, "c", 30, day=3)
    )
    return deployment


def test_defaults_to_incremental_sync_without_validation():
    args = parse_arguments(["--config", "items.json"])
    assert (args.command, args.mode, args.validate) == ("sync", "incremental", False)


def test_exit_codes(spark, site):
    assert site.run("--validate") == 2
    assert site.run("--mode", "full", "--validate") == 0
    site.source_holds(make_item(1, "changed", 40))
    with site.settings.lock(spark):
        assert (site.run("sync"), site.run("compact")) == (0, 4)
    assert site.lake()[1] == "a"
    assert site.run("--validate") == 3
    assert site.lake()[1] == "changed"


def test_detects_and_repairs_drift(site, capsys):
    site.run("--mode", "full")
    site.source_holds(
        make_item(1, "patched", 1),
        make_item(2, "patched", 1, day=2),
        make_item(4, "new", 40),
    )
    assert site.run("audit") == 3
    assert "'different': 2" in capsys.readouterr().out
    assert site.run("sweep") == site.run("backfill", "2026-01-02", "2026-01-02") == 0
    assert site.lake() == {1: "a", 2: "patched"}
    assert site.run("repair") == site.run("audit") == 0
    assert site.lake() == {1: "patched", 2: "patched", 4: "new"}
    assert site.settings.open_ledger(site.spark).watermark() == at_minute(30)


def test_maintenance_commands(spark, site, capsys):
    site.run("--mode", "full")
    site.source_holds(make_item(3, "changed", 40, day=3))
    assert site.run("sync") == site.run("rollback", "1") == 0
    assert site.lake()[3] == "c"
    assert site.run("sync") == site.run("compact") == site.run("resize") == 0
    assert (
        site.run("register", "published") == site.run("superseded", "--keep", "1") == 0
    )
    assert values(spark.table("published")) == {1: "a", 2: "b", 3: "changed"}
    assert "day=2026-01-03" in capsys.readouterr().out


def test_adopts_legacy_table_and_watermark(spark, site, tmp_path):
    legacy_df = live_rows(make_batch(spark, make_item(1, "adopted", 1)))
    legacy_df.write.partitionBy("day").parquet(f"{tmp_path}/earlier")
    (tmp_path / "watermark.json").write_text(
        json.dumps({"last_watermark": str(at_minute(20))})
    )
    assert site.run("adopt", f"{tmp_path}/earlier") == site.run("sync") == 0
    assert site.lake() == {1: "adopted", 3: "c"}


@pytest.mark.parametrize(
    ("section", "change", "complaint"),
    [
        ("source", {"watermark": "changed"}, "unexpected keyword argument 'watermark'"),
        ("source", {"url": "jdbc:mysql://host/shop"}, "either a url or a path"),
        ("source", {"url": "jdbc:mysql://host/shop", "path": None}, "and a user"),
        ("target", {"table_type": "APPEND"}, "table_type must be one of"),
    ],
)
def test_rejects_invalid_settings(spark, tmp_path, section, change, complaint):
    deployment = Deployment(spark, tmp_path)
    deployment.document[section] |= change
    with pytest.raises(ValueError, match=complaint):
        deployment.lake()


@pytest.mark.parametrize(
    "example", sorted(EXAMPLES.glob("*.json")), ids=lambda path: path.name
)
def test_examples_are_valid(example):
    assert Settings.from_file(example).spec.keys[0] == "order_id"


def test_runner_lists_describes_and_runs_builtin_jobs(
    spark, data_dirs, tmp_path, capsys
):
    runner.main([])
    assert len(capsys.readouterr().out.splitlines()) == len(runner.all_jobs())
    runner.main(["reconcile_counts"])
    assert "blind to wrong values" in capsys.readouterr().out
    runner.main(
        ["reconcile_counts", data_dirs["empty"], "--output", f"{tmp_path}/result"]
    )
    assert spark.read.parquet(f"{tmp_path}/result").first().validation == "OK"
