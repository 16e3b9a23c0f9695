"""Test CLI commands as a scheduler would invoke them."""

import pytest

from haulhouse.cli import main
from haulhouse.ingest.capture import read_captured
from haulhouse.sources import inputs
from tests.comparing import assert_matches_sql_definition


@pytest.fixture
def haulhouse(spark):
    def run(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return main([*args, *flags])

    return run


def test_lists_and_runs_jobs(spark, haulhouse, tmp_path, messy_dir, capsys):
    assert haulhouse("list") == 0 and "pit_strip_ratio" in capsys.readouterr().out
    haulhouse("run", "pit_strip_ratio", data=messy_dir, output=tmp_path / "out")
    assert_matches_sql_definition(
        spark.read.parquet(str(tmp_path / "out")), "pit_strip_ratio", messy_dir
    )


def test_ingests_topic_builds_layers_and_runs_checks(
    spark, haulhouse, tmp_path, messy_dir
):
    landing_dir = tmp_path / "landing"
    target_options = {"warehouse": tmp_path, "namespace": "gold=reporting"}
    haulhouse("land", files=inputs.TOPIC.location(messy_dir), landing=landing_dir)
    haulhouse("load", landing=landing_dir, **target_options)
    haulhouse("update", **target_options)
    assert spark.table("reporting.gold_truck_performance").count() > 0
    assert haulhouse("check", **target_options) == 1


def test_backfill_refresh_and_rebuild_preserve_correct_output(
    spark, haulhouse, tmp_path, messy_dir
):
    change_log_path = inputs.CHANGE_LOG.location(messy_dir)
    haulhouse(
        "chain", files=change_log_path, landing=tmp_path / "landing", warehouse=tmp_path
    )
    haulhouse(
        "backfill", warehouse=tmp_path, start="2025-04-27", end="2025-04-27T01:00"
    )
    haulhouse("refresh", warehouse=tmp_path, output=tmp_path / "changes")
    assert spark.read.parquet(str(tmp_path / "changes")).isEmpty()
    assert_matches_sql_definition(
        spark.table("GOLD.gold_material_performance"), "capture_to_gold", messy_dir
    )
    haulhouse("rebuild", warehouse=tmp_path)
    assert_matches_sql_definition(
        spark.table("GOLD.gold_material_performance"), "capture_to_gold", messy_dir
    )


def test_rebuild_supersedes_streaming_output(haulhouse, tmp_path, messy_dir, capsys):
    for command in ("merge", "rebuild"):
        haulhouse(command, raw=inputs.RAW.location(messy_dir), warehouse=tmp_path)
    assert "gold_material_performance" in capsys.readouterr().out
    haulhouse("superseded", str(tmp_path / "SILVER" / "silver_haulage_trips"), keep=1)
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_capture_and_follow_commands(spark, haulhouse, tmp_path, messy_dir, capsys):
    haulhouse("capture", files=inputs.CHANGE_LOG.location(messy_dir), to=tmp_path)
    assert_matches_sql_definition(
        read_captured(spark, str(tmp_path)), "capture_unwrap_changes", messy_dir
    )
    topic_path = inputs.TOPIC.location(messy_dir)
    haulhouse(
        "follow",
        "hourly-dumps",
        files=topic_path,
        to=tmp_path / "dumps",
        data=messy_dir,
    )
    assert "nominal_tonnes" in capsys.readouterr().out


def test_scores_with_previously_trained_model(spark, haulhouse, tmp_path, messy_dir):
    model_path = tmp_path / "model"
    scores_path = str(tmp_path / "scores")
    haulhouse("train", "material", data=messy_dir, model=model_path)
    haulhouse("score", "material", data=messy_dir, model=model_path, output=scores_path)
    scored = spark.read.parquet(scores_path).filter("ore_probability BETWEEN 0 AND 1")
    assert scored.count() == inputs.EXPORT.read(spark, messy_dir).count()


def test_missing_warehouse_exit_code_differs_from_failed_checks(
    haulhouse, tmp_path, capsys
):
    assert haulhouse("check", warehouse=tmp_path) == 2
    assert "No table has been written" in capsys.readouterr().err


def test_rejects_unknown_layer(haulhouse, tmp_path):
    with pytest.raises(SystemExit):
        haulhouse("check", warehouse=tmp_path, namespace="platinum=x")
