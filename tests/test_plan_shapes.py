"""Tests for physical plan properties that cannot be verified from results on small data."""

import re

import pytest

from matinee.operators import candidates, cleaning, feedback
from matinee.operators.joins import lookup_join
from matinee.sources import delimited, tables
from matinee.sources.layout import Export
from matinee.sources.schemas import BROWSE_REQUESTS
from tests.support import configured, table


@pytest.fixture
def export(spark, sample_export) -> Export:
    return Export(spark, sample_export)


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_clean_ratings_deduplicates_map_side_and_shuffles_once(export, plan):
    plan_text = plan(cleaning.clean_ratings(export.table("ratings")))
    assert "partial_max" in plan_text and plan_text.count("hashpartitioning") == 1
    assert re.search(r"PushedFilters: .*IsNotNull\(ts\)", plan_text)


def test_top_candidates_applies_partial_limit_before_shuffle(export, plan):
    assert "20, Partial" in plan(
        candidates.top_candidates(export.table("candidate_scores"), 20)
    )


def test_compute_feedback_state_does_not_sort(export, plan):
    assert "Sort" not in plan(
        feedback.compute_feedback_state(export.table("feedback_events"))
    )


def test_lookup_join_respects_broadcast_threshold(spark, export, plan):
    assert "Broadcast" in plan(
        lookup_join(export.table("ratings"), export.table("movies"), "movie_id")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in plan(
            lookup_join(export.table("ratings"), export.table("movies"), "movie_id")
        )


def test_csv_lines_are_parsed_once(spark, tmp_path, plan):
    (tmp_path / "ratings.csv").write_text("1,1,3,10\n")
    assert (
        plan(
            cleaning.clean_ratings(delimited.read_ratings_csv(spark, str(tmp_path)))
        ).count("from_csv")
        == 1
    )
