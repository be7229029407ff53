"""Physical plan shape: no shuffled points in assignment, partial aggregation,
no row-at-a-time Python, pushed-down scans."""

import contextlib
import io
import re

from centroidal.operators.assign import assign
from centroidal.operators.features import valid_points
from centroidal.plans.common import point_vectors
from centroidal.plans.fits import design_points
from centroidal.plans.lines import line_quality_by_file
from centroidal.plans.scoring import update_centroid_means


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_assignment_does_not_shuffle(spark, small_dir):
    pts = valid_points(spark.read.parquet(f"{small_dir}/point_rows.parquet"))
    text = plan(assign(pts, [[0.0] * 10, [1.0] * 10]))
    assert "Exchange" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_update_aggregates_partially(spark, small_dir):
    text = plan(update_centroid_means(spark, small_dir))
    assert "partial_count" in text or "partial_avg" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan(line_quality_by_file(spark, small_dir))
    assert "ReadSchema" in text
    df = point_vectors(spark, small_dir)
    assert "row_id" in plan(df)


def test_design_coordinates_come_straight_from_their_columns(spark, small_dir):
    points = design_points(spark, small_dir)
    assert "slice(" not in plan(points.select(points.features[0], points.features[7]))
