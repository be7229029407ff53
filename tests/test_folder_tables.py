"""Streams read a table alike whether it is one file or a folder of part files."""

import os
import shutil

import pytest

from centroidal.streaming import jobs as streams
from tests.compare import norm


@pytest.mark.parametrize("job", [streams.stream_invalid_line_counts, streams.stream_cluster_counts,
                                 streams.stream_daily_site_counts, streams.stream_score_lines])
def test_folder_and_file_give_the_same_rows(spark, small_dir, tmp_out, job):
    folder = f"{tmp_out}/tables"
    os.makedirs(folder)
    shutil.copy(f"{small_dir}/centroid_snapshots.parquet", folder)
    spark.read.parquet(f"{small_dir}/energy_lines.parquet").repartition(3).write.parquet(f"{folder}/energy_lines.parquet")
    one, many = job(spark, small_dir), job(spark, folder)
    assert sorted(map(repr, ([norm(v) for v in r] for r in one.collect()))) == sorted(
        map(repr, ([norm(v) for v in r] for r in many.collect())))
    assert one.count() > 0
