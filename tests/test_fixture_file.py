"""The twelve-row design file, end to end from text to stored centroids."""

import os

import pytest

from centroidal.plans.jobs import cluster_landed_folder
from centroidal.sources.centroids import read_centroid_table
from centroidal.sources.lines import read_text_lines
from centroidal.operators.parsing import parse_records
from centroidal.operators.features import valid_points
from centroidal.operators.lloyd import fit
from centroidal.sources.points import read_point_table, write_point_table

# Twelve design records in file order X1 X2 X3 X4 X5 X6 X7 X8 Y1 Y2.
ROWS = [
    "0.9 500 300 100 7 2 0.0 0 20 24",
    "0.9 510 300 105 7 3 0.1 1 22 26",
    "0.8 520 310 105 7 4 0.2 2 24 28",
    "0.8 530 310 110 7 5 0.3 3 26 30",
    "0.7 650 350 150 5 2 0.0 0 30 32",
    "0.7 660 350 155 5 3 0.1 1 32 34",
    "0.6 670 360 155 5 4 0.2 2 34 36",
    "0.6 680 360 160 5 5 0.3 3 36 38",
    "0.5 800 400 200 3 2 0.0 0 10 12",
    "0.5 810 400 205 3 3 0.1 1 12 14",
    "0.4 820 410 205 3 4 0.2 2 14 16",
    "0.4 830 410 210 3 5 0.3 3 16 18",
]


def write_file(folder, rows, name="designs-00000001.tsv"):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(r.replace(" ", "\t") for r in rows) + "\n")
    return path


@pytest.fixture()
def twelve(spark, tmp_out):
    folder = os.path.join(tmp_out, "landing")
    write_file(folder, ROWS)
    points_dir = os.path.join(tmp_out, "points")
    write_point_table(parse_records(read_text_lines(spark, folder)), points_dir)
    return valid_points(read_point_table(spark, points_dir))


def test_text_scan_keeps_positions(spark, tmp_out):
    folder = os.path.join(tmp_out, "landing")
    write_file(folder, ROWS[:6], "designs-00000002.tsv")
    write_file(folder, ROWS[6:], "designs-00000001.tsv")
    lines = read_text_lines(spark, folder).orderBy("file_path", "line_no").collect()
    assert [r.line_no for r in lines] == [1, 2, 3, 4, 5, 6] * 2
    assert lines[0].value.replace("\t", " ") == ROWS[6]
    numbered = read_text_lines(spark, folder).orderBy("row_id").collect()
    assert [r.row_id for r in numbered] == list(range(1, 13))
    assert numbered[0].value.replace("\t", " ") == ROWS[6]


@pytest.mark.parametrize(
    "k,order,shifts,sizes",
    [
        (1, "row_key", [182.470170, 0.0], [12]),
        (2, "row_key", [64.729686, 15.298982, 0.0], [4, 8]),
        (3, "row_key", [11.420992, 14.410001, 0.0], [4, 4, 4]),
        (3, "row_id", [195.285511, 47.634361, 2.591729, 0.0], [2, 2, 8]),
    ],
)
def test_fit_runs(twelve, k, order, shifts, sizes):
    result = fit(twelve, k, order_by=order)
    assert [round(h.shift, 6) for h in result.history] == shifts
    assert result.sizes == sizes
    assert result.converged and result.iterations == len(shifts)


def test_final_centroids_k3(twelve):
    result = fit(twelve, 3)
    expected = [
        [515, 305, 105, 0.15, 1.5, 0.85, 7, 3.5, 23, 27],
        [665, 355, 155, 0.15, 1.5, 0.65, 5, 3.5, 33, 35],
        [815, 405, 205, 0.15, 1.5, 0.45, 3, 3.5, 13, 15],
    ]
    for got, want in zip(result.centroids, expected):
        assert got == pytest.approx(want, abs=1e-9)


def test_whole_program_stores_tables(spark, tmp_out):
    folder = os.path.join(tmp_out, "landing")
    # A header-like line and a short line, made up for the test, follow the
    # records (so the records keep numbers 1..12); both must be quarantined.
    write_file(folder, ROWS + ["X1 X2 X3 X4 X5 X6 X7 X8 Y1 Y2", "1 2 3"])
    out = os.path.join(tmp_out, "run")
    rows = cluster_landed_folder(spark, folder, 3, out).orderBy("cluster_id").collect()
    assert [r.n for r in rows] == [4, 4, 4]
    stored = read_centroid_table(spark, f"{out}/centroids").orderBy("cluster_id").collect()
    assert [r.centroid for r in stored] == [r.centroid for r in rows]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == ["bad_number", "too_few_fields"]
    with pytest.raises(Exception):
        cluster_landed_folder(spark, folder, 3, out)
    again = cluster_landed_folder(spark, folder, 3, out, mode="overwrite")
    assert again.count() == 3
