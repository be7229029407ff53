"""Whole text files: lines, numbers and the fit, against plain Python."""

import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.functions.numbers import NUMBER
from centroidal.plans.jobs import cluster_text_files
from centroidal.schema import FILE_ORDER, VECTOR_ORDER
from centroidal.sources.lines import numbered_file_lines
from centroidal.sources.points import read_point_table
from tests.test_fit_values import check_fit, numpy_fit

# Made-up files: all kinds of line end, a byte order mark, blank lines, no last line end.
FILES = {
    "/b/two.tsv": "﻿one\r\ntwo\rthree\n\n﻿four\r\n\r\n",
    "/a/ten.tsv": "",
    "/a/nine.tsv": "\n",
    "/B/mark.tsv": "﻿",
    "/a/é.tsv": "a b\x0bc\x85d",
}


def python_lines(files):
    found = []
    for path, content in sorted(files.items(), key=lambda f: f[0].encode()):
        parts = re.split("\r\n|\r|\n", content.removeprefix("﻿"))
        found += [(path, i, line) for i, line in enumerate(parts[:-1] if parts[-1] == "" else parts, 1)]
    return [(n, f"row{n}", *line) for n, line in enumerate(found, 1)]


@pytest.mark.parametrize("few", [200_000, 1])
def test_lines_are_numbered_in_file_order(spark, monkeypatch, few):
    from centroidal.operators import numbering

    monkeypatch.setattr(numbering, "FEW_PIECES", few)
    files = spark.createDataFrame(list(FILES.items()), "file_path string, content string").repartition(3)
    got = numbered_file_lines(files).orderBy("row_id").collect()
    assert [tuple(r) for r in got] == python_lines(FILES)


def python_record(line):
    fields = [f.strip(" ") for f in line.split("\t")[:10]]
    if len(fields) == 10 and all(re.fullmatch(NUMBER, f, re.ASCII) and math.isfinite(float(f)) for f in fields):
        return dict(zip(FILE_ORDER, map(float, fields)))
    return None


def test_fit_of_the_stored_files(spark, small_dir, tmp_out):
    files = dict(spark.read.parquet(f"{small_dir}/energy_text_files.parquet").select("file_path", "content").collect())
    lines = python_lines(files)
    records = {key: python_record(line) for _, key, _, _, line in lines}
    valid = sorted((k, r) for k, r in records.items() if r)
    out = os.path.join(tmp_out, "out")
    found = cluster_text_files(spark, small_dir, k=3, output=out)
    rows = check_fit(found, numpy_fit(np.array([[r[c] for c in VECTOR_ORDER] for _, r in valid]), 3))
    assert sorted(r.row_key for r in read_point_table(spark, f"{out}/points").collect()) == [k for k, _ in valid]
    assert spark.read.parquet(f"{out}/quarantine").count() == len(lines) - len(valid)
    stored = spark.read.parquet(f"{out}/centroids").orderBy("cluster_id").collect()
    assert [r.centroid for r in stored] == [r.centroid for r in rows]


def test_the_kind_of_line_end_changes_nothing(spark, tmp_out):
    rows = [f"{i}\t1\t1\t1\t1\t1\t1\t1\t1\t{i * i}" for i in range(12)] + ["", "no record"]
    results = []
    for name, end in (("lf", "\n"), ("cr", "\r"), ("both", "\r\n")):
        folder = os.path.join(tmp_out, name)
        files = [("/x/2.tsv", end.join(rows)), ("/x/1.tsv", "﻿" + end.join(reversed(rows)) + end)]
        spark.createDataFrame(files, "file_path string, content string").write.parquet(f"{folder}/energy_text_files.parquet")
        results.append(sorted(tuple(map(str, r)) for r in cluster_text_files(spark, folder, k=2).collect()))
    assert results[0] == results[1] == results[2]
    with pytest.raises(ValueError):
        cluster_text_files(spark, folder, k=25)
