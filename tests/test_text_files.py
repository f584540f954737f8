"""Reading raw archive and word-list files into line tables.

The files are written by the test into a fresh temporary folder; their text
is made up for the test.
"""

from __future__ import annotations

import os
import tempfile

from tests.test_framing_fixtures import A, B, lines_df
from wirelens.operators.framing import closed_records
from wirelens.operators.words import raw_words
from wirelens.sources.files import read_lexicon_files, read_lines


def _write(folder: str, name: str, lines: list[str], newline: str = "\n") -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(newline.join(lines) + newline)
    return path


def test_line_numbers_exact_across_small_splits(spark):
    folder = tempfile.mkdtemp(prefix="wirelens-files-")
    long_file = [f"line {i} " + "x" * (i % 7) for i in range(1, 400)]
    _write(folder, "big.sgm", long_file)
    _write(folder, "crlf.sgm", ["one", "two", "", "four"], newline="\r\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = sorted((r.file_name, r.line_no, r.line) for r in read_lines(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted(
        [("big.sgm", i, t) for i, t in enumerate(long_file, start=1)]
        + [("crlf.sgm", i, t) for i, t in enumerate(["one", "two", "", "four"], start=1)]
    )
    assert got == want


def test_files_with_one_name_stay_apart(spark):
    folder = tempfile.mkdtemp(prefix="wirelens-files-")
    for sub, lines in (("a", ["one", "two"]), ("b", ["three"])):
        os.mkdir(os.path.join(folder, sub))
        _write(os.path.join(folder, sub), "x.sgm", lines)
    _write(os.path.join(folder, "b"), "y.sgm", ["four"])
    got = read_lines(spark, [os.path.join(folder, "a"), os.path.join(folder, "b")]).collect()
    found = {(r.file_name.removeprefix("file:").replace("//", ""), r.line_no, r.line) for r in got}
    assert found == {(f"{folder}/a/x.sgm", 1, "one"), (f"{folder}/a/x.sgm", 2, "two"), (f"{folder}/b/x.sgm", 1, "three"), ("y.sgm", 1, "four")}
    words = raw_words(read_lines(spark, [os.path.join(folder, "a"), os.path.join(folder, "b")]))
    assert sorted(r.word for r in words.collect()) == ["four", "onetwo", "three"]


def test_records_from_files_match_records_from_table(spark):
    folder = tempfile.mkdtemp(prefix="wirelens-files-")
    _write(folder, "a", A)
    _write(folder, "b", B, newline="\r\n")
    from_files = closed_records(read_lines(spark, folder), 4)
    from_table = closed_records(lines_df(spark, {"a": A, "b": B}), 4)
    assert sorted(from_files.collect()) == sorted(from_table.collect())


def test_lexicon_files(spark):
    folder = tempfile.mkdtemp(prefix="wirelens-files-")
    header = [";"] * 34 + [""]
    pos = _write(folder, "positive-words.txt", header + ["best", "gain"])
    neg = _write(folder, "negative-words.txt", header + ["loss"])
    rows = sorted(tuple(r) for r in read_lexicon_files(spark, pos, neg).where("line <> '' AND line <> ';'").collect())
    assert rows == [("negative", 36, "loss"), ("positive", 36, "best"), ("positive", 37, "gain")]
