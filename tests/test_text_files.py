"""Raw text files read into the log_lines layout: line numbers in file order, CR kept."""

import os

from pyspark.sql import functions as F

from sparsefeat.sources.log_lines import parse_lines, read_text_files


def test_text_files_round_trip(spark, scratch, sf001):
    folder = scratch.replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    source = (spark.read.parquet(f"{sf001}/log_lines.parquet")
              .dropDuplicates(["file_name", "line_no"]))
    files = {}
    for r in source.select("file_name", "line_no", "line").collect():
        files.setdefault(os.path.basename(r.file_name), []).append((r.line_no, r.line))
    for name, lines in files.items():
        lines.sort()
        assert [n for n, _ in lines] == list(range(1, len(lines) + 1))
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write("".join(text + "\n" for _, text in lines))
    got = read_text_files(spark, folder).withColumn(
        "file_name", F.element_at(F.split("file_name", "/"), -1))
    want = source.withColumn("file_name", F.element_at(F.split("file_name", "/"), -1))
    cols = ["file_name", "line_no", "line"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    assert parse_lines(got).filter("valid").count() == parse_lines(want).filter("valid").count()
