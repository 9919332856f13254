"""The command line entry point, run in-process on the test session."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from snapline.__main__ import main
from tests.compare import table_folder


def test_daily_and_stream_commands(spark, data_dir, scratch, capsys):
    root = table_folder(data_dir, "odd")
    main(["daily", "--root", root, "--out", f"{scratch}/out"])
    printed = capsys.readouterr().out
    assert "index" in printed and "funds" in printed
    assert spark.read.parquet(f"{scratch}/out/warehouse/index_constituents").count() > 0
    os.makedirs(f"{scratch}/src")
    pq.write_table(pq.read_table(f"{root}/category_docs.parquet"), f"{scratch}/src/part-0.parquet")
    main(["stream", "--feed", "categories", "--source", f"{scratch}/src", "--target", f"{scratch}/t", "--checkpoint", f"{scratch}/ck"])
    assert spark.read.parquet(f"{scratch}/t").count() > 0
