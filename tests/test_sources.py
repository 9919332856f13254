"""Readers of raw landed files, on files the tests write themselves."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from snapline.plans import gauge


def test_listing_and_newest_file_per_feed(spark, scratch):
    from pyspark.sql import functions as F

    from snapline.plans.files import list_files, newest_per_feed

    os.makedirs(f"{scratch}/gauge")
    times = {"a.json": 1_700_000_000, "b.json": 1_700_000_500, "c.json": 1_700_000_500, "skip.txt": 1_800_000_000}
    for name, t in times.items():
        open(f"{scratch}/gauge/{name}", "w").write("{}")
        os.utime(f"{scratch}/gauge/{name}", (t, t))
    files = list_files(spark, f"{scratch}/gauge", "*.json")
    assert sorted(os.path.basename(r.path) for r in files.collect()) == ["a.json", "b.json", "c.json"]
    manifest = files.select(F.lit("gauge").alias("feed"), F.lit(0).cast("long").alias("doc_id"), "path", "modificationTime")
    newest = newest_per_feed(manifest).collect()
    # Equal modification times: the greater path wins.
    assert [os.path.basename(r.path) for r in newest] == ["c.json"]
