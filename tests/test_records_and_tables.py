"""Records with unknown fields and nested web tables. All documents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from snapline.plans import  gauge
from snapline.sources.tabular import first_tbody, table_grid, without_nested_tables

DAY = dt.datetime(2024, 3, 1)


def documents(spark, bodies: list, day: int):
    rows = [(i, f"/gauge/{i}.json", DAY + dt.timedelta(days=day), json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id long, path string, modified_at timestamp, body string")


def grid(spark, html: str) -> list:
    page = spark.createDataFrame([(html,)], "html string")
    return page.select(table_grid(first_tbody(without_nested_tables(F.col("html")))).alias("g")).first()["g"]


def test_nested_tables_are_text_of_their_cell(spark):
    inner = "<table><tbody><tr><td>x</td></tr><tr><td>y<table><tr><td>z</td></tr></table></td></tr></tbody></table>"
    html = f"<script>'<table>'</script><table><tbody><tr><td>A</td><td>B</td></tr><tr><td>1 {inner} after</td><td>2</td></tr><tr><td>3</td><td>4</td></tr></tbody></table>{inner}"
    rows = grid(spark, html)
    assert [[" ".join(cell.split()) for cell in row] for row in rows] == [["A", "B"], ["1 x y z after", "2"], ["3", "4"]]


def test_spanning_cells_fill_their_places(spark):
    html = """<TABLE><tbody><tr><th>no data</th></tr>
      <tr><td rowspan="2">a</td><td colspan=2>b</td><td rowspan='3'>c</td>
      <tr><td>d</td><td>e</td></tr><!-- <tr><td>gone</td></tr> -->
      <tr><td>f</td><td>g &amp; h</td><td> i </td></tr><tr><td>j</tbody></TABLE>"""
    assert grid(spark, html) == [["a", "b", "b", "c"], ["a", "d", "e", "c"], ["f", "g & h", "i", "c"], ["j"]]


def test_pages_without_a_table_have_no_rows(spark):
    assert grid(spark, "") == [] and grid(spark, "<p>text</p>") == [] and grid(spark, "<table><tbody></tbody></table>") == []
