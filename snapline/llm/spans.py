"""Cutting spans out of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapline.llm.common import keyed, with_ids


def places(docs: DataFrame) -> DataFrame:
    """(doc, version, missing, text): what names a document in a table of spans.

    ``doc`` is the id, 0 where it is null; ``version`` tells apart null ids and texts that share an id.
    """
    return keyed(docs).select("doc", F.hash("text", "missing").alias("version"), "missing", "text")


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; spans that touch become one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def cut(docs: DataFrame, spans: DataFrame, row: Callable[[str, list[tuple[int, int]]], tuple], schema: str) -> DataFrame:
    """``doc_id`` and the columns of ``schema`` that ``row`` makes of a text and its merged spans.

    ``spans`` has doc, version, start and end. Only as many rows as a document has spans meet in a group.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [
                row(text or "", merge_spans([(s["start"], s["end"]) for s in spans]) if spans is not None else [])
                for text, spans in zip(frame["text"], frame["spans"])
            ]
            made = pd.DataFrame(found, columns=names, index=frame.index)
            yield made.assign(doc=frame["doc"], missing=frame["missing"])

    listed = spans.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans")).hint("shuffle_hash")
    rows = places(docs).join(listed, ["doc", "version"], "left").select("doc", "missing", "text", "spans")
    return with_ids(rows.mapInPandas(apply, f"{schema}, doc long, missing boolean"))
