"""From raw documents to a training mix: filter, de-duplicate, decontaminate and mix, in that order.

Every stage takes the session, the documents that its predecessor kept and the folder of the other
tables, and returns a DataFrame. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm import decontamination, line_dedup, mixing, simhash, toxicity
from snapline.llm.common import read_table, stage


def _columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` as the length of the text that is left."""
    if "n_chars" in docs.columns:
        df = df.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return df.select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    return toxicity.score_documents(docs, labels).where("toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    return _columns(line_dedup.dedupe_lines(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.remove_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix: blocks of words with their shard, slot, source and documents."""
    return mixing.mixed_blocks(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again by the next."""
    docs = read_table(spark, root, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, root), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, root)
