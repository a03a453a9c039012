"""Prepares a text corpus for training: five stages, each saved before the next one reads it.

Toxic documents go first, then near duplicates, repeated passages and documents
that hold benchmark text. What is left is mixed to the sources' target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.llm.decontamination import drop_contaminated
from larder.llm.mixing import remix
from larder.llm.near_duplicates import drop_near_duplicates
from larder.llm.sentence_dedup import cut_repeated_passages
from larder.llm.toxicity import drop_toxic
from larder.llm.work import read_table, saved

# Each takes (spark, documents, folder of the tables) and returns what it keeps.
STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", remix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of `folder`."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
