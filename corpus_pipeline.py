"""From raw documents to a clean training mix: each stage works on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebound.llm.decontamination import drop_contaminated
from rebound.llm.mixing import take_mix
from rebound.llm.near_copies import keep_one_copy
from rebound.llm.personal_data import replace_personal_data
from rebound.llm.quality_rules import keep_good_texts
from rebound.llm.tables import read, stage


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good_texts(docs, read(spark, root, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_copy(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return drop_contaminated(docs, read(spark, root, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return replace_personal_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the target weights of the sources ask for."""
    return take_mix(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("source mix", source_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again by the next."""
    docs = read(spark, root, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, root), name.replace(" ", "-"))
    return docs
