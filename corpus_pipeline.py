"""From raw documents to the shards of a training set.

Each stage takes the session, the documents that the stage before kept, and the
folder of the input tables. ``run`` writes every stage's result as Parquet under
the shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centroidal.llm.decontamination import without_leaks
from centroidal.llm.language import documents_in_known_languages
from centroidal.llm.mixing import mixed_documents
from centroidal.llm.near_duplicates import without_near_duplicates
from centroidal.llm.sharding import sharded_rows
from centroidal.llm.tables import read_table, staged


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter or a clear language."""
    return documents_in_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 %."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question, also with other values in it."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take or repeat documents so that sources meet their target weights."""
    return mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the rows to eight shards of equal counts, equal texts together."""
    return sharded_rows(docs)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``: its columns, shard and slot."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
