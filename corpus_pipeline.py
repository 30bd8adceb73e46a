"""The stages that turn a table of raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again before the next one.  All but the last return
documents, with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.packing import pack_documents
from tillroll.llm.quality_rules import keep_good_documents
from tillroll.llm.secret_scan import redact_secrets
from tillroll.llm.shingle_join import drop_similar_documents
from tillroll.llm.source_mixing import mix_documents
from tillroll.llm.texts import frozen
from tillroll.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the rules of their language and source."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of documents whose five-word shingles are 80 percent alike."""
    return drop_similar_documents(docs, words=5, percent=80)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark."""
    return redact_secrets(docs)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources until the mix meets its targets."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut documents into tokens and pack them into sequences."""
    return pack_documents(docs)


STAGES = [("quality rules", quality_rules), ("near duplicates", near_duplicates), ("secrets", secrets),
          ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of the table folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = frozen(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
