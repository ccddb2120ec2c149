"""The corpus pipeline: from raw documents to packed token files.

``STAGES`` lists the steps in order.  Each is a function of (spark, docs,
tables_dir) that works on all its predecessor kept; all but the last return
the columns of ``documents``.  ``run`` applies them to a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kvadrat.llm import contamination, mixing, simhash, token_files, toxicity
from kvadrat.llm.queries import END_ID, TOXIC_FROM, tokenizer_file
from kvadrat.llm.texts import read_table, stored_run


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.without_toxic(docs, model, TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' text, taken in blocks so that each source has its target share."""
    return mixing.Mix(docs).texts()


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in packed files; per text its place in the token stream."""
    return token_files.token_stream(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each stage's result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored_run(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
