"""Clean a corpus for training, stage by stage.

Each stage is a function of (spark, docs, tables_dir).  Its result is written
before the next stage reads it, so a lost executor never costs more than one
stage.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.llm.decontamination import remove_contaminated
from clearwell.llm.line_dedup import remove_repeated_lines
from clearwell.llm.minhash_dedup import keep_one_of_each
from clearwell.llm.sentencepiece_fst import default_model, encode_documents, read_pieces
from clearwell.llm.texts import labelled_texts
from clearwell.llm.toxicity import SAMPLE, remove_toxic
from clearwell.session import work_area
from clearwell.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the lexicon does not reject; it learns from the labelled ones among all documents."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    documents = read_table(spark, tables_dir, "documents")
    return remove_toxic(docs, labelled_texts(documents, labels, "toxic", SAMPLE))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier place has; one that had no other line goes."""
    cleaned = remove_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"(?U)[^\s\x1C-\x1F]")
    cleaned = cleaned.where(~F.coalesce(emptied, F.lit(False))).drop("n_removed")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no window of a benchmark item."""
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document, ready for training."""
    return encode_documents(docs, read_pieces(default_model()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; each result goes to the shared work area."""
    area = work_area(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = f"{area}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
