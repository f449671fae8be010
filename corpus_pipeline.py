"""Turn a table of documents into packed training sequences, stage by stage.

``STAGES`` lists each stage's name and function. A function takes the session,
the documents that the stage before it kept and the folder of the tables, and
returns a DataFrame; ``run`` writes each result as Parquet and reads it again
for the next stage.

Documents may have any further columns, whatever their names; all stages but the last
hand them on. Rows with a NULL text or without words go in the first stage, as do those in
no known language; an empty table gives no sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import language, line_dedup, mixing, near_duplicates, packing
from ridelake.sinks.workspace import run_folder
from ridelake.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


ROW = "struct(*) AS row"  # set aside whole, so that no column of a document meets one of a stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; the label becomes the predicted language.

    Rejected are texts without letters and those that no language claims.
    """
    model = language.fit_languages(docs)
    judged = docs.select(F.expr(ROW), language.predicted_language(F.col("text"), model).alias("found"))
    known = judged.where(F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    return known.select(F.col("row").withField("lang", F.col("found.lang")).alias("row")).select("row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document or line has; those left without words go."""
    cut = line_dedup.without_lines(docs, line_dedup.repeated_lines(docs))
    return cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each near-duplicate class."""
    classes = near_duplicates.near_duplicate_classes(docs)
    others = classes.where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, so that sources reach their target weights."""
    sized = docs.select(F.expr(ROW), "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    plan = mixing.mixing_plan(sized.select("doc_id", "source", "size"))
    taken = mixing.with_copies(sized, plan).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result stays in a run folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
