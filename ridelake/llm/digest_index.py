"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each batch of
documents is reduced to one row per digest, anti-joined with the index bucket
by bucket (the index itself is never shuffled), and appended. Texts are equal
when they are identical after each run of white space is replaced by a space.

A batch that is given again adds nothing and gets the same answer, so a job
that stopped half way can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sinks import workspace
from ridelake.sources.tables import read_table

DIGEST = "text_sha256"
BUCKETS = 16  # at least
BUCKET_TEXTS = 1_000_000


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text with single spaces; NULL counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def buckets_for(texts: int) -> int:
    """How many buckets an index needs that will hold so many texts."""
    return max(BUCKETS, -(-texts // BUCKET_TEXTS))


def open_index(spark: SparkSession, name: str, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """The index stored in ``folder`` as table ``name``, made if it does not exist.

    Choose ``buckets`` once, with ``buckets_for`` the texts expected, so that a bucket of digests fits a task's memory.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({DIGEST} STRING, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY ({DIGEST}) SORTED BY ({DIGEST}) INTO {buckets} BUCKETS LOCATION '{folder}'"
    )
    return spark.table(name)


def add_documents(spark: SparkSession, name: str, docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Add the texts of ``docs(doc_id, text)`` to the open index and say which rows stay.

    One row per input row: ``doc_id``, ``keep_id`` (the document that keeps
    the text: the one in the index, else the smallest id of the batch),
    ``group_size`` (rows of the batch with that text), ``kept`` and the
    digest. Rows that repeat an id with the same text are copies of each
    other and all marked alike. A NULL id never keeps a text that another row
    has.
    """
    digests = workspace.cut_lineage(docs.select("doc_id", text_digest(F.col("text")).alias(DIGEST)))
    groups = digests.groupBy(DIGEST).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index = spark.table(name)
    new = groups.hint("merge").join(index, DIGEST, "left_anti")
    new.select(DIGEST, "keep_id").repartition(buckets, DIGEST).write.insertInto(name)
    spark.catalog.refreshTable(name)
    known = spark.table(name).hint("merge").join(groups.select(DIGEST, "group_size"), DIGEST)
    return digests.join(known, DIGEST).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), DIGEST
    )


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents keep their text when all are added to a new index.

    The index lives for this run only; a standing job passes its own table to
    ``add_documents``.
    """
    folder = workspace.run_folder(spark, "digest-index")
    name = folder.rsplit("/", 1)[-1].replace("-", "_")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    buckets = buckets_for(documents.count())
    open_index(spark, name, folder, buckets)
    result = workspace.cut_lineage(add_documents(spark, name, documents, buckets))
    spark.sql(f"DROP TABLE {name}")
    workspace.remove_run_folder(spark, folder)
    return result


DEDUPLICATE_DOCUMENTS_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""
