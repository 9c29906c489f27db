"""Exact document deduplication as a tree merge of digest runs.

Two texts are equal when they are identical after every run of ASCII white
space is replaced by one space. Each text becomes a SHA-256 digest. Input
partitions form runs of (digest, smallest row, count); in each round a fixed
number of neighbouring runs meet, are merged by digest and keep the smallest
row, until one logical run is left, spread over all tasks by digest. Only
digests, never texts, are exchanged. A digest that fills a third of the table
has at most one row per run in every exchange.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcentric.llm.frames import free_name
from kcentric.session import cut_lineage
from kcentric.sources.tables import read_table

RUN_BITS = 9  # at most 2**9 runs at the leaves of the merge tree
ROUND_BITS = 3  # each round merges up to 2**3 neighbouring runs


def _normal_text(text: str) -> F.Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def merge_runs(digests: DataFrame) -> DataFrame:
    """Merge ``run, digest, n_bytes, first`` rows to one row per distinct text.

    ``first`` orders the rows of a group; its minimum survives every round. The
    text length travels with the digest and both must agree, so a row only ever
    replaces one that was verified as equal.
    """
    merged = digests.select("run", "digest", "n_bytes", "first", F.lit(1).cast("long").alias("n"))
    for bits in range(0, RUN_BITS + ROUND_BITS, ROUND_BITS):
        run = F.shiftright("run", 0 if bits == 0 else ROUND_BITS).alias("run")
        merged = merged.groupBy(run, "digest", "n_bytes").agg(
            F.min("first").alias("first"), F.sum("n").alias("n")
        )
    return merged.drop("run")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None
) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Columns: ``doc_id``, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept``, ``text_sha256`` (hex digest of the normalised text) and ``row``
    (the row's number in ``row_col``, or one given here when that is not named).

    Null texts count as empty. A row with a null id stays only if no row of its
    group has an id. Of rows repeated with the same id and text, one stays. An
    empty table gives an empty result.
    """
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    digests = cut_lineage(
        docs.select(
            F.col(id_col).alias("doc_id"),
            row.alias("row"),
            F.pmod(F.spark_partition_id(), F.lit(1 << RUN_BITS)).alias("run"),
            _normal_text(text_col).alias("normal"),
        ).select(
            "doc_id",
            "row",
            "run",
            F.unhex(F.sha2("normal", 256)).alias("digest"),
            F.octet_length("normal").alias("n_bytes"),
        )
    )
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = cut_lineage(
        merge_runs(digests.withColumn("first", first))
        .where("n > 1")
        .select("digest", "n_bytes", F.col("first").alias("stays"), "n")
    )
    return digests.join(groups, ["digest", "n_bytes"], "left").select(
        "doc_id",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("stays.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns unchanged.

    Rows are numbered once and stored with their numbers: a second scan of the
    same files can be split, and so numbered, in another way.
    """
    row = free_name(docs, "row_number")
    numbered = cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()))
    found = exact_duplicates(numbered, id_col, text_col, row)
    dropped = found.where(~F.col("kept")).select(F.col("row").alias(row))
    return numbered.join(dropped, row, "left_anti").drop(row)


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find exact copies over the whole ``documents`` table."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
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
