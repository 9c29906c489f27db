"""Quality selection by importance resampling.

Two generative models of hashed n-grams are counted: one over texts known to
be good (the target), one over all texts. The importance of a document is the
ratio of its probabilities under the two. Gumbel noise is added to the log
ratios, and the documents with the highest sums are kept: a draw without
replacement in proportion to importance. How many are kept follows from the
labels: the share of labelled documents that are good.

Tokens are words in lower case and runs of other signs; n-grams are single
tokens and pairs. Both models count every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcentric.llm.hashing import ASCII_LOWER, hash_runs, mix, runs_within_rows, text_blocks
from kcentric.session import cut_lineage
from kcentric.sources.tables import read_table

BUCKET_BITS = 17
SMOOTHING = 10.0  # added to the counts of every bucket
TARGET_SAMPLE = 20_000  # documents labelled good that are used at most
KEEP_GOOD = 0.995  # share of good documents that the size of the selection allows for
BINS = 4096  # steps of a score counted in each pass when the cut is sought

# 0: white space and control bytes, 1: letters, digits and non-ASCII bytes, 2: other signs
_KINDS = np.array(
    [1 if b >= 128 or chr(b).isalnum() else 2 if b > 32 and b != 127 else 0 for b in range(256)],
    dtype=np.uint8,
)


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all tokens and token pairs, and the row that each belongs to."""
    starts, ends = runs_within_rows(_KINDS[data], offsets)
    tokens = hash_runs(ASCII_LOWER[data], starts, ends)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    same = np.flatnonzero(rows[1:] == rows[:-1])
    pairs = mix(tokens[same] * np.uint64(3) + tokens[same + 1])
    grams = np.concatenate([tokens, pairs]) >> np.uint64(64 - BUCKET_BITS)
    return grams.astype(np.int64), np.concatenate([rows, rows[same]])


def _with_role(docs: DataFrame, good: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text, role`` of every row; the role of sampled good documents is 1 or 2."""
    good = good.select(F.col("doc_id").alias("good_id"), "role")
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    joined = named.join(F.broadcast(good), F.col("doc_id") == F.col("good_id"), "left")
    return joined.select("doc_id", "text", F.coalesce("role", F.lit(0)).alias("role"))


def sample_good(labels: DataFrame, sample: int = TARGET_SAMPLE) -> DataFrame:
    """At most ``sample`` ids of documents labelled good and not toxic, by hashed id.

    Half of them (role 1) form the target; the others (role 2) tell how good
    documents score that the model has not seen.
    """
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL")
    order = F.xxhash64(F.lit(11), F.col("doc_id"))
    chosen = good.select("doc_id", order.alias("order")).distinct().orderBy("order").limit(sample)
    return chosen.select("doc_id", (F.pmod("order", F.lit(2)) + 1).cast("int").alias("role"))


def count_grams(roles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each bucket occurs in the target and in all texts, summed on the cluster.

    At most ``2**BUCKET_BITS`` pairs of sums reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        target = raw.copy()
        for batch in batches:
            in_target = batch.column(1).to_numpy() == 1
            for rows, data, offsets in text_blocks(batch.column(0)):
                grams, owner = gram_buckets(data, offsets)
                raw += np.bincount(grams, minlength=len(raw))
                target += np.bincount(grams[in_target[rows][owner]], minlength=len(raw))
        used = np.flatnonzero(raw)
        columns = [pa.array(used), pa.array(target[used]), pa.array(raw[used])]
        yield pa.RecordBatch.from_arrays(columns, names=["bucket", "target", "n"])

    parts = roles.select("text", "role").mapInArrow(count, "bucket long, target long, n long")
    sums = parts.groupBy("bucket").agg(F.sum("target"), F.sum("n")).toPandas().to_numpy(np.int64)
    target, raw = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
    target[sums[:, 0]], raw[sums[:, 0]] = sums[:, 1], sums[:, 2]
    return target, raw


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability of each bucket.

    Both counts are smoothed on the scale of the target, so n-grams that it was
    too small to show stay near neutral, while those common in the raw texts
    and absent from good ones count strongly against a document.
    """
    expected = raw * (target.sum() / max(1, raw.sum()))
    return np.log((target + SMOOTHING) / (expected + SMOOTHING))


def importance(roles: DataFrame, ratios: np.ndarray, seed: int) -> DataFrame:
    """``doc_id, role, log_ratio, draw``; ``draw`` adds Gumbel noise hashed from the id."""
    shared = roles.sparkSession.sparkContext.broadcast(ratios)  # 2**BUCKET_BITS numbers

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = shared.value
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for rows, data, offsets in text_blocks(batch.column(1)):
                grams, owner = gram_buckets(data, offsets)
                total[rows] = np.bincount(owner, ratios[grams], minlength=len(offsets) - 1)
            columns = [batch.column(0), batch.column(2), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "role", "log_ratio"])

    id_type = roles.schema["doc_id"].dataType.simpleString()
    scored = roles.mapInArrow(score, f"doc_id {id_type}, role int, log_ratio double")
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11)
    uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
    return scored.withColumn("draw", F.col("log_ratio") - F.log(-F.log(uniform)))


def kth_largest(scores: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column of finite doubles, exactly, without a global sort.

    Each pass counts the values in ``BINS`` equal steps and goes on inside the
    step that holds the wanted one, until that step holds a single value.
    """
    value = F.col(column)
    low, high = scores.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = F.floor((value - F.lit(low)) / F.lit((high - low) / BINS))
        bins = scores.where(value.between(low, high)).groupBy(step.alias("bin"))
        counts = bins.agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for row in sorted(counts.collect(), key=lambda r: -r["bin"]):
            if row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    keep_good: float = KEEP_GOOD,
    seed: int = 23,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, log_ratio, draw, selected`` for every row of ``docs``.

    The number selected is the number of documents whose ratio is at least that
    of all but ``1 - keep_good`` of the good documents set aside; which ones is
    then drawn by Gumbel top-k. Documents tied with the last one stay too.

    Null and empty texts have ratio 0. Without documents that are labelled good
    there is nothing to compare with, and every row is selected. Rows that
    repeat an id and text score the same.
    """
    good = cut_lineage(sample_good(labels))
    roles = _with_role(docs, good, id_col, text_col)
    scored = cut_lineage(importance(roles, log_ratios(*count_grams(roles)), seed))
    least = scored.where("role = 2").agg(F.percentile("log_ratio", F.lit(1 - keep_good))).first()[0]
    chosen = F.lit(True)
    if least is not None:
        k = scored.where(F.col("log_ratio") >= least).count()
        chosen = F.col("draw") >= kth_largest(scored, "draw", k)
    return scored.select("doc_id", "log_ratio", "draw", chosen.alias("selected"))


def select_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the whole table that quality selection keeps, with their scores."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return score_quality(docs, labels).where("selected").drop("selected")
