"""Mix the sources of a corpus to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the output over
its present share of the input. Each document draws its number of copies from
a Poisson distribution with that mean, by inverting the distribution at a
uniform number hashed from the document and a seed. No task needs to know
what the others drew, a rerun draws the same counts, and the expected number
of documents of each source is exactly its target. The copies are then
spread over all tasks in a hashed random order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcentric.llm.frames import free_name
from kcentric.session import cut_lineage
from kcentric.sources.tables import read_table

DAMPING = 0.7  # default target: a source's weight is its document count to this power
FEW_SOURCES = 1000  # so many rates, at most 8 kB each, are sent to every task
MAX_RATE = 500.0  # a larger mean is drawn as the sum of several Poisson numbers


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    damping: float = DAMPING,
    source_col: str = "source",
) -> DataFrame:
    """One row per source: ``source, n_docs, target_share, rate``.

    ``weights`` maps sources to relative weights; sources it leaves out get
    none. Without it, weights are document counts to the power ``damping``,
    which lifts small sources and lowers large ones. The expected size of the
    mix equals the number of documents of sources with a positive weight.
    Documents without a source form one source of their own (null).
    """
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n_docs"))
    if weights is None:
        weight = F.pow(F.col("n_docs").cast("double"), F.lit(damping))
    else:
        if any(w < 0 for w in weights.values()):
            raise ValueError("weights must not be negative")
        weight = F.lit(0.0)
        for name, value in weights.items():
            same = F.col("source").eqNullSafe(F.lit(name).cast("string"))
            weight = F.when(same, F.lit(float(value))).otherwise(weight)
    weighted = counts.withColumn("weight", weight)
    totals = weighted.where("weight > 0").agg(
        F.sum("weight").alias("all_weight"), F.sum("n_docs").alias("all_docs")
    )
    share = F.coalesce(F.col("weight") / F.col("all_weight"), F.lit(0.0))
    return weighted.join(F.broadcast(totals), how="left").select(  # totals is one row
        "source",
        "n_docs",
        share.alias("target_share"),
        F.coalesce(share * F.col("all_docs") / F.col("n_docs"), F.lit(0.0)).alias("rate"),
    )


def _cumulative_poisson(rate: F.Column) -> F.Column:
    """P(X <= 0), P(X <= 1), ... for mean ``rate``, until the rest is below double precision."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("below"))

    def step(state: F.Column, k: F.Column) -> F.Column:
        p = state["p"] * rate / k
        total = F.element_at(state["below"], -1) + p
        return F.struct(p.alias("p"), F.concat(state["below"], F.array(total)).alias("below"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["below"])


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    damping: float = DAMPING,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
    copy_col: str | None = None,
) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each repeated its drawn number of
    times, in random order.

    ``copy_col`` names an extra column that numbers the copies of a document
    from 0. Documents with equal ids draw equal counts. Rows without an id draw
    by all their columns instead. Texts play no other part. An empty table
    gives an empty mix.
    """
    key, draws, below, copy, order = (
        free_name(docs, n) for n in ("mix_source", "mix_draws", "mix_below", "mix_copy", "mix_order")
    )
    rates = repetition_rates(docs, weights, damping, source_col).where("rate > 0")
    parts = F.ceil(F.col("rate") / MAX_RATE)
    rates = rates.select(
        F.col("source").alias(key),
        parts.cast("int").alias(draws),
        _cumulative_poisson(F.col("rate") / parts).alias(below),
    )
    rates = cut_lineage(rates)
    if rates.count() <= FEW_SOURCES:  # so the documents are not exchanged by source
        rates = F.broadcast(rates)
    # a null adds nothing to a hash: only rows without an id are told apart by their columns
    columns = F.when(F.col(id_col).isNull(), F.to_json(F.struct(*[F.col(f"`{c}`") for c in docs.columns])))
    # 53 hashed bits: a uniform double in [0, 1)
    hashed = lambda draw: F.xxhash64(F.lit(seed), F.col(id_col), columns, draw)
    uniform = lambda draw: F.shiftrightunsigned(hashed(draw), 11) / F.lit(float(1 << 53))
    uniforms = F.transform(F.sequence(F.lit(1), F.col(draws)), uniform)
    drawn = F.aggregate(uniforms, F.lit(0), lambda n, u: n + F.size(F.filter(F.col(below), lambda p: p <= u)))
    mixed = (
        docs.join(rates, F.col(source_col).eqNullSafe(F.col(key)))
        .withColumn(copy, F.explode(F.sequence(F.lit(0), drawn)))
        .where(F.col(copy) > 0)
        .withColumn(copy, F.col(copy) - 1)
        .withColumn(order, F.xxhash64(F.lit(seed + 1), F.col(id_col), columns, F.col(copy)))
    )
    shuffled = mixed.repartition(F.col(order)).sortWithinPartitions(order)
    kept = [F.col(f"`{c}`") for c in docs.columns]
    return shuffled.select(*kept, *([F.col(copy).alias(copy_col)] if copy_col else []))


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table to damped source weights."""
    return mix_sources(read_table(spark, tables_dir, "documents"), copy_col="copy_no")
