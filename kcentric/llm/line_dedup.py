"""Near-duplicate line removal as an exact set-similarity join.

A line is the set of its words. Two lines are similar when the Jaccard
similarity of their sets reaches a threshold. Words are ordered by rarity;
similar sets then share a word among the first few of each (prefix filter),
have similar sizes (length filter) and enough words left after the shared one
(position filter). Pairs that pass are verified on the whole sets, and the
later line of each similar pair goes.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kcentric.llm.frames import store
from kcentric.session import new_work_dir
from kcentric.sources.tables import read_table

PERCENT = 80  # least Jaccard similarity
RARITY_BUCKETS = 1 << 17  # a power of two; words are counted by hash, as the order only has to be the same for all
PARITY_PARTS = 8  # a power of two; 64 bits each


def _split_words(line: Column) -> Column:
    """The words of a line in lower case, with empty strings between neighbouring breaks."""
    return F.split(F.regexp_replace(F.lower(line), r"[\x09-\x0D]", " "), " ")


def _words(line: Column) -> Column:
    """Distinct hashed words of a line, in lower case."""
    hashes = F.array_distinct(F.transform(_split_words(line), lambda w: F.xxhash64(w)))
    return F.array_remove(hashes, F.xxhash64(F.lit("")))


def _least_shared(a: Column, b: Column, percent: int) -> Column:
    """Words that sets of sizes a and b must share to be similar."""
    return F.ceil((a + b) * percent / (100 + percent))


def split_lines(docs: DataFrame) -> DataFrame:
    """``doc, tag, line_no, line`` for every line of ``doc, tag, text`` rows."""
    return docs.select("doc", "tag", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def _by_rarity(lines: DataFrame) -> Callable[[Column], Column]:
    """A one-to-one change of word hashes after which rare words have the smallest numbers.

    The low bits of a hash name its bucket. They are replaced by the bucket's
    place in the order of how many words all lines have in it, as the highest bits.
    """
    words = lines.select(F.explode(_split_words(F.col("line"))).alias("word")).where("word != ''")
    low_bits = F.lit(RARITY_BUCKETS - 1).cast("long")
    bucket = F.xxhash64("word").bitwiseAND(low_bits).alias("bucket")
    counts = {row["bucket"]: row["count"] for row in words.groupBy(bucket).count().collect()}
    ranks = [0] * RARITY_BUCKETS
    for rank, place in enumerate(sorted(range(RARITY_BUCKETS), key=lambda b: counts.get(b, 0))):
        ranks[place] = rank - RARITY_BUCKETS // 2
    table = F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<long>")
    bits = RARITY_BUCKETS.bit_length() - 1

    def change(word: Column) -> Column:
        rank = F.get(table, word.bitwiseAND(low_bits).cast("int"))
        return F.shiftleft(rank, 64 - bits).bitwiseOR(F.shiftrightunsigned(word, bits))

    return change


def _parities(words: Column) -> Column:
    """64 bits: whether an odd number of words falls on each. Two sets differ in
    at least as many words as their parities differ in bits."""
    low_bits = F.lit(63).cast("long")
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(low_bits).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(bit(w)))


def similar_lines(lines: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``place`` of every line that is similar to an earlier one.

    ``lines`` has ``place`` (a struct that orders lines) and ``line``. Each
    distinct set of words is joined once, for the earliest line that has it.
    Sets too small to be similar to any other set are only matched when equal.
    """
    folder = new_work_dir(lines.sparkSession, "similar-lines")
    by_rarity = _by_rarity(lines)
    sets = lines.select("place", F.sort_array(F.transform(_words(F.col("line")), by_rarity)).alias("words"))
    n = F.size("words")
    joins = n * 100 >= (n + 1) * percent  # the most similar other set has one word more
    prefix = F.when(joins, n - F.ceil(n * percent / 100) + 1).otherwise(0).cast("int")
    sets = sets.select(
        F.xxhash64("words").alias("a"),
        F.xxhash64(F.lit(1), "words").alias("b"),
        "place",
        n.alias("n"),
        _parities(F.col("words")).alias("bits"),
        F.slice("words", F.lit(1), prefix).alias("prefix"),
    )
    # a condition on the words before they are stored would have them split once more
    sets = store(sets, f"{folder}/sets.parquet").where("n > 0")
    key = ["a", "b"]
    first = sets.groupBy(*key).agg(
        F.min("place").alias("place"),
        F.max("place").alias("last"),
        *[F.first(c).alias(c) for c in ("n", "bits", "prefix")],
    )
    # sets are numbered in the order of their earliest lines
    first = first.orderBy("place").withColumn("id", F.monotonically_increasing_id())
    first = store(first, f"{folder}/first.parquet")

    tokens = first.select("id", "n", "bits", F.posexplode("prefix").alias("at", "word"))
    x, y = tokens.alias("x"), tokens.alias("y")
    least = _least_shared(F.col("x.n"), F.col("y.n"), percent)
    differing = F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits")))
    pairs = x.join(
        y,
        (F.col("x.word") == F.col("y.word"))
        & (F.col("x.id") < F.col("y.id"))
        & (F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent)
        & (F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) >= least)
        & (differing <= F.col("x.n") + F.col("y.n") - 2 * least),
    )
    pairs = pairs.select(F.col("x.id").alias("x"), F.col("y.id").alias("y"), differing.alias("differing"))
    pairs = store(pairs.distinct(), f"{folder}/pairs.parquet")

    paired = pairs.select(F.explode(F.array("x", "y")).alias("id")).distinct()
    places = first.select("id", "place").join(paired, "id", "left_semi")
    whole = places.join(lines, "place").select("id", _words(F.col("line")).alias("words"))
    whole = store(whole, f"{folder}/whole.parquet")

    # longer parities tell nearly all other pairs apart, at a fraction of the size of the words
    def in_part(i: int) -> Callable[[Column], Column]:
        return lambda w: F.shiftrightunsigned(w, 6).bitwiseAND(F.lit(PARITY_PARTS - 1).cast("long")) == i

    parts = [_parities(F.filter("words", in_part(i))) for i in range(PARITY_PARTS)]
    sketches = whole.select("id", F.size("words").alias("n"), F.array(*parts).alias("bits"))
    for side in ("x", "y"):
        pairs = pairs.join(sketches.select(F.col("id").alias(side), F.struct("n", "bits").alias(f"{side}_sketch")), side)
    apart = [F.bit_count(F.col("x_sketch.bits")[i].bitwiseXOR(F.col("y_sketch.bits")[i])) for i in range(PARITY_PARTS)]
    sizes = F.col("x_sketch.n"), F.col("y_sketch.n")
    pairs = pairs.where(sum(apart[1:], apart[0]) <= sizes[0] + sizes[1] - 2 * _least_shared(*sizes, percent))
    pairs = store(pairs.select("x", "y", "differing"), f"{folder}/close-pairs.parquet")

    def similar(pairs: DataFrame) -> DataFrame:
        """``id`` of the later set of each pair that is similar indeed."""
        for side in ("x", "y"):
            pairs = pairs.join(whole.select(F.col("id").alias(side), F.col("words").alias(f"{side}_words")), side)
        both = F.size(F.array_intersect("x_words", "y_words"))
        either = F.size("x_words") + F.size("y_words") - both
        return pairs.where(both * 100 >= either * percent).select(F.col("y").alias("id")).distinct()

    # one similar set is enough, so the likeliest is tried first and the others only where it fails
    likeliest = pairs.groupBy("y").agg(F.min(F.struct("differing", "x")).alias("best")).select("best.x", "y")
    near = store(similar(likeliest), f"{folder}/near.parquet")
    others = pairs.select("x", "y").join(near, F.col("y") == F.col("id"), "left_anti")
    near = near.union(store(similar(others), f"{folder}/near-others.parquet")).distinct()
    near = near.withColumn("near", F.lit(True))

    # all lines of a set that comes after a similar one go, and all but the first of any other
    gone = first.join(near, "id", "left").where("near OR place < last")
    gone = gone.select(*key, F.col("place").alias("first"), F.coalesce("near", F.lit(False)).alias("near"))
    return sets.select(*key, "place").join(gone, key).where("near OR place > first").select("place")


def drop_similar_lines(
    docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row's text without the lines that are similar to an earlier line.

    Columns: ``doc_id, text, removed_lines``. Earlier means a smaller document
    id, then a smaller line number; a line that goes itself still counts as
    earlier for others. Rows without an id come first. Rows that repeat both id
    and text count as one document. Null texts stay null, and an empty table
    gives an empty result. Lines without words always stay. Words are separated by white space, so a line in a script
    without spaces is one word and goes only when it is repeated as a whole.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.hash(text_col).alias("tag"), F.col(text_col).alias("text"))
    place = F.struct(F.col("doc").isNotNull().alias("has_id"), "doc", "line_no", "tag").alias("place")
    lines = split_lines(texts).select(place, "line")
    gone = similar_lines(lines, percent).select("place.doc", "place.tag", "place.line_no")
    gone = gone.groupBy(F.col("doc").alias("gone_doc"), F.col("tag").alias("gone_tag")).agg(
        F.collect_set("line_no").alias("gone")
    )
    joined = texts.join(gone, F.col("doc").eqNullSafe(F.col("gone_doc")) & (F.col("tag") == F.col("gone_tag")), "left")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    return joined.select(
        F.col("doc").alias("doc_id"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"),
    )


def drop_similar_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove near-duplicate lines from the whole ``documents`` table."""
    return drop_similar_lines(read_table(spark, tables_dir, "documents"))
