"""Language identification with averaged hashed subword embeddings.

Features of a text are its byte n-grams over letters and word ends, hashed to
a fixed number of buckets. Each bucket has a small embedding; the average over
the text goes through a linear softmax. Embeddings and softmax are trained
together by stochastic gradient descent in NumPy on a bounded sample of
labelled texts. A held-back part of the sample sets the temperature of the
probabilities and the score under which a prediction is rejected.

Scoring is linear, so the trained model folds into one row of language scores
per bucket, and every text is scored whole with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kcentric.llm.hashing import mix, text_blocks
from kcentric.sources.tables import read_table

BUCKET_BITS = 16
GRAM_SIZES = (1, 2, 3, 4)  # bytes
DIMENSIONS = 12
SAMPLE_PER_LANGUAGE = 600  # training texts of each language at most
SAMPLE_BYTES = 20_000  # longer texts are not trained on
EPOCHS = 8
HELD_BACK = 5  # every fifth sampled text calibrates instead of training
PRECISION = 0.99  # wanted share of right answers among accepted ones
UNKNOWN = "und"

# Bytes of ASCII letters in lower case; other ASCII bytes become a space. Bytes
# of longer UTF-8 sequences stay, with C3 80..9E (À to Þ) lowered in _fold.
_LETTERS = np.array(
    [ord(chr(b).lower()) if b >= 128 or chr(b).isalpha() else 32 for b in range(128)]
    + list(range(128, 256)),
    dtype=np.uint8,
)
_HAS_LETTER = r"\p{L}"


def _fold(data: np.ndarray) -> np.ndarray:
    folded = _LETTERS[data]
    capital = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = capital[(data[capital] >= 0x80) & (data[capital] <= 0x9E) & (data[capital] != 0x97)]
    folded[capital] += 0x20
    return folded


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket at every byte position, and whether it counts.

    An n-gram counts if it stays in its text and holds at most one space.
    """
    folded = _fold(data)
    space = folded == 32
    spaces = np.cumsum(np.concatenate([[0], space]))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    codes = folded.astype(np.uint64)
    code = codes.copy()
    for size in GRAM_SIZES:
        if size > 1:
            code = code[:-1] if len(code) else code
            code = code << np.uint64(8) | codes[size - 1 :] if len(codes) >= size else code[:0]
        n = len(code)
        counts = np.arange(n) + size <= ends[:n]
        counts &= spaces[size : size + n] - spaces[:n] <= (1 if size > 1 else 0)
        yield (mix(code + np.uint64(size << 40)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), counts


@dataclass
class LanguageModel:
    """Scores per bucket and language, with the calibration found for them."""

    languages: list[str]
    scores: np.ndarray  # buckets x languages, float32
    temperature: float
    least_score: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Calibrated probability of each language for each text."""
        out = []
        for _, data, offsets in text_blocks(column):
            sums = np.zeros((len(offsets) - 1, len(self.languages)))
            used = np.zeros(len(offsets) - 1)
            for buckets, counts in gram_buckets(data, offsets):
                at = np.flatnonzero(counts)
                edges = np.searchsorted(at, offsets)
                used += np.diff(edges)
                for k in range(len(self.languages)):
                    running = np.concatenate([[0.0], np.cumsum(self.scores[buckets[at], k], dtype=float)])
                    sums[:, k] += running[edges[1:]] - running[edges[:-1]]
            out.append(softmax(sums / np.maximum(used, 1)[:, None] / self.temperature))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], seed: int = 5) -> LanguageModel:
    """Fit embeddings and softmax by SGD, then calibrate on texts held back."""
    languages = sorted(set(labels))
    column = pa.array(texts, pa.large_string())
    features = []
    for _, data, offsets in text_blocks(column):
        grams = list(gram_buckets(data, offsets))
        for start, end in zip(offsets[:-1], offsets[1:]):
            own = np.concatenate([b[start:end][c[start:end]] for b, c in grams])
            buckets, counts = np.unique(own, return_counts=True)
            features.append((buckets, counts / max(1, counts.sum())))
    wanted = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages)))
    order = np.arange(len(texts))
    held = order % HELD_BACK == HELD_BACK - 1
    if len(texts) < 4 * HELD_BACK:
        held[:] = False
    learn = order[~held]
    for epoch in range(EPOCHS):
        rate = 2.0 * (1 - epoch / EPOCHS)
        for i in rng.permutation(learn):
            buckets, share = features[i]
            if not len(buckets):
                continue
            hidden = share @ embeddings[buckets]
            error = softmax(hidden @ weights)
            error[wanted[i]] -= 1
            back = weights @ error
            weights -= rate * np.outer(hidden, error)
            embeddings[buckets] -= rate * 20 * share[:, None] * back  # shares are small
    scores = (embeddings @ weights).astype(np.float32)

    checked = order[held] if held.any() else learn
    raw = np.array([s @ scores[b] if len(b) else np.zeros(len(languages)) for b, s in (features[i] for i in checked)])
    rows = np.arange(len(checked))

    def loss(temperature: float) -> float:
        return -np.log(softmax(raw / temperature)[rows, wanted[checked]] + 1e-12).mean()

    temperature = min(np.geomspace(0.02, 20, 61), key=loss)
    sure = softmax(raw / temperature)
    best = np.sort(sure.max(axis=1))[::-1]
    right = (sure.argmax(axis=1) == wanted[checked])[np.argsort(-sure.max(axis=1), kind="stable")]
    good = np.flatnonzero(np.cumsum(right) / (rows + 1) >= PRECISION)
    return LanguageModel(languages, scores, float(temperature), float(best[good[-1]]) if len(good) else 1.0)


def sample_labelled(
    docs: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> tuple[list[str], list[str]]:
    """Texts and labels to train on: of each language, the first by hashed id.

    At most ``SAMPLE_PER_LANGUAGE`` texts a language, of up to ``SAMPLE_BYTES``
    each, reach the driver. Ids are ranked first; texts are read for those chosen.
    """
    usable = usable & F.col(lang_col).isNotNull() & (F.octet_length(text_col) <= SAMPLE_BYTES)
    usable &= F.col(text_col).rlike(_HAS_LETTER)
    order = F.xxhash64(F.lit(3), F.col(id_col))
    ranked = docs.where(usable).select(
        F.col(id_col).alias("id"),
        F.row_number().over(Window.partitionBy(lang_col).orderBy(order, id_col)).alias("n"),
    )
    chosen = [r.id for r in ranked.where(F.col("n") <= SAMPLE_PER_LANGUAGE).collect()]
    rows = docs.where(usable & F.col(id_col).isin(chosen)).select(id_col, text_col, lang_col).collect()
    rows.sort(key=lambda r: (hash((r[0], 7)), r[1], r[2]))
    return [r[1] for r in rows], [r[2] for r in rows]


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every text: ``doc_id, lang_pred, score, accepted``.

    ``score`` is the calibrated probability of the language; ``accepted`` is
    false where it is too low to trust. A null text, and one without a letter,
    gives ``und`` with score 0, not accepted, as does every text without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # buckets x languages numbers

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            known = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            names, score = np.full(batch.num_rows, UNKNOWN, dtype=object), np.zeros(batch.num_rows)
            accepted = np.zeros(batch.num_rows, dtype=bool)
            if model is not None and batch.num_rows:
                sure = model.probabilities(batch.column(1))
                names[known] = np.array(model.languages, dtype=object)[sure.argmax(axis=1)][known]
                score[known] = sure.max(axis=1)[known]
                accepted = known & (score >= model.least_score)
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "accepted"])

    has_letter = F.coalesce(F.col(text_col).rlike(_HAS_LETTER), F.lit(False))
    id_type = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col), has_letter).mapInArrow(
        predict, f"doc_id {id_type}, lang_pred string, score double, accepted boolean"
    )


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of them, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on labelled documents and predict the language of the whole table."""
    docs = read_table(spark, tables_dir, "documents")
    texts, labels = sample_labelled(docs, ~held_out())
    found = identify_languages(docs, train(texts, labels) if texts else None)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
