"""A convolutional text classifier for toxic documents, trained by tasks on all labelled texts.

A word's embedding is the sum of hashed rows for the word and its first letters,
so inflected and unseen forms share what their stem has taught.  Filters one, two
and three words wide slide over the whole text, the strongest answer of each
filter is kept, and a logistic layer weighs them.  One threshold holds for every
text, and one more for each language that has enough labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from zlib import crc32

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.sampling import SEED
from ledgerlake.llm.texts import col, held_out, plain_bytes

#: How often every text is learnt from, and how many make one step.
EPOCHS = 3
BATCH = 32
#: Texts that one task trains on, about.
PART_TEXTS = 4_000
#: Scores whose log-odds are this near count as one when thresholds are chosen.
STEP = 0.01
BUCKETS = 1 << 18
DIM = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
STEMS = (3, 4, 5)
#: Words convolved at once; a longer text is pooled piece by piece.
BLOCK = 1 << 16
#: Words whose embeddings a task remembers.
REMEMBERED = 200_000
#: Toxic documents a language needs in the calibration rows to get its own threshold.
LANGUAGE_ROWS = 10

_PAD = max(WIDTHS) - 1
_OUT = len(WIDTHS) * FILTERS
#: For each filter width, where the parts that read its first, second... word stand in a projection.
_PARTS = {w: [sum(WIDTHS[:k]) * FILTERS + j * FILTERS for j in range(w)] for k, w in enumerate(WIDTHS)}
_PARTS_WIDE = sum(WIDTHS) * FILTERS
#: For each column of a projection, whose filter it belongs to and how many words after the filter's place it reads.
_PART_FILTER = np.concatenate([np.arange(FILTERS) + k * FILTERS for k, w in enumerate(WIDTHS) for _ in range(w)])
_PART_SHIFT = np.concatenate([np.full(FILTERS, j) for w in WIDTHS for j in range(w)])
#: Numbers that tasks return, in fixed point.
_COLUMNS = [f"{kind}{k}" for kind in ("value", "sum") for k in range(DIM)]
_FIXED = float(1 << 32)


def word_rows(word: bytes) -> list[int]:
    """The embedding rows that a word adds up."""
    return [crc32(word) % BUCKETS] + [crc32(word[:n], n) % BUCKETS for n in STEMS]


def _answers(parts: np.ndarray) -> np.ndarray:
    """Every filter's answer at each word, from the words' projections and ``_PAD`` rows after them."""
    n = len(parts) - _PAD
    return np.concatenate(
        [sum(parts[j : j + n, at : at + FILTERS] for j, at in enumerate(_PARTS[w])) for w in WIDTHS], axis=1
    )


@dataclass
class ToxicityModel:
    embedding: np.ndarray
    kernel: np.ndarray
    out: np.ndarray
    bias: float
    by_language: dict[str, float] = field(default_factory=dict)

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.bias, -30, 30).astype(np.float64)))


class _Known(dict):
    """Numbers words from 1 as they come, and lists those not embedded yet."""

    def __init__(self):
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self) + 1
        self.fresh.append(word)
        return n


def _summed(embedding: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Word vectors: the sums of each word's rows."""
    out = embedding[rows[..., 0]]
    for k in range(1, rows.shape[-1]):
        out += embedding[rows[..., k]]
    return out


class Pooler:
    """Pools texts with a model's filters, remembering the projections of the words it has met."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known = _Known()
        self.table = np.zeros((1 << 12, self.model.kernel.shape[1]), dtype=np.float32)

    def _parts(self, words: list[bytes]) -> np.ndarray:
        numbers = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        if fresh := self.known.fresh:
            vectors = _summed(self.model.embedding, np.array([word_rows(w) for w in fresh]))
            end = len(self.known) + 1
            while len(self.table) < end:
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[end - len(fresh) : end] = vectors @ self.model.kernel
            self.known.fresh = []
        return np.concatenate([self.table[numbers], np.zeros((_PAD, self.table.shape[1]), np.float32)])

    def pool(self, text: bytes | None) -> np.ndarray:
        """Each filter's strongest answer over the whole text; zeros without words."""
        words = plain_bytes(text).split() if text else []
        best = np.full(_OUT, -np.inf, dtype=np.float32)
        for at in range(0, len(words), BLOCK):
            if len(self.known) > REMEMBERED:
                self._forget()
            # A piece reads on into the next, so that no window is cut.
            piece = self._parts(words[at : at + BLOCK + _PAD])
            np.maximum(best, _answers(piece)[:BLOCK].max(0), out=best)
        return best if words else np.zeros(_OUT, dtype=np.float32)


class Training:
    """A model in training and the sums of squared slopes that set Adagrad's steps.

    All numbers stand in one table of ``DIM`` columns, the embedding first, so
    that tasks can train copies and give back the table rows that changed.
    """

    def __init__(self, values: np.ndarray, sums: np.ndarray):
        self.values, self.sums = values, sums
        self.embedding, self.kernel, self.out, self.bias = self._views(values)
        self.embedding_sums, *self.other_sums = self._views(sums)

    @staticmethod
    def _views(table: np.ndarray) -> tuple[np.ndarray, ...]:
        kernel, out, bias, _ = np.split(table[BUCKETS:].reshape(-1), np.cumsum([DIM * _PARTS_WIDE, _OUT, 1]))
        return table[:BUCKETS], kernel.reshape(DIM, _PARTS_WIDE), out, bias

    @classmethod
    def begin(cls, seen: np.ndarray, texts: np.ndarray, seed: int = 3) -> Training:
        """From how many texts of each label there are, and how many of them have each embedding row.

        The first embedding coordinate starts at how much likelier a row is in toxic
        texts, so that training starts from the words that matter.
        """
        rng = np.random.default_rng(seed)
        size = BUCKETS + -(-(DIM * _PARTS_WIDE + _OUT + 1) // DIM)
        new = cls(np.zeros((size, DIM), dtype=np.float32), np.full((size, DIM), 1e-6, dtype=np.float32))
        shares = (seen + 0.5) / (texts[:, None] + 1)
        new.embedding[:] = rng.normal(0, 0.01, new.embedding.shape)
        new.embedding[:, 0] = np.where(seen.sum(0) > 0, np.clip(np.log(shares[1] / shares[0]), -3, 3), 0) / 4
        new.kernel[:] = rng.normal(0, 0.1, new.kernel.shape)
        new.kernel[0] = np.abs(new.kernel[0]) + 0.3
        new.out[:], new.bias[:] = 0.1, -1.0
        return new

    def model(self) -> ToxicityModel:
        return ToxicityModel(self.embedding, self.kernel, self.out, float(self.bias[0]))

    def learn(self, texts: Iterable[tuple[bytes, int]], weights: np.ndarray) -> None:
        """Train on whole texts once, in the order given; only each filter's strongest place learns."""
        words, waiting = _WordRows(), iter(texts)
        while batch := list(islice(waiting, BATCH)):
            read, toxic = [], []
            for text, label in batch:
                if len(numbers := words.numbers(text)):
                    read.append(self._strongest(words.rows, numbers))
                    toxic.append(label)
            if read:
                self._step(words.rows[np.array(read)], np.array(toxic), weights)
            if len(words.known) > REMEMBERED:
                words = _WordRows()

    def _strongest(self, rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The words that each filter's parts read where its answer is strongest, 0 behind the text."""
        best, places = np.full(_OUT, -np.inf, dtype=np.float32), np.zeros(_OUT, dtype=np.int64)
        for at in range(0, len(numbers), BLOCK):
            piece = _summed(self.embedding, rows[numbers[at : at + BLOCK + _PAD]])
            answers = _answers(np.concatenate([piece, np.zeros((_PAD, DIM), np.float32)]) @ self.kernel)[:BLOCK]
            here = answers.argmax(0)
            found = answers[here, np.arange(_OUT)]
            places = np.where(found > best, here + at, places)
            best = np.maximum(best, found)
        return np.concatenate([numbers, np.zeros(_PAD, numbers.dtype)])[places[_PART_FILTER] + _PART_SHIFT]

    def _step(self, rows: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> None:
        """One step for a batch; ``rows`` are those of the word that each part read in each text."""
        real = rows[:, :, :1] >= 0
        vectors = np.where(real, _summed(self.embedding, rows), 0)
        answers = np.einsum("npd,dp->np", vectors, self.kernel)
        pooled = np.zeros((len(rows), _OUT), dtype=np.float32)
        np.add.at(pooled, (slice(None), _PART_FILTER), answers)
        slope = (self.model().score(pooled) - toxic) * weights[toxic] / len(rows)
        back = (slope[:, None] * self.out)[:, _PART_FILTER].astype(np.float32)
        changes = (np.einsum("npd,np->dp", vectors, back), slope @ pooled, slope.sum(keepdims=True))
        touched, where = np.unique(rows[real[:, :, 0]], return_inverse=True)
        d_rows = (back[:, :, None] * self.kernel.T)[real[:, :, 0]]
        where = where.reshape(len(d_rows), -1)
        d_embedding = np.stack(
            [np.bincount(where.ravel(), np.repeat(d_rows[:, k], where.shape[1]), len(touched)) for k in range(DIM)], axis=1
        )
        self.embedding_sums[touched] += d_embedding**2
        self.embedding[touched] -= 0.05 * d_embedding / np.sqrt(self.embedding_sums[touched])
        for a, d, s in zip((self.kernel, self.out, self.bias), changes, self.other_sums, strict=True):
            s += d * d
            a -= 0.05 * d / np.sqrt(s)


class _WordRows:
    """Numbers words from 1 and keeps the embedding rows of each; number 0 has rows of -1."""

    def __init__(self):
        self.known = _Known()
        self.rows = np.full((1 << 12, 1 + len(STEMS)), -1, dtype=np.int32)

    def numbers(self, text: bytes | None) -> np.ndarray:
        words = plain_bytes(text).split() if text else []
        numbers = np.fromiter(map(self.known.__getitem__, words), dtype=np.int32, count=len(words))
        if fresh := self.known.fresh:
            end = len(self.known) + 1
            while len(self.rows) < end:
                self.rows = np.concatenate([self.rows, np.full_like(self.rows, -1)])
            self.rows[end - len(fresh) : end] = [word_rows(w) for w in fresh]
            self.known.fresh = []
        return numbers


def count_rows(texts: Iterable[tuple[bytes, int]]) -> np.ndarray:
    """In how many texts of each label each embedding row occurs."""
    seen, words = np.zeros((2, BUCKETS), dtype=np.int64), _WordRows()
    for text, label in texts:
        numbers = np.unique(words.numbers(text))
        seen[label, np.unique(words.rows[numbers])] += 1
        if len(words.known) > REMEMBERED:
            words = _WordRows()
    return seen


def class_weights(texts: np.ndarray) -> np.ndarray:
    """What a text of each label counts, so that both labels weigh the same."""
    return texts.sum() / 2 / np.maximum(1, texts)


def fit_texts(texts: list[bytes], toxic: np.ndarray, epochs: int = EPOCHS, seed: int = 3) -> ToxicityModel:
    """Train on texts that are at hand."""
    rng = np.random.default_rng(seed)
    sizes = np.bincount(toxic, minlength=2)
    training = Training.begin(count_rows(zip(texts, toxic, strict=True)), sizes, seed)
    for _ in range(epochs):
        training.learn(((texts[i], toxic[i]) for i in rng.permutation(len(texts))), class_weights(sizes))
    return training.model()


def best_threshold(scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray | None = None) -> float:
    """The middle of the gap between two scores that separates the labels with the best F1.

    A score may stand for several ``texts``, of which ``toxic`` are toxic.
    """
    order = np.argsort(-scores, kind="stable")
    s, hits = scores[order], np.cumsum(toxic[order])
    taken = np.arange(1, len(s) + 1) if texts is None else np.cumsum(texts[order])
    f1 = 2 * hits / (taken + max(1, toxic.sum()))
    f1[:-1][s[:-1] == s[1:]] = 0
    best = int(f1.argmax())
    return float((s[best] + (s[best + 1] if best + 1 < len(s) else 0.0)) / 2)


def calibrate(
    model: ToxicityModel, scores: np.ndarray, toxic: np.ndarray, languages: np.ndarray, texts: np.ndarray | None = None
) -> None:
    """Move the bias so that 0.5 separates the calibration rows best, then each language's own threshold.

    A row may stand for several ``texts`` of one score, of which ``toxic`` are toxic.
    """
    texts = np.ones(len(toxic), dtype=np.int64) if texts is None else texts
    if not 0 < toxic.sum() < texts.sum():
        return
    cut = np.clip(best_threshold(scores, toxic, texts), 1e-6, 1 - 1e-6)
    shift = -float(np.log(cut / (1 - cut)))
    model.bias += shift
    moved = 1 / (1 + np.exp(-(np.log(np.clip(scores, 1e-12, 1 - 1e-12) / np.clip(1 - scores, 1e-12, 1)) + shift)))
    for language in set(languages) - {None}:
        mine = languages == language
        if toxic[mine].sum() >= LANGUAGE_ROWS and (texts - toxic)[mine].sum() >= LANGUAGE_ROWS:
            model.by_language[language] = best_threshold(moved[mine], toxic[mine], texts[mine])


def _pairs(batches) -> Iterator[tuple[bytes, int]]:
    import pyarrow as pa

    for batch in batches:
        yield from zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("toxic").to_pylist(), strict=True)


def _seen_rows(batches):
    import pyarrow as pa

    seen = count_rows(_pairs(batches))
    at = np.flatnonzero(seen.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, seen[0, at], seen[1, at])], ["at", "clean", "toxic"])


def _changed_rows(batches, shared, weights: np.ndarray):
    """Trains a copy on a part of the texts and returns the table rows that changed.

    They go as whole numbers, so that their mean doesn't depend on the order of adding.
    """
    import pyarrow as pa

    training = Training(*(x.copy() for x in shared.value))
    training.learn(_pairs(batches), weights)
    at = np.flatnonzero((training.sums != shared.value[1]).any(1))
    both = np.concatenate([training.values[at], training.sums[at]], axis=1)
    columns = np.rint(both.astype(np.float64) * _FIXED).astype(np.int64).T
    yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, columns)], ["at", *_COLUMNS])


def _train(texts: DataFrame, sizes: np.ndarray) -> ToxicityModel:
    """Train on all rows: in each epoch every task trains on its own, and what they changed is averaged."""
    counted = texts.mapInArrow(_seen_rows, "at bigint, clean bigint, toxic bigint")
    counted = counted.groupBy("at").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    seen = np.zeros((2, BUCKETS), dtype=np.int64)
    seen[:, counted["at"]] = counted[["clean", "toxic"]].to_numpy().T
    training = Training.begin(seen, sizes)
    for _ in range(EPOCHS):
        shared = texts.sparkSession.sparkContext.broadcast((training.values, training.sums))
        changed = texts.mapInArrow(
            partial(_changed_rows, shared=shared, weights=class_weights(sizes)),
            ", ".join(f"{name} bigint" for name in ("at", *_COLUMNS)),
        )
        means = changed.groupBy("at").agg(*[(F.sum(name) / F.count(name)).alias(name) for name in _COLUMNS]).toPandas()
        new = means[_COLUMNS].to_numpy(dtype=np.float64) / _FIXED
        training.values[means["at"]], training.sums[means["at"]] = new[:, :DIM], new[:, DIM:]
        shared.destroy()
    return training.model()


def _likely_known(texts: DataFrame, known: DataFrame, n: int) -> DataFrame:
    """``texts`` without most of those whose id isn't among the ``n`` in ``known``, so that they needn't be moved.

    The ids' hashes are marked in a broadcast map of about a byte for each id.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(8 * max(1, n)))
    bit = F.expr("shiftleft(1L, int(place % 64))")
    marks = known.withColumn("place", place).groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(bit).alias("marks"))
    placed = texts.withColumn("place", place).withColumn("word", F.expr("place div 64"))
    return placed.join(F.broadcast(marks), "word").filter("shiftright(marks, int(place % 64)) & 1 = 1").select(*texts.columns)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    label_col: str = "toxic",
) -> ToxicityModel | None:
    """Learn from all labelled documents outside the held-out fold.

    A fifth of them is kept for the thresholds.  Languages serve only to group
    those rows.  Returns None unless both labels occur.
    """
    known = labels.filter(col(label_col).isin(0, 1) & ~held_out(col(id_col)))
    known = known.select(col(id_col).alias("id"), col(label_col).cast("int").alias("toxic")).dropna().distinct()
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"), col(lang_col).alias("lang"))
    known = known.withColumn("id", F.col("id").try_cast(texts.schema["id"].dataType))
    n = known.count()
    # Parts of bounded size in a random order that is the same on every run, kept on disk as they are read in each epoch.
    parts = max(1, -(-n // PART_TEXTS))
    rows = _likely_known(texts, known, n).repartition(parts, "id").join(known.repartition(parts, "id"), "id")
    rows = rows.withColumn("order", F.xxhash64("id", F.lit(SEED))).withColumn("kept", F.pmod("order", F.lit(5)) == 0)
    rows = rows.sortWithinPartitions("order", "toxic", "text", "lang").persist(StorageLevel.DISK_ONLY)
    try:
        sizes = np.zeros((2, 2), dtype=np.int64)
        for r in rows.groupBy("kept", "toxic").count().collect():
            sizes[int(r["kept"]), r["toxic"]] = r["count"]
        if not sizes.sum(0).all():
            return None
        if not sizes[0].all():  # too few to keep some
            return _train(rows.select("text", "toxic"), sizes.sum(0))
        model = _train(rows.filter(~F.col("kept")).select("text", "toxic"), sizes[0])
        # Scores are counted in narrow steps of their log-odds, each known by its mean.
        scored = rows.filter("kept").select("lang", "toxic", toxicity_score(model, docs, F.col("text")).alias("score"))
        step = F.floor(F.log(F.col("score") / (1 - F.col("score"))) / STEP)
        steps = scored.groupBy("lang", step.alias("step")).agg(
            F.avg("score").alias("score"), F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")
        ).toPandas()
    finally:
        rows.unpersist()
    calibrate(model, *(steps[name].to_numpy() for name in ("score", "toxic", "lang", "texts")))
    return model


def toxicity_score(model: ToxicityModel | None, docs: DataFrame, text: Column) -> Column:
    """How likely each text is toxic, 0 to 1.  Without a model, 0 for every text."""
    import pyarrow as pa

    if model is None:
        return F.lit(0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    pooler = []

    def of(texts: pa.Array) -> pa.Array:
        if not pooler:
            pooler.append(Pooler(shared.value))
        pooled = [pooler[0].pool(t) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(shared.value.score(np.array(pooled).reshape(-1, _OUT)), pa.float64())

    of.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, "double")(text)


def language_threshold(model: ToxicityModel | None, lang: Column) -> Column:
    """The score from which a document of this language counts as toxic; 0.5 if it has none of its own."""
    own = [x for k, v in (model.by_language if model else {}).items() for x in (F.lit(k), F.lit(v))]
    return F.coalesce(F.create_map(*own)[lang], F.lit(0.5)) if own else F.lit(0.5)
