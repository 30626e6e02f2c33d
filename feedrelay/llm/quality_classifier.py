"""Document quality by attention over passages, learnt from document labels.

A document is a bag of passages of 64 words. Each passage is encoded by the
shapes and hashed forms of its words; gated attention gives each one a weight,
and the weighted mean of the encoded passages is scored. Only whole documents
have labels: which passages matter is learnt with the rest.

The score is near 1 for good documents. Texts without words, null included,
count as one passage without words, so they all get one score. Repeated rows get
equal scores, an empty table gives no rows, and columns other than the text
never take part in a score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PASSAGE_WORDS = 64
SHAPES, FORMS = 64, 64
FEATURES = SHAPES + FORMS + 2
ENCODED, GATES = 32, 16
#: Labelled documents that the classifier is fitted on, at most.
TRAINING_DOCUMENTS = 4_000
#: A document is accepted from this score on.
ACCEPTED = 0.3
CACHED_WORDS = 200_000
_CLASSES = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "A" * 26 + "0" * 10)


def _word_code(word: str) -> int:
    """The word's hash, with its shape and form in the lowest 12 bits.

    The shape says how the word starts, whether it is in capitals and which
    character it ends in; the form is a hashed bucket of its lower-case letters.
    """
    start = word[:2].translate(_CLASSES) if word[0].isascii() and not word[0].islower() else "a"
    shape = f"{start} {'' if word[-1].isalpha() else word[-1]} {word.isupper() and len(word) > 1}"
    whole = zlib.crc32(word.lower().encode())
    return whole << 12 | zlib.crc32(shape.encode()) % SHAPES << 6 | whole % FORMS


class PassageEncoder(dict):
    """Counts what each passage of a text is made of."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = code = _word_code(word)
        return code

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Features of every passage of ``texts``, and where each text's passages start."""
        codes = [np.array(list(map(self.__getitem__, text.split())) if text else [], dtype=np.int64) for text in texts]
        counts = np.array([max(-(-len(c) // PASSAGE_WORDS), 1) for c in codes])
        first = np.cumsum(counts) - counts
        passage = np.concatenate([np.arange(len(c)) // PASSAGE_WORDS + at for c, at in zip(codes, first)])
        code, total = np.concatenate(codes), int(counts.sum())
        words = np.bincount(passage, minlength=total)[:, None]
        shapes = np.bincount(passage * SHAPES + (code >> 6 & 63), minlength=total * SHAPES).reshape(total, SHAPES)
        forms = np.bincount(passage * FORMS + (code & 63), minlength=total * FORMS).reshape(total, FORMS)
        placed = np.sort(passage << 32 | code >> 12)
        again = placed[1:][placed[1:] == placed[:-1]] >> 32
        repeated = np.bincount(again, minlength=total)[:, None]
        held = np.hstack([shapes, forms, repeated, words == 0]).astype(np.float32)
        return held / np.maximum(words, 1).astype(np.float32), first


class AttentionModel:
    """Gated attention over encoded passages, with a logistic score of their weighted mean."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        sizes = {"encode": (FEATURES, ENCODED), "value": (ENCODED, GATES), "gate": (ENCODED, GATES), "attend": (GATES, 1), "score": (ENCODED, 1)}
        self.weights = {name: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for name, shape in sizes.items()}
        self.weights |= {"encode_bias": np.zeros((1, ENCODED), np.float32), "score_bias": np.zeros((1, 1), np.float32)}
        self.mean, self.scale = np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)

    def _forward(self, passages: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (passages - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-h @ w["gate"]))
        raw = (value * gate) @ w["attend"]
        counts = np.diff(first, append=len(x))
        spread = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), counts, axis=0))
        attention = spread / np.repeat(np.add.reduceat(spread, first), counts, axis=0)
        document = np.add.reduceat(attention * h, first)
        score = 1 / (1 + np.exp(-(document @ w["score"] + w["score_bias"])))
        return {"x": x, "h": h, "value": value, "gate": gate, "attention": attention, "document": document, "score": score, "counts": counts}

    def scores(self, passages: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(passages, first)["score"][:, 0]

    def fit(self, passages: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 120, rate: float = 0.02) -> AttentionModel:
        """Minimise the log loss over all documents with Adam."""
        self.mean, self.scale = passages.mean(axis=0), passages.std(axis=0) + 0.01
        w = self.weights
        momentum = {n: np.zeros_like(v) for n, v in w.items()}
        energy = {n: np.zeros_like(v) for n, v in w.items()}
        for step in range(1, rounds + 1):
            f = self._forward(passages, first)
            error = (f["score"] - labels[:, None]) / np.float32(len(labels))
            by_passage = np.repeat(error @ w["score"].T, f["counts"], axis=0)
            inner = (by_passage * f["h"]).sum(axis=1, keepdims=True)
            raw = f["attention"] * (inner - np.repeat(np.add.reduceat(f["attention"] * inner, first), f["counts"], axis=0))
            gated = raw @ w["attend"].T
            value = gated * f["gate"] * (1 - f["value"] ** 2)
            gate = gated * f["value"] * f["gate"] * (1 - f["gate"])
            h = (f["attention"] * by_passage + value @ w["value"].T + gate @ w["gate"].T) * (1 - f["h"] ** 2)
            slopes = {
                "encode": f["x"].T @ h, "encode_bias": h.sum(axis=0, keepdims=True),
                "value": f["h"].T @ value, "gate": f["h"].T @ gate, "attend": (f["value"] * f["gate"]).T @ raw,
                "score": f["document"].T @ error, "score_bias": error.sum(axis=0, keepdims=True),
            }
            for name, slope in slopes.items():
                slope = slope + 1e-4 * w[name]
                momentum[name] = 0.9 * momentum[name] + 0.1 * slope
                energy[name] = 0.99 * energy[name] + 0.01 * slope**2
                w[name] -= rate * (momentum[name] / (1 - 0.9**step)) / (np.sqrt(energy[name] / (1 - 0.99**step)) + 1e-8)
        return self


def held_out(doc_id: Column) -> Column:
    """True for the documents whose labels are kept for measuring the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Fit the model on at most ``documents`` labelled documents that aren't held out, chosen by a hash of their ids."""
    usable = labels.where("doc_id is not null and quality is not null").where(~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(documents)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "quality").collect()
    model = AttentionModel()
    if rows:
        passages, first = PassageEncoder().encode([row.text for row in rows])
        model.fit(passages, first, np.array([row.quality for row in rows], dtype=np.float32))
    return model


def quality_score(text: Column, model) -> Column:
    """Score of each text by a broadcast ``AttentionModel``."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PassageEncoder()
        for batch in batches:
            parts = [np.zeros(0)]
            for start in range(0, len(batch), 64):  # few texts at once: their counts stay in the cache
                parts.append(model.value.scores(*encoder.encode(batch[start : start + 64].to_pylist())))
            yield pa.array(np.concatenate(parts).astype(np.float64))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document, whether its label is held out, and whether it is accepted."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")).select(
        "*", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )


def accepted(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model accepts which ``labels`` of the documents in ``labelled`` have taught."""
    model = docs.sparkSession.sparkContext.broadcast(train(labelled, labels))
    return docs.where(quality_score(F.col("text"), model) >= ACCEPTED)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document of ``folder``."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
