"""Toxicity scoring with a factorization machine over hashed terms.

The terms of a text are its words and their beginnings.  Each learned term has
a weight and a short vector; the vectors' products weigh pairs of terms, so
that an insult beside a mention of a group can count for more than both alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from vitalspark.llm.texts import map_texts
from vitalspark.sources.tables import read_table

# The model is fitted on this many labelled documents of each class at most.
EXAMPLES_PER_CLASS = 6_000
# Terms that the model weighs: those that tell the classes apart best.
LEARNED_TERMS = 1_500
FACTORS = 4
STEPS = 300
PENALTY = 2e-4

PREFIXES = (4, 5)
EDGES = "".join(chr(c) for c in range(0x21, 0x7F) if not chr(c).isalnum()) + "«»“”„‘’…–—"
# Words whose terms a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 200_000


def terms_of(word: str) -> list[int]:
    """Hashes of a word without its punctuation, and of its beginnings."""
    core = word.strip(EDGES)
    parts = [core] + [f"{core[:n]}-" for n in PREFIXES if len(core) >= n] if core else []
    return [xxhash.xxh3_64_intdigest(part.encode()) >> 1 for part in parts]


class Model(NamedTuple):
    terms: np.ndarray  # hashes
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # a row per term

    def margin(self, present: np.ndarray) -> float:
        """The sum of weights and pairwise products of the terms at these places."""
        vectors = self.factors[present]
        pairs = (vectors.sum(axis=0) ** 2).sum() - (vectors ** 2).sum()
        return self.bias + self.weights[present].sum() + pairs / 2


class Scorer(dict):
    """Scores texts; remembers which learned terms each word has."""

    def __init__(self, model: Model) -> None:
        super().__init__()
        self.model = model
        self.place = {int(term): i for i, term in enumerate(model.terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = self[word] = tuple(self.place[t] for t in terms_of(word) if t in self.place)
        return found

    def score(self, text: str | None) -> float:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        present = set().union(*map(self.__getitem__, (text or "").lower().split()))
        return float(1 / (1 + np.exp(-np.clip(self.model.margin(np.array(sorted(present), dtype=np.int64)), -30, 30))))


@lru_cache(maxsize=1)
def scorer(content: tuple[bytes, float, bytes, bytes]) -> Scorer:
    terms, bias, weights, factors = content
    return Scorer(Model(np.frombuffer(terms, dtype=np.int64), bias, np.frombuffer(weights),
                        np.frombuffer(factors).reshape(-1, FACTORS)))


def fit(present: list[np.ndarray], toxic: np.ndarray, terms: np.ndarray) -> Model:
    """Logistic loss, both classes weighing the same, by Adam over all examples."""
    features = np.zeros((len(present), len(terms)), dtype=np.float32)
    for row, places in enumerate(present):
        features[row, places] = 1
    weigh = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum())).astype(np.float32)
    start = np.random.default_rng(7).normal(0, 0.01, (len(terms), FACTORS))
    values = np.concatenate([np.zeros((len(terms), 1)), start], axis=1).astype(np.float32)
    bias, first, second = np.float32(0), np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        sums = features @ values
        pairs = ((sums[:, 1:] ** 2).sum(axis=1) - features @ (values[:, 1:] ** 2).sum(axis=1)) / 2
        error = weigh * (1 / (1 + np.exp(-np.clip(bias + sums[:, 0] + pairs, -30, 30))) - toxic)
        slope = features.T @ np.concatenate([error[:, None], error[:, None] * sums[:, 1:]], axis=1)
        slope[:, 1:] -= values[:, 1:] * (features.T @ error)[:, None]
        slope += PENALTY * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        values = values - 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        bias -= np.float32(0.5 * error.sum())
    return Model(terms, float(bias), values[:, 0].astype(float), values[:, 1:].astype(float))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Fit the model on the texts of ``docs`` (``doc_id``, ``text``) that
    ``labels`` (``doc_id``, ``toxic`` 0 or 1) knows.

    A seeded hash of ``doc_id`` picks at most EXAMPLES_PER_CLASS documents of
    each class.  Their whole texts are turned into terms on the executors; the
    driver receives only the learned terms of these documents.  Without
    examples of both classes there is no model.
    """
    spark = docs.sparkSession
    known = labels.where("toxic in (0, 1)").join(docs.select("doc_id"), "doc_id", "left_semi")
    picks = [known.where(F.col("toxic") == value).select("doc_id", "toxic")
             .orderBy(F.xxhash64("doc_id", F.lit(5)), "doc_id").limit(EXAMPLES_PER_CLASS) for value in (0, 1)]
    chosen = {row["doc_id"]: row["toxic"] for pick in picks for row in pick.collect()}
    if len(set(chosen.values())) < 2:
        return None
    ids = spark.createDataFrame(list(chosen.items()), "doc_id long, toxic int")
    examples = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("doc_id", "toxic", "text")
    terms = map_texts(examples, lambda texts: [[sorted({t for word in set((text or "").lower().split())
                                                        for t in terms_of(word)}) for text in texts]],
                      [StructField("terms", ArrayType(LongType()))], keep=("doc_id", "toxic")).cache()
    n_toxic = sum(chosen.values())
    n_clean = len(chosen) - n_toxic
    apart = F.abs(F.sqrt(F.sum("toxic") / n_toxic) - F.sqrt(F.sum(1 - F.col("toxic")) / n_clean))
    best = (terms.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(apart.alias("apart"), F.count("*").alias("n"))
            .where("n >= 3").orderBy(F.desc("apart"), "term").limit(LEARNED_TERMS))
    learned = np.array(sorted(row["term"] for row in best.collect()), dtype=np.int64)
    wanted = spark.sparkContext.broadcast(frozenset(learned.tolist()))
    rows = map_texts(terms, lambda rows: [[[t for t in row if t in wanted.value] for row in rows]],
                     [StructField("learned", ArrayType(LongType()))], keep=("doc_id", "toxic"), text="terms")
    examples = sorted(rows.collect())
    terms.unpersist()
    return fit([np.searchsorted(learned, np.array(row["learned"], dtype=np.int64)) for row in examples],
               np.array([row["toxic"] for row in examples], dtype=np.float32), learned)


def score_toxicity(docs: DataFrame, model: Model | None, keep: Sequence[str] = ("doc_id",),
                   name: str = "score") -> DataFrame:
    """The ``keep`` columns and, as ``name``, the toxicity of every whole text
    from 0 to 1.  Null and empty texts get the score of a text without known
    terms; without a model every score is 0."""
    if model is None:
        return docs.select(*keep, F.lit(0.0).alias(name))
    content = docs.sparkSession.sparkContext.broadcast(
        (model.terms.tobytes(), model.bias, model.weights.tobytes(), model.factors.tobytes()))
    return map_texts(docs, lambda texts: [[scorer(content.value).score(text) for text in texts]],
                     [StructField(name, DoubleType())], keep=keep)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents, by their id, is
    held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = learn_toxicity(docs.where(~held_out), labels)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
