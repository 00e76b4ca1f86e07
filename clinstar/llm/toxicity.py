"""Toxic documents, learned from document labels and traced to their sentences.

A label says that a document is toxic, not where.  The model is a case of
multiple-instance learning: every sentence has a probability of its own, a
document is toxic unless all its sentences are harmless (noisy-or), and the
sentence model is trained so that these products fit the labels.  The same
model then names the sentences that carry a document's score.

In training every sentence has a small base probability, which accounts for
labels that no word explains.  Scores leave it out: otherwise any text would
become toxic by its length alone.

A sentence is scored by the weights of its words and of their beginnings, so
inflected and compound forms of an offence count too.  Texts are read in
the tasks.  Of the training sample the driver sees only the features that
tell toxic documents from others; of sentences without any it sees the
number, so texts of any length can teach the model.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.sources.scratch import stored

#: Most labelled documents in the training sample.
TRAINING_DOCUMENTS = 10_000
_LEAST_DOCUMENTS = 5
_LEAST_DEVIATIONS = 4.0
_BEGINNINGS = (4, 5, 6)
_STEPS = 120
_LEARNING_RATE = 0.15
_L2 = 1e-5
_CACHED_WORDS = 500_000
_SENTENCE_END = re.compile(r"[.!?\n]+")
_EDGES = "\"'()[]{}<>,;:*%$#&|-_"


def sentences(text: str) -> list[str]:
    return [s for s in _SENTENCE_END.split(text) if s and not s.isspace()]


def word_features(word: str) -> list[int]:
    """Hashes of the word without its punctuation, and of its first bytes."""
    word = word.strip(_EDGES).encode()
    return [zlib.crc32(word), *(zlib.crc32(word[:n], n) for n in _BEGINNINGS if len(word) >= n)]


@dataclass
class SentenceModel:
    """Weights of the word features and the score of a sentence without any."""

    bias: float = -6.0
    weights: dict[int, float] = field(default_factory=dict)
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def _word(self, word: str) -> float:
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        weight = self.known[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return weight

    def sentence_scores(self, text: str) -> np.ndarray:
        """Probability of each of the text's sentences, beyond that of a sentence without features."""
        known, sums = self.known, []
        for sentence in sentences(text.lower()):
            total = self.bias
            for word in sentence.split():
                weight = known.get(word)
                total += self._word(word) if weight is None else weight
            sums.append(total)
        base = _logistic(np.array(self.bias))
        return np.maximum(0.0, (_logistic(np.array(sums, dtype=float)) - base) / (1 - base))

    def document_score(self, text: str) -> float:
        """Noisy-or of the sentences; 0 for a text without any."""
        return float(-np.expm1(np.log1p(-self.sentence_scores(text)).sum()))


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _count_features(features: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """The features in order, in how many documents each occurs, and in how many toxic ones."""
    own = [np.unique(f) for f in features]
    found, place = np.unique(np.concatenate(own), return_inverse=True)
    return (found, np.bincount(place, minlength=len(found)),
            np.bincount(place, weights=np.repeat(labels, [len(x) for x in own]), minlength=len(found)))


def _is_telling(documents, toxic, rate: float):
    """Whether far more toxic documents have a feature than chance explains; arrays or columns."""
    spread = (documents * (rate * (1 - rate))) ** 0.5
    return (documents >= _LEAST_DOCUMENTS) & (toxic - documents * rate > _LEAST_DEVIATIONS * spread)


@dataclass(frozen=True)
class Bag:
    """What training needs of a document.

    ``tokens`` are the places of its telling features in the vocabulary,
    ``sentence_of`` the sentences that hold them, counted from 0 without the
    ``plain`` ones, which hold none.
    """

    tokens: np.ndarray
    sentence_of: np.ndarray
    plain: int


def _bag(features: np.ndarray, lengths: np.ndarray, vocabulary: np.ndarray) -> Bag:
    told = np.isin(features, vocabulary)
    holders, sentence_of = np.unique(np.repeat(np.arange(len(lengths)), lengths)[told],
                                     return_inverse=True)
    return Bag(np.searchsorted(vocabulary, features[told]), sentence_of, len(lengths) - len(holders))


def fit(features: list[np.ndarray], lengths: list[np.ndarray], labels: np.ndarray) -> SentenceModel:
    """Fit the model to documents in memory with labels 0 and 1.

    ``features`` has the features of a document's sentences in a row,
    ``lengths`` how many belong to each sentence.
    """
    found, documents, toxic = _count_features(features, labels)
    vocabulary = found[_is_telling(documents, toxic, labels.mean())]
    return fit_bags(vocabulary, [_bag(f, n, vocabulary) for f, n in zip(features, lengths)], labels)


def fit_bags(vocabulary: np.ndarray, bags: list[Bag], labels: np.ndarray) -> SentenceModel:
    """Fit the model to the telling features of documents.

    Without documents of both labels the model stays untrained and finds
    nothing toxic.
    """
    if len(set(labels.tolist())) < 2:
        return SentenceModel()
    holders = np.array([b.sentence_of.max(initial=-1) + 1 for b in bags])
    document_of = np.repeat(np.arange(len(bags)), holders)
    starts = np.cumsum(holders) - holders
    tokens = np.concatenate([b.tokens for b in bags]).astype(np.int64)
    sentence_of = np.concatenate([b.sentence_of + start for b, start in zip(bags, starts)]).astype(np.int64)
    plain = np.array([b.plain for b in bags], dtype=float)

    toxic, count = labels.astype(bool), len(vocabulary)
    weights, bias = np.zeros(count), SentenceModel.bias
    mean, square = np.zeros(count + 1), np.zeros(count + 1)
    for step in range(1, _STEPS + 1):
        base = _logistic(np.array(bias))
        p = _logistic(np.bincount(sentence_of, weights=weights[tokens], minlength=len(document_of)) + bias)
        harmless = np.exp(np.bincount(document_of, weights=np.log1p(-p), minlength=len(labels))
                          + plain * np.log1p(-base))
        pull = np.where(toxic, -harmless / np.maximum(1 - harmless, 1e-9), 1.0) / len(labels)
        slope = p * pull[document_of]
        gradient = np.append(np.bincount(tokens, weights=slope[sentence_of], minlength=count)
                             + _L2 * weights, slope.sum() + base * (plain * pull).sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        change = (_LEARNING_RATE * mean / (1 - 0.9 ** step)
                  / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8))
        weights, bias = weights - change[:-1], bias - change[-1]
    return SentenceModel(float(bias), dict(zip(vocabulary.tolist(), weights.tolist())))


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of all sentences in a row, and the number of them in each sentence."""
    found = [[f for w in s.split() for f in word_features(w)] for s in sentences(text.lower())]
    return (np.array([f for s in found for f in s], dtype=np.uint32),
            np.array([len(s) for s in found], dtype=np.uint32))


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> SentenceModel:
    """Train on ``doc_id`` and ``text`` of ``docs`` and the ``toxic`` labels by ``doc_id``.

    The sample is spread over the whole table by hash and holds at most
    ``documents`` labelled documents, whole texts of any length.  Null labels,
    ids and texts are ignored.
    """
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_features(text) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "features": [f.tobytes() for f, _ in found],
                                "lengths": [n.tobytes() for _, n in found]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(dict(zip(("feature", "documents", "toxic"), _count_features(
                [np.frombuffer(f, dtype=np.uint32) for f in batch["features"]],
                batch["toxic"].to_numpy(dtype=float)))))

    # At most ``documents`` ids.
    sample = stored(docs.select("doc_id", "text").where("text IS NOT NULL")
                    .join(F.broadcast(chosen), "doc_id").select("toxic", "text")
                    .mapInPandas(read, "toxic int, features binary, lengths binary"), "labelled-features")
    rate = sample.agg(F.avg("toxic")).first()[0]
    if not rate or rate == 1:
        return SentenceModel()
    telling = (sample.mapInPandas(count, "feature long, documents long, toxic double")
               .groupBy("feature").agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic"))
               .where(_is_telling(F.col("documents"), F.col("toxic"), rate)).select("feature").collect())
    vocabulary = np.array(sorted(row["feature"] for row in telling), dtype=np.uint32)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bags = [_bag(np.frombuffer(f, dtype=np.uint32), np.frombuffer(n, dtype=np.uint32), vocabulary)
                    for f, n in zip(batch["features"], batch["lengths"])]
            yield pd.DataFrame({"toxic": batch["toxic"], "plain": [b.plain for b in bags],
                                "tokens": [b.tokens.astype(np.uint32).tobytes() for b in bags],
                                "sentence_of": [b.sentence_of.astype(np.uint32).tobytes() for b in bags]})

    rows = sample.mapInPandas(reduce, "toxic int, plain long, tokens binary, sentence_of binary").collect()
    return fit_bags(vocabulary,
                    [Bag(np.frombuffer(row["tokens"], dtype=np.uint32).astype(np.int64),
                         np.frombuffer(row["sentence_of"], dtype=np.uint32).astype(np.int64), row["plain"])
                     for row in rows],
                    np.array([row["toxic"] for row in rows], dtype=float))


def toxicity_score(docs: DataFrame, model: SentenceModel, text_column: str = "text") -> Column:
    """Column of the probability that a text is toxic; a null or empty text scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = SentenceModel(*shared.value)
        for texts in batches:
            yield pd.Series([own.document_score(t or "") for t in texts], dtype=float)

    return score(docs[text_column])


def toxic_sentences(docs: DataFrame, model: SentenceModel, least: float = 0.5) -> DataFrame:
    """The sentences of ``docs`` that score ``least`` or more: ``doc_id``, ``sentence``, ``score``.

    ``place`` counts a text's sentences from 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights))

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = SentenceModel(*shared.value)
        for batch in batches:
            rows = [(doc_id, place, sentence.strip(), score)
                    for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for place, (sentence, score) in enumerate(
                        zip(sentences(text or ""), own.sentence_scores(text or "")))
                    if score >= least]
            yield pd.DataFrame(rows, columns=["doc_id", "place", "sentence", "score"])

    return docs.select("doc_id", "text").mapInPandas(
        locate, "doc_id long, place int, sentence string, score double")
