"""Toxicity: subword-bag embeddings averaged into a linear softmax.

A word is the bag of its character n-grams, so a misspelling shares most vectors with the word it hides.
The vectors of a short stretch of words are averaged and go through a linear softmax; embeddings and
softmax are trained together. A document is as toxic as its worst stretch: one insult in ten thousand
clean words would vanish in an average over the whole text.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.labelled import Adam, fit_in_task, sample_rows

BUCKETS, DIMENSIONS = 1 << 17, 8
SHORTEST, LONGEST = 3, 5
STRETCH = 3
EDGES = ".,;:!?\"'()[]{}«»“”…-"
#: Tokens with more characters are no single words: they are cut at ASCII punctuation, and what is still longer than
#: a piece into pieces that overlap by half.
LONGEST_WORD, PIECE = 40, 16
JOINTS = re.compile(r"[!-/:-@\[-`{-~]+")
#: Words whose score one task remembers before it starts over.
REMEMBERED = 1_000_000


def words_of(text: str | None) -> list[str]:
    """Words between white space; a long token, such as a sentence in a script without spaces, gives several."""
    words = (text or "").lower().split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [part for word in words for part in (pieces(word) if len(word) > LONGEST_WORD else [word])]


def pieces(token: str) -> list[str]:
    """Parts of a long token that hold all of its characters but the punctuation; one empty part if there is nothing else."""
    parts = [p for p in JOINTS.split(token) if p]
    return [p[k : k + PIECE] for p in parts for k in range(0, max(1, len(p) - PIECE // 2), PIECE // 2)] or [""]


def subwords(word: str) -> list[int]:
    """Hashed character n-grams of a word without the punctuation around it."""
    marked = f"<{word.strip(EDGES)}>".encode("utf-8", "surrogatepass")
    return [
        zlib.crc32(marked[k : k + n]) % BUCKETS for n in range(SHORTEST, LONGEST + 1) for k in range(max(1, len(marked) - n + 1))
    ]


@dataclass
class ToxicityModel:
    vectors: np.ndarray
    softmax: np.ndarray
    bias: float

    def word_score(self, word: str) -> float:
        """A word's share in the log-odds of its stretch: softmax weights times its averaged vectors."""
        return float(self.vectors[subwords(word)].mean(axis=0) @ self.softmax)


class WordScores(dict):
    def __init__(self, model: ToxicityModel):
        super().__init__()
        # The softmax is linear, so one number per n-gram replaces its vector.
        self.weights = (model.vectors @ model.softmax).tolist()

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        parts = subwords(word)
        weights = self.weights
        value = self[word] = sum([weights[k] for k in parts]) / len(parts)
        return value


def stretch_means(scores: np.ndarray, stretch: int = STRETCH) -> np.ndarray:
    """Averages over every ``stretch`` consecutive words; a shorter text is one stretch, padded with zeros."""
    padded = np.concatenate([[0.0], np.cumsum(scores)])
    if len(scores) < stretch:
        return padded[-1:] / stretch
    return (padded[stretch:] - padded[:-stretch]) / stretch


def fit(texts: list[str], labels: np.ndarray, steps: int = 60, rate: float = 0.1, decay: float = 2e-6, seed: int = 5, doubt: float = 0.7) -> ToxicityModel:
    """Train on whole texts. Each text answers for its highest stretches, a soft maximum that sharpens.

    Labels can be wrong. The less likely the model finds a label, the less its text teaches, by the power ``doubt``;
    with 0 every label counts in full, and words of mislabelled texts are learnt by heart.
    """
    index: dict[str, int] = {}
    docs = [np.fromiter((index.setdefault(w, len(index)) for w in words_of(t)), np.int32) for t in texts]
    keep = [k for k, d in enumerate(docs) if len(d) >= STRETCH]
    docs, labels = [docs[k] for k in keep], np.asarray(labels, float)[keep]
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = np.full(DIMENSIONS, 0.5, np.float32), np.array([-2.0], np.float32)
    if not docs or len(set(labels)) < 2:
        return ToxicityModel(vectors * 0, softmax, -4.0 if not labels.sum() else 0.0)
    # Flat arrays of small numbers: the sample's n-grams are many, and they are all in one task.
    flat, sizes = array("i"), np.zeros(len(index), np.int32)
    for k, word in enumerate(index):
        before = len(flat)
        flat.extend(subwords(word))
        sizes[k] = len(flat) - before
    grams, starts = np.frombuffer(flat, np.int32), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    del index
    part_of = np.repeat((1 / sizes).astype(np.float32), sizes)
    words = np.concatenate(docs)
    begins = np.concatenate([[0], np.cumsum([len(d) for d in docs])])
    of = np.repeat(np.arange(len(docs), dtype=np.int32), np.diff(begins))
    valid = np.arange(len(words)) <= begins[of + 1] - STRETCH
    first = np.arange(len(words)) == begins[of]
    weight = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum())).astype(np.float32)
    adam = Adam({"vectors": vectors, "softmax": softmax, "bias": bias}, rate)
    for step in range(steps):
        # Half of a word's n-grams are hidden in each step, so that every one of them learns to speak for it.
        shown = part_of * np.float32(2) * (rng.random(len(grams), np.float32) < 0.5)
        score = np.add.reduceat((vectors @ softmax)[grams] * shown, starts)[words]
        total = np.concatenate([[0.0], np.cumsum(score, dtype=np.float64), np.zeros(STRETCH)])
        # Half of the stretches are hidden too: a text with several insults then teaches each of them.
        seen = valid & ((rng.random(len(words), np.float32) < 0.5) | first)
        stretch = np.where(seen, (total[STRETCH : STRETCH + len(words)] - total[: len(words)]) / STRETCH, -1e9).astype(np.float32)
        del total
        sharp = np.float32(2 + 8 * step / steps)
        share = np.exp(sharp * (stretch - np.maximum.reduceat(stretch, begins[:-1])[of]))
        share /= np.add.reduceat(share, begins[:-1])[of]
        pooled = np.add.reduceat(share * stretch, begins[:-1]) + bias[0]
        error = 1 / (1 + np.exp(-pooled)) - labels
        error = (error * (1 - np.abs(error)) ** doubt * weight).astype(np.float32)
        by_stretch = share * error[of]
        by_word = sum(np.concatenate([np.zeros(k, np.float32), by_stretch[: len(words) - k]]) for k in range(STRETCH)) / STRETCH
        gram_gradient = np.bincount(grams, np.repeat(np.bincount(words, by_word, len(sizes)).astype(np.float32), sizes) * shown, BUCKETS).astype(np.float32)
        adam.step({
            "vectors": gram_gradient[:, None] * softmax + decay * vectors,
            "softmax": gram_gradient @ vectors,
            "bias": np.array([error.sum()], np.float32),
        })
    return ToxicityModel(vectors, softmax, float(bias[0]))


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Probability that ``text`` is toxic. Null, empty and blank texts get the model's score for no words."""
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordScores(shared.value)
        for texts in batches:
            tops = [
                float(stretch_means(np.fromiter(map(known.__getitem__, words := words_of(t)), float, len(words))).max()) for t in texts
            ]
            yield pd.Series(1 / (1 + np.exp(-(np.array(tops, float) + shared.value.bias))))

    return F.pandas_udf(score, "double")(text)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most_per_class: int = 1000
) -> ToxicityModel:
    """Fit on at most ``most_per_class`` labelled texts of each class. Without both classes every score is low."""
    return fit_in_task(sample_rows(docs, labels, id_col, text_col, label_col, most_per_class), fit)
