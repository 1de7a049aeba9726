"""Language-model scoring: how much better a text fits a target corpus than the corpus at large.

Two bigram models, one of the target texts and one of all texts, use the same words and the same smoothing; the
background's counts are scaled to the target's size, so that both are smoothed equally. A document's score is
the difference of their cross-entropies per word: the lower, the closer to the target.

Every word and every pair of neighbouring words has its own count. Neither the counts nor the texts' pairs are kept as
tables, which would be several times as large as the texts. Instead all texts send their pairs, packed, to one place for
each word. There the pairs are counted and looked up at once, and what goes back is one sum per text and place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.words import mix, word_prints

#: Words that the less specific model counts as: pseudo-counts of the uniform and of the one-word distribution.
UNIFORM, BACKOFF = 1000.0, 20.0
#: A word that occurs this often is common: its pairs are dealt to several places.
COMMON = 500_000
#: Words of text whose pairs one task counts.
BUCKET_WORDS = 4_000_000
#: Words and texts, more or less, that are packed together.
BLOCK_WORDS, BLOCK_TEXTS = 2_000_000, 50_000
MODELS = ["target", "background"]
LOSSES = ["target_loss", "background_loss", "difference"]
#: What stands before the first word of a text, and after its last one. Other words are known by 48 bits beside their neighbour.
START, END, NEIGHBOUR = np.uint64(0), np.uint64(1), np.uint64((1 << 48) - 1)


class Block(NamedTuple):
    """Texts in the order: background only, both models, target only."""

    ids: pa.Array
    sizes: np.ndarray
    words: np.ndarray
    first_target: int
    n_background: int


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    held, n_words, n_texts = [], 0, 0

    def block() -> Block:
        ids = pa.concat_arrays([b.column("id") for b, _ in held])
        target, background = (np.concatenate([b.column(m).to_numpy(zero_copy_only=False) for b, _ in held]) for m in MODELS)
        words = [w for _, own in held for w in own]
        order = np.argsort(np.where(background, target.astype(int), 2), kind="stable")
        return Block(
            ids.take(pa.array(order)), np.array([len(words[k]) for k in order], np.int64),
            np.concatenate([np.zeros(0, np.uint64), *[words[k] for k in order]]), int((~target).sum()), int(background.sum()))

    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            texts = ((t or "").encode("utf-8", "surrogatepass") + b" " for t in part.column("text").to_pylist())
            held.append((part, [word_prints(np.frombuffer(t, np.uint8))[1] for t in texts]))
            n_words, n_texts = n_words + sum(map(len, held[-1][1])), n_texts + len(part)
            if n_words >= BLOCK_WORDS or n_texts >= BLOCK_TEXTS:
                yield block()
                held, n_words, n_texts = [], 0, 0
    if held:
        yield block()


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n_words, target, background``: counts of each common word, and in one row without a ``word`` those of all others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            word, place = np.unique(block.words, return_inverse=True)
            text = np.repeat(np.arange(len(block.sizes)), block.sizes)
            seen = [np.bincount(place[mask], minlength=len(word)) for mask in (text >= block.first_target, text < block.n_background)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (word.view(np.int64), *seen)], names=["word", *MODELS])

    counts = texts.mapInArrow(count, "word long, target long, background long").groupBy("word").agg(*[F.sum(m).alias(m) for m in MODELS])
    common = F.when(F.greatest(*MODELS) >= COMMON, F.col("word")).alias("word")
    return counts.groupBy(common).agg(F.count("*").alias("n_words"), *[F.sum(m).alias(m) for m in MODELS])


#: Arrow types of the columns in which blocks and sums travel, but for the identifiers.
TYPES = {"bucket": pa.int64(), "block": pa.int64(), "first_target": pa.int64(), "n_background": pa.int64()}
SENT = ["bucket", "block", "first_target", "n_background", "ids", "sizes", "words", "befores", "texts", "new_word", "new_pair"]
SUMMED = ["block", "n_background", "ids", "sizes", "texts", "losses"]


def _batch(names: list[str], id_type: pa.DataType, **columns: list | pa.Array) -> pa.RecordBatch:
    n = len(columns["block"])
    kinds = {c: pa.list_(id_type) if c == "ids" else TYPES.get(c, pa.binary()) for c in names}
    return pa.RecordBatch.from_arrays([pa.array(columns[c], kind) if c in columns else pa.nulls(n, kind) for c, kind in kinds.items()], names=names)


def _schema(names: list[str], id_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(c, T.ArrayType(id_type) if c == "ids" else T.LongType() if c in TYPES else T.BinaryType()) for c in names])


def _runs(marks: bytes, n: int) -> np.ndarray:
    """Number of the run that each of ``n`` entries belongs to; a bit marks each run's first entry."""
    return np.cumsum(np.unpackbits(np.frombuffer(marks, np.uint8), count=n), dtype=np.int32) - 1


class Models(NamedTuple):
    """What all tasks know of the two models: sizes, and the common words in order, with their counts and numbers of buckets."""

    n_distinct: int
    sizes: list[int]
    common: np.ndarray
    counts: np.ndarray
    spread: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are common, and the places of these in ``common``."""
        place = np.minimum(np.searchsorted(self.common, words), max(0, len(self.common) - 1))
        found = self.common[place] == words if len(self.common) else np.zeros(len(words), bool)
        return found, place[found]

    def losses(self, word: np.ndarray, before: np.ndarray, seen: np.ndarray) -> list[np.ndarray]:
        """For entries of pairs, seen so often in each model: the loss in the target, and how much that is more than in the background.

        A loss is the negative log-probability of a word after the one before it. It backs off from pairs to words to the
        uniform distribution over all words that occur. Its part that depends on the first word alone is added where that word
        is counted, for every word of a text, and taken back for the last one. The first word of a text is judged alone.
        """
        pair = np.unique(mix(word) ^ before, return_inverse=True)[1]
        distinct, place = np.unique(word, return_inverse=True)
        found, known = self.find(distinct)
        losses = []
        for k, scale in enumerate([1.0, self.sizes[0] / max(1, self.sizes[1])]):
            count = np.bincount(place, seen[k] * (before != END))
            count[found] = self.counts[known, k]
            chance = ((count * scale + UNIFORM / self.n_distinct) / (self.sizes[k] * scale + UNIFORM))[place]
            first = np.log(count * scale + BACKOFF)[place]
            both = np.bincount(pair, seen[k])[pair] * scale
            losses.append(np.where(before == END, -first, first - np.log(np.where(before == START, chance, both + BACKOFF * chance))))
        return [losses[0], losses[0] - losses[1]]


def _pack(block: Block, models: Models, buckets: int) -> dict[str, list]:
    """A row for each bucket with the pairs that are counted there: each word once, then each word before it, then their texts."""
    ends = np.cumsum(block.sizes)[block.sizes > 0]
    before = np.concatenate([[START], block.words[:-1] & NEIGHBOUR])
    before[ends[:-1]] = START
    text = np.repeat(np.arange(len(block.sizes), dtype=np.uint16), block.sizes)
    word, before, text = np.append(block.words, block.words[ends - 1]), np.append(before, np.full(len(ends), END)), np.append(text, text[ends - 1])
    bucket = word >> np.uint64(20)
    found, known = models.find(word)
    bucket[found] += mix(before[found]) % models.spread[known]
    bucket %= np.uint64(buckets)
    # Words that agree in these bits may be torn into several runs, which does no harm.
    low = np.uint64((1 << 22) - 1)
    order = np.argsort(bucket << np.uint64(44) | (word & low) << np.uint64(22) | mix(before) & low)
    bucket, word, before, text = bucket[order], word[order], before[order], text[order]
    other = lambda x: np.concatenate([[True], x[1:] != x[:-1]])
    new_word = other(word) | other(bucket)
    new_pair = new_word | other(before)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    columns = {c: [] for c in ("bucket", "words", "befores", "texts", "new_word", "new_pair")}
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        own = slice(cuts[b], cuts[b + 1])
        pair, first = new_pair[own], new_word[own]
        columns["bucket"].append(b)
        columns["words"].append(word[own][first].tobytes())
        columns["befores"].append(before[own][pair].view(np.uint8).reshape(-1, 8)[:, :6].tobytes())
        columns["texts"].append(text[own].tobytes())
        columns["new_word"].append(np.packbits(first[pair]).tobytes())
        columns["new_pair"].append(np.packbits(pair).tobytes())
    return columns


def _sums(parts: list[dict], models: Models) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Count the pairs of one bucket. For each of its rows: which documents have losses there, and their two sums."""
    words, befores, owners, seen = [], [], [], []
    for p in parts:
        texts = np.frombuffer(p["texts"], np.uint16)
        before = np.zeros((len(p["befores"]) // 6, 8), np.uint8)
        before[:, :6] = np.frombuffer(p["befores"], np.uint8).reshape(-1, 6)
        befores.append(before.view(np.uint64)[:, 0])
        words.append(np.frombuffer(p["words"], np.uint64)[_runs(p["new_word"], len(before))])
        owners.append(_runs(p["new_pair"], len(texts)))
        seen.append([np.bincount(owners[-1][mask], minlength=len(before)) for mask in (texts >= p["first_target"], texts < p["n_background"])])
    cuts = np.cumsum([0, *map(len, befores)])
    losses = models.losses(np.concatenate(words), np.concatenate(befores), np.concatenate(seen, axis=1))
    for p, owner, start, end in zip(parts, owners, cuts, cuts[1:]):
        texts = np.frombuffer(p["texts"], np.uint16)
        scored = texts < p["n_background"]
        texts, owner = texts[scored], owner[scored]
        hit = np.flatnonzero(np.bincount(texts))
        yield p, hit, np.array([np.bincount(texts, loss[start:end][owner])[hit] for loss in losses])


def cross_entropy_difference(docs: DataFrame, target: DataFrame | Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_words, target_loss, background_loss, difference`` for every document.

    ``target`` holds the target's texts, or is a condition that marks them among ``docs``, which saves reading them twice.
    Losses are means per word in nats; ``docs`` as a whole is the background. Null and empty texts have no
    words and no losses (null). With an empty ``target`` all words are equally likely there.
    """
    kind = docs.schema[id_col].dataType
    marked = F.lit(False) if isinstance(target, DataFrame) else F.coalesce(target, F.lit(False))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), marked.alias("target"), F.lit(True).alias("background"))
    if isinstance(target, DataFrame):
        texts = texts.unionByName(target.select(F.lit(None).cast(kind).alias("id"), F.col(text_col).alias("text"), F.lit(True).alias("target"), F.lit(False).alias("background")))
    counted = count_words(texts).collect()
    sizes = [sum(r[m] for r in counted) for m in MODELS]
    common = sorted((r.word % (1 << 64), r.target, r.background) for r in counted if r.word is not None)
    counts = np.array([c[1:] for c in common], np.int64).reshape(-1, 2)
    models = Models(max(1, sum(r.n_words for r in counted)), sizes, np.array([c[0] for c in common], np.uint64), counts, (counts.max(axis=1, initial=0) // COMMON + 1).astype(np.uint64))
    buckets = sum(sizes) // BUCKET_WORDS + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block a row with its documents, and the rows with its pairs."""
        for k, block in enumerate(_blocks(batches)):
            number, n = TaskContext.get().partitionId() << 32 | k, block.n_background
            ids = pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), block.ids[:n])
            yield _batch(SENT, ids.type.value_type, bucket=[number % buckets], block=[number], n_background=[n], ids=ids, sizes=[block.sizes[:n].tobytes()])
            if len(block.words):
                rows = _pack(block, models, buckets)
                same = {c: [v] * len(rows["bucket"]) for c, v in (("block", number), ("first_target", block.first_target), ("n_background", n))}
                yield _batch(SENT, ids.type.value_type, **rows, **same)

    def add_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, id_type = [], pa.null()
        for batch in batches:
            id_type = batch.schema.field("ids").type.value_type
            own = batch.filter(batch.column("ids").is_valid())
            yield _batch(SUMMED, id_type, **{c: own.column(c) for c in SUMMED[:4]})
            parts += batch.filter(batch.column("ids").is_null()).drop_columns(["ids", "sizes"]).to_pylist()
        for p, hit, sums in _sums(parts, models) if parts else ():
            yield _batch(SUMMED, id_type, block=[p["block"]], n_background=[p["n_background"]], texts=[hit.astype(np.uint16).tobytes()], losses=[sums.astype(np.float32).tobytes()])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums = {}, {}
        for batch in batches:
            ids = batch.column("ids")
            for k, p in enumerate(batch.drop_columns(["ids"]).to_pylist()):
                if ids[k].is_valid:
                    known[p["block"]] = ids[k].values, np.frombuffer(p["sizes"], np.int64)
                else:
                    held = sums.setdefault(p["block"], np.zeros((2, p["n_background"])))
                    held[:, np.frombuffer(p["texts"], np.uint16)] += np.frombuffer(p["losses"], np.float32).reshape(2, -1)
        for block, (own, n_words) in known.items():
            loss, more = sums.get(block, np.zeros((2, len(own)))) / np.maximum(1, n_words)
            yield pa.RecordBatch.from_arrays([own, pa.array(n_words), *[pa.array(x, mask=n_words == 0) for x in (loss, loss - more, more)]], names=["id", "n_words", *LOSSES])

    # Each partition is one bucket, and later holds whole blocks.
    sent = texts.mapInArrow(send, _schema(SENT, kind)).repartitionById(buckets, F.col("bucket").cast("int"))
    summed = sent.mapInArrow(add_losses, _schema(SUMMED, kind)).repartition("block")
    scored = summed.mapInArrow(finish, T.StructType([T.StructField("id", kind), T.StructField("n_words", T.LongType()), *[T.StructField(c, T.DoubleType()) for c in LOSSES]]))
    return scored.withColumnRenamed("id", id_col)
