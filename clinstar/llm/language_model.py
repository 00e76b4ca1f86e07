"""Log-likelihood of whole documents under a recurrent language model.

Words are told apart by counts over the whole corpus.  The most frequent
ones are units of their own to the network, all others share units by their
ending.  A gated recurrent network reads the units of a document and
predicts the next one in two steps: first its class, then the word within
the class.  Within a class of rarer words the counts decide.  The state is
carried from window to window, so a word late in a long document is still
predicted from all that came before.

Training goes in rounds of truncated backpropagation.  In every round each
task starts from the same weights and learns from documents of its own; the
weights that come back are averaged.  Both the counts and the network learn
from every word of every training document; a small corpus is read several
times.

Counts of rare words are never collected: they meet the words of the scored
documents in a join.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinstar.sources.scratch import stored

#: Ends every document and opens the next; words are never empty.
END = b""
#: Frequent words whose counts the tasks hold, and the longest of them in bytes.
KEPT_WORDS, KEPT_BYTES = 1 << 17, 256
#: Words that the network knows one by one, words in a class, and classes of all other words.
WORDS, CLASS_WORDS, ENDINGS = 1024, 32, 32
CLASSES = WORDS // CLASS_WORDS + ENDINGS
STATE = 24
#: Least number of words to read, as a multiple of the root of the corpus's words, and rounds
#: to read the whole corpus in.
PACE, ROUNDS = 900, 6

_BLOCK_BYTES = 1 << 20
_COUNTED_WORDS = 1 << 19
_POOLED_WORDS = 1 << 21
_TASK_WORDS = 500_000
_LANES, _WINDOW = 256, 32
_TRAINING_LANES, _MOST_TRAINING_LANES, _TRAINING_WINDOW = 48, 256, 24
_LANE_WORDS = 2048
#: Rows whose chances stay in a processor's cache.
_ROWS = 1024
_LEARNING_RATE = 0.06
_SPACES = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
_MARKS = b".,;:!?\"')(]["


def word_blocks(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, ASCII letters in lower case, in blocks."""
    text = (text or b"").lower().translate(_SPACES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _BLOCK_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def ending(word: bytes) -> int:
    """The class, from 0, of a word that the network doesn't know."""
    return zlib.crc32(word.rstrip(_MARKS)[-2:]) % ENDINGS


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word`` (bytes), its ``ending`` class and ``count`` over all of ``docs``, ends included."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()

        def counted() -> pd.DataFrame:
            return pd.DataFrame({"word": list(found), "ending": [ending(w) for w in found],
                                 "count": list(found.values())})

        for batch in batches:
            found[END] += len(batch)
            for text in batch["text"]:
                for words in word_blocks(text):
                    found.update(words)
                    if len(found) > _COUNTED_WORDS:
                        yield counted()
                        found.clear()
        if found:
            yield counted()

    return (docs.select(F.col(text_column).cast("binary").alias("text"))
            .mapInPandas(count, "word binary, ending int, count long")
            .groupBy("word", "ending").agg(F.sum("count").alias("count")))


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words by falling count, and what the counts say of all others by ending."""

    words: list[bytes]
    counts: np.ndarray
    total: int
    distinct: int
    ending_total: np.ndarray
    ending_distinct: np.ndarray

    def units(self) -> np.ndarray:
        """The network's unit of each word: its own, or that of its ending."""
        return np.array([i if i < WORDS else WORDS + ending(w) for i, w in enumerate(self.words)],
                        dtype=np.int32)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Gather at most ``KEPT_WORDS`` words and a few sums from ``count_words``."""
    total = counts.groupBy("ending").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("v"))
    sums = {row["ending"]: (row["n"], row["v"]) for row in total.collect()}
    top = (counts.where((F.octet_length("word") <= KEPT_BYTES) & (F.col("word") != F.lit(END)))
           .orderBy(F.desc("count"), "word").limit(KEPT_WORDS - 1).collect())
    ends = counts.where(F.col("word") == F.lit(END)).collect()
    words = [END] + [bytes(row["word"]) for row in top]
    kept = np.array([ends[0]["count"] if ends else 0] + [row["count"] for row in top], dtype=np.int64)
    own_total = np.array([sums.get(e, (0, 0))[0] for e in range(ENDINGS)], dtype=np.int64)
    own_distinct = np.array([sums.get(e, (0, 0))[1] for e in range(ENDINGS)], dtype=np.int64)
    n, v = int(own_total.sum()), int(own_distinct.sum())
    for word, count in zip(words[:WORDS], kept[:WORDS]):
        own_total[ending(word)] -= count
        own_distinct[ending(word)] -= int(count > 0)
    return Vocabulary(words, kept, n, v, own_total, own_distinct)


class Network:
    """The recurrent network; all weights are views of the vector ``flat``."""

    SHAPES = {"inputs": (WORDS + ENDINGS, 3 * STATE), "recurrent": (STATE, 3 * STATE),
              "classes": (STATE, CLASSES), "class_bias": (CLASSES,),
              "words": (WORDS, STATE), "word_bias": (WORDS,)}
    SIZE = sum(math.prod(shape) for shape in SHAPES.values())

    def __init__(self, flat: np.ndarray):
        self.flat, start = flat, 0
        for name, shape in self.SHAPES.items():
            end = start + math.prod(shape)
            setattr(self, name, flat[start:end].reshape(shape))
            start = end

    @classmethod
    def initial(cls, known: Vocabulary) -> Network:
        """Weights that predict by frequency alone, whatever came before."""
        rng = np.random.default_rng(1)
        net = cls(rng.normal(0, 0.1, cls.SIZE).astype(np.float32))
        own = np.zeros(WORDS)
        own[:len(known.counts[:WORDS])] = known.counts[:WORDS]
        mass = np.concatenate([own.reshape(-1, CLASS_WORDS).sum(axis=1), known.ending_total])
        net.class_bias[:] = np.log(mass + 0.5)
        net.class_bias -= net.class_bias.max()
        # Places without a word get no probability.
        net.word_bias[:] = np.where(np.arange(WORDS) < len(known.words), np.log(own + 0.5), -1e4)
        return net

    def read(self, inputs: np.ndarray, state: np.ndarray, notes: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """States after each of ``inputs`` (steps, lanes), and the last one.

        An end clears the state.  ``notes`` collects what ``_trace_back`` needs.
        """
        # Each gate's numbers lie together, which is how array operations are fastest.
        table = np.stack(np.split(self.inputs, 3, axis=1))
        states = np.empty((*inputs.shape, STATE), dtype=np.float32)
        ends = inputs == 0
        ending_steps = ends.any(axis=1)
        for step, units in enumerate(inputs):
            before = state
            if ending_steps[step]:
                before = np.where(ends[step, :, None], np.float32(0), state)
            given = np.take(table, units, axis=1)
            turned = (before @ self.recurrent).reshape(-1, 3, STATE).transpose(1, 0, 2)
            gates = given[:2]
            gates += turned[:2]
            keep, use = _logistic(gates)
            new = use * turned[2]
            new += given[2]
            np.tanh(new, out=new)
            state = before - new
            state *= keep
            state += new
            states[step] = state
            if notes is not None:
                notes.append((before, keep, use, new, turned[2]))
        return states, state

    def predict(self, states: np.ndarray, units: np.ndarray, slope: Network | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each unit after its state.

        With ``slope``, adds the gradient of the loss to it and returns that
        of the states too.
        """
        known = units < WORDS
        classes = np.where(known, units // CLASS_WORDS, units - WORDS + WORDS // CLASS_WORDS)
        found = np.empty(len(units), dtype=states.dtype)
        back = None if slope is None else np.empty_like(states)
        # Slopes are added up over all rows at once.
        at_once = _ROWS if slope is None else max(1, len(units))
        for start in range(0, len(units), at_once):
            rows = slice(start, start + at_once)
            here = states[rows]
            found[rows], chances = _softmax(here @ self.classes, self.class_bias, classes[rows],
                                            slope is not None)
            if slope is not None:
                slope.classes += here.T @ chances
                slope.class_bias += chances.sum(axis=0)
                np.matmul(chances, self.classes.T, out=back[rows])
        # Numbers this short are sorted by their digits.
        order = np.argsort(np.where(known, classes, CLASSES).astype(np.int16), kind="stable")[:known.sum()]
        bounds = np.searchsorted(classes[order], np.arange(WORDS // CLASS_WORDS + 1))
        sorted_states, places, told = states[order], units[order] % CLASS_WORDS, np.empty(len(order), found.dtype)
        sorted_back = None if slope is None else np.empty_like(sorted_states)
        for number in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[number], bounds[number + 1])
            block = slice(number * CLASS_WORDS, (number + 1) * CLASS_WORDS)
            here = sorted_states[own]
            told[own], chances = _softmax(here @ self.words[block].T, self.word_bias[block], places[own],
                                          slope is not None)
            if slope is not None:
                slope.words[block] += chances.T @ here
                slope.word_bias[block] += chances.sum(axis=0)
                np.matmul(chances, self.words[block], out=sorted_back[own])
        found[order] += told
        if slope is not None:
            back[order] += sorted_back
        return found, back

    def _trace_back(self, inputs: np.ndarray, notes: list, back: np.ndarray, slope: Network) -> None:
        """Add the gradient through all steps of a window to ``slope``."""
        given = np.empty((*inputs.shape, 3 * STATE), dtype=np.float32)
        later, ends = np.zeros_like(back[0]), inputs == 0
        for step in range(len(inputs) - 1, -1, -1):
            before, keep, use, new, turned = notes[step]
            own = back[step] + later
            of_new = own * (1 - keep) * (1 - new * new)
            of_turned = of_new * use
            of_keep = own * (before - new) * keep * (1 - keep)
            of_use = of_new * turned * use * (1 - use)
            given[step] = np.concatenate([of_keep, of_use, of_new], axis=1)
            inner = np.concatenate([of_keep, of_use, of_turned], axis=1)
            slope.recurrent += before.T @ inner
            later = own * keep + inner @ self.recurrent.T
            later[ends[step]] = 0
        order = np.argsort(inputs.astype(np.int16), axis=None, kind="stable")
        found, first = np.unique(inputs.ravel()[order], return_index=True)
        slope.inputs[found] += np.add.reduceat(given.reshape(-1, 3 * STATE)[order], first)

    def learn(self, units: np.ndarray, steepness: np.ndarray) -> None:
        """One pass over a row of documents; ``steepness`` sums the squares of past gradients."""
        most = min(_MOST_TRAINING_LANES, max(_TRAINING_LANES, len(units) // _LANE_WORDS))
        lanes = max(1, min(most, len(units) // _TRAINING_WINDOW))
        length = len(units) // lanes
        inputs = np.roll(units, 1)[:lanes * length].reshape(lanes, length).T
        targets = units[:lanes * length].reshape(lanes, length).T
        state = np.zeros((lanes, STATE), dtype=np.float32)
        for start in range(0, length, _TRAINING_WINDOW):
            window = inputs[start:start + _TRAINING_WINDOW]
            slope, notes = Network(np.zeros(self.SIZE, dtype=np.float32)), []
            states, state = self.read(window, state, notes)
            _, back = self.predict(states.reshape(-1, STATE),
                                   targets[start:start + _TRAINING_WINDOW].ravel(), slope)
            self._trace_back(window, notes, back.reshape(states.shape), slope)
            gradient = slope.flat / window.size
            steepness += gradient * gradient
            self.flat -= _LEARNING_RATE * gradient / (np.sqrt(steepness) + 1e-6)

    def score(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log-probability of each document of a row; documents of like length go together."""
        inputs, firsts = np.roll(units, 1), np.cumsum(lengths) - lengths
        order, sums = np.argsort(-lengths, kind="stable"), np.zeros(len(lengths))
        for group in range(0, len(order), _LANES):
            own = order[group:group + _LANES]
            state = np.zeros((len(own), STATE), dtype=np.float32)
            for start in range(0, lengths[own[0]], _WINDOW):
                active = own[:np.count_nonzero(lengths[own] > start)]
                step = start + np.arange(_WINDOW)[:, None]
                inside = step < lengths[active]
                place = np.where(inside, firsts[active] + step, 0)
                states, state = self.read(inputs[place], state[:len(active)])
                told, _ = self.predict(states[inside], units[place[inside]])
                sums[active] += np.bincount(np.nonzero(inside)[1], told, len(active))
        return sums


def _logistic(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values


def _softmax(values: np.ndarray, bias: np.ndarray, chosen: np.ndarray,
             slopes: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the chosen column of each row of ``values + bias``.

    With ``slopes``, ``values`` become those of the loss: all probabilities, less one for the chosen.
    """
    values += bias
    values -= values.max()
    # Places of the chosen in the flat array.
    at = np.arange(0, values.size, values.shape[1]) + chosen
    flat = values.reshape(-1)
    picked = flat[at]
    np.exp(values, out=values)
    total = np.maximum(values @ np.ones(values.shape[1], dtype=values.dtype), 1e-30)
    if slopes:
        values /= total[:, None]
        flat[at] -= 1
    return picked - np.log(total), values


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the network and the vocabulary they belong to; ``counts`` has every word."""

    known: Vocabulary
    weights: np.ndarray
    counts: DataFrame


def _average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total, words = 0.0, 0
    for batch in batches:
        for weights, n in zip(batch["weights"], batch["n"]):
            total = total + n * np.frombuffer(weights, dtype=np.float32).astype(np.float64)
            words += n
    if words:
        yield pd.DataFrame({"weights": [(total / words).astype(np.float32).tobytes()], "n": [words]})


def train(docs: DataFrame, text_column: str = "text") -> LanguageModel:
    """Learn from all rows of ``docs``; a null text counts as empty.

    Without any row the model knows no word and finds all equally unlikely.
    """
    counts = stored(count_words(docs, text_column), "word-counts")
    known = vocabulary(counts)
    net = Network.initial(known)
    state = np.concatenate([net.flat, np.zeros_like(net.flat)])
    if not known.total:
        return LanguageModel(known, net.flat, counts)

    spark = docs.sparkSession
    # Every document has its turn in at least one round.
    readings = max(1.0, PACE / math.sqrt(known.total))
    turns = min(ROUNDS, math.ceil(readings))
    passes = math.ceil(readings / turns)
    tasks = math.ceil(known.total * turns / ROUNDS / _TASK_WORDS)
    vocabulary_ = spark.sparkContext.broadcast((known.words, known.units().tolist()))

    def translate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = dict(zip(*vocabulary_.value))
        for batch in batches:
            batch["units"] = [_units(text, places).tobytes() for text in batch.pop("text")]
            yield batch

    first = F.pmod(F.monotonically_increasing_id(), F.lit(ROUNDS)).cast("int")
    corpus = stored(docs.select(first.alias("first"), F.col(text_column).cast("binary").alias("text"))
                    .mapInPandas(translate, "first int, units binary"), "training-units")
    for number in range(ROUNDS):
        start = spark.sparkContext.broadcast(state)

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            mine = start.value.copy()
            own, steepness, seen = Network(mine[:Network.SIZE]), mine[Network.SIZE:], 0
            for batch in batches:
                units = np.frombuffer(b"".join(batch["units"]), dtype=np.int16).astype(np.int32)
                for _ in range(passes):
                    own.learn(units, steepness)
                seen += len(units)
            if seen:
                yield pd.DataFrame({"weights": [mine.tobytes()], "n": [seen]})

        shape = "weights binary, n long"
        on_turn = F.pmod(F.lit(number) - F.col("first"), F.lit(ROUNDS)) < turns
        learned = (corpus.where(on_turn).select("units").repartition(tasks)
                   .mapInPandas(learn, shape)
                   .repartition(math.isqrt(tasks)).mapInPandas(_average, shape).collect())
        # About the root of the number of tasks.
        merged = list(_average(iter([pd.DataFrame([r.asDict() for r in learned],
                                                  columns=["weights", "n"])])))
        if merged:
            state = np.frombuffer(merged[0]["weights"][0], dtype=np.float32)
    return LanguageModel(known, state[:Network.SIZE], counts)


def _units(text: bytes | None, places: dict[bytes, int]) -> np.ndarray:
    """The network's units for the words of a text and its end, which alone has unit 0."""
    found = []
    for words in word_blocks(text):
        units = np.fromiter(map(places.get, words, repeat(0)), np.int16, len(words))
        rare = np.flatnonzero(units == 0)
        units[rare] = [WORDS + ending(words[i]) for i in rare.tolist()]
        found.append(units)
    return np.concatenate([*found, np.zeros(1, dtype=np.int16)])


def score(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` without its text, with what the model makes of each row.

    Adds ``n_tokens``, the words and the end; ``n_known``, those that the
    training documents have; ``base_score``, the log10-probability by word
    frequency alone; and ``score``, that of the recurrent model.  A null or
    empty text is an end alone.  Repeated rows are scored each by itself.
    The four names must not be columns of ``docs``.
    """
    known = model.known
    rest = [c for c in docs.columns if c != text_column]
    kept_logs = np.log10(known.counts + 0.5)
    norms = np.log10(known.ending_total + 0.5 * (known.ending_distinct + 1))
    shared = docs.sparkSession.sparkContext.broadcast(
        (known.words, known.units(), kept_logs, known.counts > 0, norms, model.weights))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, units_of, logs, seen, norm, weights = shared.value
        places, net = {w: i for i, w in enumerate(words)}, Network(weights.copy())
        # What the counts add for a word: its share of its ending's class, if it has no unit.
        share = np.where(units_of < WORDS, 0, logs - norm[np.maximum(units_of - WORDS, 0)])
        pool, found, units, pooled = [], [], [], 0

        def judged() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(pool)
            told = pd.DataFrame(found, columns=["n_tokens", "n_known", "_base", "_model", "_rare"])
            told["_model"] += net.score(np.concatenate(units), told["n_tokens"].to_numpy()) / math.log(10)
            for name in told:
                kind = pa.list_(pa.binary()) if name == "_rare" else None
                table = table.append_column(name, pa.array(told[name].to_list(), kind))
            yield from table.to_batches()

        for batch in batches:
            for text in batch.column("_text"):
                at, rare = [], []
                for block in word_blocks(text.as_py()):
                    here = np.fromiter(map(places.get, block, repeat(-1)), np.int32, len(block))
                    at.append(here)
                    rare += [block[i] for i in np.flatnonzero(here < 0).tolist()]
                at = np.concatenate([*at, np.zeros(1, dtype=np.int32)])
                missing, own = at < 0, units_of[at]
                classes = np.array([ending(w) for w in rare], dtype=np.int32)
                own[missing] = WORDS + classes
                hit = at[~missing]
                units.append(own)
                found.append((len(at), int(seen[hit].sum()), logs[hit].sum(),
                              share[hit].sum() - norm[classes].sum(), rare))
                pooled += len(at)
            pool.append(batch.drop_columns(["_text"]))
            if pooled > _POOLED_WORDS:
                yield from judged()
                pool, found, units, pooled = [], [], [], 0
        if found:
            yield from judged()

    rows = docs.select(*rest, F.monotonically_increasing_id().alias("_row"))
    added = StructType.fromDDL("n_tokens long, n_known long, _base double, _model double, "
                               "_rare array<binary>")
    found = stored(docs.select(*rest, F.monotonically_increasing_id().alias("_row"),
                               F.col(text_column).cast("binary").alias("_text"))
                   .mapInArrow(judge, StructType(rows.schema.fields + added.fields)), "scored-texts")
    log_count = F.log10(F.coalesce("count", F.lit(0)) + 0.5)
    rare = (found.select("_row", F.explode("_rare").alias("word"))
            .join(model.counts.select("word", "count"), "word", "left")
            .groupBy("_row").agg(F.sum(log_count).alias("_logs"), F.count("count").alias("_found")))
    all_words = math.log10(known.total + 0.5 * (known.distinct + 1))
    logs = F.coalesce("_logs", F.lit(0.0))
    return (found.drop("_rare").join(rare, "_row", "left")
            .select(*rest, "n_tokens", (F.col("n_known") + F.coalesce("_found", F.lit(0))).alias("n_known"),
                    (F.col("_base") + logs - F.col("n_tokens") * all_words).alias("base_score"),
                    (F.col("_model") + logs).alias("score")))
