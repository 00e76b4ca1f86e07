"""Fill-in-the-middle examples: a text is cut in three and its middle moved to the end.

A model trained on such texts learns to write what belongs between a given
beginning and a given end.  Where a text is cut, and whether it is cut at
all, follows from a hash of its id, so every run gives the same examples.

Cuts are counted in characters, but the text is UTF-8, where characters take
one to four bytes.  A learned index leads from the number of a character to
its place: straight segments, fitted to the places of all characters within
a fixed error, predict the byte, and a stored residual of one byte for each
character corrects the prediction exactly.  Only the two places come back
from the tasks' Python; the text itself is cut and joined natively.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A segment's predictions lie at most so many bytes off; rounded, they fit a signed byte.
MAX_ERROR = 120
_FIRST_WINDOW = 1 << 12
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Marks:
    """The texts that open the prefix, the suffix and the middle of an example."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def pattern(self) -> str:
        """Regular expression that finds any of the marks."""
        return "|".join(re.sub(r"([^\w<>])", r"\\\1", m)
                        for m in (self.prefix, self.suffix, self.middle))


class RankIndex:
    """From the rank of a value in a rising sequence to the value.

    The sequence is given in blocks, so that only a byte for each value and
    the segments stay in memory.
    """

    def __init__(self, blocks: Iterator[np.ndarray]):
        self._ranks, self._values, self._slopes, self._residuals = [], [], [], []
        self.length = 0
        for block in blocks:
            self._fit(block)
        self._ranks = np.array(self._ranks, dtype=np.int64)
        self._residuals = (np.concatenate(self._residuals) if self._residuals
                           else np.zeros(0, dtype=np.int8))

    @property
    def segments(self) -> int:
        return len(self._slopes)

    def _fit(self, values: np.ndarray) -> None:
        """Cover ``values`` by segments, each as long as a line within the error can be."""
        start, window = 0, _FIRST_WINDOW
        while start < len(values):
            end, slope = self._longest(values, start, window)
            rise = values[start:end] - values[start]
            predicted = np.rint(slope * np.arange(end - start)).astype(np.int64)
            self._ranks.append(self.length + start)
            self._values.append(int(values[start]))
            self._slopes.append(slope)
            self._residuals.append((rise - predicted).astype(np.int8))
            start, window = end, max(_FIRST_WINDOW, 2 * (end - start))
        self.length += len(values)

    @staticmethod
    def _longest(values: np.ndarray, start: int, window: int) -> tuple[int, float]:
        """End and slope of the longest segment from ``start``.

        Every point narrows the cone of slopes that pass near it; the segment
        ends before the point that would close the cone.
        """
        least, most, done = -np.inf, np.inf, start + 1
        while done < len(values):
            stop = min(len(values), start + window)
            run = np.arange(done - start, stop - start)
            rise = values[done:stop] - values[start]
            low = np.maximum(np.maximum.accumulate((rise - MAX_ERROR) / run), least)
            high = np.minimum(np.minimum.accumulate((rise + MAX_ERROR) / run), most)
            closed = low > high
            if closed.any():
                first = int(closed.argmax())
                if first:
                    least, most = low[first - 1], high[first - 1]
                return done + first, float((least + most) / 2)
            least, most, done, window = low[-1], high[-1], stop, 2 * window
        return len(values), 0.0 if done == start + 1 else float((least + most) / 2)

    def value(self, rank: int) -> int:
        """The value with ``rank``, counted from 0."""
        segment = int(np.searchsorted(self._ranks, rank, side="right")) - 1
        predicted = np.rint(self._slopes[segment] * (rank - self._ranks[segment]))
        return self._values[segment] + int(predicted) + int(self._residuals[rank])


def character_places(text: bytes) -> Iterator[np.ndarray]:
    """Where each character of a UTF-8 text begins, and where the text ends, in blocks."""
    for start in range(0, len(text), _BLOCK_BYTES):
        block = np.frombuffer(text, dtype=np.uint8, count=min(_BLOCK_BYTES, len(text) - start),
                              offset=start)
        # Bytes 10xxxxxx continue a character.
        yield start + np.flatnonzero((block & 0xC0) != 0x80)
    yield np.array([len(text)])


def _cut_places(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    places = []
    for text, a, b in zip(texts, first, second):
        if text is None:
            places.append((None, None))
        else:
            index = RankIndex(character_places(text))
            places.append((index.value(int(a)), index.value(int(b))))
    return pd.DataFrame(places, columns=["first", "second"], dtype="Int64")


def _draw(id_column: str, seed: str, number: int) -> Column:
    """The draw ``number`` of a row, from 0, as an unsigned 32-bit number."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"),
                                                          F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   seed: str = "1", percent: int = 90, suffix_first: int = 20,
                   marks: Marks = Marks()) -> DataFrame:
    """One example for every row of ``docs``.

    ``percent`` of the texts are cut, and of these ``suffix_first`` per cent
    put the suffix before the prefix.  Returns ``id_column``; ``n``, the
    text's characters; ``form``: ``plain``, ``psm`` or ``spm``;
    ``prefix_chars`` and ``middle_chars``, null for plain texts; and the
    example as ``output``.

    Empty texts and texts that hold one of the marks stay plain; a null text
    counts as empty.  Rows that repeat an id are cut at the same draws, and
    rows without an id share theirs.  Other columns of ``docs`` are ignored.
    """
    h = [_draw(id_column, seed, i) for i in range(4)]
    text = F.coalesce(F.col(text_column), F.lit(""))
    marked = F.contains("_text", F.lit(marks.prefix))
    for mark in (marks.suffix, marks.middle):
        marked = marked | F.contains("_text", F.lit(mark))
    form = (F.when((F.col("n") == 0) | marked | (h[2] % 100 >= percent), F.lit("plain"))
            .when(h[3] % 100 < suffix_first, F.lit("spm")).otherwise(F.lit("psm")))
    cuts = [h[i] % (F.col("n") + 1) for i in range(2)]
    drawn = (docs.select(F.col(id_column).alias(id_column), text.alias("_text"))
             .withColumn("n", F.char_length("_text").cast("long"))
             .withColumn("form", form)
             .withColumn("_first", F.least(*cuts)).withColumn("_second", F.greatest(*cuts)))
    cut = F.col("form") != "plain"
    places = F.pandas_udf(_cut_places, "first long, second long")
    placed = drawn.withColumn("_at", places(F.when(cut, F.col("_text").cast("binary")),
                                            "_first", "_second"))
    whole, first, second = F.col("_text").cast("binary"), F.col("_at.first"), F.col("_at.second")
    prefix = F.substring(whole, F.lit(1), first.cast("int"))
    middle = F.substring(whole, (first + 1).cast("int"), (second - first).cast("int"))
    suffix = F.substring(whole, (second + 1).cast("int"), F.octet_length(whole))
    p, s, m = (F.lit(mark).cast("binary") for mark in (marks.prefix, marks.suffix, marks.middle))
    output = (F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
              .when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle))
              .otherwise(whole))
    return placed.select(id_column, "n", "form", F.when(cut, F.col("_first")).alias("prefix_chars"),
                         F.when(cut, F.col("_second") - F.col("_first")).alias("middle_chars"),
                         output.cast("string").alias("output"))


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that an example was made from."""
    def joined(first: int, second: int, third: int) -> Column:
        # The lambda binds the parts, so that the text is split once.
        split = F.array(F.split(output, marks.pattern(), -1))
        return F.transform(split, lambda p: F.concat(p[first], p[second], p[third]))[0]

    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)
