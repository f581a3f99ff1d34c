"""Spelling variants: words one edit apart, each led to the common form it is a variant of.

1. Words are counted in every whole text, first within a task, then over all of them.
2. One edit leaves two thirds of a word as they were, so each word enters one block for every
   third that could hold the edit, with the words that agree in the rest. A block holds words
   of two adjacent lengths.
3. In a block, the product of the letter-count matrix with its transpose gives the squared
   distance of every two words. One edit changes it by at most two; pairs within that are
   verified letter by letter.
4. A word's form is its most frequent near word, if that is frequent enough. Following forms
   leads to the root.

Letters are A-Z, a-z and those from U+00C0 to U+00FF, so a word travels as one Latin-1 byte per
letter, which sorts in code-point order.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.corpus import stored

WORDS_KEPT = 150_000  # distinct words that a task holds before it hands its counts on
MAX_BLOCK = 2048
ROWS_PER_GROUP = 60_000
TILE = 256
COUNTED = 32  # columns of a letter-count matrix; letters may share one, which only adds candidates

_FOLDED = bytes(
    code + 32 if 65 <= code <= 90 else code if 97 <= code <= 122 or code >= 0xC0 else 32 for code in range(256)
)


def words_of(text: str) -> list[bytes]:
    """The longest runs of letters in ``text``, only A-Z lower-cased, in order."""
    return text.encode("latin-1", "replace").translate(_FOLDED).split()


def _word_counts(shortest: int):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def rows() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["letters", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update([word for word in words_of(text.as_py() or "") if len(word) >= shortest])
                if len(counts) > WORDS_KEPT:
                    yield rows()
                    counts.clear()
        yield rows()

    return count


def count_words(documents: DataFrame, shortest: int, least: int) -> DataFrame:
    """``letters`` and ``n`` of every word of at least ``shortest`` letters that occurs ``least`` times."""
    partial = documents.select("text").mapInArrow(_word_counts(shortest), "letters binary, n long")
    return partial.groupBy("letters").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _block_keys(shortest: int) -> Column:
    """One key for each third that could hold an edit, shared by all words that agree in the rest.

    A word meets those of its own length and, under keys cut for the length below, shorter ones.
    """
    size = F.length("letters")

    def keys(length: Column, extra: int) -> Column:
        cuts = [F.floor(length * third / 3).cast("int") for third in range(4)]
        return F.array(
            *(
                F.xxhash64(
                    length,
                    F.lit(third),
                    F.substring("letters", F.lit(1), cuts[third]),
                    F.substring("letters", cuts[third + 1] + extra + 1, size),
                )
                for third in range(3)
            )
        )

    return F.when(size > shortest, F.concat(keys(size, 0), keys(size - 1, 1))).otherwise(keys(size, 0))


class Letters:
    """The letters of an Arrow array of words, laid end to end."""

    def __init__(self, words: pa.Array) -> None:
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
        self.data = np.frombuffer(words.buffers()[2] or b"\0", np.uint8)
        self.starts, self.sizes = offsets[:-1].astype(np.int64), np.diff(offsets).astype(np.int64)

    def counts(self, rows: np.ndarray) -> np.ndarray:
        """How often each letter occurs in each of the words."""
        sizes = self.sizes[rows]
        owner = np.repeat(np.arange(len(rows)), sizes)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(self.starts[rows], sizes)
        cells = owner * COUNTED + self.data[place] % COUNTED
        return np.bincount(cells, minlength=len(rows) * COUNTED).reshape(-1, COUNTED).astype(np.float32)

    def at(self, rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The letter of each word at each place, 0 past its end."""
        index = np.minimum(self.starts[rows][:, None] + places, len(self.data) - 1)
        return np.where(places < self.sizes[rows][:, None], self.data[index], 0)

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether inserting, deleting or replacing exactly one letter turns word ``a`` into word ``b``."""
        swap = self.sizes[a] > self.sizes[b]
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        places = np.arange(self.sizes[b].max(initial=0))
        short, long, shifted = self.at(a, places), self.at(b, places), self.at(b, places + 1)
        differs = short != long
        after = places >= differs.argmax(axis=1)[:, None]
        inserted = ~((short != shifted) & after).any(axis=1)
        longer = self.sizes[b] - self.sizes[a]
        return np.where(longer == 0, differs.sum(axis=1) == 1, (longer == 1) & inserted)


def _tiles(keys: np.ndarray) -> Iterator[slice]:
    """Runs of whole blocks from sorted keys, of about ``TILE`` rows, or of one larger block."""
    ends = np.append(np.flatnonzero(np.diff(keys)) + 1, len(keys))
    begin = 0
    while begin < len(keys):
        fitting = np.searchsorted(ends, begin + TILE, side="right") - 1
        end = ends[max(fitting, np.searchsorted(ends, begin, side="right"))]
        yield slice(begin, end)
        begin = end


def near_pairs(words: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the words that share a key and are one edit apart, each pair once per shared key."""
    letters = Letters(words)
    order = np.argsort(keys, kind="stable")
    _, position, sizes = np.unique(keys[order], return_inverse=True, return_counts=True)
    order = order[sizes[position] > 1]
    keys = keys[order]
    found = [np.zeros((2, 0), np.int64)]
    for tile in _tiles(keys):
        rows, key = order[tile], keys[tile]
        counts = letters.counts(rows)
        squares = (counts**2).sum(axis=1)
        distances = squares[:, None] + squares - 2 * (counts @ counts.T)
        a, b = np.nonzero(np.triu((distances <= 2) & (key[:, None] == key), k=1))
        step = max(1, 2_000_000 // max(1, letters.sizes[rows].max(initial=1)))
        for begin in range(0, len(a), step):
            left, right = rows[a[begin : begin + step]], rows[b[begin : begin + step]]
            near = letters.one_edit_apart(left, right)
            found.append(np.stack([left[near], right[near]]))
    return tuple(np.concatenate(found, axis=1))


def _near_words(group: pa.Table) -> pa.Table:
    group = group.combine_chunks()
    words, n = group.column("letters").combine_chunks(), group.column("n").combine_chunks()
    if isinstance(words, pa.ChunkedArray):
        words, n = pa.concat_arrays(words.chunks), pa.concat_arrays(n.chunks)
    a, b = near_pairs(words, group.column("key").to_numpy())
    left, right = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
    return pa.table({"letters": words.take(left), "near": words.take(right), "near_n": n.take(right)})


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """``letters, near, near_n`` for every word and every word one edit from it.

    Blocks are gathered into groups of about ``ROWS_PER_GROUP`` rows. One of more than ``MAX_BLOCK``
    words is cut into parts, and every two parts meet in a block of their own.
    """
    groups = 1 + 6 * words.count() // ROWS_PER_GROUP
    keyed = words.withColumn("key", F.explode(_block_keys(shortest)))
    large = keyed.groupBy("key").count().filter(F.col("count") > MAX_BLOCK)
    large = stored(large.select("key", F.ceil(F.col("count") / MAX_BLOCK).cast("int").alias("_parts")), "large-blocks")
    parts = F.coalesce("_parts", F.lit(1))
    own = F.pmod(F.xxhash64("letters"), parts).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    placed = keyed.join(large, "key", "left").withColumn("_meeting", F.explode(meetings))
    placed = placed.select("letters", "n", F.xxhash64("key", "_meeting").alias("key"))
    found = placed.groupBy(F.pmod("key", F.lit(groups))).applyInArrow(_near_words, "letters binary, near binary, near_n long")
    return found.distinct()


def _with_roots(forms: DataFrame, longest: int) -> DataFrame:
    """``letters`` and ``root``, the last word that up to ``longest`` forms lead to."""
    roots = stored(forms.select("letters", F.col("form").alias("root")), "roots")
    for _ in range(math.ceil(math.log2(max(1, longest)))):
        onward = roots.select(F.col("letters").alias("root"), F.col("root").alias("_next"))
        roots = stored(roots.join(onward, "root", "left").select("letters", F.coalesce("_next", "root").alias("root")), "roots")
    return roots


def spelling_variants(documents: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of all texts.

    A word has at least ``shortest`` letters and occurs ``n >= least`` times. ``n_near`` counts the
    words one edit away. ``form`` is the most frequent of these (ties: the first in code-point
    order) if it occurs at least ``ratio`` times as often, else null; ``root`` is where forms lead,
    the word itself without one. Null and empty texts have no words, repeated rows count as often
    as they occur, and only the column ``text`` is read; without words there are no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in a circle")
    words = stored(count_words(documents, shortest, least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), F.col("near")))
    near = near_words(words, shortest).groupBy("letters").agg(F.count(F.lit(1)).alias("n_near"), best.alias("_best"))
    common = -F.col("_best.rarity") >= ratio * F.col("n")
    described = words.join(near, "letters", "left").select(
        "letters",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("_best.near")).alias("form"),
        F.when(common, -F.col("_best.rarity")).alias("form_n"),
    )
    described = stored(described, "words-with-forms")
    most = described.agg(F.max("n")).first()[0] or 1
    roots = _with_roots(described.filter(F.col("form").isNotNull()), int(math.log(most, ratio)) + 1)

    def text(letters: str) -> Column:
        return F.decode(letters, "ISO-8859-1")

    return described.join(roots, "letters", "left").select(
        text("letters").alias("word"),
        text("form").alias("form"),
        F.coalesce(text("root"), text("letters")).alias("root"),
        "n",
        "n_near",
        "form_n",
    )
