"""A linear text classifier on averaged subword embeddings, in numpy.

A word is the average of the embeddings of its character n-grams, a passage of a few words
the average of its words, and a softmax layer on top is trained jointly with the embeddings.
A misspelt or inflected word shares most n-grams with the words seen in training, and so
most of its vector.

Labels belong to whole documents, but what earns a label may be one word in a long text. A
document is therefore as toxic as its most toxic passage, both in training (after a few
epochs on random passages) and in scoring.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

BUCKET_BITS = 18
NGRAMS = (3, 4, 5, 6)
PASSAGE_WORDS = 6
MAX_WORDS = 400_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str) -> list[str]:
    return text.lower().replace(".", " ").replace(",", " ").split()


def ngram_buckets(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, bucket) of every character n-gram of ``<word>``, in no special order.

    Every word has at least one; the empty word counts as a blank.
    """
    codes = np.frombuffer("".join(f"<{word or ' '}>" for word in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [max(1, len(word)) + 2 for word in words])
    owners, buckets = [], []
    mixed = np.zeros(len(codes), np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        if len(codes) < n:
            break
        mixed = (mixed[: len(codes) - n + 1] + codes[n - 1 :] + np.uint64(n)) * _MIX
        mixed ^= mixed >> np.uint64(29)
        if n in NGRAMS:
            inside = owner[: len(mixed)] == owner[n - 1 :]
            owners.append(owner[: len(mixed)][inside])
            buckets.append((mixed[inside] * _MIX >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return np.concatenate(owners or [owner]), np.concatenate(buckets or [owner])


def _word_means(count: int, owners: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(owners, values, count) / np.maximum(np.bincount(owners, minlength=count), 1)


class WordNgrams:
    """The n-grams of many words, word after word, in parts that bound the memory for temporaries."""

    PART = 20_000

    def __init__(self, words: list[str]):
        self._buckets, grams = [], []
        for begin in range(0, len(words), self.PART):
            part = words[begin : begin + self.PART]
            owners, found = ngram_buckets(part)
            self._buckets.append(found[np.argsort(owners, kind="stable")].astype(np.int32))
            grams.append(np.bincount(owners, minlength=len(part)))
        self.counts = np.concatenate(grams)
        self._firsts = [np.cumsum(one) - one for one in grams]

    def of(self, words: np.ndarray) -> np.ndarray:
        """Buckets of the n-grams of the given words, in their order."""
        return np.concatenate([
            self._buckets[word // self.PART][first : first + count]
            for word, first, count in zip(
                words.tolist(), (self._firsts[w // self.PART][w % self.PART] for w in words.tolist()), self.counts[words].tolist()
            )
        ])

    def means(self, bucket_scores: np.ndarray) -> np.ndarray:
        """The mean score of the n-grams of every word."""
        sums = [np.add.reduceat(bucket_scores[b], first) for b, first in zip(self._buckets, self._firsts)]
        return np.concatenate(sums) / self.counts


@dataclass
class SubwordModel:
    """The trained layers folded into one number per n-gram bucket, plus the bias."""

    bucket_scores: np.ndarray
    bias: float


class Scorer:
    """Scores texts; remembers up to ``MAX_WORDS`` words."""

    def __init__(self, model: SubwordModel):
        self._model = model
        self._known: dict[str, float] = {}

    def score(self, texts: Sequence[str]) -> list[float]:
        """The probability of label 1 for each text; call it with many texts at once."""
        split = [split_words(text) for text in texts]
        new = list(set().union(*split).difference(self._known))
        if len(self._known) + len(new) > MAX_WORDS:
            self._known.clear()
            new = list(set().union(*split))
        if new:
            owners, buckets = ngram_buckets(new)
            means = _word_means(len(new), owners, self._model.bucket_scores[buckets])
            self._known.update(zip(new, means.tolist()))
        return [self._score(words) for words in split]

    def _score(self, words: list[str]) -> float:
        logit = self._model.bias
        if words:
            values = np.fromiter(map(self._known.__getitem__, words), np.float64, len(words))
            starts = np.arange(0, len(words), PASSAGE_WORDS)
            logit += np.add.reduceat(values, starts).max() / PASSAGE_WORDS
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def train(
    examples: Iterable[tuple[str, int]], width: int = 8, epochs: int = 24, warm_up: int = 10,
    batch: int = 64, rate: float = 0.2, seed: int = 7,
) -> SubwordModel:
    """Fit embeddings and softmax layer by Adagrad on one passage per document and step.

    ``examples`` are texts with their labels, 0 or 1, read once; only word numbers are kept.
    """
    rng = np.random.default_rng(seed)
    number: dict[str, int] = {}
    per_doc, marks = [], []
    for text, label in examples:
        numbers = [number.setdefault(word, len(number)) for word in split_words(text) or [""]]
        per_doc.append(np.array(numbers, dtype=np.int32))
        marks.append(label)
    labels = np.array(marks, dtype=np.int64)
    buckets_in_use = 1 << BUCKET_BITS
    embeddings = rng.normal(0, 0.1, (buckets_in_use, width)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (2, width)), np.zeros(2)
    if len(per_doc) == 0 or len(set(labels.tolist())) < 2:
        return SubwordModel(np.zeros(buckets_in_use), -1.0)  # nothing to tell apart
    ngrams = WordNgrams(list(number))
    grams = ngrams.counts
    words = np.concatenate(per_doc)
    doc_sizes = np.array([len(d) for d in per_doc])
    doc_starts = np.cumsum(doc_sizes) - doc_sizes
    passages = -(-doc_sizes // PASSAGE_WORDS)
    of_doc = np.repeat(np.arange(len(per_doc)), passages)
    first_passage = np.cumsum(passages) - passages
    starts = doc_starts[of_doc] + (np.arange(len(of_doc)) - first_passage[of_doc]) * PASSAGE_WORDS
    sizes = np.minimum(PASSAGE_WORDS, doc_starts[of_doc] + doc_sizes[of_doc] - starts)
    balance = len(labels) / (2 * np.bincount(labels, minlength=2))
    past = [np.full(a.shape, 1e-6) for a in (embeddings, layer, bias)]

    def spans(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
        ends = np.cumsum(size)
        return np.arange(ends[-1]) + np.repeat(begin - (ends - size), size)

    def step(chosen: np.ndarray) -> None:
        wanted = labels[of_doc[chosen]]
        at = words[spans(starts[chosen], sizes[chosen])]
        passage_of_word = np.repeat(np.arange(len(chosen)), sizes[chosen])
        ids = ngrams.of(at)
        passage = np.repeat(passage_of_word, grams[at])
        part = np.repeat(1 / (np.maximum(grams[at], 1) * PASSAGE_WORDS), grams[at])
        hidden = np.stack([np.bincount(passage, embeddings[ids, k] * part, len(chosen)) for k in range(width)], axis=1)
        logits = hidden @ layer.T + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True) - np.eye(2)[wanted]
        error *= balance[wanted, None] / len(chosen)
        to_hidden = error @ layer
        used, where = np.unique(ids, return_inverse=True)
        slopes = np.stack([np.bincount(where, to_hidden[passage, k] * part, len(used)) for k in range(width)], axis=1)
        for target, seen, rows, slope in (
            (embeddings, past[0], used, slopes), (layer, past[1], slice(None), error.T @ hidden),
            (bias, past[2], slice(None), error.sum(axis=0)),
        ):
            seen[rows] += slope**2
            target[rows] -= rate * slope / np.sqrt(seen[rows])

    def folded() -> np.ndarray:
        return embeddings @ (layer[1] - layer[0])

    for epoch in range(epochs):
        chosen = first_passage + rng.integers(0, passages)
        if epoch >= warm_up:
            by_word = ngrams.means(folded())
            value = np.add.reduceat(by_word[words], starts) / PASSAGE_WORDS
            worst = np.lexsort((value, of_doc))[first_passage + passages - 1]
            chosen = np.concatenate([worst, chosen[labels == 0]])
        rng.shuffle(chosen)
        for begin in range(0, len(chosen), batch):
            step(chosen[begin : begin + batch])
    return SubwordModel(folded(), float(bias[1] - bias[0]))
