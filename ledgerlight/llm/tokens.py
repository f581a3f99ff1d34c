"""Fast, exact encoding of whole texts with a ``tokenizers`` file.

Byte-pair tokenizers that split their input at white space give the same ids whether
they see a text or its words one after another. Each Python worker therefore keeps the
ids of the words it has met and asks the tokenizer only for new ones.

A text is cut before a single space that a visible character follows, and between a
Latin letter or digit and a following ``.`` or ``,``. No pattern of the supported tokenizers
takes characters from both sides of such a cut. A text in which a cut could fall inside
a run of spaces or punctuation goes through a slower pattern that leaves those runs whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable

MAX_WORDS = 350_000

_WORD_END = "0-9A-Za-zÀ-ÖØ-öø-įı-ɏ"
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_LOOSE_MARK = re.compile(rf"[.,](?<![{_WORD_END}].)")
_PLAIN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_CUTS = re.compile(rf"(?= \S)|(?<=[{_WORD_END}])(?=[.,])")


def words_of(text: str) -> list[str]:
    """Pieces that join to ``text`` and can be encoded one by one."""
    if "\x00" in text or _LOOSE_SPACE.search(text) or _LOOSE_MARK.search(text):
        return _CUTS.split(text)
    return text.replace(" ", "\x00 ").replace(".", "\x00.").replace(",", "\x00,").split("\x00")


def _byte_alphabet() -> dict[int, int]:
    """The characters by which byte-level tokenizers write bytes, as a table for ``str.translate``."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in shown)}


class TextEncoder:
    """Encodes texts to their ids as little-endian unsigned 32-bit integers.

    ``tokenizer_json`` is the content of the tokenizer file, so that executors need no
    copy of it; it must be a byte-level tokenizer. Control strings inside a text count as
    ordinary text. New words of Latin letters only cannot be split or changed by the steps
    before the tokenizer's merges, but for case and the space, and go to the merges directly.

    Words are remembered in two generations of at most ``max_words``. When the younger is
    full it becomes the older, from which words that occur again are taken over.
    """

    def __init__(self, tokenizer_json: str, max_words: int = MAX_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_str(tokenizer_json)
        self._whole.encode_special_tokens = True
        self._merge = self._whole.model.tokenize
        self._folds = self._whole.encode(" A", add_special_tokens=False).ids == self._whole.encode("a", add_special_tokens=False).ids
        self._alphabet = _byte_alphabet()
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._max_words = max_words

    def _learn(self, words: Iterable[str]) -> None:
        other = []
        for word in words:
            if _PLAIN.fullmatch(word):
                form = word.lstrip(" ").lower() if self._folds else word
                spelled = form if form.isascii() and form[0] != " " else form.encode().decode("latin-1").translate(self._alphabet)
                self._known[word] = array("I", [token.id for token in self._merge(spelled)]).tobytes()
            else:
                other.append(word)
        for word, found in zip(other, self._whole.encode_batch_fast(other, add_special_tokens=False)):
            self._known[word] = array("I", found.ids).tobytes()

    def encode(self, batch: Iterable[str]) -> Iterable[bytes]:
        for text in batch:
            words = words_of(text)
            ids = list(map(self._known.get, words))
            if None in ids:
                gaps = [place for place, found in enumerate(ids) if found is None]
                missing = {words[place] for place in gaps}
                if len(self._known) + len(missing) > self._max_words:
                    self._older, self._known = self._known, {}
                again = {word: self._older[word] for word in missing if word in self._older}
                self._known.update(again)
                self._learn(missing.difference(again))
                for place in gaps:
                    ids[place] = self._known[words[place]]
            yield b"".join(ids)


_ENCODERS: dict[int, TextEncoder] = {}


def worker_encoder(tokenizer_json: str) -> TextEncoder:
    """This Python worker's encoder for a tokenizer; it keeps its words from task to task."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(tokenizer_json)
    return _ENCODERS[key]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
