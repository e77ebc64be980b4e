"""Token ids of whole texts from tokenizers that never join text across a space.

For such tokenizers the ids of a text are those of its words in turn, so each distinct word is
encoded once per worker process instead of at every occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

WORDS_KEPT = 200_000
TEXTS_AT_ONCE = 512


class WordTokens:
    """Encodes texts by way of a memory of words; ``encode_words`` turns new words into packed ids.

    A full memory becomes the older one, from which words still in use return; the rest is forgotten when
    the next one is full.  So frequent words stay, and rare ones do not pile up.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]):
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text; null counts as empty."""
        texts = list(texts)
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            split = [(text or "").replace("\n", " \n ").split(" ") for text in texts[first:first + TEXTS_AT_ONCE]]
            if len(self._known) > WORDS_KEPT:
                self._known, self._older = {}, self._known
            new = set().union(*split).difference(self._known)
            self._known.update((word, self._older[word]) for word in new.intersection(self._older))
            new = list(new.difference(self._older))
            self._known.update(zip(new, self._encode_words(new)))
            for words in split:
                yield b"".join(map(self._known.__getitem__, words))
