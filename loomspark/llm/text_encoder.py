"""Token ids of Arrow text columns by the tokenizers library, each distinct word encoded once.

A tokenizer that splits text with a pattern never joins two words across a single space, so a text's ids
are those of its words in turn.  Arrow splits the words and looks them up, only new ones reach the tokenizer,
and numpy gathers the ids of many texts at once.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loomspark.llm.word_hashes import row_slices, text_bytes

WORDS_KEPT = 500_000
SLICE_BYTES = 1 << 22

_SPACE = r"[\s\v\pZ\x{85}\x{1c}-\x{1f}]"
#: Texts in which a run of spaces can be a token, or that hold a character used below.
_UNUSUAL = _SPACE + r"{2}|^\n|\n$|[\x{1}\x{2}]"
_ALONE = rf"(?s)^$|^ $|^[^ ]?{_SPACE}$|.{_SPACE}|^[\n-\r\t]|\x{{1}}"
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class TextEncoder:
    """Encodes text columns with one tokenizer file and remembers the words it has met.

    A full memory forgets the half of its words that the fewest slices of text held.
    """

    def __init__(self, tokenizer_file: str, words_kept: int = WORDS_KEPT):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        # A token that can part words in one text: the line end, or a rare character where that gives no token.
        self._mark = "\n" if len(self._encode("\n")) == 1 else " \x01 "
        (self._mark_id,) = self._encode(self._mark)
        self._words_kept = words_kept
        self._words = pa.array([], pa.large_string())
        self._uses = np.empty(0, np.int32)
        self._ends = np.zeros(1, np.int64)
        self._ids = np.empty(0, np.uint32)

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Where each row's ids end, and the ids of all rows.  Null counts as empty."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets = text_bytes(texts)
        ends, ids, before = [np.empty(0, np.int64)], [np.empty(0, np.uint32)], 0
        for first, last in row_slices(offsets, SLICE_BYTES):
            some_ends, some_ids = self._encode_slice(texts.slice(first, last - first))
            ends.append(some_ends + before)
            ids.append(some_ids)
            before += len(some_ids)
        return np.concatenate(ends), np.concatenate(ids)

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        unusual = pc.match_substring_regex(texts, _UNUSUAL)
        # A line end is a token of its own, and no space comes before the word that follows it.
        usual = self._encode_split(pc.split_pattern(
            pc.replace_substring(texts.filter(pc.invert(unusual)), "\n", " \n \x02"), " "), lines_marked=True)
        if usual[0].size == len(texts):
            return usual
        rest = self._encode_split(pa.array([_SINGLE_SPACE.split(text) for text in texts.filter(unusual).to_pylist()],
                                           pa.large_list(pa.large_string())), lines_marked=False)
        order = np.argsort(np.argsort(unusual.to_numpy(zero_copy_only=False), kind="stable"))
        ends = np.concatenate([[0], usual[0], rest[0] + len(usual[1])])
        return gather(ends, np.concatenate([usual[1], rest[1]]), order, np.arange(len(texts) + 1))

    def _encode_split(self, split: pa.LargeListArray, lines_marked: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given as lists of words that a single space parts."""
        if not len(split):
            return np.empty(0, np.int64), np.empty(0, np.uint32)
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        words = split.flatten()
        distinct = words.dictionary_encode()
        opening = words.take(pa.array(bounds[:-1])).dictionary_encode()  # no space before a text's first word
        codes = distinct.indices.to_numpy().astype(np.int64)
        codes[bounds[:-1]] = opening.indices.to_numpy().astype(np.int64) + len(distinct.dictionary)
        spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), distinct.dictionary,
                                             pa.scalar(" ", pa.large_string()))
        if lines_marked:
            spaced = pc.replace_substring_regex(spaced, r"^ (?:\x{2}|(\n$))", r"\1")
        known = self._look_up(pa.concat_arrays([spaced, opening.dictionary]))
        return gather(self._ends, self._ids, known[codes], bounds)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Place of each word in the memory, new ones added."""
        if len(self._words) > self._words_kept:
            self._forget()
        places = pc.index_in(words, self._words).fill_null(-1).to_numpy().astype(np.int64)
        missing = np.flatnonzero(places < 0)
        if len(missing):
            new = words.take(pa.array(missing))
            alone = pc.match_substring_regex(new, _ALONE).to_numpy(zero_copy_only=False)
            order = np.concatenate([np.flatnonzero(alone), np.flatnonzero(~alone)])
            new, missing = new.take(pa.array(order)), missing[order]
            places[missing] = len(self._words) + np.arange(len(missing))
            lengths, ids = self._encode_words(new.to_pylist(), int(alone.sum()))
            self._words = pa.concat_arrays([self._words, new])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths)])
            self._ids = np.concatenate([self._ids, ids])
            self._uses = np.concatenate([self._uses, np.zeros(len(new), np.int32)])
        self._uses[places] += 1
        return places

    def _encode_words(self, words: list[str], alone: int) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids.  The first ``alone`` words cannot share a text with others."""
        single = [self._encode(word) for word in words[:alone]]
        lengths, ids = [np.array([len(x) for x in single], np.int64)], [np.array(sum(single, []), np.uint32)]
        for first in range(alone, len(words), 1024):
            some = np.array(self._encode(self._mark.join(words[first:first + 1024])), np.uint32)
            marks = np.flatnonzero(some == self._mark_id)
            lengths.append(np.diff(marks, prepend=-1, append=len(some)) - 1)
            ids.append(np.delete(some, marks))
        return np.concatenate(lengths), np.concatenate(ids)

    def _encode(self, text: str) -> list[int]:
        (encoding,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)  # leaves out offsets
        return encoding.ids

    def _forget(self) -> None:
        kept = np.sort(np.argsort(-self._uses, kind="stable")[:self._words_kept // 2])
        self._ends, self._ids = gather(self._ends, self._ids, kept, np.arange(len(kept) + 1))
        self._ends = np.concatenate([[0], self._ends])
        self._words, self._uses = self._words.take(pa.array(kept)), self._uses[kept] // 2


def gather(ends: np.ndarray, ids: np.ndarray, places: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the id runs ``ids[ends[p]:ends[p + 1]]`` of all places; row r takes places bounds[r] to bounds[r + 1]."""
    counts = ends[places + 1] - ends[places]
    totals = np.concatenate([[0], np.cumsum(counts)])
    picks = np.repeat(ends[places] - totals[:-1], counts)
    picks += np.arange(len(picks))
    return totals[bounds[1:]], ids[picks]


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per file and worker process."""
    return TextEncoder(tokenizer_file)


def with_end_id(ends: np.ndarray, ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Close every row with ``end_id``."""
    return ends + np.arange(1, len(ends) + 1), np.insert(ids, ends, end_id)
