"""Tokenizer files on executors, and places where a text can be cut without changing its tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adlens.llm.texts import utf8
from adlens.llm.word_hashes import SPACES


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names.

    The driver reads the file once and sends it along, so executors need no
    copy. Such a file has a fixed size of a megabyte or two.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def safe_cuts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of single spaces between two characters of a text that aren't white space.

    Tokens of byte-level and of piece vocabularies never reach across the
    front of such a space. Only neighbours from ASCII or with a lead byte from
    C3 to DF count, among which no further white space exists.
    """
    if len(data) < 3:
        return np.empty(0, np.int64)
    plain = (data < 128) & ~SPACES[data] & (data > 31)
    lead = (data >= 0xC3) & (data <= 0xDF)
    before = plain.copy()
    before[1:] |= lead[:-1] & (data[1:] >= 128)
    single = data == 32
    single[ends[ends < len(data)]] = False
    single[ends[ends > 0] - 1] = False
    at = np.flatnonzero(single)
    return at[before[at - 1] & (plain | lead)[at + 1]]


_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
#: Punctuation that begins a token of its own after a letter; the marks of special tokens are left out.
_MARKS = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;=?@[]^_`{}~"))


class ByteLevelEncoder:
    """Token ids under a byte-level vocabulary of the ``tokenizers`` library.

    Texts are cut at safe places, and only pieces not seen before are encoded:
    words recur so often that this saves most of the work. What is known stays
    with the Python worker, up to ``MOST_PIECES`` of them or ``MOST_IDS`` in all,
    beyond which it starts anew: where words have no spaces between them, pieces are
    as long as sentences.
    """

    MOST_PIECES, MOST_IDS = 500_000, 4_000_000
    #: Pieces that the library encodes in one call; its results take many times the memory of the ids.
    AT_ONCE = 20_000

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(content)
        added = {i: len(t.content.encode()) for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        # Every character of a vocabulary entry stands for one byte.
        widths = {i: added.get(i, len(token)) for token, i in self._tokenizer.get_vocab().items()}
        self._width = np.zeros(max(widths) + 1, np.int64)
        self._width[list(widths)] = list(widths.values())
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids, self._ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, pieces: pa.Array) -> None:
        """Encodes new pieces, side by side in long strings wherever that changes no token."""
        data, ends = utf8(pieces)
        joined, ends = data.tobytes(), ends[1:]
        free = np.isin(ends, safe_cuts(data, np.array([0, len(data)])))
        free[::2000] = False
        stops = np.union1d(ends[~free], ends[-1:]).tolist()
        texts = [joined[a:b].decode() for a, b in zip([0, *stops], stops)]
        ids = np.concatenate(
            [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        )
        tokens = np.searchsorted(np.cumsum(self._width[ids]), ends) + 1  # up to each piece's end
        self._ends = np.concatenate([self._ends, self._ends[-1] + tokens])
        self._ids = np.concatenate([self._ids, ids])

    def __call__(self, data: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each text."""
        at = np.zeros(len(data) + 1, bool)
        at[safe_cuts(data, ends)] = True
        at[1:-1] |= _LETTERS[data[:-1]] & _MARKS[data[1:]]
        at[ends] = True
        cuts = np.flatnonzero(at)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))]
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, buffers)
        if len(self._known) > self.MOST_PIECES or len(self._ids) > self.MOST_IDS:
            self._forget()
        codes = pc.index_in(pieces, self._known)
        unknown = codes.is_null().to_numpy(zero_copy_only=False)
        codes = codes.fill_null(0).to_numpy().copy()
        new = pieces.filter(pa.array(unknown)).dictionary_encode()
        codes[unknown] = len(self._known) + new.indices.to_numpy()
        for i in range(0, len(new.dictionary), self.AT_ONCE):
            self._learn(new.dictionary[i : i + self.AT_ONCE])
        self._known = pa.concat_arrays([self._known, new.dictionary])
        begin, size = self._ends[codes], np.diff(self._ends)[codes]
        before = np.concatenate([[0], np.cumsum(size)])
        # The place of each token in ``_ids``: where its piece begins, plus its place in the piece.
        place = np.repeat(begin - before[:-1], size)
        place += np.arange(len(place))
        ids = self._ids[place]
        first = before[np.searchsorted(cuts, ends)]
        return (ids[a:b] for a, b in zip(first[:-1], first[1:]))


@lru_cache(maxsize=2)
def byte_level_encoder(content: bytes) -> ByteLevelEncoder:
    """The Python worker's own encoder for a vocabulary file."""
    return ByteLevelEncoder(content)
