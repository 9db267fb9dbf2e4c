"""Tokenizing whole texts inside tasks, with a word cache."""

from __future__ import annotations

import os
import struct
from codecs import charmap_decode
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditlens.llm.text_arrays import ALPHANUMERIC, text_bytes

#: Memory for the words that a worker keeps, about; later ones are encoded whenever they occur.
CACHE_BYTES = 100 << 20
#: What a word and its ids take beside their own characters.
_ENTRY_BYTES = 200
#: Lower-cases A-Z and turns line breaks into spaces.
_PLAIN = np.frombuffer(bytes(range(256)).lower().replace(b"\n", b" "), np.uint8)
#: ASCII punctuation that ends a word without changing its letters' tokens.
_TAIL = np.isin(np.arange(256), list(b".,;:!?|*$%&#)\""))
#: Byte-level models show bytes without a printable Latin-1 character as U+0100 and up, in order.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
_SHOWN = "".join(chr(0x100 + _HIDDEN.index(b) if b in _HIDDEN else b) for b in range(256))


class WordTokenizer:
    """Token ids of texts by a ``tokenizers`` file whose model ignores case, drops
    white space and never joins letters with the punctuation after them. Each
    distinct word is then encoded once, and a text is put together from its words'
    ids. Texts that may hold special tokens are encoded as a whole.

    Arrow finds the words of a batch and joins their ids, so that only distinct words
    become Python objects."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._model = Tokenizer.from_file(path)
        self.vocabulary = self._model.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        self._words: dict[str, bytes] = {}
        self._held = 0

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [self._packed(f.ids) for f in self._model.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> dict[str, bytes]:
        """A word of letters up to U+00FF is one piece to the model, which then needs
        none of the other steps; all other words take them."""
        out, rest, pieces = {}, [], self._model.model.tokenize
        for word in words:
            letters = word.lstrip(" ")
            if letters.isalpha() and (letters.isascii() or max(letters) <= "\xff"):
                seen = letters.lower()
                if not seen.isascii():
                    seen = charmap_decode(seen.encode(), "strict", _SHOWN)[0]
                out[word] = self._packed([p.id for p in pieces(seen)])
            else:
                rest.append(word)
        return out | dict(zip(rest, self._ids(rest)))

    def _distinct_ids(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, from the cache where it has them."""
        found = list(map(self._words.get, words))
        new = self._word_ids([w for w, ids in zip(words, found) if ids is None])
        if new and self._held < CACHE_BYTES:
            self._words.update(new)
            self._held += sum(map(len, new)) + sum(map(len, new.values())) + _ENTRY_BYTES * len(new)
        return [new[w] if ids is None else ids for w, ids in zip(words, found)]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as little-endian integers of ``dtype``; a null text is empty."""
        data, offsets = text_bytes(texts)
        data = _PLAIN[data]
        cut = word_starts(data)
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = pa.py_buffer(np.append(starts, len(data)))
        words = pa.LargeStringArray.from_buffers(len(starts), ends, pa.py_buffer(data)).dictionary_encode()
        # `to_pylist` takes several times as long.
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._distinct_ids(distinct), pa.binary()).take(words.indices)
        out = pc.binary_join(pa.ListArray.from_arrays(np.searchsorted(starts, offsets).astype(np.int32), ids), b"")
        special = pc.fill_null(pc.match_substring(texts, "<|"), False)
        if pc.any(special).as_py():
            out = pc.replace_with_mask(out, special, pa.array(self._ids(texts.filter(special).to_pylist()), out.type))
        return out


def word_starts(data: np.ndarray) -> np.ndarray:
    """Marks where to cut lower-cased UTF-8 bytes so that the parts have the tokens of the whole:
    at spaces, and between a letter up to U+00FF or a digit and punctuation."""
    before = np.concatenate([np.zeros(2, np.uint8), data])
    last, lead = before[1:-1], before[:-2]
    # After the byte C3 come the letters from U+00C0 on, and the signs for times and divided by.
    letter = (ALPHANUMERIC[last] & (last < 0x80)) | ((lead == 0xC3) & (last != 0x97) & (last != 0xB7))
    return (data == 0x20) | (_TAIL[data] & letter)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per worker."""
    return WordTokenizer(path)
