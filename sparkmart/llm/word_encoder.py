"""Fast encoding of whole texts with a tokenizers vocabulary that drops white space.

Such a vocabulary ends every word with a marked token, so ASCII white space splits a text
into words that encode on their own.  Each Python worker remembers the ids of words it has
seen and passes new words to the library together.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core

from tokenizers import Tokenizer

#: Words remembered per Python worker before the memo starts afresh; it only saves time.
MEMO_WORDS = 700_000

_MARKS = ".,;:!?"
#: Anything but the letters whose lower case is a single composed letter, up to Latin Extended-A.
_BEYOND_LATIN = re.compile("[^A-Za-zÀ-ÖØ-öø-įĲ-ſ]")
#: Byte-level vocabularies write bytes that aren't printable in Latin-1 as characters from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_WRITTEN = {byte: 256 + place for place, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordEncoder:
    """Ids of texts as packed integers of ``dtype``, equal to those of the library."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        suffix = spec["model"].get("end_of_word_suffix")
        split = json.dumps(spec["pre_tokenizer"])
        if not suffix or '"behavior": "Removed", "invert": true' not in split:
            raise ValueError("the vocabulary doesn't mark word ends or keeps white space")
        size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self._memo: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=self.dtype).tobytes() for e in encoded]

    def _letters(self, word: str) -> bytes:
        """A word of lower-case Latin letters: its bytes, as the vocabulary writes them, merge at once."""
        written = word if word.isascii() else word.encode().decode("latin-1").translate(_WRITTEN)
        return np.array([token.id for token in self._tokenizer.model.tokenize(written)], dtype=self.dtype).tobytes()

    def _learn(self, fresh: list[str]) -> None:
        """Remember the ids of new words.

        Letters with closing marks behind them are two words to the vocabulary, and upper case
        is lower case, so most new words need no more than a look at their letters.
        """
        memo, other = self._memo, []
        for word in fresh:
            letters = word.rstrip(_MARKS)
            if not letters.isalpha() or _BEYOND_LATIN.search(letters):
                other.append(word)
                continue
            lower = letters.lower()
            ids = memo.get(lower) or memo.setdefault(lower, self._letters(lower))
            if len(letters) < len(word):
                marks = word[len(letters) :]
                ids += memo.get(marks) or memo.setdefault(marks, self._whole([marks])[0])
            memo[word] = ids
        memo.update(zip(other, self._whole(other)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and the number of ids of each; null counts as empty."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        fresh = [w for w in distinct if w not in self._memo]
        if len(self._memo) + len(fresh) > MEMO_WORDS:
            self._memo, fresh = {}, distinct
        self._learn(fresh)
        known = list(map(self._memo.__getitem__, distinct))
        # Look the words up in one small array that holds each distinct word's ids once.
        pool = np.frombuffer(b"".join(known), dtype=self.dtype)
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // self.dtype.itemsize
        order = coded.indices.to_numpy()
        counts = sizes[order]
        ends = np.cumsum(counts)
        shift = (np.cumsum(sizes) - sizes)[order] - (ends - counts)
        ids = pool[np.repeat(shift, counts) + np.arange(int(counts.sum()))]
        upto = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])]
        return ids, np.diff(upto)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and vocabulary."""
    return WordEncoder(path)
