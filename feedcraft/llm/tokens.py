"""Fast exact encoding with a word-level BPE tokenizer."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Encoded words kept by a worker; beyond it they are encoded anew.
CACHED_WORDS = 800_000
# Text encoded at a time: the more, the fewer lookups of repeated words.
ENCODED_BYTES = 8 << 20

# Such a mark behind a letter or digit begins a token of its own.
_MARKS = r"([\pL\pN])([!#$%&*,.:;?])"


def _words(texts: pa.Array) -> pa.ListArray:
    """Cut texts at blanks, and set apart what would only multiply the distinct words.

    ASCII letters become lower case as the tokenizer does it, except in texts
    where that could make up a special token.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
    return pc.ascii_split_whitespace(pc.replace_substring_regex(texts, _MARKS, r"\1 \2"))


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    It gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` for
    tokenizers that drop white space before they look for tokens, since no token
    then spans a blank.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {"": 0}
        self.ids = np.zeros(0, np.uint32)
        self.lengths, self.starts, self.closing = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, bool)

    def _learn(self, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words)), strict=True))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum())])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.closing = np.concatenate([self.closing, [w.endswith((".", "!", "?")) for w in words]])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids one after another, the number of ids of each text, and where sentences end.

        A null text is empty. A sentence ends after a word that closes with ``.``,
        ``!`` or ``?``; the places are counts of ids from the beginning.
        """
        if len(self.places) > CACHED_WORDS:
            self._clear()
        split = _words(texts)
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self.places]:
            self._learn(new)
        words = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        lengths = self.lengths[words]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.arange(total) + np.repeat(self.starts[words] - ends + lengths, lengths)]
        per_text = np.diff(np.concatenate([[0], ends])[split.offsets.to_numpy()])
        return ids, per_text, ends[self.closing[words]]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per tokenizer file and worker."""
    return WordEncoder(path)


def with_end(ids: np.ndarray, per_text: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put the end id behind the ids of each text."""
    return np.insert(ids, np.cumsum(per_text), end_id), per_text + 1


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
