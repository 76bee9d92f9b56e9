"""Token ids of whole texts, encoded word by word with a cache.

The tokenizer's own rules never join characters across a space or a line
break, so a text's ids are the ids of its words in order. Most words of a
corpus have been seen before, and looking them up costs far less than
encoding them again.
"""

from __future__ import annotations

import os
from functools import lru_cache
from struct import pack
from unicodedata import is_normalized

from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2

#: The byte-level alphabet: bytes without a visible character are written as the letters from U+0100 on.
HIDDEN_BYTES = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_LETTERS = {b: 256 + k for k, b in enumerate(HIDDEN_BYTES)}


def word_tokenizer_file() -> str:
    """The word tokenizer in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit bytes, encoded when first met.

    For tokenizers that lower-case, treat a run of letters as one token
    sequence and write it in the byte-level alphabet. A word of letters then
    goes straight to the merges, and a full stop or comma after a letter is a
    token of its own, so such words reuse the entry of the bare word. Any
    other word takes the tokenizer's whole path. When ``max_words`` words are
    kept they become the older ones, and of these only words met again stay,
    so a worker never holds more than twice as many.
    """

    def __init__(self, tokenizer_file: str, max_words: int = 200_000):
        super().__init__()
        self.max_words = max_words
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merges = self.tokenizer.model

    def encode(self, word: str) -> bytes:
        if word.isalpha() and is_normalized("NFC", word) and "\u03a3" not in word:  # capital sigma has two small forms
            small = word.lower()
            if small != word:
                return self[small]
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = [token.id for token in self.merges.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if word[-1:] in (".", ",") and word[-2:-1].lower().isalpha():
                ids = self[word[:-1]] + self[word[-1]]
            else:
                ids = self.encode(word)
        if len(self) >= self.max_words:
            self.older = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(tokenizer_file: str) -> WordIds:
    """One cache per worker process, shared by its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(tokenizer_file)
