"""A bounded cache of per-word results, for tokenizers that never join words."""

from __future__ import annotations

from collections.abc import Callable

MAX_WORDS = 450_000
MAX_WORD_CHARS = 64


class WordCache(dict):
    """Maps a word to its token ids as bytes, working out what it has not seen.

    When it is full, what it holds becomes the older generation. A word of that one
    which occurs again is taken over, the others go when the cache is full the next
    time. So memory is bounded by ``2 * max_words``, and frequent words stay. Very long
    words are not kept. A text's ids are ``b"".join(map(cache.__getitem__, words))``.
    """

    def __init__(self, encode: Callable[[str], bytes], max_words: int = MAX_WORDS):
        super().__init__()
        self.encode = encode
        self.max_words = max_words
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= MAX_WORD_CHARS:
            if len(self) >= self.max_words:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids
