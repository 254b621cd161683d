"""Tokenizing texts by their words, so that each distinct word is encoded once.

The supported tokenizers never merge across the blank before a word, so a
text's tokens are those of its words one after the other.  Natural text
repeats most of its words; looking them up is many times faster than encoding
them again, and gives the same ids.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Iterable
from itertools import accumulate, chain, pairwise

BLANK_BEFORE_WORD = re.compile(r" (?=\S)")


class WordCache:
    """Remembers what ``encode`` returned for each word.

    ``encode`` maps a list of words to a list of results.  Memory is bounded:
    once ``most_words`` words or ``most_chars`` characters are held, the current
    generation becomes the old one, from which words that still occur are taken
    over, and the generation before it goes.
    """

    def __init__(self, encode: Callable[[list[str]], list], most_words: int = 400_000,
                 most_chars: int = 8_000_000):
        self.encode, self.most_words, self.most_chars = encode, most_words, most_chars
        self.now: dict = {}
        self.old: dict = {}
        self.chars = 0

    def known(self, texts: Iterable[list[str]]) -> dict:
        """A dictionary that holds every word of these texts."""
        if len(self.now) > self.most_words or self.chars > self.most_chars:
            self.old, self.now, self.chars = self.now, {}, 0
        missing = []
        for word in set().union(*texts).difference(self.now):
            if word in self.old:
                self.now[word] = self.old[word]
            else:
                missing.append(word)
            self.chars += len(word)
        self.now.update(zip(missing, self.encode(missing)))
        return self.now


# A quotation mark before letters can belong to them, as in 's.
BEFORE_WORD, AFTER_WORD = string.punctuation.replace("'", ""), string.punctuation


def word_parts(word: str, whole: list[str]) -> list[str]:
    """A word's letters and the ASCII punctuation around them, for tokenizers that
    part the two and ignore case; other words, and those that hold one of the
    strings in ``whole``, stay as they are."""
    if word.isalpha():
        return [word.lower() if word.isascii() else word]
    start = word.lstrip(BEFORE_WORD)
    letters = start.rstrip(AFTER_WORD)
    # A letter's small form can end in a mark, which goes with the punctuation.
    if not letters.isalpha() or not letters.lower().isalpha() or any(w in word for w in whole):
        return [word]
    before, after = word[: len(word) - len(start)], start[len(letters) :]
    letters = letters.lower() if letters.isascii() else letters
    return [p for p in (before, letters, after) if p]


_loaded: dict = {}


def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, loaded once per Python process."""
    if path not in _loaded:
        # Spark runs one task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _loaded[path] = tokenizer
    return _loaded[path]


def plain_letters(tokenizer) -> dict[int, str]:
    """Latin letters that ``tokenizer`` leaves as they are, and what its model is given for each.

    Words of these letters alone can go to the model at once: they are not split,
    and none of the letters changes beside another.
    """
    found = {}
    for letter in filter(str.isalpha, map(chr, range(0x250))):
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        if len(pieces) == 1 and tokenizer.normalizer.normalize_str(letter) == letter:
            found[ord(letter)] = pieces[0][0]
    return found


def id_cache(path: str) -> WordCache:
    """Words to their ids as little-endian 32-bit bytes, for tokenizers that drop white
    space and case and part letters from punctuation.

    A word's parts are remembered too: many words differ only in case or in a
    comma after them.
    """
    key = ("ids", path)
    if key not in _loaded:
        import numpy as np

        tokenizer = load_tokenizer(path)
        model, letters = tokenizer.model, plain_letters(tokenizer)
        plain = frozenset(map(chr, letters))

        def encode(parts: list[str]) -> list[bytes]:
            ids = [[t.id for t in model.tokenize(p if p.isascii() else p.translate(letters))] if plain.issuperset(p)
                   else None for p in parts]
            others = [p for p, i in zip(parts, ids) if i is None]
            encoded = iter(tokenizer.encode_batch_fast(others, add_special_tokens=False))
            ids = [next(encoded).ids if i is None else i for i in ids]
            # One array for all, because making one for each word takes longer than its ids.
            joined, ends = np.array(list(chain.from_iterable(ids)), "<u4").tobytes(), [0, *accumulate(4 * len(i) for i in ids)]
            return [joined[a:b] for a, b in pairwise(ends)]

        parts_cache = WordCache(encode)
        whole = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

        def join_parts(words: list[str]) -> list[bytes]:
            parts = [word_parts(w, whole) for w in words]
            known = parts_cache.known(parts)
            return [known[p[0]] if len(p) == 1 else b"".join(map(known.__getitem__, p)) for p in parts]

        _loaded[key] = WordCache(join_parts)
    return _loaded[key]


def count_cache(path: str) -> WordCache:
    """Words to the number of tokens of a blank and the word, for byte-level tokenizers."""
    key = ("counts", path)
    if key not in _loaded:
        tokenizer = load_tokenizer(path)

        def encode(words: list[str]) -> list[int]:
            return [len(e) for e in tokenizer.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)]

        _loaded[key] = WordCache(encode)
    return _loaded[key]
