"""Subword ids of texts, looked up word by word.

For a tokenizer that drops white space, what it makes of a text is what it
makes of each white-space separated word in turn.  Most words of a corpus are
repeats, so each process keeps the ids of the words it has met.
"""

from __future__ import annotations

import re
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

#: Words made of these only are the same after Unicode normalisation, hold no special token and no clitic.
PLAIN_WORD = re.compile(r"[!-&(-;=-~À-ÖØ-öø-ÿ]+")
PLAIN_PIECE = re.compile(r"\n|[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]|[^\nA-Za-z0-9À-ÖØ-öø-ÿ]+")
PROBES = ("plain", "Éölß,", "a1b22--C$$$", "(x)&&&", "ÿÀ.\"[]{}~", "!;:=>?@\\^_`|#%*+/")


def byte_letters() -> str:
    """The letter that byte-level vocabularies write for each byte; white space stays as it is."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    letters = [chr(b if b in shown else next(other)) for b in range(256)]
    return "".join(c if b not in (0x0A, 0x20) else chr(b) for b, c in enumerate(letters))


class WordIds(dict):
    """Maps a word (UTF-8 bytes without white space) to its ids, as little-endian numbers of ``dtype``.

    A word that is met for the first time gets an empty place, which
    :meth:`fill` fills for all new words at once.  Up to ``remember`` words are kept.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype, remember: int = 400_000):
        self.tokenizer, self.dtype, self.remember = tokenizer, dtype, remember
        self.pieces_only = Tokenizer(tokenizer.model)
        self.pieces_only.pre_tokenizer = WhitespaceSplit()
        self.letters = byte_letters()
        self.new: dict[bytes, bytearray] = {}
        vocabulary, suffix = tokenizer.get_vocab(), getattr(tokenizer.model, "end_of_word_suffix", None) or "\0"
        self.ends_piece = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_piece[[i for piece, i in vocabulary.items() if piece.endswith(suffix)]] = True
        # The short way for plain words holds for tokenizers that lower-case and split as PLAIN_PIECE does.
        self.short = self.ends_piece.any() and self.of_plain(list(PROBES)) == [self.of_any(w) for w in PROBES]

    def of_any(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.dtype).tobytes()

    def of_plain(self, words: list[str]) -> list[bytes]:
        """Ids of many plain words: each piece of a word ends with the one id that can end a piece."""
        pieces = PLAIN_PIECE.findall("\n".join([*words, ""]).lower())
        breaks = np.flatnonzero(np.fromiter((p == "\n" for p in pieces), bool, len(pieces)))
        lines = (" ".join(pieces[i : i + 500]).encode() for i in range(0, len(pieces), 500))
        lines = [charmap_decode(line, "strict", self.letters)[0] for line in lines]
        encoded = self.pieces_only.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.empty(0, self.dtype), *(np.array(e.ids, self.dtype) for e in encoded)]).astype(self.dtype)
        ends = np.r_[0, np.flatnonzero(self.ends_piece[ids]) + 1][breaks - np.arange(len(breaks))] * self.dtype.itemsize
        flat, ends = ids.tobytes(), ends.tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def of_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of many words, worked out anew."""
        texts = [w.decode("utf-8", "replace") for w in words]
        plain = [i for i, t in enumerate(texts) if PLAIN_WORD.fullmatch(t)] if self.short else []
        found = dict(zip(plain, self.of_plain([texts[i] for i in plain]) if plain else (), strict=True))
        return [found[i] if i in found else self.of_any(t) for i, t in enumerate(texts)]

    def __missing__(self, word: bytes) -> bytearray:
        return self.new.setdefault(word, bytearray())

    def fill(self) -> None:
        ids = self.of_words(list(self.new))
        for place, found in zip(self.new.values(), ids, strict=True):
            place += found
        self.update(islice(zip(self.new, ids, strict=True), max(0, self.remember - len(self))))
        self.new.clear()

    def of_texts(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """The ids of each whole text, one after another; NULL is the empty text."""
        texts = iter(texts)
        while some := list(islice(texts, 256)):
            placed = [list(map(self.__getitem__, (t or b"").split())) for t in some]
            self.fill()
            yield from map(b"".join, placed)


def id_type(vocabulary: int) -> np.dtype:
    """The smallest little-endian type that holds the ids of a vocabulary."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


@lru_cache(maxsize=2)
def word_ids(tokenizer_json: str) -> WordIds:
    """This process's word table for a tokenizer, given as the content of its file."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return WordIds(tokenizer, id_type(tokenizer.get_vocab_size()))
