"""Encode texts with a tokenizer file, word by word and each word once.

Both byte-level and word-end BPE treat the pieces between certain white space
boundaries independently, so a piece's ids can be kept and joined. Joining is
several times faster than encoding whole texts and gives the same ids.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from itertools import islice

from tokenizers import Tokenizer

# White space as the tokenizers' split patterns see it.
_S = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters and digits that normalisation leaves single. Others may turn into a letter and a mark, and
# the mark belongs with the punctuation behind it, so words that end in them are not cut off before it.
_PLAIN = "0-9A-Za-zß-öø-ÿ"
# ASCII punctuation, which no normalisation joins to the letter before it.
_MARKS = r"!-/:-@\[-`{-~"
# A word with the one space before it, cut off before punctuation, so that the word is the same piece with
# and without it; then runs of white space. Most words end at a space or a line's end, which the first
# branch takes too, so that they are read only once.
PIECES = re.compile(rf" ?[{_PLAIN}À-ÖØ-Þ]++(?=[ \n{_MARKS}])(?<=[{_PLAIN}])| ?[^{_S}]++|[{_S}]+(?![^{_S}])|[{_S}]+")
# Words alone, for tokenizers that drop white space.
WORDS = re.compile(rf"[^{_S}]+")
# Letters that are normalised one by one, and a word of nothing else.
LETTERS = "".join(c for c in map(chr, range(ord("A"), 0x100)) if c.isalpha() and c not in "ªµº")
LETTER_WORD = re.compile(rf" ?[{LETTERS}]+")
MAX_PIECES = 400_000


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file, to be sent to the executors."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class PieceEncoder(dict):
    """Pieces of text to their ids, as little-endian unsigned 32-bit bytes.

    Many pieces occur only once. When half the room is taken, new ones wait in
    ``earlier``, from which the oldest are dropped, until they come again."""

    _built: dict[int, PieceEncoder] = {}

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.special = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens") or []]
        self.forms = self._letter_forms()
        self.earlier: dict[str, bytes] = {}

    @classmethod
    def shared(cls, tokenizer_json: str) -> PieceEncoder:
        """One encoder per process and tokenizer, kept between tasks."""
        key = zlib.crc32(tokenizer_json.encode())
        if key not in cls._built:
            cls._built[key] = cls(tokenizer_json)
        return cls._built[key]

    def _letter_forms(self) -> dict[int, str] | None:
        """What the tokenizer's model gets to see of each letter and of the space
        before a word; None if a word of letters may be changed in other ways."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer

        def seen(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

        forms = {ord(c): "".join(seen(c)) for c in LETTERS}
        forms[ord(" ")] = "".join(seen(" a")).removesuffix(forms[ord("a")])
        # Up, down and up again in the alphabet, so that a split between cases shows.
        words = [LETTERS + LETTERS[::-1] + LETTERS, " " + LETTERS]
        return forms if all(seen(w) == [w.translate(forms)] for w in words) else None

    def _whole(self, text: str) -> bytes:
        # The fast call skips the offsets, which nobody reads here.
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", found.ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        some = MAX_PIECES // 16 + 1
        ids = self.earlier.pop(piece, None)
        if ids is None:
            ids = self._new(piece)
            if len(self) >= MAX_PIECES // 2:
                if len(self) + len(self.earlier) >= MAX_PIECES:
                    for oldest in list(islice(self.earlier, some)):
                        del self.earlier[oldest]
                self.earlier[piece] = ids
                return ids
        if len(self) >= MAX_PIECES * 3 // 4:
            # Those kept longest have to come again to stay.
            for oldest in list(islice(self, some)):
                self.earlier[oldest] = self.pop(oldest)
        self[piece] = ids
        return ids

    def _new(self, piece: str) -> bytes:
        word = piece.removeprefix(" ")
        # The test for ASCII letters is the faster one and settles most words.
        if self.forms and (word.isascii() and word.isalpha() or LETTER_WORD.fullmatch(piece)):
            # Most new pieces are such words; the model alone takes a third of the time.
            return array("I", [t.id for t in self.model.tokenize(piece.translate(self.forms))]).tobytes()
        return self._whole(piece)

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text``; null counts as empty. White space next to a
        special token belongs to neither side, so such texts are encoded whole."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self._whole(text)
        return b"".join(map(self.__getitem__, PIECES.findall(text)))
