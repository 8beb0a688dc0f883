"""Token ids of whole texts, by a public tokenizer file.

Byte-pair tokenizers that mark the ends of words are run by a faster merger: words are written with a space
after each, which stands for the mark, and merged in the order of the vocabulary. The ids of what stands between
white space are remembered, so that most of a text is looked up; what is new in it is merged together. That is done for
texts of common western characters; texts with others, and other kinds of tokenizers, go through the tokenizer itself.
"""

from __future__ import annotations

import functools
import json
import re
import struct
from itertools import accumulate, chain

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: Characters that may be normalized or split in other ways by the tokenizer: all but Western letters and signs.
_RARE = re.compile("[^\t-\r -~\xa0-įı-ɏ‐-‧‰-⁞]")
#: Strings between white space that a worker remembers before it starts afresh, and the longest one it keeps.
REMEMBERED = 400_000
LONGEST = 64
_PROBE = "Probe, words: it's (three) Été ÖL 1234, end!"


def byte_vocabulary(definition: dict) -> dict[bytes, int]:
    """Ids by the bytes that a byte-level vocabulary's tokens stand for; a mark for the end of a word becomes a space."""
    # Such vocabularies write visible Latin-1 bytes as themselves, and the others as the characters from U+0100 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}
    mark = definition["model"].get("end_of_word_suffix") or "\0"
    added = {token["id"] for token in definition["added_tokens"]}
    return {
        bytes(map(byte_of.__getitem__, token.removesuffix(mark))) + b" " * token.endswith(mark): i
        for token, i in definition["model"]["vocab"].items() if i not in added
    }


def _word_merger(definition: dict) -> tuple[regex.Pattern, tiktoken.Encoding] | None:
    """The pattern of words and a merger of words with a space after each, if the tokenizer works that way."""
    model, splits = definition["model"], (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
    patterns = [s["pattern"]["Regex"] for s in splits if s["type"] == "Split" and "Regex" in s["pattern"]]
    if model.get("type") != "BPE" or model.get("dropout") or not model.get("end_of_word_suffix") or len(patterns) != 1:
        return None
    if "(?" in patterns[0]:
        # It may look beyond white space, so no string can be split into words on its own.
        return None
    merger = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=byte_vocabulary(definition), special_tokens={})
    return regex.compile(patterns[0]), merger


class TokenEncoder:
    """Turns texts into token ids, without special tokens added."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        self.special = [token["content"] for token in parsed["added_tokens"]]
        self.merger = _word_merger(parsed)
        self.known: dict[str, bytes] = {}
        if self.merger:
            ending = [i for piece, i in byte_vocabulary(parsed).items() if piece.endswith(b" ")]
            #: Whether a word ends with an id.
            self.ends = np.zeros(max(parsed["model"]["vocab"].values()) + 1, bool)
            self.ends[ending] = True
            if self._merged(_PROBE) != self._whole(_PROBE):
                self.merger = None

    def _whole(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _merge(self, strings: list[str]) -> dict[str, bytes]:
        """The ids of strings without white space, all merged in one call."""
        pattern, merger = self.merger
        words = [pattern.findall(x) for x in strings]
        ids = merger.encode_to_numpy(" ".join(chain.from_iterable(words)) + " ")
        word_ends = [0, *(4 * np.flatnonzero(self.ends[ids]) + 4).tolist()]
        packed = ids.astype("<u4").tobytes()
        cuts = [word_ends[n] for n in accumulate(map(len, words), initial=0)]
        return {x: packed[start:stop] for x, start, stop in zip(strings, cuts, cuts[1:])}

    def _merged(self, text: str) -> bytes:
        strings = text.lower().split()
        ids = list(map(self.known.get, strings))
        if None in ids:
            new = self._merge(list({x: None for x, known in zip(strings, ids) if known is None}))
            ids = [new[x] if known is None else known for x, known in zip(strings, ids)]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.known.update((x, packed) for x, packed in new.items() if len(x) <= LONGEST)
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not self.merger or _RARE.search(text) or any(s in text for s in self.special):
            return self._whole(text)
        return self._merged(text)


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> TokenEncoder:
    """The encoder of a tokenizer file's contents, kept by the worker from task to task."""
    return TokenEncoder(definition)
