"""Byte-pair encoding with a tokenization automaton.

The automaton reads tokens, not characters: it accepts exactly those token
sequences that byte-pair encoding can produce. It starts with one state that
loops over all single symbols. Each merge rule ``u v -> w``, in order of rank,
then adds a gadget: after ``u`` the arc ``v`` is taken away, and wherever ``u``
could be followed by ``v`` there is now an arc ``w``, which leads to where ``v``
led. A word therefore has one accepted path, and encoding looks it up.

The state after token ``t`` is a copy of the state after ``t``'s right part,
taken when ``t`` was made, and an arc ``t`` exists where the arc of its left part
did. The tables hold each arc removal once with its rank; a copy refers to the
removals older than itself instead of repeating them.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from tokenizers import normalizers

# Blocks of Unicode that still gain letters, and control characters that only Python takes for white space.
_NEWER_LETTERS = regex.compile(r"[\u1c80-\u1cbf\ua640-\uabff\U00010000-\U0010ffff]")
_CONTROLS = regex.compile(r"[\x1c-\x1f]")

#: The outermost parts of a token, each with the rank at which it was merged away.
Spine = list[tuple[int, int]]
_NEVER = 1 << 62


def _byte_symbols() -> dict[int, str]:
    """Printable Latin-1 characters stand for their own byte, code points from 256 on for the others in turn."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Remembered(dict):
    """Results of a function by argument, for about the last ``limit`` to twice ``limit`` arguments.

    Once it is full, results become the older half, from which those still in
    use come back; the rest is forgotten when the newer half is full again. Texts
    of over ``longest`` characters are not remembered, which bounds the memory.
    """

    def __init__(self, function: Callable, limit: int, longest: int = 64) -> None:
        super().__init__()
        self._function, self._limit, self._longest = function, limit, longest
        self._older: dict = {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._function(key)
            if isinstance(key, str) and len(key) > self._longest:
                return value
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


class MergeAutomaton:
    """The automaton of ranked merge rules ``(u, v, w)``; tokens are numbers below 65536.

    ``symbols`` gives the character of every single-symbol token. The spellings of
    all labels form a trie. A table has the longest label on the way to each of its
    nodes, another one the next shorter label.
    """

    def __init__(self, symbols: dict[int, str], merges: list[tuple[int, int, int]]) -> None:
        self.removed: dict[int, int] = {}
        self.left: dict[int, Spine] = {t: [(t, _NEVER)] for t in symbols}
        self.right: dict[int, Spine] = dict(self.left)
        self.spelling: dict[int, str] = dict(symbols)
        for rank, (u, v, w) in enumerate(merges):
            self._add_gadget(rank, u, v, w)
        self._sizes = {token: len(spelled) for token, spelled in self.spelling.items()}
        self._trie = ahocorasick.Automaton()
        self._starts: dict[str, int] = {}
        self._shorter: dict[int, int] = {}
        labels = {spelled: token for token, spelled in self.spelling.items()}
        for spelled, token in labels.items():
            best = -1
            for n in range(1, len(spelled)):
                best = labels.get(spelled[:n], best)
                self._starts[spelled[:n]] = best
            self._starts[spelled] = token
            self._trie.add_word(spelled, 0)
            self._shorter[token] = best
        self._longest = max(self._sizes.values())
        self._arcs = _Remembered(lambda pair: self.has_arc(pair >> 16, pair & 0xFFFF), 250_000)

    def _add_gadget(self, rank: int, u: int, v: int, w: int) -> None:
        if w not in self.left and u in self.left and v in self.left and self.has_arc(u, v):
            self.left[w] = [(w, _NEVER), *((t, min(rank, end)) for t, end in self.left[u])]
            self.right[w] = [(w, _NEVER), *((t, min(rank, end)) for t, end in self.right[v])]
            self.spelling[w] = self.spelling[u] + self.spelling[v]
        self.removed.setdefault(u << 16 | v, rank)

    def has_arc(self, token: int, following: int) -> bool:
        """Whether the state after ``token`` has an arc ``following``."""
        for a, a_end in self.right[token]:
            for b, b_end in self.left[following]:
                rank = self.removed.get(a << 16 | b)
                if rank is not None and rank < a_end and rank <= b_end:
                    return False
        return True

    def path(self, word: str) -> list[int]:
        """The labels of the one accepted path that spells ``word``.

        Follows the longest label first. Every prefix has one accepted path as well,
        so a place from which no label leads on is never entered again.
        """
        arcs, sizes, shorter, starts, known = self._arcs, self._sizes, self._shorter, self._starts, self._trie.longest_prefix
        out: list[int] = []
        closed: set[int] = set()
        at, end, last = 0, len(word), -1
        while at < end:
            rest = word[at:at + self._longest]
            token = starts[rest[:known(rest)]]
            after = at + sizes[token]
            while last >= 0 and not arcs[last << 16 | token] or after in closed:
                token = shorter[token]
                while token < 0:
                    closed.add(at)
                    token = out.pop()
                    at -= sizes[token]
                    last = out[-1] if out else -1
                    token = shorter[token]
                after = at + sizes[token]
            out.append(token)
            at, last = after, token
        return out


class BpeTokenizer:
    """Encodes and decodes like the ``tokenizers`` library with the same file, without special tokens added.

    The file must describe a byte-level BPE model with an end-of-word suffix
    whose text is composed (NFC), lower-cased and cut by one pattern. Encoded
    words are remembered, up to twice ``memory`` of them at a time.
    """

    def __init__(self, path: str, memory: int = 450_000) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocabulary: dict[str, int] = dict(model["vocab"])
        self.suffix: str = model["end_of_word_suffix"]
        ids = self.vocabulary
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        symbols = _byte_symbols()
        # In words, a character below 256 is a byte, and one from there on a word's last byte.
        inner = {ids[symbols[b]]: chr(b) for b in range(256)}
        final = {ids[symbols[b] + self.suffix]: chr(256 + b) for b in range(256)}
        self.automaton = MergeAutomaton(inner | final, [(ids[u], ids[v], ids[u + v]) for u, v in merges])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(pattern)
        self.labels = [""] * (1 + max([*self.vocabulary.values(), *self.special.values()]))
        for token, i in (self.vocabulary | self.special).items():
            self.labels[i] = token
        self._packed = [struct.pack("<I", token) for token in range(len(self.labels))]
        self._normalize = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str
        self._known = _Remembered(self._encode_chunk, memory)

    def encode_word(self, word: str) -> bytes:
        """Ids of one pre-split word as little-endian unsigned 32-bit integers."""
        spelled = word if word.isascii() else word.encode("utf-8").decode("latin-1")
        path = self.automaton.path(spelled[:-1] + chr(256 + ord(spelled[-1])))
        return b"".join([self._packed[token] for token in path])

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of normalized text; its words are remembered too."""
        if chunk.isascii():
            # Letters are one word, and a mark after them is another.
            if chunk.isalpha():
                return self.encode_word(chunk)
            if len(chunk) > 1 and chunk[:-1].isalpha() and not chunk[-1].isdigit():
                return self._known[chunk[:-1]] + self._known[chunk[-1]]
        words = self._words.findall(chunk)
        if words == [chunk]:
            return self.encode_word(chunk)
        return b"".join([self._known[w] for w in words])

    def _encode_plain(self, text: str) -> bytes:
        if text.isascii():
            text = text.lower()
        elif _NEWER_LETTERS.search(text):
            text = self._normalize(text)
        else:
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # No word spans white space, so each run of other characters is encoded by itself.
        if _CONTROLS.search(text):
            return self._encode_chunk(text)
        return b"".join(map(self._known.__getitem__, text.split()))

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        if not any(s in text for s in self.special):
            return self._encode_plain(text)
        return b"".join(np.array([self.special[part]], "<u4").tobytes() if part in self.special
                        else self._encode_plain(part) for part in self._split_special.split(text))

    def decode(self, ids: bytes) -> str:
        """The labels of the ids' arcs, parted by blanks."""
        labels = self.labels
        return " ".join([labels[i] for i in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=1)
def load_tokenizer(path: str, memory: int = 450_000) -> BpeTokenizer:
    """The tokenizer of a file, built once per process and kept with the words it has seen, up to twice ``memory``."""
    return BpeTokenizer(path, memory)
