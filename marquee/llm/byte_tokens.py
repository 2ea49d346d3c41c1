"""Token ids and token counts of whole texts under a byte-level byte-pair vocabulary.

Texts are cut into chunks at single spaces, where no token can cross, and the ids of each distinct
chunk are found once: its pre-tokens go, with those of all other new chunks of the batch, through
the ragged merge of ``merging``. Ids equal those of the ``tokenizers`` library for the same file.
"""

from __future__ import annotations

import functools
import json
import unicodedata
import zlib

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

from marquee.llm.merging import PairTable, merge_all

#: Pre-tokens of byte-level vocabularies: contractions, words, numbers, other signs, white space.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
WHITE_RUN = regex.compile(r"\s{2,}")


def _recent_signs() -> frozenset[str]:
    """Letters and numbers newer than this Python's Unicode tables, whose class libraries may not share."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    runs = regex.findall(r"[\p{L}\p{N}]+", every)
    return frozenset(c for run in runs for c in run if unicodedata.category(c) == "Cn")


RECENT_SIGNS = _recent_signs()


def pre_tokens(text: str) -> list[str]:
    """Pre-tokens of a text; where it holds very recent signs, as the library's own tables class them."""
    if not text.isascii() and not RECENT_SIGNS.isdisjoint(text):
        spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[a:b] for _, (a, b) in spans]
    return PRE_TOKEN.findall(text)


#: Distinct chunks remembered per Python worker; beyond it the memory starts anew.
REMEMBERED_CHUNKS = 700_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class ByteTokenizer:
    """Ids of texts under one vocabulary file (the JSON form of the ``tokenizers`` library)."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        vocabulary = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.byte_ids = np.array([vocabulary[c] for c in byte_letters()], np.int32)
        self.table = PairTable([vocabulary[a] for a, _ in merges], [vocabulary[b] for _, b in merges],
                               np.arange(len(merges)), [vocabulary[a + b] for a, b in merges])
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = {s: np.uint32(i).tobytes() for s, i in special.items()}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.known: dict = {}

    def _keys(self, text: str) -> list:
        """Chunks of a text: a string stands for itself after one space, a 1-tuple for itself alone."""
        keys: list = []
        parts = [text]
        if self.special_split and any(s in text for s in self.special):
            parts = self.special_split.split(text)
        for part in parts:
            if part in self.special:
                keys.append(("", part))
                continue
            start = 0
            for run in WHITE_RUN.finditer(part):
                # The last sign of a run belongs to what follows it, unless the text ends there.
                cut = run.end() if run.end() == len(part) else run.end() - 1
                self._split(part[start:run.start()], keys)
                keys.append((part[run.start():cut],))
                start = cut
            self._split(part[start:], keys)
        return keys

    @staticmethod
    def _split(segment: str, keys: list) -> None:
        if segment:
            first, *rest = segment.split(" ")
            if first:
                keys.append((first,))
            keys.extend(rest)

    def _learn(self, keys: set) -> None:
        """Merge the pre-tokens of all new chunks together and remember each chunk's share of the ids."""
        spaced, words, ends = [], [], []
        plain = RECENT_SIGNS.isdisjoint("".join(key for key in keys if type(key) is str))
        for key in keys:
            if plain and type(key) is str and key == key.strip():
                spaced.append(key)
            elif type(key) is tuple and len(key) == 2:
                self.known[key] = self.special[key[1]]
            else:
                words += pre_tokens(" " + key if type(key) is str else key[0])
                ends.append((len(words), key))
        chunks = [key for _, key in ends] + spaced
        if not chunks:
            return
        # Joined by single spaces, plain chunks split as they do alone, each from its own space on.
        first = len(words)
        words += PRE_TOKEN.findall(" " + " ".join(spaced)) if spaced else []
        stops = [end for end, _ in ends] + [i for i, w in enumerate(words[first + 1:], first + 1) if w[0] == " "]
        stops += [len(words)] if spaced else []
        symbols = self.byte_ids[np.frombuffer("".join(words).encode(), np.uint8)]
        lengths = [len(w) if w.isascii() else len(w.encode()) for w in words]
        ids, counts = merge_all(symbols, lengths, self.table, True)
        data, cuts = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts))[np.array(stops) - 1].tolist()
        self.known.update(zip(chunks, [data[a:b] for a, b in zip([0, *cuts], cuts)]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        keys, ends = [], []
        for text in texts:
            keys += self._keys(text)
            ends.append(len(keys))
        found = list(map(self.known.get, keys))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            if len(self.known) > REMEMBERED_CHUNKS:
                self.known.clear()
            self._learn({keys[i] for i in missing})
            for i in missing:
                found[i] = self.known[keys[i]]
        return [b"".join(found[a:b]) for a, b in zip([0, *ends], ends)]

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        return [len(ids) // 4 for ids in self.encode(texts)]


@functools.lru_cache(maxsize=2)
def _loaded(file: bytes) -> ByteTokenizer:
    return ByteTokenizer(file)


def tokenizer_of(file: bytes) -> ByteTokenizer:
    """The tokenizer of a vocabulary file's content, built once per Python process."""
    return _loaded(file)


def checksum(ids: bytes) -> int:
    """CRC-32 of ids in their little-endian form."""
    return zlib.crc32(ids)
