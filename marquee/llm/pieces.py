"""SentencePiece encoding with byte offsets into the source, and decoding.

A text is first normalised by the model's compiled character map: at each place the longest known
source string is replaced, and every normalised byte remembers the source byte it came from. The
normalised text is merged into pieces chunk by chunk, and each piece is projected through that
alignment to the span of source bytes it stands for.
"""

from __future__ import annotations

import codecs
import functools
from dataclasses import dataclass

import numpy as np
import regex
from sentencepiece import sentencepiece_model_pb2 as model_format

from marquee.llm.merging import PairTable, merge_all, merge_one

SPACE = "▁"  # the sign that stands for a space inside pieces
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # piece types of model files
#: Chunks beyond this many characters are merged one by one with a heap.
LONG_CHUNK = 48
#: Distinct chunks remembered per Python worker; beyond it the memory starts anew.
REMEMBERED_CHUNKS = 700_000
CHUNK = regex.compile(r" +[^ ]*")

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def character_map(blob: bytes) -> dict[str, str]:
    """Source strings and replacements of a compiled character map (a double-array trie and its texts)."""
    if not blob:
        return {}
    size = int.from_bytes(blob[:4], "little")
    units, texts = np.frombuffer(blob[4:4 + size], "<u4").astype(np.int64), blob[4 + size:]

    def below(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    found, waiting, labels = {}, [(below(int(units[0])), b"")], np.arange(1, 256)
    while waiting:
        node, key = waiting.pop()
        places = node ^ labels
        places = np.where(places < len(units), places, 0)
        for label in labels[(units[places] & 0x800000FF) == labels].tolist():
            unit = int(units[node ^ label])
            child, longer = (node ^ label) ^ below(unit), key + bytes([label])
            if unit >> 8 & 1:
                start = int(units[child]) & 0x7FFFFFFF
                found[longer.decode()] = texts[start:texts.index(b"\0", start)].decode()
            waiting.append((child, longer))
    return found


@dataclass
class Encoded:
    """Piece ids of a text, with the source bytes [begins, ends) that each one stands for."""

    ids: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


class PieceModel:
    """A byte-pair SentencePiece model with byte fallback."""

    def __init__(self, file: bytes):
        model = model_format.ModelProto()
        model.ParseFromString(file)
        self.rules = model.normalizer_spec
        kinds = [p.type for p in model.pieces]
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback
                or model.trainer_spec.treat_whitespace_as_suffix or not self.rules.escape_whitespaces
                or not {NORMAL, UNKNOWN, CONTROL, BYTE}.issuperset(kinds)):
            raise ValueError("only byte-pair models with byte fallback, leading spaces and no user symbols are read")
        self.map = character_map(self.rules.precompiled_charsmap)
        self.longest = max(map(len, self.map), default=0)
        starts = {k[0] for k in self.map}
        self.mapped = regex.compile("[" + "".join(map(regex.escape, sorted(starts))) + "]") if starts else None

        self.size = len(model.pieces)
        names = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        if any(regex.search(f"[^{SPACE}]{SPACE}", name) for name in names):
            raise ValueError("pieces that go on past a space are not supported")
        self.single = {name: i for name, i in names.items() if len(name) == 1}
        scores = {s: rank for rank, s in enumerate(sorted({-model.pieces[i].score for i in names.values()}))}
        self.pairs = {}
        for name, i in names.items():
            for cut in range(1, len(name)):
                left, right = (names.get(x, self._letter(x) if len(x) == 1 else None) for x in (name[:cut], name[cut:]))
                if left is not None and right is not None:
                    self.pairs[left, right] = (scores[-model.pieces[i].score], i)
        self.table = PairTable(*zip(*((a, b, rank, i) for (a, b), (rank, i) in self.pairs.items())))
        self.byte_ids = [0] * 256
        self.surface = [p.piece.replace(SPACE, " ").encode() for p in model.pieces]
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
                self.surface[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type != NORMAL:
                self.surface[i] = " ⁇ ".encode() if p.type == UNKNOWN else b""
        self.widths = np.array([1 if k == BYTE else len(p.piece.encode()) for k, p in zip(kinds, model.pieces)])
        self.known: dict[str, bytes] = {}

    def _letter(self, sign: str) -> int:
        """Symbol of one character: its piece, or a number beyond all pieces for one without."""
        return self.single.get(sign, self.size + ord(sign))

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text with spaces as they are, and the source byte of each of its bytes (and its end)."""
        if not self.mapped:
            source = np.arange(len(text) if text.isascii() else len(text.encode()))
            size = len(source)
        else:
            out, origins, place, done = [], [], 0, 0
            for match in self.mapped.finditer(text):
                at = match.start()
                key = next((text[at:at + n] for n in range(self.longest, 0, -1) if text[at:at + n] in self.map), None)
                if at < done or key is None:
                    continue
                plain, new = text[done:at], self.map[key]
                width = len(plain.encode())
                origins += [np.arange(place, place + width), np.full(len(new.encode()), place + width)]
                out += [plain, new]
                place, done = place + width + len(key.encode()), at + len(key)
            size = len(text.encode())
            out.append(text[done:])
            text, source = "".join(out), np.concatenate([*origins, np.arange(place, size)])
        if self.rules.remove_extra_whitespaces:
            data = np.frombuffer(text.encode(), np.uint8)
            blank = data == 32
            keep = ~blank | ~np.append(True, blank)[:-1]
            if len(data) and data[-1] == 32:
                keep[len(text.encode().rstrip(b" ")):] = False
            text, source = data[keep].tobytes().decode(), source[keep]
        return text, np.append(source, size)

    def _learn(self, chunks: set[str]) -> None:
        """Merge all new chunks together; a chunk is a string without its leading space."""
        short = [c for c in chunks if len(c) < LONG_CHUNK]
        points = np.frombuffer("".join([" " + c for c in short]).replace(" ", SPACE).encode("utf-32-le"), "<u4")
        signs, where = np.unique(points, return_inverse=True)
        symbols = np.array([self._letter(chr(s)) for s in signs.tolist()], np.int32)
        if short:
            ids, counts = merge_all(symbols[where], [len(c) + 1 for c in short], self.table, False)
            ids, counts = self._spell(ids, counts)
            data, cuts = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
            self.known.update(zip(short, [data[a:b] for a, b in zip([0, *cuts], cuts)]))
        for chunk in chunks.difference(short):
            letters = [self._letter(s) for s in (" " + chunk).replace(" ", SPACE)]
            ids = np.array(merge_one(letters, self.pairs), np.int64)
            self.known[chunk] = self._spell(ids, np.array([len(ids)]))[0].astype("<u4").tobytes()

    def _spell(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put the byte pieces of each character without a piece in its place; counts are ids per chunk."""
        odd = np.flatnonzero(ids >= self.size)
        if not len(odd):
            return ids, counts
        spelled = [[self.byte_ids[b] for b in chr(x - self.size).encode()] for x in ids[odd].tolist()]
        widths = np.ones(len(ids), np.int64)
        widths[odd] = [len(s) for s in spelled]
        longer = np.repeat(ids, widths)
        longer[np.repeat(ids >= self.size, widths)] = np.concatenate(spelled)
        owner = np.repeat(np.arange(len(counts)), counts)
        return longer, np.bincount(owner, widths, len(counts)).astype(np.int64)

    def encode(self, texts: list[str]) -> list[Encoded]:
        """Ids and source spans of each text, without begin and end ids."""
        chunks, ends, aligned = [], [], []
        for text in texts:
            text, source = self.normalise(text)
            if text:
                # A literal piece-space sign in a text means the same as a space.
                whole = (" " if self.rules.add_dummy_prefix else "") + text.replace(SPACE, " ")
                if whole[0] != " ":
                    raise ValueError("models without a leading space are not supported")
                chunks += [c[1:] for c in CHUNK.findall(whole)] if "  " in whole else whole[1:].split(" ")
            aligned.append((text, source))
            ends.append(len(chunks))
        found = list(map(self.known.get, chunks))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            if len(self.known) > REMEMBERED_CHUNKS:
                self.known.clear()
            self._learn({chunks[i] for i in missing})
            for i in missing:
                found[i] = self.known[chunks[i]]
        return [self._project(np.frombuffer(b"".join(found[a:b]), "<u4"), *align)
                for a, b, align in zip([0, *ends], ends, aligned)]

    def _project(self, ids: np.ndarray, text: str, source: np.ndarray) -> Encoded:
        """Carry piece ends from normalised bytes, where a space takes three, back to source bytes."""
        if not len(ids):
            return Encoded(ids, np.zeros(0, np.int64), np.zeros(0, np.int64))
        data = np.frombuffer(text.encode(), np.uint8)
        prefix = 3 if self.rules.add_dummy_prefix else 0
        origin = np.concatenate([np.repeat(source[:1], prefix), np.repeat(source[:-1], 1 + 2 * (data == 32)), source[-1:]])
        ends = np.cumsum(self.widths[ids])
        return Encoded(ids, origin[ends - self.widths[ids]], origin[ends])

    def decode(self, ids: list[int]) -> str:
        """Text of ids: pieces with their spaces, bytes joined to characters, the leading space dropped."""
        data = b"".join(map(self.surface.__getitem__, ids))
        if self.rules.add_dummy_prefix and data[:1] == b" ":
            data = data[1:]
        return data.decode("utf-8", "each-byte")


@functools.lru_cache(maxsize=2)
def piece_model(file: bytes) -> PieceModel:
    """The model of a file's content, built once per Python process."""
    return PieceModel(file)
