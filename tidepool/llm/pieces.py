"""SentencePiece encoding that keeps track of where every piece came from.

Text is normalised here, by the longest prefix that the model's compiled
character map replaces at each place, while the source place of every character
is written down. The pieces found in the normalised text are then projected
back to byte spans of the original text, whatever the map expanded, merged or
dropped. Decoding is the library's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

_SPACE, _MARK = ord(" "), 0x2581
#: Characters of text that one Arrow batch of results is made from, at least one text.
_CHUNK_CHARS = 2_000_000


def read_character_map(blob: bytes) -> dict[str, str]:
    """Replacements held by a model's compiled character map.

    The map is a double-array trie over UTF-8 prefixes, behind its length in
    four bytes; leaves point into the zero-terminated replacements after it.
    """
    if not blob:
        return {}
    size = int(np.frombuffer(blob[:4], "<u4")[0])
    units = np.frombuffer(blob[4 : 4 + size], "<u4").astype(np.int64)
    texts = blob[4 + size :]
    offsets = (units >> 10) << ((units & 512) >> 6)
    labels = units & (1 << 31 | 255)
    octets = np.arange(1, 256)
    found, open_nodes = {}, [(int(offsets[0]), b"")]
    while open_nodes:
        node, prefix = open_nodes.pop()
        places = node ^ octets
        inside = places < len(units)
        for octet in octets[inside][labels[places[inside]] == octets[inside]]:
            place = node ^ int(octet)
            child, key = place ^ int(offsets[place]), prefix + bytes([octet])
            if units[place] >> 8 & 1:
                start = int(units[child]) & 0x7FFFFFFF
                found[key] = texts[start : texts.index(b"\0", start)]
            open_nodes.append((child, key))
    return {k.decode("utf-8"): v.decode("utf-8") for k, v in found.items()}


@dataclass
class Normalised:
    """Normalised text, and for each of its characters the source bytes it stands for."""

    text: str
    starts: np.ndarray
    ends: np.ndarray


@dataclass
class Normaliser:
    """Longest-prefix replacement and white-space rules of a model, with alignment."""

    replacements: dict[str, str] = field(default_factory=dict)
    add_prefix: bool = True
    squeeze_spaces: bool = False
    mark_spaces: bool = True
    suffix: bool = False

    def __post_init__(self):
        self.replacements = {k: v for k, v in self.replacements.items() if len(k) > 1 or k != v}
        #: Lengths of the keys that begin with each character, longest first.
        self._lengths: dict[str, list[int]] = {}
        for key in self.replacements:
            self._lengths.setdefault(key[0], []).append(len(key))
        self._lengths = {c: sorted(set(n), reverse=True) for c, n in self._lengths.items()}
        alone = "".join(re.escape(c) for c in self._lengths if c in self.replacements)
        paired = "".join(re.escape(c) for c in self._lengths if c not in self.replacements)
        second = "".join(re.escape(c) for c in sorted({k[1] for k in self.replacements if len(k) > 1}))
        ways = [f"[{alone}]"] * bool(alone) + [f"[{paired}](?=[{second}])"] * bool(paired)
        self._candidate = re.compile("|".join(ways)) if ways else None
        #: Whether all that can happen to a text is that its spaces are marked and one is put before it.
        self.only_marks = not ways and self.add_prefix and self.mark_spaces and not (self.squeeze_spaces or self.suffix)

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Places that the map replaces: from each candidate, the longest prefix it knows."""
        at = 0
        while found := self._candidate.search(text, at):
            a = found.start()
            at = a + 1
            for n in self._lengths[text[a]]:
                if a + n <= len(text) and text[a : a + n] in self.replacements:
                    at = a + n
                    yield a, at
                    break

    def __call__(self, text: str) -> Normalised:
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        ends = np.cumsum(_widths(codes))
        starts = ends - _widths(codes)
        if self._candidate and (hits := list(self._hits(text))):
            codes, starts, ends = self._replaced(text, hits, codes, starts, ends)
        if self.squeeze_spaces:
            space = codes == _SPACE
            kept = ~space
            kept[1:] |= space[1:] & ~space[:-1]
            # Marks of the text's own count as spaces at its end.
            last = np.flatnonzero(~space & ((codes != _MARK) | (not self.mark_spaces)))
            kept[last[-1] + 1 if len(last) else 0 :] = False
            codes, starts, ends = codes[kept], starts[kept], ends[kept]
        if self.add_prefix and len(codes):
            at = len(codes) if self.suffix else 0
            edge = ends[-1] if self.suffix else starts[0]
            codes, starts, ends = np.insert(codes, at, _SPACE), np.insert(starts, at, edge), np.insert(ends, at, edge)
        if self.mark_spaces:
            codes = np.where(codes == _SPACE, np.uint32(_MARK), codes)
        return Normalised(codes.astype("<u4").tobytes().decode("utf-32-le"), starts, ends)

    def _replaced(
        self, text: str, hits: list[tuple[int, int]], codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        parts, at = [], 0
        for a, b in hits:
            parts.append((codes[at:a], starts[at:a], ends[at:a]))
            new = np.frombuffer(self.replacements[text[a:b]].encode("utf-32-le"), "<u4")
            parts.append((new, np.full(len(new), starts[a]), np.full(len(new), ends[b - 1])))
            at = b
        parts.append((codes[at:], starts[at:], ends[at:]))
        return tuple(np.concatenate(column) for column in zip(*parts))


def _widths(codes: np.ndarray) -> np.ndarray:
    """UTF-8 bytes of each code point."""
    return 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)


class PieceEncoder:
    """Encodes texts to ids and source byte spans, and decodes ids, for one model file's content."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        rules, kinds = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        # Symbols that users defined stay as they are, whatever the map says.
        own = {p.piece: p.piece for p in proto.pieces if p.type == kinds.USER_DEFINED}
        self.normalise = Normaliser(
            read_character_map(rules.precompiled_charsmap) | own,
            rules.add_dummy_prefix,
            rules.remove_extra_whitespaces,
            rules.escape_whitespaces,
            proto.trainer_spec.treat_whitespace_as_suffix,
        )
        widths = [1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces]
        self.widths = np.array(widths, np.int64)
        marks = np.array([p.piece.count(chr(_MARK)) for p in proto.pieces])
        #: Source bytes of each piece where every mark stands for a space; -1 if the piece is not a whole character.
        self.source_widths = self.widths - 2 * marks
        partial = [p.type == kinds.BYTE and int(p.piece[1:-1], 16) > 0x7F for p in proto.pieces]
        self.source_widths[np.array(partial)] = -1
        self.unknown = -1 if proto.trainer_spec.byte_fallback else self.decoder.unk_id()
        # The segmenter gets text that is normalised already.
        rules.name, rules.precompiled_charsmap = "identity", b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the first and past-the-last source byte of each piece."""
        if self.normalise.only_marks and text and self.unknown < 0 and chr(_MARK) not in text:
            ids = np.array(self.segmenter.encode(f" {text}".replace(" ", chr(_MARK)), num_threads=1), np.int32)
            widths = self.source_widths[ids]
            if widths.min() >= 0:
                past = np.cumsum(widths) - 1
                return ids, np.maximum(0, past - widths), past
        normal = self.normalise(text)
        ids = np.array(self.segmenter.encode(normal.text, num_threads=1), np.int32)
        widths = self.widths[ids]
        if self.unknown in ids:
            # Unknown pieces are as wide as the text they stand for.
            pieces = self.segmenter.encode(normal.text, out_type=str, num_threads=1)
            widths = np.array([len(p.encode()) for p in pieces], np.int64)
        if not len(ids):
            return ids, ids, ids
        codes = np.frombuffer(normal.text.encode("utf-32-le"), "<u4")
        character = np.repeat(np.arange(len(codes)), _widths(codes))
        past = np.cumsum(widths)
        if past[-1] != len(character):
            raise ValueError("the pieces do not cover the normalised text")
        return ids, normal.starts[character[past - widths]], normal.ends[character[past - 1]]

    def decode(self, ids: np.ndarray) -> str:
        return self.decoder.decode(ids.tolist()) if len(ids) else ""


ENCODED = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
        T.StructField("starts", T.ArrayType(T.IntegerType(), False)),
        T.StructField("ends", T.ArrayType(T.IntegerType(), False)),
        T.StructField("decoded", T.StringType()),
    ]
)


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, ids, starts, ends, decoded)`` of every row, for a SentencePiece model file's content.

    ``starts`` and ``ends`` are byte offsets into the text's UTF-8 form, one
    pair for each id. No begin or end ids are added. A null text counts as
    empty and has no ids. Reads only ``doc_id`` and ``text``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(shared.value)
        for batch in batches:
            doc_ids, texts, at = batch.column("doc_id"), batch.column("text"), 0
            while at < len(texts):
                encoded, start, chars = [], at, 0
                while at < len(texts) and chars < _CHUNK_CHARS:
                    text = texts[at].as_py() or ""
                    encoded.append(encoder.encode(text))
                    chars, at = chars + len(text), at + 1
                offsets = np.cumsum([0, *(len(e[0]) for e in encoded)]).astype(np.int32)
                lists = [
                    pa.ListArray.from_arrays(offsets, np.concatenate([e[i] for e in encoded]).astype(np.int32))
                    for i in range(3)
                ]
                decoded = pa.array([encoder.decode(e[0]) for e in encoded], pa.string())
                yield pa.record_batch([doc_ids[start:at], *lists, decoded], names=ENCODED.names)

    return documents.select("doc_id", "text").mapInArrow(encode, ENCODED)
