"""Encoding texts into vocabulary pieces that know their place in the text.

A text is normalised first: at every place the longest source that the
vocabulary's compiled character map lists is replaced, and blanks are written
as U+2581.  Each normalised byte remembers where it came from, so the pieces
that the vocabulary's merges make of the normalised text can be projected back
to bytes of the original.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadlens.llm.text_io import as_bytes, groups, id_and_text

BLANK = "▁".encode()


class CharacterMap:
    """Replacements of a compiled map: a double-array trie, then the texts it points to.

    Each cell of the trie is a 32-bit number: label in the low byte, bit 8 set
    when a source ends there, and the distance to the children from bit 10 on
    (in steps of 256 when bit 9 is set).  The end's cell holds the place of the
    replacement, which a zero byte ends.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.cells = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size :]

    @staticmethod
    def _children(cell: int) -> int:
        return (cell >> 10) << (8 if cell & 1 << 9 else 0)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest source that starts at ``at``."""
        if not self.cells:
            return None
        found = None
        place = self._children(self.cells[0])
        for end in range(at, len(text)):
            place ^= text[end]
            cell = self.cells[place] if place < len(self.cells) else 0
            if cell & 0x800000FF != text[end]:
                break
            place ^= self._children(cell)
            if cell & 1 << 8:
                start = self.cells[place] & 0x7FFFFFFF
                found = end + 1 - at, self.texts[start : self.texts.index(b"\0", start)]
        return found


class Normaliser:
    """Normalised bytes of a text and the original byte that each came from."""

    def __init__(self, compiled: bytes, blank_first: bool, trim: bool, blank: bytes, blank_last: bool = False):
        self.map = CharacterMap(compiled)
        self.blank_first = blank_first and not blank_last
        self.blank_last = blank_first and blank_last
        self.trim, self.blank = trim, blank

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and its bytes' sources with the text's end added."""
        if not text:
            return b"", np.zeros(1, np.int64)
        replaced, source = self._replace(text)
        if self.trim:
            replaced, source = self._trim(replaced, source)
            if not replaced:
                return b"", source[-1:]
        is_blank = np.frombuffer(replaced, np.uint8) == 0x20
        source = np.append(np.repeat(source[:-1], np.where(is_blank, len(self.blank), 1)), source[-1])
        replaced = replaced.replace(b" ", self.blank)
        width = len(self.blank)
        if self.blank_first:
            return self.blank + replaced, np.concatenate([np.repeat(source[:1], width), source])
        if self.blank_last:
            return replaced + self.blank, np.concatenate([source, np.repeat(source[-1:], width)])
        return replaced, source

    def _replace(self, text: bytes) -> tuple[bytes, np.ndarray]:
        at = np.arange(len(text) + 1)
        if not self.map.cells:
            # all bytes of a character come from its first
            starts = np.append(np.frombuffer(text, np.uint8) & 0xC0 != 0x80, True)
            return text, np.maximum.accumulate(np.where(starts, at, 0))
        parts, sizes, places, i = [], [], [], 0
        while i < len(text):
            length, new = self.map.longest(text, i) or (0, b"")
            if not length:
                length = 1
                while i + length < len(text) and text[i + length] & 0xC0 == 0x80:
                    length += 1
                new = text[i : i + length]
            parts.append(new)
            sizes.append(len(new))
            places.append(i)
            i += length
        return b"".join(parts), np.append(np.repeat(places, sizes), len(text))

    @staticmethod
    def _trim(text: bytes, source: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Without blanks at both ends and with one of several in a row."""
        is_blank = np.frombuffer(text, np.uint8) == 0x20
        keep = ~is_blank | ~np.concatenate([[True], is_blank[:-1]])
        last = len(text.rstrip(b" "))
        keep[last:] = False
        return (
            np.frombuffer(text, np.uint8)[keep].tobytes(),
            np.append(source[:-1][keep], source[last]),
        )


class PieceCodec:
    """Ids and source spans of texts by a serialized piece vocabulary."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as formats

        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = formats.ModelProto()
        spec.ParseFromString(model)
        kinds = formats.ModelProto.SentencePiece
        if any(piece.type == kinds.USER_DEFINED for piece in spec.pieces):
            raise ValueError("vocabularies with user-defined pieces are not supported")
        rules = spec.normalizer_spec
        self.normalise = Normaliser(
            rules.precompiled_charsmap,
            rules.add_dummy_prefix,
            rules.remove_extra_whitespaces,
            BLANK if rules.escape_whitespaces else b" ",
            spec.trainer_spec.treat_whitespace_as_suffix,
        )
        # bytes of normalised text under each piece; unknown text has no fixed length
        self.widths = np.array([
            {kinds.BYTE: 1, kinds.CONTROL: 0, kinds.UNKNOWN: -1}.get(piece.type, len(piece.piece.encode()))
            for piece in spec.pieces
        ])
        # texts come normalised, so the merges get a vocabulary without rules
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self.merges = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())

    def encode(self, texts: list[bytes], begin: bool = True, end: bool = True) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text, and the original bytes at which its pieces start and the last one ends.

        Of the bytes that spell one character, the last one holds it.
        """
        ready = [self.normalise(text) for text in texts]
        normal = [text.decode("utf-8", "replace") for text, _ in ready]
        encoded = self.merges.encode(normal, add_bos=begin, add_eos=end, num_threads=1)
        found = []
        for text, (_, source), ids in zip(normal, ready, encoded):
            ids = np.array(ids, np.uint32)
            widths = self.widths[ids]
            if (widths < 0).any():
                pieces = self.merges.encode(text, out_type=str)
                widths[int(begin) : len(ids) - int(end)] = [len(piece.encode()) for piece in pieces]
            found.append((ids, source[np.concatenate([[0], np.cumsum(widths)])].astype(np.int64)))
        return found

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.whole.decode(ids, num_threads=1)


def encode_texts(
    docs: DataFrame,
    model: bytes,
    begin: bool = True,
    end: bool = True,
    decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_tokens, ids, bounds) of every whole text.

    ``model`` is the content of a vocabulary file.  ids holds little-endian
    unsigned 32-bit numbers, with the vocabulary's ids for ``begin`` and
    ``end``.  bounds holds 64-bit ones: piece i covers the original bytes from
    bounds[i] up to bounds[i + 1].  With ``decoded``, a column of this name has
    the text that the ids spell.

    A null text is empty and has only the ids for begin and end.  Every row,
    repeated or not, gives one row; an empty table gives an empty table.
    """

    def encode(batches):
        codec = PieceCodec(model)
        for batch in batches:
            at = 0
            for texts in groups(as_bytes(batch.column(1)), 1 << 22):
                pieces = codec.encode(texts, begin, end)
                columns = [
                    batch.column(0).slice(at, len(texts)),
                    pa.array([len(ids) for ids, _ in pieces], pa.int64()),
                    pa.array([ids.astype("<u4").tobytes() for ids, _ in pieces], pa.binary()),
                    pa.array([bounds.astype("<i8").tobytes() for _, bounds in pieces], pa.binary()),
                ]
                if decoded:
                    columns.append(pa.array(codec.decode([ids.tolist() for ids, _ in pieces]), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                at += len(texts)

    source = id_and_text(docs, id_col, text_col)
    schema = T.StructType([source.schema["doc_id"]]).add("n_tokens", T.LongType())
    schema = schema.add("ids", T.BinaryType()).add("bounds", T.BinaryType())
    if decoded:
        schema = schema.add("decoded", T.StringType())
    return source.mapInArrow(encode, schema)
