"""SentencePiece encoding and decoding with the tokenizers library.

The model file is a protobuf message of pieces with scores and of settings. From it, a
tokenizer of the tokenizers library is rebuilt: its normaliser, the marker that stands
for a space, the pieces (unigram scores, or merges in the order of the scores for a BPE
model) and the bytes that spell out unknown characters.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import struct
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

MARKER = "▁"
#: Piece types of the model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
#: Bytes of text, or ids, worked on at once: with more, fewer words are encoded again, but memory grows.
WORKED_ON_AT_ONCE = 4_000_000
#: Distinct words encoded as one line; a call for each word costs more than its encoding.
WORDS_IN_LINE = 100
#: Lines given to the libraries at once; their results need many times the memory of the ids.
LINES_AT_ONCE = 100


@dataclass
class PieceModel:
    """What a model file says, with the format's defaults."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    merge_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = varint(at)
        if key & 7 == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


def parse_model(data: bytes) -> PieceModel:
    """Read a serialized SentencePiece model."""
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = {1: b"", 2: b"\0\0\0\0", 3: NORMAL} | dict(_fields(value))
            model.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            normalizer = dict(_fields(value))
            model.charsmap = normalizer.get(2, b"")
            model.dummy_prefix = bool(normalizer.get(3, 1))
            model.merge_spaces = bool(normalizer.get(4, 1))
    return model


def build_tokenizer(model: PieceModel):
    """The tokenizer of the tokenizers library that encodes normalised text as the model does."""
    from tokenizers import Tokenizer, models

    ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    unknown = next((i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN), 0)
    if model.kind == BPE:
        scores = {piece: score for piece, score, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
        merges = sorted(
            (-score, i, piece[:i], piece[i:])
            for piece, score in scores.items()
            for i in range(1, len(piece))
            if piece[:i] in scores and piece[i:] in scores
        )
        core = models.BPE(
            vocab=ids,
            merges=[(left, right) for *_, left, right in merges],
            unk_token=model.pieces[unknown][0],
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
        )
    elif model.kind == UNIGRAM:
        core = models.Unigram([(piece, score) for piece, score, _ in model.pieces], unknown, model.byte_fallback)
    else:
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    return Tokenizer(core)


def _spelling(piece: str, kind: int) -> bytes:
    """The bytes that a piece stands for in decoded text."""
    if kind == BYTE:
        return bytes([int(piece[3:5], 16)])
    return {CONTROL: b"", UNKNOWN: " \u2047 ".encode()}.get(kind, piece.replace(MARKER, " ").encode())


def _offsets(sizes: np.ndarray) -> np.ndarray:
    """Where lists of these sizes begin and end when laid end to end."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


class PieceEncoder:
    """Encodes texts by their distinct words, and compares each of these with the sentencepiece library."""

    def __init__(self, data: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import normalizers

        self.model = parse_model(data)
        self.tokenizer = build_tokenizer(self.model)
        self.library = SentencePieceProcessor(model_proto=data)
        self.charsmap = normalizers.Precompiled(self.model.charsmap) if self.model.charsmap else None
        # where no piece goes on after a word, the ids of a word do not depend on the words around it
        self.alone = not any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece, _, _ in self.model.pieces)
        self.marked = np.array([piece.startswith(MARKER) for piece, _, _ in self.model.pieces])
        self.blank = np.array([piece.endswith(MARKER) for piece, _, _ in self.model.pieces])

    def normalise(self, text: str) -> str:
        """The text with the model's character map and space rules, and markers for spaces."""
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.model.merge_spaces:
            text = re.sub(" {2,}", " ", text.strip(" "))
        if text and self.model.dummy_prefix:
            text = " " + text
        return text.replace(" ", MARKER)

    def split(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """The words of all texts, each with the markers before it, and where those of each text begin and end."""
        _, offsets, letters = texts.buffers()
        ends = np.frombuffer(offsets, np.int32)[: len(texts) + 1]
        found = np.zeros(ends[-1] + 1, bool)
        if self.alone and letters:
            first, second, third = MARKER.encode()
            data = np.frombuffer(letters, np.uint8)[: ends[-1]]
            marked = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            found[: len(marked)] = marked
            # further markers in a row begin no word
            found[3 : len(marked)] &= ~marked[:-3]
        found[ends] = True
        begins = np.flatnonzero(found).astype(np.int32)
        return pa.StringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins), letters), np.searchsorted(begins, ends)

    def encode_lines(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all lines end to end, their number in each, and whether the tokenizers library alone gave them."""
        flat, sizes, same = array("i"), [], []
        for start in range(0, len(lines), LINES_AT_ONCE):
            some = lines[start : start + LINES_AT_ONCE]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            # the library puts the first marker back itself
            plain = [line.removeprefix(MARKER) if self.model.dummy_prefix else line for line in some]
            for line, given, expected in zip(some, encoded, self.library.encode(plain, num_threads=1), strict=True):
                ids = given.ids
                # the library gives nothing for a space alone
                same.append(line == MARKER or ids == expected)
                flat.extend(ids if same[-1] else expected)
                sizes.append(len(ids if same[-1] else expected))
        return np.array(flat, np.int32), np.array(sizes, np.int32), np.array(same, bool)

    def encode_words(self, words: pa.StringArray) -> tuple[pa.ListArray, np.ndarray]:
        """Ids of each word, and whether the tokenizers library alone gave them.

        Many words make a line. Lines in which the libraries differ, or whose ids do not fall
        into as many words, are encoded again word by word.
        """
        fresh = np.arange(len(words)) % WORDS_IN_LINE == 0
        if self.alone:
            # a word without a marker, or after markers alone, would grow together with the one before it
            fresh |= ~pc.starts_with(words, MARKER).to_numpy(False)
            fresh[1:] |= pc.ends_with(words, MARKER).to_numpy(False)[:-1]
        else:
            fresh[:] = True
        lines = np.append(np.flatnonzero(fresh), len(words))
        _, offsets, letters = words.buffers()
        offsets = pa.py_buffer(np.frombuffer(offsets, np.int32)[lines])
        flat, sizes, same = self.encode_lines(pa.StringArray.from_buffers(len(lines) - 1, offsets, letters).to_pylist())

        ends = _offsets(sizes)
        begins = np.zeros(len(flat) + 1, bool)
        if self.alone:
            begins[:-1] = self.marked[flat]
            begins[1:-1] &= ~self.blank[flat[:-1]]
        begins[ends] = True
        begins = np.flatnonzero(begins).astype(np.int32)
        found = np.diff(np.searchsorted(begins, ends))
        whole = same & (found == np.diff(lines))
        ids = pa.ListArray.from_arrays(begins, pa.array(flat)).filter(pa.array(np.repeat(whole, found)))

        same = np.repeat(whole, np.diff(lines))
        again = np.flatnonzero(~same)
        order = np.argsort(np.append(np.flatnonzero(same), again))
        flat, sizes, same[again] = self.encode_lines(words.take(pa.array(again)).to_pylist())
        rest = pa.ListArray.from_arrays(_offsets(sizes), pa.array(flat))
        return pa.concat_arrays([ids, rest]).take(pa.array(order)), same

    def encode(self, texts: pa.StringArray) -> tuple[pa.ListArray, np.ndarray, pa.Array]:
        """Ids of each text, their number, and whether the tokenizers library alone gave them."""
        missing = texts.is_null()
        words, ends = self.split(pa.array(["" if t is None else self.normalise(t) for t in texts.to_pylist()], pa.string()))
        words = words.dictionary_encode()
        ids, same = self.encode_words(words.dictionary)
        places = words.indices.to_numpy()
        offsets = _offsets(pc.list_value_length(ids).to_numpy()[places])[ends]
        differing = np.diff(_offsets(~same[places])[ends])
        found = pa.ListArray.from_arrays(pa.array(offsets), ids.take(words.indices).flatten(), mask=missing)
        return found, np.diff(offsets), pa.array(differing == 0, mask=missing.to_numpy(False))


class PieceDecoder:
    """Puts texts together from the bytes that pieces stand for."""

    def __init__(self, data: bytes):
        self.model = parse_model(data)
        self.spelling = pa.array([_spelling(piece, kind) for piece, _, kind in self.model.pieces], pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of ids stand for; bytes that are no valid text become replacement characters."""
        pieces = self.spelling.take(ids.flatten())
        offsets = pa.array(_offsets(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()))
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, pieces, mask=ids.is_null()), b"")
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([None if t is None else t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
        return pc.replace_substring_regex(texts, r"\A ", "", max_replacements=1) if self.model.dummy_prefix else texts


@functools.lru_cache(maxsize=2)
def _encoder(data: bytes, threads: int) -> PieceEncoder:
    """The encoder of a Python worker, built once; ``threads`` counts from the first one on."""
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    return PieceEncoder(data)


@functools.lru_cache(maxsize=2)
def _decoder(data: bytes) -> PieceDecoder:
    """The decoder of a Python worker, built once."""
    return PieceDecoder(data)


def _added(table: DataFrame, column: str, function: Callable, new: str) -> DataFrame:
    """``table`` with the columns ``new`` that ``function`` makes of batches of one column."""
    names = {field.split()[0] for field in new.split(", ")}
    kept = table.select([c for c in table.columns if c.lower() not in names])
    schema = StructType([*kept.schema.fields, *StructType.fromDDL(new).fields])
    position = kept.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(position)
            sizes = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
            group = np.cumsum(pc.fill_null(sizes, 0).to_numpy(), dtype=np.int64) // WORKED_ON_AT_ONCE
            starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
            for start, end in itertools.pairwise(starts):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*part.columns, *function(part.column(position))], names=schema.names)

    return kept.mapInArrow(run, schema)


def read_model(path: str) -> bytes:
    """A SentencePiece model file, small enough to send to every worker."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, model: bytes, text_column: str = "text", threads: int = 2) -> DataFrame:
    """``documents`` with the ids of their whole texts.

    Adds ``token_ids``, ``n_tokens`` and ``parity``, which is true where the rebuilt
    tokenizer gave the ids of the sentencepiece library in every word; where it did not,
    the ids are the library's. A NULL text gives NULL ids, 0 tokens and NULL parity; an
    empty one gives no ids. Input columns named like a new column are replaced; repeated
    rows are encoded alike; an empty table stays empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, sizes, same = _encoder(shared.value, threads).encode(texts)
        return [ids, pa.array(sizes), same]

    return _added(documents, text_column, encode, "token_ids array<int>, n_tokens int, parity boolean")


def decode_texts(encoded: DataFrame, model: bytes, ids_column: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ids stand for.

    NULL ids give NULL, no ids an empty text. Ids must be those of the model.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(ids: pa.Array) -> list[pa.Array]:
        return [_decoder(shared.value).decode(ids)]

    return _added(encoded, ids_column, decode, "decoded string")
