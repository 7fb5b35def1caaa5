"""Token ids of whole batches of texts, with every distinct word encoded once.

Both kinds of vocabulary here never join a letter or sign with a space after
it, so a text can be cut before such a space and its parts encoded apart.  The
parts repeat a lot: a batch of texts becomes a dictionary of distinct words
and one index per word, and only the dictionary goes through the tokenizer.
"""

from __future__ import annotations

import dataclasses
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
JOINED_BYTES = 8192
SLICE_BYTES = 16 << 20
SPAN = 1 << 20  # bytes looked at together, which bounds the memory of a batch

# What a byte can be: part of a character beyond ASCII, a letter, another visible sign (the apostrophe
# apart, as it can join the letters after it), or one of the two white spaces at which texts are cut.
BEYOND, LETTER, SIGN, APOSTROPHE, BLANK = 1, 2, 3, 4, 5
_KINDS = np.zeros(256, np.uint8)
_KINDS[0x21:0x7F] = SIGN
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
_KINDS[0x27] = APOSTROPHE
_KINDS[[0x0A, 0x20]] = BLANK
_KINDS[0x80:] = BEYOND
# Second to last bytes of all white space beyond ASCII (and of some other characters).
_SPACE_MIDDLES = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """``folder`` defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclasses.dataclass
class Ragged:
    """Lists of numbers laid end to end: list i is ``values[starts[i]:starts[i + 1]]``."""

    values: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, counts: np.ndarray) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]))

    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def take(self, wanted: np.ndarray) -> Ragged:
        """The wanted lists, in that order, repeats included."""
        counts = self.counts()[wanted]
        out = Ragged.of(self.values, counts)
        at = np.repeat((self.starts[wanted] - out.starts[:-1]).astype(np.int32), counts)
        at += np.arange(len(at), dtype=np.int32)
        return Ragged(self.values[at], out.starts)

    def regroup(self, starts: np.ndarray) -> Ragged:
        """The same values in fewer lists, each made of whole lists ``starts[i]:starts[i + 1]``."""
        return Ragged(self.values, self.starts[starts])


def _buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each one starts (and the last one ends)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data if data is not None else b"", np.uint8)[: offsets[-1]], offsets


def _visible(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the bytes ``at`` surely end a character other than white space."""
    kinds = _KINDS[data[at]]
    return ((kinds >= LETTER) & (kinds <= APOSTROPHE)) | ((kinds == BEYOND) & ~_SPACE_MIDDLES[data[at - 1]])


def space_cuts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which places ``at`` hold a space right after a visible character."""
    return (data[at] == 0x20) & _visible(data, at - 1)


def split_pattern_cuts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """At which places ``at`` the split pattern of byte-level vocabularies surely starts a new match.

    That is before white space that follows a visible character, before a sign
    that follows an ASCII letter, and after a lone newline.
    """
    kinds, before = _KINDS[data[at]], _KINDS[data[at - 1]]
    cuts = (before == LETTER) & (kinds == SIGN)
    blanks = np.flatnonzero(kinds == BLANK)
    cuts[blanks] = _visible(data, at[blanks] - 1)
    lines = np.flatnonzero((data[at - 1] == 0x0A) & (kinds >= LETTER) & (kinds <= APOSTROPHE))
    cuts[lines] = _visible(data, at[lines] - 2)
    return cuts


def split_words(texts: pa.StringArray, cuts: Callable = space_cuts) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Distinct words, the word at each place, and the place where each text starts.

    Every text is cut where ``cuts`` allows it.  Nulls are not allowed.
    """
    data, offsets = _buffers(texts)
    starts = np.zeros(len(data) + 1, bool)
    for first in range(3, len(data), SPAN):
        span = slice(first, min(first + SPAN, len(data)))
        starts[span] = cuts(data, np.arange(span.start, span.stop))
    starts[offsets] = True
    starts[: offsets[0]] = False
    places = np.flatnonzero(starts).astype(np.int32)
    words = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data)).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), np.searchsorted(places, offsets)


def _byte_of_sign() -> dict[str, int]:
    """How byte-level vocabularies spell bytes: visible Latin-1 signs as they are, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch, each with texts of ``most`` bytes or a single row."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(ends):
        done = ends[first - 1] if first else 0
        stop = max(first + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield batch.slice(first, stop - first)
        first = stop


class ByteVocabulary:
    """A byte-level BPE vocabulary, read by the tokenizers library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        signs = _byte_of_sign()
        entries = sorted((i, t) for t, i in self.library.get_vocab(with_added_tokens=False).items())
        self.token_bytes = [b""] * (entries[-1][0] + 1)
        for i, token in entries:
            self.token_bytes[i] = bytes(signs[c] for c in token) if all(c in signs for c in token) else token.encode()
        self.lengths = np.array([len(t) for t in self.token_bytes])

    def encode_words(self, words: pa.StringArray) -> Ragged:
        """Ids of each word.  Words that can follow each other in a text are encoded in one call."""
        data, offsets = _buffers(words)
        if not len(data):
            return Ragged.of(np.zeros(0, np.int32), np.zeros(len(words), np.int64))
        firsts = offsets[:-1]
        follows = np.zeros(len(words), bool)
        inner = np.flatnonzero((firsts > 2) & (firsts < len(data)))
        follows[inner] = split_pattern_cuts(data, firsts[inner])
        follows[np.diff(firsts // JOINED_BYTES, prepend=-1) > 0] = False
        cuts = np.append(firsts[~follows], offsets[-1]).astype(np.int32)
        joined = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), words.buffers()[2]).to_pylist()
        coded = self.library.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(c.ids, np.int32) for c in coded])
        if b"".join([self.token_bytes[i] for i in ids.tolist()]) != data[offsets[0] :].tobytes():
            raise ValueError("the vocabulary does not give texts back byte for byte")
        token_ends = offsets[0] + np.cumsum(self.lengths[ids])
        return Ragged(ids, np.searchsorted(token_ends, offsets, side="right"))

    def encode(self, texts: pa.StringArray) -> Ragged:
        """Ids of whole texts, as the library would give them, without special tokens."""
        words, places, starts = split_words(texts, split_pattern_cuts)
        return self.encode_words(words).take(places).regroup(starts)


class PieceVocabulary:
    """A sentencepiece BPE vocabulary with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the vocabulary has pieces with a space after a letter")
        byte = re.compile("<0x([0-9A-F]{2})>")
        self.token_bytes = [
            bytes([int(m[1], 16)]) if (m := byte.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces
        ]
        self.lengths = np.array([len(t) for t in self.token_bytes])

    def encode_words(self, words: pa.StringArray) -> tuple[Ragged, np.ndarray]:
        """Ids of each word, all of which start with a space, and whether its tokens give its bytes back."""
        spelled = words.to_pylist()
        lone = [self.library.piece_to_id("▁")]  # the library puts a space before a text, but not before an empty one
        coded = [c or lone for c in self.library.encode([w[1:] for w in spelled], num_threads=1)]
        kept = np.array([b"".join([self.token_bytes[i] for i in c]) == w.encode() for c, w in zip(coded, spelled, strict=True)], bool)
        counts = np.array([len(c) for c in coded], np.int64)
        ids = np.fromiter((i for c in coded for i in c), np.int32, counts.sum())
        return Ragged.of(ids, counts), kept
