"""Fast token ids of whole texts from a tokenizer file, for use inside Spark tasks.

Some tokenizers never join two words across a space or a line break. With them a text is cut
before each of these, every distinct piece is encoded once per worker, and the ids of a whole
column are put together with array operations. Texts for which that could differ (long runs of
white space) and other tokenizers take the plain path; the ids are those of the plain call,
``encode(text, add_special_tokens=False)``, in every case.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_TYPE = np.dtype("<u4")
#: Distinct pieces, and words among them, that a worker remembers before it starts over.
MAX_PIECES, MAX_WORDS = 2_000_000, 500_000
#: Texts are encoded in groups of about so many bytes.
BYTES_AT_ONCE = 8_000_000
PIECES_PER_CALL = 5_000
#: Marks that often follow a word, and the end of the letters that are handled word by word.
MARKS, LATIN_END = ".,;:!?", "\u0250"
CUT = "\0"
#: Texts to encode as a whole. Where white space is kept, all but the last character of a run are
#: one token, so a run of three, or of two at the end, must not be cut.
BLANK = r"[\s\pZ\x0b\x1c-\x1f\x{85}]"
UNSURE = {"keep": rf"\x00|{BLANK}{{3}}|{BLANK}{{2}}$", "drop": r"\x00"}

#: The split rule of tokenizers that drop white space: no token reaches across it.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: How byte-level tokenizers spell each byte: printable characters of Latin-1 as they are, the
#: others in order from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTED]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_OTHERS)}


def _gaps(settings: dict) -> str | None:
    """What the tokenizer does at a space or line break: "keep" it with the next word, "drop" it,
    or None if words can't be told apart there."""
    split, normal = settings.get("pre_tokenizer") or {}, settings.get("normalizer")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"]):
        return None
    if split.get("type") == "ByteLevel":
        plain = not split.get("add_prefix_space") and split.get("use_regex", True)
        return "keep" if plain and not normal else None
    first = (split.get("pretokenizers") or [{}])[0]
    if (first.get("behavior"), first.get("pattern")) == ("Removed", {"Regex": WORD_SPLIT}):
        return "drop" if first.get("invert") else None
    return None


class TokenEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        settings = json.loads(self._tokenizer.to_str())
        self._gaps = _gaps(settings)
        self._model = self._tokenizer.model
        self._forget()

    def _forget(self) -> None:
        """Start over: pieces seen so far, the ids of each, and the ids of words among them."""
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._words: dict[str, bytes] = {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        # The fast call leaves out the character offsets of the tokens.
        coded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(c.ids, dtype=ID_TYPE).tobytes() for c in coded]

    def _learn(self, pieces: pa.Array) -> None:
        """Remember the ids of new pieces."""
        texts, coded, rest = pieces.to_pylist(), [], []
        if len(self._words) > MAX_WORDS:
            self._words.clear()
        for i, piece in enumerate(texts):
            stem = piece.rstrip(MARKS)
            letters = stem.removeprefix(" ")
            marks = piece[len(stem) :]
            if self._gaps == "drop":
                stem = letters = letters.lower()
            if letters.isalpha() and max(letters) < LATIN_END:
                # A word and the marks after it are never joined, so the word's ids hold for
                # every piece that starts with it, and the rules for cutting needn't run.
                for part in (stem, marks):
                    if part not in self._words:
                        self._words[part] = self._one_word(part)
                coded.append(self._words[stem] + self._words[marks])
            else:
                coded.append(None)
                rest.append(i)
        for at in range(0, len(rest), PIECES_PER_CALL):
            some = rest[at : at + PIECES_PER_CALL]
            for i, ids in zip(some, self._plain([texts[i] for i in some])):
                coded[i] = ids
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids = pa.concat_arrays([self._ids, pa.array(coded, pa.binary())])

    def _one_word(self, word: str) -> bytes:
        """The ids of a text that the tokenizer doesn't cut before it looks up its parts."""
        spelled = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [t.id for t in self._model.tokenize(spelled)]).tobytes() if word else b""

    def encode(self, texts: pa.Array | Sequence[str | None]) -> list[bytes]:
        """The ids of each text, in order; a null text has none."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.string())
        return [ids for part in self.encode_parts(texts) for ids in part]

    def encode_parts(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """The ids of each text, in order, a few texts at a time."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for a, b in zip(edges, edges[1:]):
            some = texts.slice(a, b - a)
            yield self._by_piece(some) if self._gaps else self._plain(some.to_pylist())

    def _by_piece(self, texts: pa.Array) -> list[bytes]:
        if len(self._pieces) > MAX_PIECES:
            self._forget()
        marked = texts
        for gap, cut in ((" ", CUT + " "), ("\n", CUT + "\n" + CUT)):
            marked = pc.replace_substring(marked, gap, cut)
        parts = pc.split_pattern(marked, CUT)
        pieces = parts.flatten()
        known = pc.index_in(pieces, value_set=self._pieces)
        if known.null_count:
            new = pieces.filter(known.is_null())
            before, distinct = len(self._pieces), new.unique()
            self._learn(distinct)
            places = pc.add(pc.index_in(new, value_set=distinct), pa.scalar(before, pa.int32()))
            known = pc.replace_with_mask(known, known.is_null(), places)
        coded = self._ids.take(known)
        _, offsets, data = coded.buffers()
        places = np.frombuffer(offsets, np.int32)[parts.offsets.to_numpy() - parts.offsets[0].as_py()]
        data = memoryview(data or b"")
        out = [bytes(data[a:b]) for a, b in zip(places.tolist(), places[1:].tolist())]
        for i in np.flatnonzero(pc.match_substring_regex(texts, UNSURE[self._gaps])).tolist():
            out[i] = self._plain([texts[i].as_py()])[0]
        return out


@lru_cache(maxsize=4)
def encoder(tokenizer_file: str) -> TokenEncoder:
    """One encoder per worker process and tokenizer file."""
    return TokenEncoder(tokenizer_file)
