"""Token ids of whole texts, exactly as the tokenizers library gives them.

Neither tokenizer family read here forms a token across the start of a run of
white space, so texts are cut there and each distinct piece of a batch is
encoded once.  Frequent pieces are remembered.  New ones are merged together
as rows of one array, which is several times faster than one call for each.
Pieces with special tokens, or with characters on which case or normal forms
could differ between libraries, go to the tokenizers library itself.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_PIECES = 400_000  # pieces remembered by a worker: under 100 MB
BATCH_CHARS = 3_000_000  # text encoded at a time; a longer document is a batch of its own
LONG_WORD = 64  # bytes; longer words are left to the tokenizers library

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_TWO_SPACES = r"[\t-\r\x{85}\p{Z}]{2}|\x01"
# One lower case everywhere, and always in normal form C.
_PLAIN = re.compile(r"[\x02-\u012f\u0131-\u024f\u2010-\u2027]*").fullmatch
_NONE = np.int32(2**31 - 1)


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = sorted(set(range(256)) - set(kept))
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(moved)}


class PairTable:
    """Looks up the token that two neighbours merge into, for many pairs at once."""

    SIZE = 1 << 20

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        self.levels = []
        for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93):
            factor = np.uint64(factor)
            slot = (keys * factor) >> np.uint64(44)
            held, value = np.full(self.SIZE, 2**64 - 1, np.uint64), np.full(self.SIZE, _NONE)
            held[slot], value[slot] = keys, merged
            self.levels.append((factor, held, value))
            rest = held[slot] != keys
            keys, merged = keys[rest], merged[rest]
            if not len(keys):
                return
        raise ValueError("the merges do not fit the table")

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        out = np.full(keys.shape, _NONE)
        for factor, held, value in self.levels:
            slot = (keys * factor) >> np.uint64(44)
            out = np.where(held[slot] == keys, value[slot], out)
        return out


class TextEncoder:
    """Encodes texts, and decodes ids, with one vocabulary file."""

    def __init__(self, path: str, max_pieces: int = MAX_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        import regex
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        self.exact.no_truncation()
        self.exact.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary, self.end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        columns = ([vocabulary[a] for a, _ in pairs], [vocabulary[b] for _, b in pairs], [vocabulary[a + b] for a, b in pairs])
        self.merged = PairTable(*(np.array(c, np.int32) for c in columns))
        if any(np.diff(columns[2]) <= 0):
            raise ValueError(f"{path}: merges are not in the order of their ids")

        alphabet = byte_alphabet()
        self.inside, self.last = np.zeros(256, np.int32), np.zeros(256, np.int32)
        for char, byte in alphabet.items():
            self.inside[byte], self.last[byte] = vocabulary[char], vocabulary[char + self.end]
        if self.end:
            pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        else:
            pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.words = regex.compile(pattern).findall
        self.pieces = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall
        self.token_bytes = {i: bytes(alphabet[c] for c in t) for t, i in vocabulary.items() if not self.end}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.max_pieces = max_pieces
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Position and ids of each text, in order; a null text has no ids."""
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // BATCH_CHARS
        bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for start, stop in zip(bounds, bounds[1:]):
            if stop > start:
                ids, ends = self._encode_batch(texts.slice(start, stop - start))
                begin = 0
                for i, end in enumerate(ends.tolist()):
                    yield start + i, ids[begin:end]
                    begin = end
        pa.default_memory_pool().release_unused()  # else a worker keeps what a large batch once took

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        """Texts as lists of pieces, each from one start of white space to the next."""
        texts = pc.fill_null(texts, "")
        if self.end:
            return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        if pc.any(pc.match_substring_regex(texts, _TWO_SPACES)).as_py():
            return pa.array([self.pieces(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\1 "), "\n", "\1\n")
        return pc.split_pattern(marked, "\1")

    def _encode_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's ids end."""
        cut = self._cut(texts)
        coded = cut.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        found = list(map(self.known.get, distinct))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            new = self._encode_new([distinct[i] for i in missing])
            for i, ids in zip(missing, new):
                found[i] = ids
            room = self.max_pieces - len(self.known)
            self.known.update((distinct[i], found[i]) for i in missing[: max(room, 0)])
        table = np.frombuffer(b"".join(found), "<u4")
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        first = np.cumsum(lengths) - lengths
        which = coded.indices.to_numpy(zero_copy_only=False)
        size = lengths[which]
        end = np.cumsum(size)
        total = int(end[-1]) if len(end) else 0
        ids = table[np.repeat(first[which] - (end - size), size) + np.arange(total)]
        offsets = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        return ids, np.concatenate([[0], end])[offsets[1:]]

    def _encode_new(self, pieces: Sequence[str]) -> list[bytes]:
        """Packed ids of pieces that start where the tokenizer always cuts."""
        found: list[bytes] = [b""] * len(pieces)
        words: list[str] = []
        owner: list[int] = []
        for i, piece in enumerate(pieces):
            parts = None
            if _PLAIN(piece) and "<|" not in piece:
                text = piece.lower() if self.end else piece
                body = text if self.end else text[1:] if text[:1] == " " else text
                if body.isalpha():
                    parts = [text]
                elif body[:-1].isalpha() and body[-1] in ".,":
                    parts = [text[:-1], text[-1]]
                else:
                    parts = self.words(text)
                if any(len(p) > LONG_WORD // 2 for p in parts):
                    parts = None
            if parts is None:
                ids = self.exact.encode(piece, add_special_tokens=False).ids
                found[i] = np.array(ids, "<u4").tobytes()
            else:
                words += parts
                owner += [i] * len(parts)
        if words:
            ids, lengths = self._merge([w.encode() for w in words])
            of_piece = np.bincount(np.array(owner), weights=lengths, minlength=len(pieces)).astype(np.int64)
            packed, start = ids.astype("<u4").tobytes(), 0
            for i, n in enumerate((4 * of_piece).tolist()):
                if n:
                    found[i] = packed[start : start + n]
                    start += n
        return found

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Byte pair merges of many words at once: all ids in order, and each word's number of ids.

        In every step, each row merges its pair of lowest rank, the leftmost
        of equals, until no row has a pair that merges.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(sizes) - sizes
        result = np.zeros((len(words), int(sizes.max())), np.int32)
        lengths = sizes.copy()
        order = np.argsort(sizes, kind="stable")
        for rows in np.array_split(order, 1 + len(order) // 20_000):
            width, n = int(sizes[rows].max()), sizes[rows]
            column = np.arange(width)
            inside = column < n[:, None]
            text = flat[np.minimum(starts[rows][:, None] + column, len(flat) - 1)]
            ids = np.where(column == n[:, None] - 1, self.last[text], self.inside[text])
            ranks = np.full(ids.shape, _NONE)
            if width > 1:
                ranks[:, :-1] = np.where(inside[:, 1:], self.merged(ids[:, :-1], ids[:, 1:]), _NONE)
            while len(rows):
                at = ranks.argmin(1)
                each = np.arange(len(rows))
                best = ranks[each, at]
                done = best == _NONE
                if done.any():
                    result[rows[done], : ids.shape[1]] = ids[done]
                    lengths[rows[done]] = n[done]
                    go = ~done
                    rows, ids, ranks, n, at, best = rows[go], ids[go], ranks[go], n[go], at[go], best[go]
                    if not len(rows):
                        break
                    width = int(n.max())
                    ids, ranks, each = ids[:, :width], ranks[:, :width], np.arange(len(rows))
                ids[each, at] = best
                ids = np.where(column[: width - 1] > at[:, None], ids[:, 1:], ids[:, :-1])
                ranks = np.where(column[: width - 1] > at[:, None], ranks[:, 1:], ranks[:, :-1])
                n, width = n - 1, width - 1
                before, after = np.maximum(at - 1, 0), np.minimum(at + 1, width - 1)
                ranks[each, at] = np.where(at + 1 < n, self.merged(best, ids[each, after]), _NONE)
                left = self.merged(ids[each, before], best)
                ranks[each, before] = np.where(at > 0, left, ranks[each, before])
        return result[np.arange(result.shape[1]) < lengths[:, None]], lengths

    def encode_text(self, text: str) -> np.ndarray:
        return next(self.encode(pa.array([text], pa.string())))[1]

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of byte-level ids, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for this vocabulary file, loaded once."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
