"""Align the tokens that two tokenizers make of the same texts.

Both token sequences cover the bytes of a text without gaps.  All tokens of
both are sorted by where they start; a group ends where the next token starts
at or after the furthest end so far, so that a group holds the fewest tokens
that cover the same bytes on both sides.  Tokens of one group are linked.

Neither tokenizer forms a token across the start of a run of spaces or line
feeds, so each distinct piece between such places is aligned once in a batch.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.tables import BYTE_TOKENIZER, PIECE_TOKENIZER, read, saved, tokenizer_path, unused
from switchyard.llm.tokens import byte_alphabet

MAX_PIECES = 200_000  # aligned pieces that a worker remembers: under 100 MB
BATCH_CHARS = 2_000_000  # text aligned at a time; a longer document is a batch of its own
EXPANDED = 4_000_000  # links written out at a time
FREQUENT = 200_000  # id pairs sent to all executors: under 30 MB

LINKS = "array<struct<a:int,b:int,times:long>>"

# How the byte-level tokenizer splits a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
UNSPELT = (np.array([0, 0, 0, 1]).tobytes(), b"", b"")
_DOUBLE = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}][ \n]|\x01"
_CUTS = re.compile(r"(?<=\S)(?=[ \n])").split


class Aligner:
    """Aligns a byte-level vocabulary (A) with a sentencepiece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(path_a, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"] for t in spec["added_tokens"]}  # their strings are plain text
        alphabet = byte_alphabet()
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.space = self.b.piece_to_id("▁")
        if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
            raise ValueError(f"{path_b}: tokens cross the start of a space or line feed")
        bytes_a = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            bytes_a[i] = token
        bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.token_bytes = (bytes_a, bytes_b)
        self.sizes = tuple(np.fromiter(map(len, t), np.int64, len(t)) for t in self.token_bytes)
        self.written = [f"{i}{mark}".encode() for mark in ",|;" for i in range(max(len(bytes_a), len(bytes_b)))]
        self.known: dict[str, tuple[bytes, bytes, bytes]] = {}

    def _ids(self, side: int, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces, and how many each piece has."""
        if side == 0:
            each = list(map(self.a.encode_ordinary, pieces))
        else:
            each = self.b.encode([p[1:] if p[0] == " " else p for p in pieces])  # it puts a space before each
            for i, p in enumerate(pieces):
                if p == " ":
                    each[i] = [self.space]
                elif p[0] != " ":
                    each[i] = each[i][1:]
        return np.fromiter(chain.from_iterable(each), np.int64), np.fromiter(map(len, each), np.int64, len(each))

    def _spelt(self, side: int, ids: np.ndarray, lengths: np.ndarray, pieces: list[bytes]) -> np.ndarray:
        """Whether the tokens of each piece join to its bytes."""
        joined = b"".join(map(self.token_bytes[side].__getitem__, ids.tolist()))
        running = np.concatenate([[0], np.cumsum(self.sizes[side][ids])])
        ends = running[np.cumsum(lengths)].tolist()
        return np.fromiter((joined[s:e] == p for s, e, p in zip([0, *ends], ends, pieces)), bool, len(pieces))

    def align(self, pieces: list[str]) -> list[tuple[bytes, bytes, bytes]]:
        """For each piece: its counts (A tokens, B tokens, groups, 1 if the tokens
        do not spell the piece), the groups as text, and its links."""
        out = [UNSPELT] * len(pieces)
        encoded = [p.encode() for p in pieces]
        ids, lengths = zip(*(self._ids(s, pieces) for s in (0, 1)))
        right = np.logical_and(*(self._spelt(s, ids[s], lengths[s], encoded) for s in (0, 1)))
        good = np.flatnonzero(right)
        if not len(good):
            return out
        ids = [i[np.repeat(right, n)] for i, n in zip(ids, lengths)]
        lengths = [n[good] for n in lengths]
        size = [s[i] for s, i in zip(self.sizes, ids)]
        end = np.concatenate([np.cumsum(s) for s in size])
        start = end - np.concatenate(size)
        side = np.repeat([0, 1], [len(i) for i in ids])

        order = np.lexsort((side, start))
        furthest = np.maximum.accumulate(end[order])
        breaks = np.concatenate([[0], start[order][1:] >= furthest[:-1]])
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(breaks)

        of_group = np.repeat(np.arange(len(good)), lengths[0])[np.unique(group[side == 0], return_index=True)[1]]
        n_groups = np.bincount(of_group, minlength=len(good))
        counts = np.stack([*lengths, n_groups, np.zeros_like(n_groups)], 1).astype(np.int64)

        order = np.lexsort((start, side, group))
        g, s = group[order], side[order]
        last = np.append(g[1:] != g[:-1], True)
        turn = np.append(s[1:] != s[:-1], False) & ~last
        mark = np.where(last, 2, np.where(turn, 1, 0))
        texts = list(map(self.written.__getitem__, (mark * (len(self.written) // 3) + np.concatenate(ids)[order]).tolist()))
        text_end = np.cumsum(lengths[0] + lengths[1]).tolist()

        piece, pair, times = self._links(group, side, ids, of_group)
        links = np.stack([pair, times], 1).astype(np.int64).tobytes()
        link_end = (16 * np.searchsorted(piece, np.arange(len(good)), "right")).tolist()
        t = k = 0
        rows = counts.tobytes()
        for n, (i, text, link) in enumerate(zip(good.tolist(), text_end, link_end)):
            out[i] = (rows[32 * n : 32 * n + 32], b"".join(texts[t:text]), links[k:link])
            t, k = text, link
        return out

    def _links(self, group, side, ids, of_group) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece, id pair and number of links, ascending by piece and pair."""
        n = [len(s) for s in self.sizes]
        (held_a, times_a), (held_b, times_b) = (
            np.unique(group[side == s] * n[s] + ids[s], return_counts=True) for s in (0, 1)
        )
        of_b = np.bincount(held_b // n[1], minlength=len(of_group))
        first_b = np.cumsum(of_b) - of_b
        width = of_b[held_a // n[0]]
        parts = []
        for cut in np.split(np.arange(len(held_a)), np.flatnonzero(np.diff(np.cumsum(width) // EXPANDED)) + 1):
            w = width[cut]
            a = np.repeat(cut, w)
            b = np.repeat(first_b[held_a[cut] // n[0]] - (np.cumsum(w) - w), w) + np.arange(int(w.sum()))
            key = of_group[held_a[a] // n[0]] * (n[0] * n[1]) + held_a[a] % n[0] * n[1] + held_b[b] % n[1]
            parts.append(summed(key, times_a[a] * times_b[b]))
        key, times = summed(*map(np.concatenate, zip(*parts))) if len(parts) > 1 else parts[0]
        return key // (n[0] * n[1]), key % (n[0] * n[1]), times

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        """A space and the text as pieces; a null text has an empty one."""
        texts = pc.fill_null(pc.binary_join_element_wise(pa.scalar(""), texts, " "), "")
        if pc.any(pc.match_substring_regex(texts, _DOUBLE)).as_py():
            return pa.array([_CUTS(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\1 "), "\n", "\1\n")
        return pc.split_pattern(pc.utf8_slice_codeunits(marked, 1), "\1")

    def documents(self, texts: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Of each text its counts and groups, and all links: where each text's end, id pairs, and times."""
        cut = self._cut(texts)
        coded = cut.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        found = [self.known.get(p) if p else (bytes(32), b"", b"") for p in distinct]
        missing = [i for i, x in enumerate(found) if x is None]
        for i, x in zip(missing, self.align([distinct[i] for i in missing]) if missing else []):
            found[i] = x
        room = MAX_PIECES - len(self.known)
        self.known.update((distinct[i], found[i]) for i in missing[: max(room, 0)])

        which = coded.indices.to_numpy(zero_copy_only=False)
        ends = cut.offsets.to_numpy()[1:] - cut.offsets[0].as_py()
        begins = np.concatenate([[0], ends[:-1]])
        counts = np.frombuffer(b"".join(x[0] for x in found), np.int64).reshape(-1, 4)
        running = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(counts[which], 0)])
        totals = running[ends] - running[begins]
        good = (totals[:, 3] == 0) & (pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) > 0)
        written = [x[1] for x in found]
        at = which.tolist()
        groups = [
            b"".join(map(written.__getitem__, at[s:e]))[:-1] if ok else b""
            for s, e, ok in zip(begins.tolist(), ends.tolist(), good)
        ]
        table = np.frombuffer(b"".join(x[2] for x in found), np.int64).reshape(-1, 2)
        n = np.fromiter((len(x[2]) // 16 for x in found), np.int64, len(found))
        first = np.cumsum(n) - n
        text = np.repeat(np.arange(len(texts)), ends - begins)
        which, text = which[good[text]], text[good[text]]
        size = n[which]
        rows = table[np.repeat(first[which] - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))]
        pairs = len(self.sizes[0]) * len(self.sizes[1])
        key, times = summed(np.repeat(text, size) * pairs + rows[:, 0], rows[:, 1])
        return totals[:, :3] * good[:, None], groups, np.searchsorted(key // pairs, np.arange(len(texts)), "right"), key % pairs, times


def summed(key: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sum of each one's times."""
    if not len(key):
        return key, times
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return key[first], np.add.reduceat(times[order], first)


_aligners: dict[tuple[str, str], Aligner] = {}


def align(docs: DataFrame, path_a: str, path_b: str, text: str = "text") -> DataFrame:
    """``docs`` with the alignment of each text's tokens.

    Added are ``n_a``, ``n_b`` and ``n_groups`` (long), ``groups`` (the ids, as
    ``a1,a2|b1;a3|b2,b3``) and ``links``: each linked pair of ids and how many
    pairs of tokens it stands for.  A uses ``path_a``, a byte-level vocabulary,
    on a space and the text; B uses ``path_b``, a sentencepiece model.

    A text that is null or empty, or that the tokens do not spell exactly, has
    no tokens: zeros, '' and no links.  Every row is handled by itself, so
    repeated rows give equal results.  Where ``docs`` has a column of an added
    name, the added one gets underscores."""
    names = [unused(docs, c) for c in ("n_a", "n_b", "n_groups", "groups", "links")]
    kept = docs.columns

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (path_a, path_b)
        if key not in _aligners:
            _aligners[key] = Aligner(path_a, path_b)
        vocabulary = len(_aligners[key].sizes[1])
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_CHARS)) + 1
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                part = batch.slice(start, stop - start)
                if not len(part):
                    continue
                counts, groups, ends, pairs, times = _aligners[key].documents(part[text])
                links = pa.StructArray.from_arrays(
                    [pa.array((pairs // vocabulary).astype(np.int32)), pa.array((pairs % vocabulary).astype(np.int32)), pa.array(times)],
                    ["a", "b", "times"],
                )
                links = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), links)
                added = [*(pa.array(c) for c in counts.T.copy()), pa.array(groups, pa.binary()).cast(pa.string()), links]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*kept, *names])

    schema = docs.select("*", *(F.lit(None).cast(t).alias(c) for c, t in zip(names, ["long"] * 3 + ["string", LINKS]))).schema
    return docs.mapInArrow(aligned, schema)


def count_pairs(links: DataFrame) -> DataFrame:
    """How many rows hold each pair of ids ``a`` and ``b`` (``n_docs``), and whether
    no other B id is linked with the A id in more rows (``best``).

    ``links`` has one row for each document and pair."""
    counts = saved(links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_docs")), "pairs")
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))  # as many rows as A has ids
    return counts.join(F.broadcast(most), "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def link_statistics(aligned: DataFrame, row: str, links: str = "links") -> DataFrame:
    """Per ``row``: ``n_links``, ``n_best`` (links to a best partner of their A id) and
    ``count_sum`` (the documents that hold the pair, summed over links).

    ``row`` is a column that identifies a row of ``aligned``; rows without links are
    left out.  Pairs found in the most documents are sent to all executors, at most
    ``FREQUENT`` of them; the others are joined by pair.  None of these others has
    more than a ``FREQUENT``-th of all links, twice over, so no task gets too many."""
    each = aligned.select(row, F.explode(links).alias("_link")).select(row, "_link.*")
    counts = saved(count_pairs(each), "pairs")
    power = F.floor(F.log2("n_docs")).cast("int")
    sizes = dict(counts.groupBy(power.alias("power")).count().collect())  # at most 63 rows
    least, room = 64, FREQUENT
    while least > 0 and sizes.get(least - 1, 0) <= room:
        least -= 1
        room -= sizes.get(least, 0)
    frequent = F.broadcast(counts.where(power >= least))
    rare = counts.where(power < least)
    sums = [
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
    ]
    found = each.join(frequent, ["a", "b"]).groupBy(row).agg(*sums)
    if least:
        found = found.union(each.join(frequent, ["a", "b"], "left_anti").join(rare, ["a", "b"]).groupBy(row).agg(*sums))
    return found.groupBy(row).agg(*(F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment counts and a digest of the groups, for every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align(docs, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "links",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )
    aligned = saved(aligned, "aligned")
    zero = {"n_links": 0, "n_best": 0, "count_sum": 0}
    return (
        aligned.join(link_statistics(aligned, "row"), "row", "left")
        .na.fill(zero)
        .select("doc_id", "n_a", "n_b", "n_groups", *zero, "groups_sha256")
    )
