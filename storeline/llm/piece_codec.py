"""Exact SentencePiece BPE encoding by backtracking, and the matching decoder.

Byte-pair merging has one result, and it is the only split into pieces in which
every two neighbours stay apart when their joined text is merged again. So the
encoder walks a text by longest vocabulary matches (Aho-Corasick), checks each new
neighbour pair by re-merging it, and steps back to shorter matches where a pair
fails, with a bit field of positions from which no split exists.

The vocabulary must be of the merge type with byte fallback and without a text
normaliser, as its pieces never hold a space after another character: texts can
then be cut before each run of spaces, and frequent words are encoded once.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from storeline.llm.tables import id_and_text

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores, the ids of single bytes and the end id."""

    pieces: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    end_id: int
    texts: list[str | int]  # by id: a piece's text, a byte's value, or "" for control ids


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read the vocabulary of a SentencePiece model file; refuse models whose rules differ."""
    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, texts, byte_ids = {}, [], [0] * 256
    for i in range(sp.vocab_size()):
        piece = sp.id_to_piece(i)
        if sp.is_byte(i):
            value = int(piece[3:5], 16)
            byte_ids[value] = i
            texts.append(value)
        elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
            texts.append("")
        else:
            pieces[piece] = i
            texts.append(piece.replace(SPACE, " "))
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"piece {piece!r} holds a space after another character")
    if not any(byte_ids) or sp.normalize("  Ａ ") != f"{SPACE * 3}Ａ{SPACE}":
        raise ValueError("the model needs byte fallback, a leading space and no text normaliser")
    return Vocabulary(pieces, [sp.get_score(i) for i in range(sp.vocab_size())], byte_ids, sp.eos_id(), texts)


def merge(text: str, vocab: Vocabulary) -> list[str]:
    """Plain byte-pair merging: join the neighbours with the best-scored piece, leftmost first."""
    parts: list[str | None] = list(text)
    left, right = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
    heap: list[tuple[float, int, str]] = []

    def propose(i: int) -> None:
        if i >= 0 and right[i] < len(parts):
            joined = parts[i] + parts[right[i]]
            if joined in vocab.pieces:
                heapq.heappush(heap, (-vocab.scores[vocab.pieces[joined]], i, joined))

    for i in range(len(parts)):
        propose(i)
    while heap:
        _, i, joined = heapq.heappop(heap)
        if parts[i] is None or right[i] >= len(parts) or parts[i] + parts[right[i]] != joined:
            continue
        j = right[i]
        parts[i], parts[j] = joined, None
        right[i] = right[j]
        if right[j] < len(parts):
            left[right[j]] = i
        propose(left[i])
        propose(i)
    return [p for p in parts if p is not None]


class PieceCodec:
    """Encoder and decoder of one vocabulary. ``cache_size`` bounds the words and
    the neighbour pairs remembered; a full cache starts anew."""

    def __init__(self, vocab: Vocabulary, cache_size: int = 500_000):
        self.vocab, self.cache_size = vocab, cache_size
        self.names = {i: p for p, i in vocab.pieces.items()}
        self.matcher = ahocorasick.Automaton()
        # A piece that merging never yields from its own text can't be part of a result.
        for p, i in vocab.pieces.items():
            if len(p) == 1 or merge(p, vocab) == [p]:
                self.matcher.add_word(p, (len(p), i))
        self.matcher.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, tuple[int, str, str]] = {}

    def _compatible(self, a: int, b: int) -> bool:
        """Whether two neighbouring pieces stay apart when their text is merged again."""
        if a < 0 or b < 0:
            return True
        key = a << 32 | b
        ok = self.pairs.get(key)
        if ok is None:
            if len(self.pairs) >= self.cache_size:
                self.pairs.clear()
            left, right = self.names[a], self.names[b]
            ok = self.pairs[key] = merge(left + right, self.vocab) == [left, right]
        return ok

    def _split(self, text: str) -> list[int]:
        """The piece ids of a text; a character without a piece gives -1 minus its code."""
        n = len(text)
        matches: dict[int, list[tuple[int, int]]] = {}  # start: (length, id), short to long
        for end, match in self.matcher.iter(text):
            matches.setdefault(end - match[0] + 1, []).append(match)
        failed = bytearray(n // 8 + 1)
        out: list[int] = []
        trail: list[tuple[int, int]] = []  # per chosen piece: where it starts, how many longer matches were refused
        at, skip, last = 0, 0, -1
        while at < n:
            options = matches.get(at) or [(1, -1 - ord(text[at]))]
            for skip in range(skip, len(options)):
                size, piece = options[-1 - skip]
                end = at + size
                if not failed[end >> 3] >> (end & 7) & 1 and self._compatible(last, piece):
                    out.append(piece)
                    trail.append((at, skip))
                    at, skip, last = end, 0, piece
                    break
            else:  # nothing fits here after the last piece: shorten that one
                failed[at >> 3] |= 1 << (at & 7)
                out.pop()
                at, skip = trail.pop()
                skip, last = skip + 1, out[-1] if out else -1
        return out

    def _ids(self, text: str) -> list[int]:
        found = self._split(text)
        if min(found) >= 0:
            return found
        ids: list[int] = []
        for i in found:
            ids += [i] if i >= 0 else [self.vocab.byte_ids[b] for b in chr(-1 - i).encode()]
        return ids

    def encode(self, text: str) -> list[int]:
        """All ids of a text, the end id last. An empty text has the end id only."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        return [i for w in WORD.findall(marked) for i in self._ids(w)] + [self.vocab.end_id]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space that encoding puts first."""
        text = self._join(ids)
        return text[1:] if text.startswith(" ") else text

    def _join(self, ids: list[int]) -> str:
        out, raw = [], bytearray()
        for i in ids:
            t = self.vocab.texts[i]
            if isinstance(t, int):
                raw.append(t)
                continue
            if raw:
                out.append(raw.decode(errors="replace"))
                raw.clear()
            out.append(t)
        if raw:
            out.append(raw.decode(errors="replace"))
        return "".join(out)

    def word(self, w: str) -> tuple[int, str, str]:
        """For one run of spaces with the characters after it: the number of ids, the
        ids as decimals joined by spaces, and their text. Short words are remembered."""
        got = self.words.get(w)
        if got is None:
            ids = self._ids(w)
            got = (len(ids), " ".join(map(str, ids)), self._join(ids))
            if len(w) <= 40:
                if len(self.words) >= self.cache_size:
                    self.words.clear()
                self.words[w] = got
        return got

    def digest(self, texts: pa.StringArray) -> Iterator[tuple[int, str, str]]:
        """For every text what ``word`` gives for a word, with the end id last and
        without the leading space. Each different word is looked up once."""
        plain = pc.invert(pc.match_substring_regex(texts, f"^$|^ |  | $|{SPACE}"))
        words = pc.split_pattern(texts.filter(plain), " ")
        coded = words.flatten().dictionary_encode()
        found = [self.word(SPACE + w) for w in coded.dictionary.to_pylist()]
        counts = np.array([f[0] for f in found], np.int64)[coded.indices.to_numpy()]
        before = np.concatenate([[0], np.cumsum(counts)])[words.offsets.to_numpy()]
        joined, decoded = (
            pc.binary_join(pa.ListArray.from_arrays(words.offsets, pa.array([f[k] for f in found], pa.string())
                                                    .take(coded.indices)), sep)
            for k, sep in ((1, " "), (2, "")))
        quick = zip(np.diff(before).tolist(), joined, decoded)
        for is_plain, text in zip(plain.to_pylist(), texts):
            if is_plain:
                n, ids, back = next(quick)
                yield n + 1, f"{ids.as_py()} {self.vocab.end_id}", back.as_py()[1:]
            else:
                got = [self.word(w) for w in WORD.findall(SPACE + text.as_py().replace(" ", SPACE))] \
                    if len(text.as_py()) else []
                yield (sum(g[0] for g in got) + 1, " ".join([*(g[1] for g in got), str(self.vocab.end_id)]),
                       "".join(g[2] for g in got)[1:])


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that hold about ``max_bytes`` of text, or one row, each."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal
    ids joined by spaces), ``decoded_sha256`` (of the decoded text) and, unless
    ``with_ids`` is off, ``ids``.

    The driver reads the model file and hands its vocabulary to the tasks, so
    executors need no copy. A NULL text counts as empty and has the end id only;
    repeated rows each keep a result; an empty table gives no rows.
    """
    vocab = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(vocab.value)
        for b in (part for batch in batches for part in slices(batch, "text")):
            counts, ids_sha, text_sha, decimals = [], [], [], []
            for n, joined, decoded in codec.digest(b.column("text")):
                counts.append(n)
                ids_sha.append(hashlib.sha256(joined.encode()).hexdigest())
                text_sha.append(hashlib.sha256(decoded.encode()).hexdigest())
                if with_ids:
                    decimals.append(joined)
            columns = [b.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                       pa.array(text_sha, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                ids = pc.split_pattern(pa.array(decimals, pa.string()), " ")
                columns.append(pa.ListArray.from_arrays(ids.offsets, ids.values.cast(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = id_and_text(docs, id_col, text_col)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, " \
             "decoded_sha256 string" + (", ids array<int>" if with_ids else "")
    return rows.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text of every row's ids as ``doc_id`` and ``text``; NULL ids give an empty text."""
    vocab = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))
    rows = encoded.selectExpr(f"`{id_col}` as doc_id", f"`{ids_col}` as ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(vocab.value)
        for b in batches:
            texts = [codec.decode(ids or []) for ids in b.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")
