"""Rearranges texts for training a model to fill in the middle.

A text is stored as frames: runs of ``frame_chars`` code points, each compressed by itself,
with the number of code points before it. Two cuts drawn from the document's id split it into
prefix, middle and suffix. Only the frames that a cut falls into are decompressed; all others
move as they are. Digests and restored texts are read frame by frame, so apart from the row
that Spark hands over no text is ever whole in memory.

Defined results: NULL texts are empty. An empty text, one that contains a mark, and a share
of the others stay plain. A NULL id is drawn for as an empty one. Repeated rows each keep
their own result, and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.tables import id_and_text, map_rows

FRAMES = "array<struct<start:bigint,chars:bigint,data:binary>>"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass(frozen=True)
class Draws:
    """How documents are drawn: the seed, and in percent how many are rearranged and how many
    of those have the suffix first."""

    seed: int = 1
    rearranged: int = 90
    suffix_first: int = 20


def compress(texts: Iterable[str]) -> list[dict]:
    """One frame for each text that isn't empty, with the code points before it."""
    frames, start = [], 0
    for text in texts:
        if text:
            frames.append({"start": start, "chars": len(text), "data": zstandard.compress(text.encode())})
            start += len(text)
    return frames


def read_frame(frame: dict) -> str:
    return zstandard.decompress(frame["data"]).decode()


def select(frames: list[dict], start: int, end: int) -> Iterator[dict]:
    """The frames of code points ``start`` to ``end``, numbered anew from 0. A frame that lies
    partly outside is cut; the others aren't decompressed."""
    done = 0
    for f in frames:
        a, b = max(start - f["start"], 0), min(end - f["start"], f["chars"])
        if a < b:
            data = f["data"] if b - a == f["chars"] else zstandard.compress(read_frame(f)[a:b].encode())
            yield {"start": done, "chars": b - a, "data": data}
            done += b - a


def join(*parts: str | Iterable[dict]) -> list[dict]:
    """One list of frames from marks and frames."""
    out, start = [], 0
    for part in parts:
        for f in compress([part]) if isinstance(part, str) else part:
            out.append({**f, "start": start})
            start += f["chars"]
    return out


def find(frames: list[dict], mark: str, start: int = 0) -> int:
    """The place of the first ``mark`` from ``start`` on, also across frames; -1 if there is none."""
    tail = ""
    for f in frames:
        if f["start"] + f["chars"] > start:
            text = tail + read_frame(f)
            at = text.find(mark, max(0, start - f["start"] + len(tail)))
            if at >= 0:
                return f["start"] - len(tail) + at
            tail = text[1 - len(mark):] if len(mark) > 1 else ""
    return -1


def sha256(frames: Iterable[dict]) -> str:
    """Digest of the frames' text in UTF-8."""
    state = hashlib.sha256()
    for f in frames:
        state.update(zstandard.decompress(f["data"]))
    return state.hexdigest()


def length(frames: list[dict]) -> int:
    return frames[-1]["start"] + frames[-1]["chars"] if frames else 0


def rearrange(doc_id: object, frames: list[dict], draws: Draws) -> dict:
    """Form, lengths and frames of one document's training text."""
    n = length(frames)
    drawn = hashlib.sha256(f"{draws.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    plain = n == 0 or h3 % 100 >= draws.rearranged or any(find(frames, m) >= 0 for m in (PREFIX, SUFFIX, MIDDLE))
    if plain:
        return {"form": "plain", "prefix_chars": None, "middle_chars": None, "output": frames}
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = select(frames, 0, first), select(frames, first, second), select(frames, second, n)
    if h4 % 100 < draws.suffix_first:
        form, output = "spm", join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, output = "psm", join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return {"form": form, "prefix_chars": first, "middle_chars": second - first, "output": output}


def restore(form: str, output: list[dict]) -> Iterator[dict]:
    """The original text's frames from a training text and its form."""
    n = length(output)
    if form == "plain":
        yield from output
        return
    second, third = find(output, PREFIX if form == "spm" else SUFFIX, 3), find(output, MIDDLE)
    ahead, behind = (3, second), (second + 3, third)
    prefix, suffix = (behind, ahead) if form == "spm" else (ahead, behind)
    for start, end in (prefix, (third + 3, n), suffix):
        yield from select(output, start, end)


def store_frames(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 frame_chars: int = 1 << 16) -> DataFrame:
    """``doc_id`` and ``frames`` of every document."""
    def cut(rows: Iterator[dict]) -> Iterator[dict]:
        for r in rows:
            text = r["text"]
            yield {"doc_id": r["doc_id"],
                   "frames": compress(text[i:i + frame_chars] for i in range(0, len(text), frame_chars))}

    return map_rows(id_and_text(docs, id_col, text_col), cut, f"doc_id {{doc_id}}, frames {FRAMES}")


def fill_in_middle(frames: DataFrame, draws: Draws = Draws()) -> DataFrame:
    """The training text of every stored document as frames in ``output``, with its form
    (``plain``, ``psm`` or ``spm``) and the code points of text, prefix and middle."""
    def move(rows: Iterator[dict]) -> Iterator[dict]:
        for r in rows:
            yield {"doc_id": r["doc_id"], "n": length(r["frames"]), **rearrange(r["doc_id"], r["frames"], draws)}

    return map_rows(frames, move, "doc_id {doc_id}, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
                                  f"output {FRAMES}")


def frame_text(frames: DataFrame, column: str = "output") -> DataFrame:
    """``doc_id`` and the text that its frames in ``column`` hold."""
    def read(rows: Iterator[dict]) -> Iterator[dict]:
        for r in rows:
            yield {"doc_id": r["doc_id"], "text": "".join(map(read_frame, r["frames"]))}

    return map_rows(frames.select("doc_id", F.col(column).alias("frames")), read, "doc_id {doc_id}, text string")


def training_text_digests(filled: DataFrame) -> DataFrame:
    """Digests of every training text and of the original text restored from it."""
    def digest(rows: Iterator[dict]) -> Iterator[dict]:
        for r in rows:
            output = r.pop("output")
            yield {**r, "output_sha256": sha256(output), "restored_sha256": sha256(restore(r["form"], output))}

    return map_rows(filled, digest, "doc_id {doc_id}, n bigint, form string, prefix_chars bigint, "
                                    "middle_chars bigint, output_sha256 string, restored_sha256 string")
