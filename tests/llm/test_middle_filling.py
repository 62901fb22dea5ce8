"""Training texts for filling in the middle against the same cuts on whole strings."""

from __future__ import annotations

import hashlib
import random

import pytest

from storeline.llm.middle_filling import Draws, fill_in_middle, frame_text, store_frames, training_text_digests
from tests.llm.conftest import TEXTS


def whole(doc_id, text, draws):
    """Form and training text, worked out on the whole string."""
    text = text or ""
    digest = hashlib.sha256(f"{draws.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= draws.rearranged:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if h[3] % 100 < draws.suffix_first:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("frame_chars", [7, 1 << 16])
def test_training_texts_equal_whole_strings(spark, frame_chars):
    rng = random.Random(4)
    texts = [t for t in TEXTS if len(t or "") < 6000]
    # Made-up texts full of pieces of marks, some of them whole.
    texts += ["".join(rng.choices(["<", "P", "S", "M", ">", "<<S", "é", "😀"], k=rng.randrange(40))) for _ in range(150)]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    draws = Draws(seed=5, suffix_first=50)
    filled = fill_in_middle(store_frames(
        spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, frames string"),
        frame_chars=frame_chars), draws)
    got = sorted(map(tuple, training_text_digests(filled).collect()), key=str)
    want = []
    for i, text in rows:
        form, a, b, output = whole(i, text, draws)
        want.append((i, len(text or ""), form, a, b, *(hashlib.sha256(t.encode()).hexdigest() for t in (output, text or ""))))
    assert got == sorted(want, key=str)
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    assert sorted(map(tuple, frame_text(filled).collect()), key=str) == \
        sorted(((i, whole(i, t, draws)[3]) for i, t in rows), key=str)


def test_no_documents(no_docs):
    assert training_text_digests(fill_in_middle(store_frames(no_docs))).collect() == []
