"""Formats learned from named credentials find bare ones. All credentials here are made up."""

from __future__ import annotations

import random
import string

import pytest

from storeline.llm.secret_scan import base_spans, find_secrets, learn_formats, ordinary_words, redact_secrets

WORDS = """the committee has approved several documents concerning regional transport between neighbouring cities
because passengers requested better connections during winter evenings and comfortable waiting rooms
international observers described parliament's decision as important although newspapers remained sceptical""".split()


def secrets_of(rng, chars, size, count):
    return ["".join(rng.choices(chars, k=size)) for _ in range(count)]


@pytest.mark.parametrize("chars, size, labelled", [
    (string.ascii_lowercase + string.digits, 12, 60), (string.ascii_lowercase + string.digits, 12, 5),
    (string.ascii_letters + "." + string.digits, 24, 30), (string.ascii_letters + string.digits, 32, 1),
    (string.ascii_lowercase, 16, 60)])
def test_bare_credentials_are_found(spark, chars, size, labelled):
    rng = random.Random(size * labelled)
    values = [v.strip(".") for v in secrets_of(rng, chars, size, labelled)]
    text = lambda: " ".join(rng.choices(WORDS, k=40))
    named = [f"{text()} password: {v} {text()}" for v in values]
    bare = [f"{text()} {v}. {text()}" for v in values]
    plain = [text() for _ in range(200)] + ["the password: required by the token: authentication service"]
    docs = spark.createDataFrame(list(enumerate(named + bare + plain)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in find_secrets(docs).collect()}
    found = [[s.kind for s in spans[i]] for i in range(len(spans))]
    assert found[:labelled] == [["assign"]] * labelled
    assert found[labelled:2 * labelled].count(["format"]) >= 0.98 * labelled
    assert sum(map(len, found[2 * labelled:-1])) <= 2
    redacted = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert sum(v in redacted[labelled + i] for i, v in enumerate(values)) <= 0.02 * labelled


def test_every_credential_counts(spark):
    # Made-up credentials: 3,000 of one form and 40 of another, of which a part of them all would hold few.
    rng = random.Random(5)
    many, rare = secrets_of(rng, string.digits, 20, 3000), ["Q-" + v for v in secrets_of(rng, string.ascii_uppercase, 30, 40)]
    docs = spark.createDataFrame([(f"{rng.choice(WORDS)} token={v}",) for v in many + rare], "text string")
    automaton, = learn_formats(docs).automata
    assert automaton.states[0].counts["A"] >= 40
    assert sum(s.stops for s in automaton.states.values()) == 3040


def test_rare_steps_at_the_end_of_the_tree(spark):
    # Made-up credentials that share so few beginnings that the tree ends far above their last characters.
    values = secrets_of(random.Random(7), "0123456789abcdef", 32, 400)
    docs = spark.createDataFrame([(f"token={v}",) for v in values], "text string")
    for detail in (3, 10, 50):
        formats = learn_formats(docs, detail=detail)
        assert sum(s.stops for s in formats.automata[0].states.values()) == 400
        assert sum(formats.automata[0].score(v) >= formats.automata[0].threshold for v in values) >= 392


def test_ordinary_words_are_all_words_outside_credentials():
    text = "regional newspapers password: observers described. " + "parliament's " * 30 + "transport"  # made up
    assert ordinary_words(text, base_spans(text)) == {"regional", "newspapers", "described", "parliament", "transport"}
