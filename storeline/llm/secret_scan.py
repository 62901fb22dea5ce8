"""Credentials in texts: fixed patterns, then formats learned from what they find.

The fixed kinds are ``assign`` (a named value such as a password), ``access``
(cloud access keys) and ``hex`` (long hexadecimal runs). Their distinct values are
labelled credentials from which one probabilistic automaton per kind is inferred:
a prefix tree over character classes whose statistically compatible states are
merged. Every other run of the characters that such values have, if it is no shorter than
all of them, is then a candidate. It is reported as ``format`` if an automaton finds it as
likely as its own credentials, and likelier than letter pairs of ordinary words do.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.tables import SPAN_TYPE, id_and_text, map_rows
from storeline.session import materialize

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "format")

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of every match of the fixed patterns."""
    found = [("assign", *m.span(), m.group(1)) for m in ASSIGN.finditer(text) if len(m.group(1)) >= 6]
    found += [("access", *m.span(), m.group()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m.group()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def ordinary_words(text: str, base: list[tuple[str, int, int, str]]) -> set[str]:
    """All tokens of a text that touch none of the base spans."""
    taken, k, found = sorted((s, e) for _, s, e, _ in base), 0, set()
    for m in TOKEN.finditer(text):
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        if k == len(taken) or taken[k][0] >= m.end():
            found.add(m.group().strip("."))
    return found


# Character classes and how many characters each holds; any other character stands for itself.
CLASSES = {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
CLASS_OF = {c: k for k, chars in CLASSES.items() for c in chars}
END = "$"


@dataclass
class State:
    visits: int = 0
    stops: int = 0
    counts: dict[str, int] = field(default_factory=dict)
    next: dict[str, int] = field(default_factory=dict)


@dataclass
class Automaton:
    """A probabilistic automaton and the score its own credentials reach."""

    states: dict[int, State]
    threshold: float = 0.0

    def steps(self, value: str) -> Iterator[tuple[int, str]]:
        """The states that a value passes and the class it takes next; an unknown step stays where it is."""
        at = 0
        for c in value:
            k = CLASS_OF.get(c, c)
            yield at, k
            at = self.states[at].next.get(k, at)
        yield at, END

    def score(self, value: str) -> float:
        """Mean log2 likelihood per character, the end included. A step never seen
        in the labelled values counts as if it had been seen half a time."""
        at, total = 0, 0.0
        for c in value:
            k, state = CLASS_OF.get(c, c), self.states[at]
            total += math.log2(state.counts.get(k, 0.5) / (state.visits + 1) / len(CLASSES.get(k, "-")))
            at = state.next.get(k, at)
        end = self.states[at]
        return (total + math.log2(max(end.stops, 0.5) / (end.visits + 1))) / (len(value) + 1)


def _differ(f1: int, n1: int, f2: int, n2: int, alpha: float) -> bool:
    """Hoeffding test: whether two observed frequencies can't come from one probability."""
    return abs(f1 / n1 - f2 / n2) > math.sqrt(0.5 * math.log(2 / alpha)) * (n1 ** -0.5 + n2 ** -0.5)


def _below(node: int, k: str) -> int:
    """The number of a prefix tree's node below another."""
    return hash((node, ord(k)))


def tree_steps(value: str) -> Iterator[tuple[int, str]]:
    """The nodes of the prefix tree that a value passes and the class it takes next."""
    at = 0
    for c in value:
        k = CLASS_OF.get(c, c)
        yield at, k
        at = _below(at, k)
    yield at, END


def _counted(steps: dict[str, int]) -> State:
    return State(sum(steps.values()), steps.get(END, 0), {k: n for k, n in steps.items() if k != END})


def infer_automaton(tree: dict[int, dict[str, int]], alpha: float = 0.05) -> Automaton:
    """Merge the compatible states of a prefix tree, shallow states first. ``tree`` has the steps
    counted at each node."""
    states, nodes = {0: _counted(tree[0])}, [0]
    for at, node in enumerate(nodes):  # grows on the way
        for k in states[at].counts:
            if _below(node, k) in tree:
                states[at].next[k] = len(nodes)
                states[len(nodes)] = _counted(tree[_below(node, k)])
                nodes.append(_below(node, k))

    def compatible(a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            x, y = (states[i] for i in todo.pop())
            if _differ(x.stops, x.visits, y.stops, y.visits, alpha) or any(
                    _differ(x.counts.get(k, 0), x.visits, y.counts.get(k, 0), y.visits, alpha)
                    for k in {*x.counts, *y.counts}):
                return False
            todo += [(x.next[k], y.next[k]) for k in x.next if k in y.next]
        return True

    def fold(a: int, b: int) -> None:
        """Add the tree below ``b`` to state ``a``."""
        todo = [(a, b)]
        while todo:
            i, j = todo.pop()
            x, y = states[i], states.pop(j)
            x.visits, x.stops = x.visits + y.visits, x.stops + y.stops
            for k, n in y.counts.items():
                x.counts[k] = x.counts.get(k, 0) + n
            for k, below in y.next.items():  # the tree may end above rare steps
                if k in x.next:
                    todo.append((x.next[k], below))
                else:
                    x.next[k] = below

    settled = [0]
    fringe = [(0, k) for k in sorted(states[0].next)]
    while fringe:
        parent, k = fringe.pop(0)
        child = states[parent].next[k]
        if child in settled:
            continue
        for s in settled:
            if compatible(s, child):
                states[parent].next[k] = s
                fold(s, child)
                fringe += [(s, x) for x in sorted(states[s].next)
                           if states[s].next[x] not in settled and (s, x) not in fringe]
                break
        else:
            settled.append(child)
            fringe += [(child, x) for x in sorted(states[child].next)]
    return Automaton(states)


class WordModel:
    """How likely ordinary words make a value, by pairs of neighbouring characters."""

    def __init__(self, pairs: dict[str, int]):
        self.pairs, self.firsts, self.lasts = Counter(), Counter(), Counter()
        for (a, b), n in pairs.items():
            self.pairs[a, b] += n
            self.firsts[a] += n
            self.lasts[b] += n
        self.total = sum(self.lasts.values()) + 7

    def score(self, value: str) -> float:
        """Mean log2 likelihood per character, the end included. Rare pairs lean on how
        common their second character is."""
        return sum(math.log2((self.pairs[a, b] + (self.lasts[b] + 0.1) / self.total) / (self.firsts[a] + 1))
                   for a, b in zip("^" + value, value + "$")) / (len(value) + 1)


@dataclass
class Formats:
    """What is known of credentials: an automaton per kind, ordinary words, and the pattern of candidates."""

    automata: list[Automaton]
    words: WordModel
    candidate: re.Pattern | None

    def judge(self, value: str) -> float:
        """By how much a value looks like a credential rather than not; negative for others."""
        fits = [(a.score(value), a.threshold) for a in self.automata]
        usual = self.words.score(value)
        return max((min(s - least, s - usual) for s, least in fits), default=-1.0)

    def spans(self, text: str, base: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, float]]:
        """(kind, start, end, score) of the base spans and of every candidate that passes and
        touches none of them, by start and then by kind."""
        out, k = [(kind, start, end, 1.0) for kind, start, end, _ in base], 0
        taken = sorted((s, e) for _, s, e, _ in base)
        for m in self.candidate.finditer(text) if self.candidate else ():
            start = m.start() + len(m.group()) - len(m.group().lstrip("."))
            end = start + len(m.group().strip("."))
            while k < len(taken) and taken[k][1] <= start:
                k += 1
            if k == len(taken) or taken[k][0] >= end:
                score = self.judge(text[start:end])
                if score >= 0:
                    out.append(("format", start, end, score))
        return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def _count(values: DataFrame, things: Callable[[str, str], Iterable[tuple[int, str]]]) -> DataFrame:
    """How often ``things`` finds each (node, step) in the values of a kind."""
    def scan(rows: Iterator[dict]) -> Iterator[dict]:
        while some := list(islice(rows, 10_000)):
            found = Counter((r["kind"], *thing) for r in some for thing in things(r["kind"], r["value"]))
            yield from ({"kind": kind, "node": node, "step": step, "n": n} for (kind, node, step), n in found.items())

    return map_rows(values, scan, "kind string, node long, step string, n long", size=5000) \
        .groupBy("kind", "node", "step").agg(F.sum("n").alias("n"))


def _by_node(counts: DataFrame) -> dict[str, dict[int, dict[str, int]]]:
    out: dict[str, dict[int, dict[str, int]]] = {}
    for r in counts.collect():
        out.setdefault(r["kind"], {}).setdefault(r["node"], {})[r["step"]] = r["n"]
    return out


def learn_formats(docs: DataFrame, text_col: str = "text", detail: int = 500) -> Formats:
    """Learn from all different credentials that the fixed patterns find in ``docs`` and from all
    ordinary words that stand in more than one text.

    Spark counts the prefix tree of every kind's values. Its nodes that at least one in ``detail`` values
    passes become the automaton's states, which keeps it small however many values there are. Then all
    values run through it to count its steps and to find the score that all but the strangest
    hundredth of them reach."""
    def scan(rows: Iterator[dict]) -> Iterator[dict]:
        while some := list(islice(rows, 1000)):
            found = Counter()
            for r in some:
                base = base_spans(r["text"])
                found.update({(kind, value) for kind, _, _, value in base})
                found.update(("word", w) for w in ordinary_words(r["text"], base))
            yield from ({"kind": kind, "value": value, "n": n} for (kind, value), n in found.items())

    texts = docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL")
    found = materialize(map_rows(texts, scan, "kind string, value string, n long", size=5000)
                        .groupBy("kind", "value").agg(F.sum("n").alias("n")))
    labelled = found.where("kind != 'word'")
    sizes = {r["kind"]: r for r in labelled.groupBy("kind").agg(
        F.count(F.lit(1)).alias("values"), F.min(F.length("value")).alias("shortest")).collect()}
    if not sizes:
        return Formats([], WordModel({}), None)

    tree = materialize(_count(labelled, lambda kind, value: tree_steps(value)))
    least = reduce(lambda rest, kind: F.when(F.col("kind") == kind, -(-sizes[kind]["values"] // detail)).otherwise(rest),
                   sizes, F.lit(1))
    kept = tree.groupBy("kind", "node").agg(F.sum("n").alias("visits")).where(F.col("visits") >= least)
    trees = _by_node(tree.join(kept, ["kind", "node"], "left_semi"))
    automata = {kind: infer_automaton(trees[kind]) for kind in BASE_KINDS if kind in sizes}
    for kind, steps in _by_node(_count(labelled, lambda kind, value: automata[kind].steps(value))).items():
        for at, counts in steps.items():
            seen = _counted(counts)
            seen.next = automata[kind].states[at].next
            automata[kind].states[at] = seen

    def rate(rows: Iterator[dict]) -> Iterator[dict]:
        yield from ({"kind": r["kind"], "score": automata[r["kind"]].score(r["value"])} for r in rows)

    def lowest(kind: str) -> Column:
        n, score = sizes[kind]["values"], F.when(F.col("kind") == kind, F.col("score"))
        # All but the strangest hundredth of the labelled values must pass, and few values leave more room.
        return (F.percentile_approx(score, (n // 100 + 0.5) / n, 100_000) - F.stddev_pop(score) / math.sqrt(n)).alias(kind)

    thresholds = map_rows(labelled, rate, "kind string, score double", size=5000) \
        .agg(*[lowest(kind) for kind in automata]).first()
    for kind, automaton in automata.items():
        automaton.threshold = thresholds[kind]

    # What stands in one text only may be a credential.
    pairs = _by_node(_count(found.where("kind = 'word' AND n > 1"), lambda kind, word: (
        (0, a + b) for a, b in zip("^" + word, word + END))))
    classes = {k for a in automata.values() for state in a.states.values() for k in state.counts}
    allowed = re.escape("".join(sorted({x for k in classes for x in CLASSES.get(k, k)})))
    return Formats(list(automata.values()), WordModel(pairs["word"][0] if pairs else {}),
                   re.compile(f"[{allowed}]{{{min(r['shortest'] for r in sizes.values())},}}"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 formats: Formats | None = None) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (kind, start, end,
    score) in code points with an exclusive end, by start and then by kind. Without
    ``formats`` they are learned from the documents first.

    A NULL or empty text has no spans; repeated rows each keep their own result; an
    empty table gives none.
    """
    known = formats or learn_formats(docs, text_col)

    def scan(rows: Iterator[dict]) -> Iterator[dict]:
        for r in rows:
            spans = known.spans(r["text"], base_spans(r["text"]))
            yield {"doc_id": r["doc_id"], "spans": [dict(zip(("kind", "start", "end", "score"), s)) for s in spans]}

    return map_rows(id_and_text(docs, id_col, text_col), scan, f"doc_id {{doc_id}}, spans {SPAN_TYPE}")


def redact(text: str, formats: Formats) -> str:
    """The text with every secret replaced by its kind in square brackets."""
    out, done = [], 0
    for kind, start, end, _ in sorted(formats.spans(text, base_spans(text)), key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text_col`` redacted; formats are learned from the
    documents first. Other columns and NULL texts stay as they are."""
    formats = learn_formats(docs, text_col)
    at = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [None if t is None else redact(t, formats) for t in b.column(at).to_pylist()]
            yield b.set_column(at, b.schema.field(at), pa.array(texts, b.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
