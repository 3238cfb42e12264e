"""Personal data: exact patterns, and a semi-Markov conditional random field for what they miss.

The patterns (e-mail, IP address, card, phone) are certain and always kept.
The random field scores whole candidate spans, of up to ``MAX_ATOMS`` atoms,
in the stretches of text that hold a digit or an @.  Dynamic programming picks
boundaries and kinds together.  It is trained on what the patterns find in a
bounded sample of documents, partly rewritten without the marks the patterns
rely on, so that it also knows a phone number without its plus sign.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.frames import hash_share, map_rows

KINDS = ["email", "ip", "card", "phone"]
MAX_ATOMS = 16
#: Documents the random field is trained on, drawn by a hash of doc_id.
TRAINING_DOCS = 3000
#: How much likelier a span must be than plain text (as a log-odds) to be added.
MARGIN = 4.0

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can't start inside a run of digits unless it also starts with that run.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
SEED = re.compile(r"[0-9@]+")
ATOM = re.compile(r"[0-9]+|[A-Za-z]+|[^\W\d_]+|\s+|.", re.DOTALL)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """E-mail addresses, found from each @ outwards."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
            free = domain.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything the patterns find, in order."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        for m in ADDRESS.finditer(text):
            if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() < 40 else ""
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found.append((m.start(), 3, m.end()))
    return sorted(found)


def stretches(text: str) -> list[tuple[int, int]]:
    """Runs of words with a digit or an @, with a word of context cut at 64 characters."""
    found: list[list[int]] = []
    for m in SEED.finditer(text):
        start, end = m.span()
        if found and end <= found[-1][1]:
            continue
        near = text[max(0, start - 64):start]
        start -= len(near) - len(near.rstrip("(+")) if near[-1:] in "(+" and near else 0
        word = re.search(r"\S*\Z", text[max(0, start - 64):start])
        start -= len(word[0])
        end += len(re.match(r"\S*", text[end:end + 64])[0])
        if found and start <= found[-1][1] + 1:
            found[-1][1] = max(end, found[-1][1])
        else:
            found.append([start, end])
    return [(a, b) for a, b in found]


@lru_cache(maxsize=200_000)
def span_features(span: str, left: str, right: str) -> tuple[str, ...]:
    """What is known of a whole candidate span and the characters beside it."""
    shape = re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 20)) + "d", re.sub(r"[A-Za-z]+", "a", span))
    digits = re.sub(r"[^0-9]", "", span)
    groups = re.findall(r"[0-9]+", span)
    seps = "".join(sorted(set(re.sub(r"[A-Za-z0-9]", "", span))))
    letters = any(c.isalpha() for c in span)
    features = [f"digits={min(len(digits), 21)},{letters}", f"groups={min(len(groups), 8)}", f"seps={seps}",
                f"beside={left.isalnum()},{right.isalnum()}", f"ends={span[0].isalnum()},{span[-1].isalnum()}"]
    if len(shape) < 24 and not letters:
        features.append(f"shape={shape}")
    if "@" in span:
        name, _, host = span.rpartition("@")
        features.append(f"host={bool(DOMAIN.fullmatch(host))},{bool(name)},{'@' in name}")
    if 14 <= len(digits) <= 19 and not letters:
        features.append(f"check={luhn(digits)}")
    if len(groups) == 4 and seps == ".":
        features.append(f"octets={all(len(g) < 4 and int(g) < 256 for g in groups)}")
    return tuple(features)


def plausible(span: str) -> bool:
    return (span[0].isalnum() or span[0] in "+(") and span[-1].isalnum() and (
        "@" in span or sum(c.isdigit() for c in span) >= 4)


class SpanModel:
    """Weights per kind and feature of whole spans; text outside spans weighs nothing."""

    def __init__(self):
        self.weights = [defaultdict(float) for _ in KINDS]

    def candidates(self, text: str):
        """Atom boundaries, and (first atom, last atom + 1, features) of each candidate."""
        cuts = [0, *(m.end() for m in ATOM.finditer(text))]
        spans = []
        for i in range(len(cuts) - 1):
            for j in range(i + 1, min(i + MAX_ATOMS, len(cuts) - 1) + 1):
                span = text[cuts[i]:cuts[j]]
                if len(span) <= 120 and plausible(span):
                    spans.append((i, j, span_features(span, text[cuts[i] - 1:cuts[i]],
                                                      text[cuts[j]:cuts[j] + 1])))
        return cuts, spans

    def scores(self, spans) -> np.ndarray:
        return np.array([[sum(w.get(f, 0.0) for f in fs) for w in self.weights] for _, _, fs in spans])

    def best(self, text: str, margin: float = MARGIN) -> list[tuple[int, int, int]]:
        """The (start, kind, end) of the likeliest segmentation of a stretch."""
        cuts, spans = self.candidates(text)
        if not spans:
            return []
        scores = self.scores(spans) - margin
        ending = defaultdict(list)
        for (i, j, _), s in zip(spans, scores):
            k = int(s.argmax())
            if s[k] > 0:
                ending[j].append((i, k, float(s[k])))
        value, back = [0.0] * len(cuts), [None] * len(cuts)
        for j in range(1, len(cuts)):
            value[j] = value[j - 1]
            for i, k, s in ending.get(j, ()):
                if value[i] + s > value[j]:
                    value[j], back[j] = value[i] + s, (i, k)
        found, j = [], len(cuts) - 1
        while j > 0:
            if back[j]:
                i, k = back[j]
                found.append((cuts[i], k, cuts[j]))
                j = i
            else:
                j -= 1
        return found[::-1]

    def chances(self, cuts, spans) -> np.ndarray:
        """Probability of each candidate and kind, over all segmentations."""
        weight = np.exp(np.clip(self.scores(spans), -30, 30))
        ahead, behind = np.zeros(len(cuts)), np.zeros(len(cuts))
        ahead[0] = behind[-1] = 1
        ends, starts = defaultdict(list), defaultdict(list)
        for n, (i, j, _) in enumerate(spans):
            ends[j].append((i, n))
            starts[i].append((j, n))
        total = weight.sum(1)
        for j in range(1, len(cuts)):
            ahead[j] = ahead[j - 1] + sum(ahead[i] * total[n] for i, n in ends[j])
        for i in range(len(cuts) - 2, -1, -1):
            behind[i] = behind[i + 1] + sum(behind[j] * total[n] for j, n in starts[i])
        outside = np.array([ahead[i] * behind[j] for i, j, _ in spans])
        return weight * outside[:, None] / ahead[-1]

    def learn(self, examples: list[tuple[str, set[tuple[int, int, int]]]], rounds: int = 4,
              rate: float = 0.5, shrink: float = 1e-3) -> None:
        """Raise the likelihood of the given spans by gradient steps, one stretch at a time."""
        ready = [(*self.candidates(text), spans) for text, spans in examples]
        for step in range(rounds):
            for cuts, spans, truth in ready:
                if not spans:
                    continue
                wanted = np.array([[(cuts[i], k, cuts[j]) in truth for k in range(len(KINDS))]
                                   for i, j, _ in spans], float)
                change = rate / (1 + step) * (wanted - self.chances(cuts, spans))
                for n, k in zip(*np.nonzero(np.abs(change) > 1e-3)):
                    w = self.weights[k]
                    for f in spans[n][2]:
                        w[f] += change[n, k] - shrink * w[f]


def examples_of(text: str) -> list[tuple[str, set[tuple[int, int, int]]]]:
    """Stretches with their known spans; phones once more without the plus sign and country."""
    known, out = pattern_spans(text), []
    for a, b in stretches(text):
        if b - a > 400:
            continue
        inside, last = set(), a
        for s, k, e in known:
            if s >= last and e <= b:
                inside.add((s - a, k, e - a))
                last = e
        out.append((text[a:b], inside))
        for s, k, e in inside:
            if k == 3:
                local = re.sub(r"^\+[0-9]+[ .-]?", "", text[a + s:a + e])
                if sum(c.isdigit() for c in local) >= 9:
                    out.append((local, {(0, 3, len(local))}))
    return out


#: Bound on the different stretches of text that the model learns from, per sampled document.
STRETCHES_PER_DOC = 20


def train_span_model(docs: DataFrame, sample_docs: int = TRAINING_DOCS) -> SpanModel:
    """Train on about ``sample_docs`` documents that hold a digit or an @.

    At most ``STRETCHES_PER_DOC`` different stretches per sampled document are
    used, drawn by hash, so that every kind keeps its share.
    """
    docs = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    count = docs.count()
    share = sample_docs / max(count, 1)
    rows = map_rows(docs.where(hash_share("doc_id", F.lit("spans")) < share), ["text"], {"found": "string"},
                    lambda texts: [["\x00".join(t[a:b] for a, b in stretches(t) if b - a <= 400)
                                    for t in texts]], ["doc_id"])
    model = SpanModel()
    texts = {s for r in rows.collect() for s in r.found.split("\x00") if s}
    drawn = sorted(texts, key=lambda t: crc32(t.encode()))[:STRETCHES_PER_DOC * sample_docs]
    model.learn([e for t in drawn for e in examples_of(t)])
    model.weights = [dict(w) for w in model.weights]
    return model


def all_spans(text: str, model: SpanModel) -> tuple[list, list]:
    """The patterns' spans, and those together with what the model adds beside them."""
    base = pattern_spans(text)
    added = []
    for a, b in stretches(text):
        taken = [(s, e) for s, _, e in base if s < b and e > a]
        for s, k, e in model.best(text[a:b]):
            if all(a + e <= x or a + s >= y for x, y in taken):
                added.append((a + s, k, a + e))
    return base, sorted(base + added)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_personal_data(docs: DataFrame, model: SpanModel, keep: list[str] | None = None) -> DataFrame:
    """Add counts of the patterns' spans per kind, ``base_spans`` and ``spans`` (with the model's).

    Spans are written kind:start:end in code points, the end exclusive,
    sorted by start and kind and joined by commas.  A null text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        found = [all_spans(t or "", shared.value) for t in texts]
        counts = [[sum(s[1] == k for s in base) for base, _ in found] for k in range(len(KINDS))]
        return [*counts, [written(base) for base, _ in found], [written(every) for _, every in found]]

    fields = {**{f"n_{k}": "long" for k in KINDS}, "base_spans": "string", "spans": "string"}
    return map_rows(docs, ["text"], fields, compute, keep)


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span (joined where they overlap) replaced by its kind in brackets."""
    out, last = [], 0
    for start, kind, end in spans:
        if start >= last:
            out += [text[last:start], f"[{KINDS[kind].upper()}]"]
        last = max(last, end)
    return "".join([*out, text[last:]])


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace personal data in ``text``; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        return [[None if t is None else redacted(t, all_spans(t, shared.value)[1]) for t in texts]]

    return map_rows(docs, ["text"], {"text": "string"}, compute).select(*docs.columns)
