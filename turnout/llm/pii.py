"""Find and redact personal data: plain patterns, and boosted trees over further candidates.

The patterns find e-mail addresses, IP addresses, card and phone numbers.  Looser generators propose
more spans, which may overlap: numbers written in groups, and addresses with the signs spelled out.
Gradient-boosted trees tell from format and context whether a candidate is personal data written
another way.  They learn from confirmed spans rewritten in their own context, against numbers and words
of like shape that are none; candidates above a calibrated threshold are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.text import blocks

KINDS = ("email", "ip", "card", "phone")

#: Candidates the trees are fitted on, at most.
MOST_TRAINING = 20_000
#: Weight of all examples together, however large the corpus.
TRAINING_WEIGHT = 20_000.0
#: Least calibrated probability of an added span.
THRESHOLD = 0.95

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The possessive runs take each digit once, however long the number.
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) of the plain patterns, per kind from the left without overlap."""
    out: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append((0, start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    digits = _NOT_DIGIT.sub
    for run in _DOTTED.finditer(text):
        parts = run[0].split(".")
        if len(parts) >= 4:
            start = run.start()
            for i in range(0, len(parts) - 3, 4):
                size = len(".".join(parts[i:i + 4]))
                if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts[i:i + 4]):
                    out.append((1, start, start + size))
                start += size + 1
    for run in _NUMBER.finditer(text):
        if run.end() - run.start() >= 16 and 16 <= len(number := digits("", run[0])) <= 19 and _luhn(number):
            out.append((2, run.start(), run.end()))
    if "+" in text:
        for run in _PHONE.finditer(text):
            if 8 <= len(digits("", run[0])) <= 15:
                out.append((3, run.start(), run.end()))
    return out


_PROPOSALS = (
    (0, re.compile(r"(?<![\w.])[\w.+-]{1,64}(?: ?[(\[]at[)\]] ?| at |@)[\w-]{1,63}(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[\w-]{1,63}){1,4}")),
    (1, re.compile(r"(?<![\w.])\d{1,3}(?:[.,:]\d{1,3}){3}(?![\w.])")),
    (2, re.compile(r"(?<![\w+])\d{4}(?:[ .-]?\d{4}){2,3}[ .-]?\d{1,4}(?!\w)")),
    (3, re.compile(r"(?<!\w)(?:\+|00)?\(?\d{1,4}\)?(?:[ ./-]?\(?\d{2,4}\)?){2,5}(?!\w)")),
)
# "look at example.com" names a place.
_PLACE = re.compile(r"[^\W\d_]+ at [\w.-]+")
_CUES = re.compile(r"tel|phone|call|fax|mobile|card|visa|ip|host|mail|contact", re.IGNORECASE)
_MAYBE = re.compile(r"\d[\d ().,:/-]{5}|[(\[ ](?:at|dot)[)\] ]|@")
SIGNS = 14


def candidates(text: str) -> list[Span]:
    """Loosely matched spans of each kind; they may overlap."""
    if not _MAYBE.search(text):
        return []
    return [(kind, m.start(), m.end()) for kind, pattern in _PROPOSALS for m in pattern.finditer(text)]


def _holds(kind: int, found: str) -> bool:
    """Whether a candidate keeps the rules of its kind: check digit, parts up to 255, a possible length, more than a word at a host."""
    digits = _NOT_DIGIT.sub("", found)
    if kind == 0:
        return not _PLACE.fullmatch(found)
    if kind == 1:
        return all(p and int(p) <= 255 for p in _NOT_DIGIT.split(found))
    return 13 <= len(digits) <= 19 and _luhn(digits) if kind == 2 else 7 <= len(digits) <= 15


def span_signs(text: str, span: Span) -> list[int]:
    """Format and context of a span as small whole numbers."""
    kind, start, end = span
    found = text[start:end]
    groups = [g for g in _NOT_DIGIT.split(found) if g]
    before, after = text[max(0, start - 1):start], text[end:end + 1]
    return [kind, min(len(found), 31), min(sum(map(len, groups)), 31), min(len(groups), 15), min(len(groups[0]), 15) if groups else 0,
            min(len(groups[-1]), 15) if groups else 0, len(set(_NOT_DIGIT.findall(found)) & set(" .-()/:,")), int(found[0] == "+"),
            int("(" in found), int(bool(_CUES.search(text, max(0, start - 24), start))),
            0 if not before else 1 if before.isspace() else 2 if before.isalnum() else 3,
            0 if not after else 1 if after.isspace() else 2 if after.isalnum() else 3,
            int(_holds(kind, found)), sum(1 << i for i, sign in enumerate(" .-/") if sign in found)]


def rewritten(kind: int, found: str) -> tuple[list[str], list[str]]:
    """Looser ways to write a confirmed span, and things of like shape that are no personal data."""
    if kind == 0:
        name, host = found.split("@")
        word = re.sub(r"[\W\d_]+", "", name) or "look"
        spelled = [name + at + host.replace(".", dot) for at, dot in ((" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."))]
        return spelled + [f"{name} at {host}"] * (name != word), [f"{word} at {host}"]
    digits = _NOT_DIGIT.sub("", found)
    if kind == 1:
        parts = [int(p[-3:]) for p in found.split(".")]
        high = [parts[0] % 200 + 256, *parts[1:]]
        join = lambda sign, numbers: sign.join(map(str, numbers))
        return [join(s, parts) for s in ",:"], [join(s, high) for s in ".,:"] + [join(s, [p % 10 for p in parts]) for s in ",:"]
    if kind == 2:
        wrong = digits[:-1] + str((int(digits[-1]) + 1) % 10)
        fours = lambda number, sign: sign.join(number[i:i + 4] for i in range(0, len(number), 4))
        return [fours(digits, "."), fours(digits, ".").replace(".", " ", 1)], [wrong, *(fours(wrong, s) for s in " -.")]
    groups = [g for g in _NOT_DIGIT.split(found) if g]
    loose = ["00" + found[1:].lstrip()]
    if len(groups) > 1:
        loose += [found[1:].lstrip(), *(s.join(groups) for s in " -./")]
    if len(groups) > 2:
        loose += [*(s.join(groups[1:]) for s in " -."), f"({groups[1]}) {'-'.join(groups[2:])}"]
    d = digits[-8:]
    day, month, year = int(d[:2]) % 28 + 1, int(d[2:4]) % 12 + 1, 1950 + int(d[4:]) % 100
    return loose, [digits, d, f"{year}-{month:02}-{day:02}", *(f"{day:02}{s}{month:02}{s}{year}" for s in "./-"), f"{year}-{year + day}",
                   f"{d[:2]} {d[2:4]} {d[4:6]}", f"{d[:3]} {d[3:6]} {d[5:]}", f"{d[1]}.{d[2:5]}.{d[5:]}", f"{d[:4]}.{d[4:]}"]


@dataclass
class SpanTrees:
    """Additive trees of depth two over the signs; ``base`` and ``scale`` turn their sum into calibrated log-odds."""

    trees: list[tuple]
    base: float
    scale: float

    def total(self, signs: np.ndarray) -> np.ndarray:
        total = np.zeros(len(signs))
        for (f, at), low, high in self.trees:
            for side, (g, cut, a, b) in ((signs[:, f] <= at, low), (signs[:, f] > at, high)):
                total += side * np.where(signs[:, g] <= cut, a, b)
        return total

    def probability(self, signs: np.ndarray) -> np.ndarray:
        """Calibrated chance of personal data."""
        return 1 / (1 + np.exp(-self.base - self.scale * self.total(signs))) if self.trees else np.zeros(len(signs))


def _calibrate(total: np.ndarray, private: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Shift and scale of the log-odds that fit held-out candidates (Platt's method, with his smoothed targets)."""
    n = weight @ private
    want = np.where(private > 0, (n + 1) / (n + 2), 1 / (weight.sum() - n + 2))
    x, at = np.stack([np.ones(len(total)), total]), np.array([0.0, 1.0])
    loss = lambda w: weight @ (np.logaddexp(0, w @ x) - want * (w @ x))
    for _ in range(50):
        p = 1 / (1 + np.exp(-(at @ x)))
        step = np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + 1e-6 * np.eye(2), x @ (weight * (p - want)))
        while loss(at - step) > loss(at) and np.abs(step).max() > 1e-9:
            step = step / 2
        at = at - step
    return float(at[0]), float(at[1])


def _split(signs: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[int, int, float, float, float]:
    """The best cut of one sign: (sign, last value below, value below, value above, gain)."""
    best = (0, 31, slope.sum() / (bend.sum() + 1), 0.0, 0.0)
    whole = slope.sum() ** 2 / (bend.sum() + 1)
    for f in range(signs.shape[1]):
        s, h = (np.cumsum(np.bincount(signs[:, f], weights=w, minlength=32)) for w in (slope, bend))
        gain = s ** 2 / (h + 1) + (s[-1] - s) ** 2 / (h[-1] - h + 1) - whole
        at = int(np.argmax(gain[:-1]))
        if gain[at] > best[4] + 1e-9:
            best = (f, at, s[at] / (h[at] + 1), (s[-1] - s[at]) / (h[-1] - h[at] + 1), float(gain[at]))
    return best


def fit_trees(signs: np.ndarray, private: np.ndarray, count: np.ndarray | None = None, rounds: int = 60, rate: float = 0.3) -> SpanTrees:
    """Boost trees on three quarters of the candidates and calibrate on the rest; no trees without both classes.

    ``count`` tells how often each row occurs.  Only the shares matter, not the size of the corpus.
    """
    count = np.ones(len(private), dtype=np.int64) if count is None else count
    held = (count + np.arange(len(count)) % 4) // 4
    scale = TRAINING_WEIGHT / max(count.sum(), 1)
    weight, held = (count - held) * scale, held * scale
    if not (0 < weight @ private < weight.sum() and held @ private):
        return SpanTrees([], 0.0, 1.0)
    model, total = SpanTrees([], 0.0, 1.0), np.zeros(len(private))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, bend = weight * (private - p), weight * p * (1 - p)
        f, at, *_ = _split(signs, slope, bend)
        leaves = []
        for side in (signs[:, f] <= at, signs[:, f] > at):
            g, cut, a, b, _ = _split(signs[side], slope[side], bend[side])
            leaves.append((g, cut, rate * a, rate * b))
            total[side] += np.where(signs[side, g] <= cut, rate * a, rate * b)
        model.trees.append(((f, at), *leaves))
    model.base, model.scale = _calibrate(total, private, held)
    return model


def _touches(span: Span, others: list[Span]) -> bool:
    return any(span[1] < e and s < span[2] for _, s, e in others)


def examples(text: str) -> list[tuple[list[int], int]]:
    """Signs of candidates that the patterns miss, with 1 for personal data and 0 for none.

    Each confirmed span is rewritten where it stands.  Other candidates count as none if they break the
    rules of their kind or are plain numbers; what the rest are isn't known, so they are left out.
    """
    sure = pattern_spans(text)
    out = [(span_signs(text, c), 0) for c in candidates(text)
           if not _touches(c, sure) and (not _holds(c[0], text[c[1]:c[2]]) or c[0] == 3 and text[c[1]:c[2]].isdecimal())]
    for kind, start, end in sure:
        before, after = text[max(0, start - 25):start], text[end:end + 25]
        for private, forms in zip((1, 0), rewritten(kind, text[start:end])):
            for form in forms:
                made, span = before + form + after, (len(before), len(before) + len(form))
                base = pattern_spans(made)
                # The same place read as another kind is a wrong reading.
                out += [(span_signs(made, c), private * (c[0] == kind)) for c in candidates(made) if c[1:] == span and not _touches(c, base)]
    return out


def train(docs: DataFrame, most: int = MOST_TRAINING) -> SpanTrees:
    """Fit on up to ``most`` distinct examples from the whole corpus, chosen by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [e for text in batch.column("text").to_pylist() if text for e in examples(text)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                                              pa.array([r[1] for r in rows], pa.int32())], names=["signs", "private"])

    found = docs.select("text").mapInArrow(run, "signs array<int>, private int")
    # Equal candidates are counted before any are chosen, so frequent formats keep their weight.
    kinds = (found.groupBy("signs", "private").agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.xxhash64("signs", "private"), "signs", "private").limit(most).toPandas())
    signs = np.array(kinds["signs"].tolist(), dtype=np.int64).reshape(-1, SIGNS)
    return fit_trees(signs, kinds["private"].to_numpy(dtype=np.float64), kinds["n"].to_numpy(dtype=np.int64))


def find_spans(text: str, model: SpanTrees) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans: candidates that touch no other span join from the likeliest on."""
    base = pattern_spans(text)
    every = list(base)
    loose = [c for c in candidates(text) if not _touches(c, base)] if model.trees else []
    if loose:
        chance = model.probability(np.array([span_signs(text, c) for c in loose]))
        for i in np.argsort(-chance, kind="stable").tolist():
            if chance[i] >= THRESHOLD and not _touches(loose[i], every):
                every.append(loose[i])
    return sorted(base), sorted(every)


def redact(text: str, spans: list[Span]) -> str:
    """Put the kind's name in brackets in place of each span; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def scan(docs: DataFrame, model: SpanTrees, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, base, spans) per row, both arrays of struct(kind, start, end) in code points, ordered.

    Null and empty texts have none.  Spans of different kinds may overlap.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        say = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans]
        for batch in batches:
            for rows in blocks(batch, "text"):
                found = [find_spans(t or "", model) for t in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array([say(b) for b, _ in found], kind),
                                                  pa.array([say(a) for _, a in found], kind)], names=["doc_id", "base", "spans"])

    spans = "array<struct<kind:string,start:int,end:int>>"
    return docs.select(F.col(id_col).cast("long").alias("id"), "text").mapInArrow(run, f"doc_id long, base {spans}, spans {spans}")


def redact_documents(docs: DataFrame, model: SpanTrees) -> DataFrame:
    """``docs`` with every found span in column text replaced; null texts and all other columns stay."""

    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(lambda t: t if t is None else redact(t, find_spans(t, model)[1]))

    return docs.withColumn("text", clean("text"))
