"""Find passwords, keys and tokens in texts: plain patterns, and a conditional random field over the words.

The patterns find assigned values, access key ids and long hexadecimal numbers.  The field tags every other word as
beginning, inside or outside of a secret from its shape, the words and signs beside it, and features of the whole
text, and Viterbi's algorithm picks the best tags.  It learns from the patterns' finds, rewritten in their own
context in ways the patterns miss, against plain text and words of like shape that are no secrets.

Most words score so low that no best path can have them in a secret.  They cut a text into short chains, which are
tagged one by one with the same result as the text in one piece.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.text import LOWER, blocks, split_words, text_bytes

KINDS = ("assign", "access", "hex")

#: Distinct chains the field is fitted on, at most: half of them rewritten finds, half stretches of plain text.
MOST_TRAINING = 20_000
#: Distinct texts that the stretches of plain text are taken from, at most, and words in a stretch.
PLAIN_TEXTS, STRETCH = 5_000, 8

_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, kind, end) of the plain patterns, ordered; per kind from the left without overlap."""
    found = []
    if "=" in text or ":" in text:
        found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


def _bytes(chars: str, beyond: bool = False) -> np.ndarray:
    """Marks the bytes of ``chars``, and with ``beyond`` those of all characters beyond ASCII."""
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode())] = True
    table[128:] = beyond
    return table


def _signs(groups: tuple[str, ...]) -> np.ndarray:
    """Number of the group each byte is in, from 1; 0 for none."""
    return sum((i * _bytes(g) for i, g in enumerate(groups, 1)), np.zeros(256, dtype=np.int64))


_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ALNUM = _DIGITS + _UPPER + _LOWER
# Words are runs of these; signs at their end but "=" don't belong to them.
_WORD, _LAST, _SOLID = _bytes(_ALNUM + "+/_.=-", True), _bytes(_ALNUM + "=", True), _bytes(_ALNUM, True)
_STRONG = rb"passw|passphrase|pwd|secret|token|bearer|credential|login"
_CUES = re.compile(rb"(%s)|key|auth" % _STRONG)
_REACH = 24
# Characters kept on both sides of a rewritten secret, and bytes of text whose words are scored at once.
_BESIDE, _BLOCK = 30, 1 << 19

_LENGTHS, _SHARES, _CHANGES, _VOWELS = (4, 6, 8, 12, 16, 20, 24, 32, 48), (0.001, 0.15, 0.35, 0.6, 0.999), (1, 2, 4, 8), (0.1, 0.2, 0.3)
_BEFORE, _AFTER, _DENSE = ("=:", "\"'`", "@/+#%&"), ("\"'`", "@/#%&:"), (0.02, 0.1, 0.3)
_GROUPS = (len(_LENGTHS) + 1, len(_SHARES) + 1, len(_CHANGES) + 1, len(_VOWELS) + 1, len(_BEFORE) + 1, len(_AFTER) + 1, len(_DENSE) + 1,
           4, 2, 2, 2, 2, 2, 2, 2, 2, 3, 2)
FEATURES = sum(_GROUPS) + 1
_OFFSETS = np.cumsum([0, *_GROUPS[:-1]])
_DIGIT_SHARE, _DENSITY, _CUE = 1, 6, 16


@dataclass
class TextWords:
    """Words of many texts: places in code points, and one choice out of each group of features; text ``t`` holds ``first[t]:first[t + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    signs: np.ndarray


def text_words(texts: list[str]) -> TextWords:
    """All words with their features: shape, neighbours, words like "password" before them, and the text's share of words with digits."""
    # Line breaks around each text keep what stands next to a word within its own text.
    edge = pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(edge, pa.array(texts, pa.large_string()), edge, pa.scalar("\n", pa.large_string()))
    words, (data, bounds) = split_words(padded, _WORD), text_bytes(padded)
    starts = words.starts
    ends = np.maximum.accumulate(np.where(_LAST[data], np.arange(len(data)), -1))[words.ends - 1] + 1

    def counted(marks: np.ndarray, before_end: int = 0) -> np.ndarray:
        sums = np.zeros(len(data) + 1, dtype=np.int32)
        np.cumsum(marks, out=sums[1:len(marks) + 1])
        return sums[ends - before_end] - sums[starts]

    real = ends > starts
    ends = np.maximum(ends, starts + 1)
    real &= counted(_SOLID[data]) > 0
    starts, ends, first = starts[real], ends[real], np.concatenate([[0], np.cumsum(real)])[words.first]
    of, size = np.repeat(np.arange(len(texts)), np.diff(first)), ends - starts
    digit, upper, lower = (_bytes(chars)[data] for chars in (_DIGITS, _UPPER, _LOWER))
    digits, uppers, lowers = counted(digit), counted(upper), counted(lower)
    changes = counted((digit[1:] != digit[:-1]) | (lower[:-1] & upper[1:]), 1)
    vowels = counted(_bytes("aeiouyAEIOUY")[data]) / np.maximum(uppers + lowers, 1)
    numbered = digits > 0
    dense = (np.bincount(of, size * numbered, len(texts)) / np.diff(bounds))[of]
    # Whether the next word is in the same text, has a digit, and is as long where one of both has a digit.
    joined = of[1:] == of[:-1]
    alike = joined & (size[1:] == size[:-1]) & (numbered[1:] | numbered[:-1])
    none = np.zeros(min(len(of), 1), dtype=bool)
    before = data[starts - 1]
    before = np.where(before == 32, data[starts - 2], before)
    cues = [(m.start(), m.end(), m[1] is not None) for m in _CUES.finditer(LOWER[data].tobytes())]
    cue = np.array(cues, dtype=np.int64).reshape(-1, 3)

    def near(cue: np.ndarray) -> np.ndarray:
        last = np.searchsorted(cue[:, 1], starts, side="right")
        return np.concatenate([[-1], cue[:, 0]])[last] >= np.maximum(starts - _REACH, bounds[of])

    signs = np.stack([
        np.searchsorted(_LENGTHS, size, side="right"), np.searchsorted(_SHARES, digits / size, side="right"),
        np.searchsorted(_CHANGES, changes, side="right"), np.searchsorted(_VOWELS, vowels, side="right"),
        _signs(_BEFORE)[before], _signs(_AFTER)[data[ends]], np.searchsorted(_DENSE, dense, side="right"),
        (uppers > 0) + 2 * (lowers > 0), np.concatenate([none, alike]), np.concatenate([alike, none]),
        np.concatenate([none, joined & numbered[:-1]]), np.concatenate([joined & numbered[1:], none]),
        counted(_bytes(_DIGITS + "abcdefABCDEF")[data]) == size, counted(_bytes("._")[data]) > 0, counted(_bytes("+/=")[data]) > 0,
        counted(data >= 128) > 0, near(cue).astype(np.int64) + near(cue[cue[:, 2] > 0]),
        np.searchsorted(cue[:, 0], ends) > np.searchsorted(cue[:, 0], starts)]).astype(np.uint8)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    origin = points[bounds[of]] + 1
    return TextWords(points[starts] - origin, points[ends] - origin, first, signs.T)


def _matrix(signs: np.ndarray) -> np.ndarray:
    """Chosen features as zeros and ones, with a constant."""
    out = np.zeros((len(signs), FEATURES), dtype=np.float32)
    np.put_along_axis(out, signs + _OFFSETS, 1, axis=1)
    out[:, -1] = 1
    return out


# Tags: 0 outside, 1 begins a secret, 2 inside.  Nothing is inside right after an outside word.
_NEVER = np.array([[0, 0, -1e4], [0, 0, 0], [0, 0, 0]])


@dataclass
class WordTags:
    """Weights of the features by tag, and of each step from one tag to the next."""

    weights: np.ndarray
    steps: np.ndarray


def surely_outside(scores: np.ndarray, first: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Words that are outside on every best path, whatever their neighbours' tags.

    Making such a word an outside one improves any path.  If the next word is inside, it then begins a secret.
    """
    ways = [(a, t) for a in range(3) for t in (1, 2) if (a, t) != (0, 2)]
    alone = max(steps[a, t] + steps[t, b] - steps[a, 0] - steps[0, b] for a, t in ways for b in (0, 1))
    followed = max(steps[a, t] + steps[t, 2] + steps[2, c] - steps[a, 0] - steps[0, 1] - steps[1, c] for a, t in ways for c in range(3))
    gain = scores[:, 1:].max(axis=1, initial=-np.inf) - scores[:, 0]
    after = np.append(scores[1:, 2] - scores[1:, 1], -np.inf)[:len(scores)]
    after[first[1:][np.diff(first) > 0] - 1] = -np.inf
    return (gain + alone < 0) & (gain + followed + after < 0)


def _lanes(first: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Starts of the chains by falling length, and how many of them reach each place."""
    n = np.diff(first)
    order = np.argsort(-n, kind="stable")
    return first[:-1][order], np.searchsorted(-n[order], -np.arange(n.max(initial=0)), side="left").tolist()


def viterbi(scores: np.ndarray, first: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Best tags of every chain; words before and after a chain are outside.  Equal scores go to the lower tag."""
    starts, active = _lanes(first)
    best, came, tags = scores + steps[0], np.zeros(scores.shape, dtype=np.int64), np.zeros(len(scores), dtype=np.int64)
    for t, n in enumerate(active[1:], 1):
        at = starts[:n] + t
        ways = best[at - 1][:, :, None] + steps
        came[at], best[at] = ways.argmax(axis=1), ways.max(axis=1) + scores[at]
    last = first[1:] - 1
    tags[last] = (best[last] + steps[:, 0]).argmax(axis=1)
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        tags[at - 1] = came[at, tags[at]]
    return tags


def _shares(x: np.ndarray) -> np.ndarray:
    return x / (x[0] + x[1] + x[2])


def expected_tags(scores: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance of each tag per word, of each step into a word (the last one also out of it, in ``ends``), by forward-backward."""
    starts, active = _lanes(first)
    # Words are laid out by tag and place in the chain, so those of one place lie side by side.
    order = np.concatenate([starts[:n] + t for t, n in enumerate(active)])
    at = np.concatenate([[0], np.cumsum(active)])
    own = np.take(scores.T, order, axis=1)
    own = np.exp(own - own.max(axis=0))
    step = np.exp(steps).astype(own.dtype)
    # Only the shares within a word matter, and scaling each word's values to them keeps long chains within range.
    ahead, behind = _shares(own * step[0][:, None]), np.repeat(step[:, :1], len(order), axis=1)
    for t, n in enumerate(active[1:], 1):
        ahead[:, at[t]:at[t + 1]] = _shares(step.T @ ahead[:, at[t - 1]:at[t - 1] + n] * own[:, at[t]:at[t + 1]])
    for t in range(len(active) - 1, 0, -1):
        here = slice(at[t], at[t + 1])
        behind[:, at[t - 1]:at[t - 1] + active[t]] = _shares(step @ (own[:, here] * behind[:, here]))
    tags, pairs = np.empty((len(order), 3), own.dtype), np.zeros((len(order), 3, 3), own.dtype)
    tags[order] = _shares(ahead * behind).T
    before = np.concatenate([np.arange(at[t - 1], at[t - 1] + n) for t, n in enumerate(active[1:], 1)] or [order[:0]])
    inner = slice(active[0], None)
    left, right = ahead[:, before], own[:, inner] * behind[:, inner]
    whole = (left * (step @ right)).sum(axis=0)
    pairs[order[inner]] = ((left / whole)[:, None] * step[:, :, None] * right).transpose(2, 0, 1)
    pairs[first[:-1], 0] = tags[first[:-1]]
    return tags, pairs, tags[first[1:] - 1]


def fit(signs: np.ndarray, tags: np.ndarray, first: np.ndarray, count: np.ndarray, rounds: int = 400) -> WordTags | None:
    """Fit by gradient ascent (Adam) on the likelihood of the chains' tags; None without both secrets and others.

    ``count`` tells how often each chain occurs; only the shares matter, not the size of the corpus.
    """
    if not len(tags) or tags.all() or not tags.any():
        return None
    x, share = _matrix(signs), (count / count.sum()).astype(np.float32)
    each = np.repeat(share, np.diff(first))[:, None]
    hot = np.eye(3, dtype=np.float32)[tags]
    real = np.zeros((3, 3))
    inner = np.setdiff1d(np.arange(len(tags)), first[:-1])
    np.add.at(real, (tags[inner - 1], tags[inner]), each[inner, 0])
    np.add.at(real, (0, tags[first[:-1]]), share)
    np.add.at(real, (tags[first[1:] - 1], 0), share)
    at = np.zeros((FEATURES + 3, 3))
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for i in range(1, rounds + 1):
        chance, pairs, ends = expected_tags(x @ at[:-3].astype(np.float32), first, at[-3:] + _NEVER)
        wanted = np.tensordot(each[:, 0], pairs, 1)
        wanted[:, 0] += (ends * share[:, None]).sum(axis=0)
        slope = np.concatenate([x.T @ (each * (hot - chance)), real - wanted]) - 1e-5 * at
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        at = at + 0.1 * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    return WordTags(at[:-3], at[-3:] + _NEVER)


def rewritten(value: str) -> tuple[list[tuple[str, str]], list[tuple[str, str]]]:
    """A found secret in ways the patterns miss, and things of like shape that are no secrets, each as (lead, form).

    Further keys of common formats are made up from the secret's digest.
    """
    digest = hashlib.sha256(value.encode()).digest()
    number, key = int.from_bytes(digest[:8], "big"), base64.b64encode(digest).decode()
    code = digest.hex()
    fours = [code[i:i + 4] + str(i % 10) for i in range(0, 24, 4)]
    short = value if any(c.isdigit() for c in value) and len(value) < 24 else code[:12] + "7"
    letters, threes = re.sub("[^A-Za-z]", "", key), [code[i:i + 3] for i in range(0, 18, 3)]
    plain = f"{re.sub('[^a-z]', '', key.lower())[:4 + number % 5]}{number % 900}"
    secrets = [(lead, form) for lead in ("password is ", "pwd ", "key ", "login with ", "Bearer ", "auth ") for form in (short, key[:20] + "4", code[:9] + "X1")]
    secrets += [(lead, plain) for lead in ("password is ", "the passphrase ", "login with ")]
    secrets += [("", key), ("", code.upper() + "0"), ("", f"sk_live_{key[:24]}9"), ("key ", "-".join(fours)), ("secret code ", " ".join(fours)), ("token ", " ".join(fours[:4]))]
    secrets += [(lead, letters[:12]) for lead in ("password is ", "pwd ", "key ")] + [("", letters[:30]), ("secret code ", " ".join(threes))]
    day = f"{1950 + number % 100}-{number % 12 + 1:02}-{number % 28 + 1:02}"
    others = [day, f"{day}T10:{number % 50 + 10}", str(number)[:4], str(number)[:8], str(number), f"{number % 90}.{number % 7}.{number % 11}", f"page{number % 900}", plain,
              f"{str(number)[:4]} {str(number)[4:8]} {str(number)[8:12]}", f"ISO-{str(number)[:5]}", f"name.{number % 90}@example.org", f"www.site{number % 90}.org/page",
              f"report_{number % 9000}.txt", f"{number % 900}km/h", f"Q{number % 4 + 1}/{str(number)[:4]}",
              f"{number % 9000 + 100}{'abc'[number % 3]}", f"{number % 900 + 21}th", f"{1700 + number % 300}s", f"{'ABC'[number % 3]}{number % 9000 + 100}"]
    others += ["".join(chr(0x4E00 + b) for b in digest)]
    # The text goes on as before after these.
    bare = [(lead, "") for lead in ("password is ", "the password ", "secret ", "token ", "login with ", "key ", "pwd ", "auth ")]
    return secrets, bare + [(lead, form) for lead in ("", "key figure ") for form in others]


def examples(text: str) -> list[tuple[list[list[int]], list[int]]]:
    """Each found secret rewritten where it stands, with a few words on both sides, as features and tags of the words."""
    made, inside = [], []
    for start, kind, end in pattern_spans(text):
        before, after = text[max(0, start - _BESIDE):start], text[end:end + _BESIDE]
        # Words that the cut goes through are left out.
        before = before if start <= _BESIDE else before.partition(" ")[2]
        after = after if end + _BESIDE >= len(text) else after.rpartition(" ")[0]
        value = _ASSIGN.match(text, start)[1] if kind == 0 else text[start:end]
        for secret, forms in zip((True, False), rewritten(value)):
            for lead, form in forms:
                new, at = f"{before} {lead}{form} {after}", len(before) + len(lead) + 1
                if not pattern_spans(new):
                    made.append(new)
                    inside.append((at, at + len(form) if secret else at))
    if not made:
        return []
    words, out = text_words(made), []
    words.signs[:, _DENSITY] = text_words([text]).signs[0, _DENSITY]
    for i, (a, b) in enumerate(inside):
        mine = slice(words.first[i], words.first[i + 1])
        hit = (words.starts[mine] >= a) & (words.ends[mine] <= b)
        out.append((words.signs[mine].tolist(), np.where(hit, 1 + np.append(False, hit[:-1]), 0).tolist()))
    return out


def plain_stretches(texts: list[str]) -> list[list[list[int]]]:
    """Features of ``STRETCH`` words each, from all over the texts, that are taken for no secrets.

    What words with digits are after a word like "password" isn't known, so stretches with these are left out.
    """
    words, out = text_words(texts), []
    known = ~_barred(words, [pattern_spans(t) for t in texts]) & ~((words.signs[:, _DIGIT_SHARE] > 0) & (words.signs[:, _CUE] > 0))
    for a, b in zip(words.first, words.first[1:]):
        out += [words.signs[i:min(i + STRETCH, b)].tolist() for i in range(a, b, STRETCH) if known[i:min(i + STRETCH, b)].all()]
    return out


def _barred(words: TextWords, spans: list[list[Span]]) -> np.ndarray:
    """Words that touch one of their text's spans."""
    out = np.zeros(len(words.starts), dtype=bool)
    for i, mine in enumerate(spans):
        a, b = words.first[i], words.first[i + 1]
        for start, _, end in mine:
            out[a + np.searchsorted(words.ends[a:b], start, side="right"):a + np.searchsorted(words.starts[a:b], end)] = True
    return out


def train(docs: DataFrame, most: int = MOST_TRAINING) -> WordTags | None:
    """Fit on up to ``most`` distinct chains, chosen by hash from the whole corpus; None if the patterns find nothing."""

    def chains(made: list[tuple[list, list]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([bytes(x for word in s for x in word) for s, _ in made], pa.binary()),
                                           pa.array([bytes(t) for _, t in made], pa.binary())], names=["signs", "tags"])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                yield chains([e for text in rows.column("text").to_pylist() if text for e in examples(text)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text", _BLOCK):
                yield chains([(s, [0] * len(s)) for s in plain_stretches([t or "" for t in rows.column("text").to_pylist()])])

    def chosen(found: DataFrame) -> pd.DataFrame:
        # Equal chains are counted before any are chosen, so frequent shapes keep their weight.
        return (found.groupBy("signs", "tags").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.xxhash64("signs", "tags"), "signs", "tags").limit(most // 2).toPandas())

    form = "signs binary, tags binary"
    made = chosen(docs.select("text").mapInArrow(rewrite, form))
    if made.empty:
        return None
    digest = docs.filter("text is not null").select("text", F.xxhash64("text").alias("digest"))
    last = digest.select("digest").distinct().orderBy("digest").limit(PLAIN_TEXTS).agg(F.max("digest")).first()[0]
    plain = chosen(digest.filter(F.col("digest") <= last).select("text").distinct().mapInArrow(cut, form))
    rows = pd.concat([made, plain], ignore_index=True)
    # Both kinds weigh the same however many secrets the corpus holds.
    weight = np.concatenate([part["n"] / part["n"].sum() for part in (made, plain)])
    signs = np.frombuffer(b"".join(rows["signs"]), dtype=np.uint8).reshape(-1, len(_GROUPS))
    first = np.concatenate([[0], np.cumsum(rows["tags"].map(len))])
    return fit(signs, np.frombuffer(b"".join(rows["tags"]), dtype=np.uint8), first, weight)


def _kind(secret: str) -> int:
    """The listed kind that a further secret resembles."""
    return 1 if re.fullmatch(r"[A-Z0-9]{16,}", secret) else 2 if re.fullmatch(r"[0-9a-fA-F -]{16,}", secret) else 0


def find_spans(texts: list[str], model: WordTags | None) -> list[tuple[list[Span], list[Span]]]:
    """Per text the patterns' spans, and all spans: those the field adds touch none of the patterns'."""
    base = [pattern_spans(t) for t in texts]
    every = [list(spans) for spans in base]
    if model and texts:
        words = text_words(texts)
        scores = sum((model.weights[at + words.signs[:, g]] for g, at in enumerate(_OFFSETS)), model.weights[-1])
        scores[_barred(words, base), 1:] = -1e6
        left = np.flatnonzero(~surely_outside(scores, words.first, model.steps))
        of = np.searchsorted(words.first, left, side="right") - 1
        cuts = np.flatnonzero((np.diff(left) > 1) | (np.diff(of) > 0)) + 1
        tags = viterbi(scores[left], np.concatenate([[0], cuts, [len(left)]]), model.steps) if len(left) else left
        begin = np.flatnonzero(tags == 1)
        # A secret goes on to the word before the next one that isn't inside it.
        other = np.append(np.flatnonzero(tags != 2), len(tags))
        # Chains end outside, so a chain's first word is never inside.
        end = other[np.searchsorted(other, begin, side="right")] - 1
        for i, a, b in zip(of[begin].tolist(), words.starts[left[begin]].tolist(), words.ends[left[end]].tolist()):
            every[i].append((a, _kind(texts[i][a:b]), b))
    return [(b, sorted(e)) for b, e in zip(base, every)]


def scan(docs: DataFrame, model: WordTags | None, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, base, spans) per row, both arrays of struct(kind, start, end) in code points, by start and kind.

    ``base`` has the patterns' spans, ``spans`` also those the field adds, named by the kind they resemble.
    Null and empty texts have none.  Spans of different kinds may overlap.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        say = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans]
        for batch in batches:
            for rows in blocks(batch, "text", _BLOCK):
                found = find_spans([t or "" for t in rows.column("text").to_pylist()], model)
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array([say(b) for b, _ in found], kind),
                                                  pa.array([say(a) for _, a in found], kind)], names=["doc_id", "base", "spans"])

    spans = "array<struct<kind:string,start:int,end:int>>"
    return docs.select(F.col(id_col).cast("long").alias("id"), "text").mapInArrow(run, f"doc_id long, base {spans}, spans {spans}")
