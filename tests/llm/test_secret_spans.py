"""Secret search: patterns and tags against plain versions.  All secrets here are made up for the tests."""

import hashlib
import itertools
import re

import numpy as np
import pytest

from tests.conftest import table_dir
from turnout.llm import queries
from turnout.llm import secret_spans as S

PATTERNS = {"assign": r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
LEAST = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}


def plain_spans(text):
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(
        (m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if LEAST[kind](m))]


ODD = ["", "token=abc", "token == 'a1b2c3d4'", "PassWord\": \"hunter2.\"", "toKen = abcdef1", "api_key:apikey=secret", "AKIAAKIA" + "B2" * 8, "AKIA" + "Z" * 15,
       "é" * 9 + "0123456789abcdef" * 3 + "g" + "f" * 23, "secret:token=abcdefg", "passwd   =   /etc/passwd", "password\n= abcdef"]


@pytest.mark.parametrize("text", ODD)
def test_patterns(text):
    assert [f"{S.KINDS[k]}:{s}:{e}" for s, k, e in S.pattern_spans(text)] == plain_spans(text)


def paths(n):
    return [p for p in itertools.product(range(3), repeat=n) if all(b != 2 or a != 0 for a, b in zip((0, *p), p))]


def total(path, scores, steps):
    whole = (0, *path, 0)
    return sum(steps[a, b] for a, b in zip(whole, whole[1:])) + sum(scores[i, t] for i, t in enumerate(path))


def test_best_and_expected_tags_equal_a_search_of_all_paths():
    rng = np.random.default_rng(5)
    first = np.array([0, 1, 5, 7, 8, 12])
    scores, steps = rng.normal(size=(12, 3)) * 2, rng.normal(size=(3, 3)) + S._NEVER
    tags, pairs, ends = S.expected_tags(scores, first, steps)
    best = S.viterbi(scores, first, steps)
    for c, (a, b) in enumerate(zip(first, first[1:])):
        ways = paths(b - a)
        weight = np.exp([total(p, scores[a:b], steps) for p in ways])
        assert tuple(best[a:b]) == ways[int(np.argmax(weight))]
        weight = weight / weight.sum()
        for i in range(b - a):
            for t in range(3):
                assert tags[a + i, t] == pytest.approx(sum(w for w, p in zip(weight, ways) if p[i] == t), abs=1e-9)
                for u in range(3):
                    assert pairs[a + i, u, t] == pytest.approx(sum(w for w, p in zip(weight, ways) if (0, *p)[i] == u and p[i] == t), abs=1e-9)
        assert np.allclose(ends[c], tags[b - 1])


def invented(n, seed):
    """Made-up log lines, one in four with an assigned secret."""
    rng = np.random.default_rng(seed)
    word = lambda: "".join(rng.choice(list("abcdeghilmnorstu"), rng.integers(2, 9)))
    lines = []
    for i in range(n):
        words = [word() for _ in range(20)] + [str(rng.integers(3000)), f"{word()}{rng.integers(90)}"]
        rng.shuffle(words)
        secret = f' token = "{hashlib.sha1(f"{seed}-{i}".encode()).hexdigest()}" ' if i % 4 == 0 else " "
        lines.append(" ".join(words[:9]) + secret + " ".join(words[9:]))
    return lines


def test_other_forms_are_found_and_plain_words_left_alone(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(invented(400, 1))], "doc_id long, text string")
    model = S.train(docs)
    held = invented(100, 2)
    assert all(base == every for base, every in S.find_spans(held, model))
    found = right = wanted = 0
    for text in held[::4]:
        for made, tags in S.examples(text):
            best = S.viterbi(S._matrix(np.array(made)) @ model.weights, np.array([0, len(tags)]), model.steps).tolist()
            found, wanted, right = found + any(best), wanted + any(tags), right + (any(tags) and best == tags)
    assert right >= 0.9 * wanted and right >= 0.9 * found
    text = "my password is Hx72kq91Zp but room 1204 is free"
    (base, every), = S.find_spans([text], model)
    assert base == [] and [text[s:e] for s, _, e in every] == ["Hx72kq91Zp"]


def test_every_word_is_tagged(spark):
    """Secrets without a digit and short pieces are found, and cutting texts at sure words changes no tag.  All secrets are made up."""
    model = S.train(spark.createDataFrame([(i, t) for i, t in enumerate(invented(400, 1))], "doc_id long, text string"))
    texts = ["é my password is kQzWvTnBxRfG but the room is free", "the secret code a1f 9c2 bed 07b 4e1 d3a was sent", "", "my password is very old and the token was lost"]
    found = [[text[s:e] for s, _, e in every] for text, (_, every) in zip(texts, S.find_spans(texts, model))]
    assert found == [["kQzWvTnBxRfG"], ["a1f 9c2 bed 07b 4e1 d3a"], [], []]
    words = S.text_words(texts)
    assert np.diff(words.first).tolist() == [len(t.split()) for t in texts]
    scores = S._matrix(words.signs) @ model.weights
    whole = S.viterbi(scores, np.unique(words.first), model.steps)
    assert not whole[S.surely_outside(scores, words.first, model.steps)].any() and (whole == 1).sum() == 2


def test_sure_words_are_outside_on_the_best_path():
    rng = np.random.default_rng(8)
    sure = 0
    for _ in range(300):
        first = np.array([0, 1, 1, 6, 12])
        scores, steps = rng.normal(size=(12, 3)) * 4 + [3, 0, 0], rng.normal(size=(3, 3)) + S._NEVER
        cut = S.surely_outside(scores, first, steps)
        assert not S.viterbi(scores, np.unique(first), steps)[cut].any()
        sure += cut.sum()
    assert sure > 300


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (2, "token=abcdef9", "c"), (2, "token=abcdef9", "c"), (None, "x1y2 " * 5000, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    model = S.train(docs)
    assert sorted((r["doc_id"] or 0, len(r["base"])) for r in S.scan(docs, model).collect()) == [(0, 0), (1, 0), (2, 0), (2, 1), (2, 1)]
    none = docs.filter("doc_id = 1")
    assert S.train(none) is None and S.scan(none, None).collect()[0]["spans"] == []
    assert S.scan(none.limit(0), None).count() == 0


def test_stored_documents_column_by_column(spark):
    base = table_dir("odd")
    found = {r["doc_id"]: r for r in queries.leaked_secrets(spark, base).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        want, row = plain_spans(text), found[doc]
        assert row["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(s.startswith(kind) for s in want) for kind in PATTERNS]
        assert set(want) <= set(row["spans"].split(","))
