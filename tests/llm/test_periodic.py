"""Periodic runs against a search of every period, on made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from turnout.llm.periodic import find_runs, periodic_runs
from turnout.llm.text import SPACED_WORDS, split_words

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    """{(start, length, period)} by comparing the text with itself at every shift."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(24, 3 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(seed):
    """Invented texts: noise from few words, runs of all lengths beside and inside each other, copies and odd ones."""
    rng = random.Random(seed)
    noise = lambda n, kinds: [f"w{rng.randrange(kinds)}" for _ in range(n)]
    texts = []
    for _ in range(30):
        words = noise(rng.randrange(40), rng.choice([2, 3, 50]))
        for _ in range(rng.randrange(4)):
            unit = noise(rng.randrange(1, 30), rng.choice([2, 3, 50]))
            if rng.random() < 0.3:
                unit = unit * 4 + noise(3, 9)
            words += (unit * 9)[:rng.randrange(20, 9 * len(unit) + 21)] + noise(rng.randrange(20), 3)
        texts.append(" ".join(words))
    return [*texts, texts[0], texts[0], "", " \n", "one", "a " * 23, "a\t" * 24, "é  ß \n" * 40, "a b " * 700]


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_a_search_of_every_period(seed):
    texts = made_up_texts(seed)
    words = split_words(pa.array(texts), SPACED_WORDS)
    start, end, period = find_runs(words)
    of = np.searchsorted(words.first, start, side="right") - 1
    for i, text in enumerate(texts):
        mine = of == i
        found = list(zip((start[mine] - words.first[i]).tolist(), (end - start)[mine].tolist(), period[mine].tolist()))
        assert found == plain_runs(SPACED.findall(text)), text


def test_documents_keep_the_first_period_of_each_run(spark):
    texts = [None, *made_up_texts(11)]
    rows = [(i, t, i, "x") for i, t in enumerate(texts)] + [(3, texts[3], 0, "x"), (None, texts[4], 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string").repartition(3)
    want = []
    for i, text, *_ in rows:
        words = SPACED.findall(text or "")
        runs = plain_runs(words)
        want.append((i, len(words), runs, collapsed(words, runs)))
    found = [(r[0], r[1], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert periodic_runs(docs.filter("doc_id < 0")).count() == 0
