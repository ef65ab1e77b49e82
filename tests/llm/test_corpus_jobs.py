"""The corpus jobs against brute-force versions, on small rows built here and including odd ones."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

import corpus_pipeline
from turnout.llm import (decontaminate, huffman, language, packing, pii, quality_lines, quality_rules, quoted_mail, repeats, simhash,
                         token_files, tokens)
from turnout.llm.components import connected_components
from turnout.llm.queries import tokenizer_file

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, hash long, key string, quality int"


def words(n, seed, kinds=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


def made_up_texts():
    """Invented texts: plain ones, copies, shared passages, empty ones, one long one and odd characters."""
    passage = words(60, 99)
    plain = [" ".join(words(120, i)) for i in range(12)]
    shared = [" ".join(words(30, 50 + i) + passage + words(30, 70 + i)) for i in range(4)]
    near = [plain[0] + " tail", plain[0].replace("w1 ", "W1\t", 1)]
    odd = [None, "", " \n\t ", "one", "Two  words", "é ß " * 40, "a b " * 300, " ".join(words(9000, 5, 4000)), "!!! ### 123"]
    return [*plain, plain[1], plain[1], *shared, *near, *odd]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with further columns, some named like columns that jobs make themselves."""
    rows = [(i, t, "xx", None, None, i, "k", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "no id here", None, None, None, 1, None, None)], COLUMNS).repartition(3)


def texts_by_id():
    return {**dict(enumerate(made_up_texts())), None: "no id here"}


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_repeated_passages(docs):
    texts = {i: SPACED.findall(t or "") for i, t in texts_by_id().items()}
    seen = collections.Counter(tuple(w[i:i + 35]) for w in texts.values() for i in range(len(w) - 34))
    want = {}
    for doc, w in texts.items():
        gone = set()
        for i in range(len(w) - 34):
            if seen[tuple(w[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        want[doc] = (" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone))
    assert by_id(repeats.remove_repeats(docs)) == want


def test_difference_cover_aligns_any_two_positions():
    cover = set(repeats.COVER)
    assert all(any((a + d) % repeats.PERIOD in cover and d % repeats.PERIOD in cover for d in range(repeats.PERIOD))
               for a in range(repeats.PERIOD))


def fingerprint(text):
    w = SPACED.findall((text or "").translate(LOWER))
    grams = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs):
    prints = {i: fingerprint(t) for i, t in texts_by_id().items()}
    group = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    got = by_id(simhash.near_duplicates(docs))
    assert {i: v[0] & (2 ** 64 - 1) for i, v in got.items()} == prints
    assert {i: v[1] for i, v in got.items()} == {i: min((x for x in g if x is not None), default=None) for i, g in group.items()}
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def test_anchors_meet_for_every_pair_within_four_bits():
    low, high = simhash._steps(3), simhash._steps(2)
    rng = np.random.default_rng(3)
    for _ in range(300):
        x = int(rng.integers(0, 2 ** 63))
        y = x ^ sum(1 << int(b) for b in rng.choice(64, size=4, replace=False))
        met = False
        for shift, steps in ((0, low), (32, high)):
            a, b = ((v >> shift) & simhash.HALF for v in (x, y))
            near = lambda p: {p ^ int(f) for f in steps[simhash._syndrome(np.array([p]))[0]] if f >= 0}
            home = next(c for c in near(a) if (a ^ c).bit_count() <= 1)
            met |= home in near(b)
        assert met


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (102, None)], "a long, b long")
    assert dict(map(tuple, connected_components(links).collect())) == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_benchmark_overlap(spark, docs):
    alnum = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    texts = texts_by_id()
    items = [(1, texts[2][:400].upper()), (2, " ".join(words(60, 99)[5:18])), (3, "Two, words"), (4, None), (5, "..."), (6, "one"),
             (10, " ".join(words(60, 99)[5:17]) + " other"), (11, "w5 w7")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    say = lambda t: alnum.findall((t or "").translate(LOWER))
    want = {}
    for doc, text in texts.items():
        w, hit, found = say(text), set(), set()
        for item, t in items:
            v = say(t)
            runs = {tuple(v[i:i + 13]) for i in range(max(1, len(v) - 12))} if v else set()
            for run in runs:
                for i in range(len(w) - len(run) + 1):
                    if tuple(w[i:i + len(run)]) == run:
                        hit.update(range(i, i + len(run)))
                        found.add(str(item))
        want[doc] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    assert by_id(decontaminate.benchmark_overlap(docs, benchmark)) == want
    kept = {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()}
    assert kept == {d for d, v in want.items() if not v[3]}
    assert decontaminate.benchmark_overlap(docs, benchmark.limit(0)).filter("n_hit > 0").isEmpty()


def test_one_row_of_each_near_duplicate_group_stays(spark):
    a, b, c, d = (" ".join(words(80, i)) for i in range(200, 204))
    rows = [(1, a), (1, a), (2, a), (3, b), (2, c), (None, b), (None, d), (None, d)]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, a), (3, b), (2, c), (None, d)], key=str)


def test_stages_keep_columns_named_like_their_own(spark, docs):
    from pyspark.sql import functions as F
    names = ["gone", "fp", "component_id", "root", "node", "id", "key", "n_words", "bucket", "good", "spans", "__row"]
    more = docs.select("*", *[F.lit("x").alias(n) for n in names if n not in docs.columns])
    item = texts_by_id()[3]
    benchmark = spark.createDataFrame([("Q1", item, "x")], "item_id string, text string, gone string")
    trusted = spark.createDataFrame([(0,)], "doc_id long")
    left = decontaminate.drop_contaminated(more, benchmark)
    assert left.columns == more.columns and left.filter("doc_id = 3").count() == 0 and left.filter("doc_id = 4").count() == 1
    assert simhash.drop_near_duplicates(more).columns == quality_rules.keep_good(more, trusted).columns == more.columns


def test_quality_statistics_and_verdict(spark, docs):
    got = by_id(quality_rules.judge(docs, docs.select("doc_id")).select("doc_id", "quality.*"))
    for doc, text in texts_by_id().items():
        text = text or ""
        w = SPACED.findall(text)
        runs = collections.Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        again = {i + k for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
        assert got[doc][:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed)
        assert got[doc][7] == (not failed)  # all text is trusted here, so nothing reads unlike it
    # Invented noise: every word ends in signs that trusted texts lack.
    noisy = docs.selectExpr("doc_id + 100 as doc_id", "regexp_replace(text, ' ', '%%% ') as text")
    both = docs.select("doc_id", "text").union(noisy)
    kept = {r.doc_id for r in quality_rules.keep_good(both, docs.select("doc_id")).collect() if r.doc_id is not None}
    assert kept and max(kept) < 100


def test_packing(docs):
    rows = packing.pack_documents(docs, tokenizer_file(), room=256).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (rows.offset == ends - rows.length).all() and ends.max() <= 256
    encode = tokens.encoder(tokenizer_file()).tokenizer.encode
    sizes = {i: len(encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts_by_id().items()}
    assert rows[rows.doc_id.notna()].groupby("doc_id").length.sum().to_dict() == {i: n for i, n in sizes.items() if i is not None}
    # No packing can do with less than the total length needs, nor let two pieces over half the room share.
    least = max(-(-sum(sizes.values()) // 256), (rows.length > 128).sum())
    assert rows.sequence_id.nunique() <= least + 1
    assert packing.pack_documents(docs.limit(0), tokenizer_file()).isEmpty()


def test_crossover_keeps_every_item_once():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 60, 300)
    parents = [packing._best_fit(lengths, rng.permutation(300), 100) for _ in range(2)]
    child = packing._cross(*parents, lengths, 100, rng)
    assert len(child) == 300 and np.bincount(child, weights=lengths).max() <= 100


def test_word_encoder_equals_the_tokenizer():
    known = tokens.encoder(tokenizer_file())
    odd = ["It's  a TEST, isn't it?!", "x<|endoftext|>Y", "Á. é,́", "\x1cq 12,5", "ΑΣ σ.", *[t for t in made_up_texts() if t]]
    for texts in (odd, odd[3:]):
        ids, bounds = known.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == known.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, scratch_dir):
    path = os.path.join(scratch_dir, "files")
    token_files.write_token_files(docs, path, tokenizer_file(), end_id=1)
    encode, at = tokens.encoder(tokenizer_file()).tokenizer.encode, 0
    got, digest = by_id(token_files.read_token_files(spark, path)), by_id(token_files.token_file_digest(spark, path))
    for doc, text in sorted(texts_by_id().items(), key=lambda x: -1 if x[0] is None else x[0]):
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        assert got[doc] == (at, len(ids), ids)
        assert digest[doc] == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    token_files.write_token_files(docs.limit(0), path + "0", tokenizer_file(), end_id=1)
    assert token_files.read_token_files(spark, path + "0").isEmpty()


def test_limited_codes_are_complete_and_optimal():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55], dtype=float)
    # Merging the two lightest trees costs their joint weight.
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        joint = heap[0] + heap[1]
        heap, cost = sorted([joint, *heap[2:]]), cost + joint
    assert (counts * huffman.code_lengths(counts, 9)).sum() == cost
    limited = huffman.code_lengths(counts, 4)
    assert limited.max() == 4 and (2.0 ** -limited).sum() <= 1


def test_language(spark, docs):
    say = {"aa": "the cat sat on that mat ", "bb": "der hund und die katze "}
    rows = [(i, say[lang] * (i % 5 + 1), lang) for i in range(40) for lang in [("aa", "bb")[i % 2]]]
    model = language.train(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(1, "that cat"), (2, "und der hund"), (3, None), (4, "123 !!"), (5, "")], "doc_id long, text string")
    assert {k: v[0] for k, v in by_id(language.identify(odd, model)).items()} == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}
    nothing = language.train(docs.filter("doc_id < 0"))
    assert {v for v in by_id(language.identify(odd, nothing)).values()} == {("und", 0.0)}
    # A context model is a probability: the costs of all bytes after one context sum to 1.
    grams = (116 << 16 | 104 << 8) + np.arange(256)
    slot = model.slots()[grams]
    bits = np.where((slot >= 0)[:, None], model.cost[slot], model.escape[grams >> 8] + model.shorter[grams & 0xFFFF])
    assert (np.exp2(-bits).sum(axis=0) <= 1.001).all()


def test_line_marginals_equal_enumeration():
    import itertools
    first, odds = np.array([0, 3, 4, 8]), np.random.default_rng(0).normal(size=8)
    got = quality_lines.marginals(odds, first, 0.7)
    for a, b in zip(first, first[1:]):
        weight = {l: np.exp(np.dot(odds[a:b], l) + 0.7 * sum(p == q for p, q in zip(l, l[1:]))) for l in itertools.product((0, 1), repeat=int(b - a))}
        want = sum(w * np.array(l) for l, w in weight.items()) / sum(weight.values())
        assert np.allclose(got[a:b], want)


def test_line_quality_on_held_out_texts(spark, docs):
    # Invented good and bad lines.
    rows = [(i, "\n".join(" ".join(words(9, i * 50 + k)) + ("!! ##" if i % 2 else ".") for k in range(8)), i % 2 == 0) for i in range(80)]
    made = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(q)) for i, _, q in rows if i < 50] + [(None, 1), (7000, None)], "doc_id long, quality int")
    scores = by_id(quality_lines.score_documents(made, quality_lines.train(made, labels)))
    assert all((scores[i][0] >= 0.5) == good for i, _, good in rows)
    assert all(0 <= v[0] <= 1 for v in by_id(quality_lines.score_documents(docs, quality_lines.train(made, labels.limit(0)))).values())


def test_gram_weights_count_all_trusted_documents(spark):
    # If every document is trusted, no gram tells trusted text from the rest.
    rows = spark.range(21_000).selectExpr("id as doc_id", "concat('w', id % 900, ' w', id % 7) as text")
    assert np.allclose(quality_rules.gram_weights(rows, rows), 0)


def test_personal_data(spark):
    # Invented addresses and numbers.
    texts = ["mail a.b@c.example._x@d.example now", "1.2.3.4.5.6.7.8 256.1.1.1 1..2.3.4.5 0001.2.3.4", "card 4111 1111 1111 1111, 4111 1111 1111 1112",
             "call +1 (555) 010-0199 or +12", "@ a@ @b.c q@@r.s", None, "", "nothing"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = pii.train(rows)
    got = by_id(pii.scan(rows, model))
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    for i, text in enumerate(texts):
        want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text or "")
                if k == "email" or all(int(x) <= 255 for x in m[0].split("."))]
        assert [tuple(s) for s in got[i][0] if s.kind in patterns] == want
        assert set(got[i][0]) <= set(got[i][1])
    assert [s.kind for s in got[2][0]] == ["card"] and [s.kind for s in got[3][0]] == ["phone"]
    clean = by_id(pii.redact_documents(rows, pii.SpanTrees([], 0.0, 1.0)))
    assert clean[3] == ("call [PHONE] or +12",) and clean[5] == (None,) and clean[7] == ("nothing",)


def test_personal_data_written_another_way(spark):
    # Invented addresses and numbers.
    rng = random.Random(4)
    some = lambda n: "".join(str(rng.randrange(10)) for _ in range(n))
    card = lambda: next(c for c in iter(lambda: "4" + some(15), None) if pii._luhn(c))
    ip = lambda: [str(rng.randrange(20, 256)) for _ in range(4)]
    plain = [f"{' '.join(words(5, i))}: {x}, {' '.join(words(3, -i))}" for i in range(60)
             for x in (f"ann.{some(2)}@mail.example.com", f"+1 ({some(3)}) 555-{some(4)}", card(), ".".join(ip()))]
    model = pii.train(spark.createDataFrame(list(enumerate(plain)), "doc_id long, text string"))
    number = card()
    hidden = [(0, "bob.7 at post dot example dot org"), (3, f"{some(3)}-555-{some(4)}"), (3, f"1 ({some(3)}) 555 {some(4)}"),
              (2, ".".join(number[i:i + 4] for i in range(0, 16, 4))), (1, ",".join(ip()))]
    for kind, x in hidden:
        assert pii.find_spans(f"so {x} it is", model) == ([], [(kind, 3, 3 + len(x))])
    for x in ("look at example.com", "2019-10-12", "1990-2005", number[:-1] + str((int(number[-1]) + 1) % 10), "301.20.30.40", "12345678", "\u0663.1.2.3"):
        assert pii.find_spans(f"so {x} it is", model) == ([], [])


def test_span_trees_do_not_depend_on_corpus_size(spark):
    # Invented numbers, some far more frequent than others.
    texts = [f"call +1 ({200 + i}) 555-0{100 + i} now" for i in range(20)] + ["mail ann.1@example.com", "host 10.20.30.40 up", "is +44 20 7946 0958."]
    small, large = (pii.train(spark.createDataFrame([(i, t) for i, t in enumerate(texts * n)], "doc_id long, text string")) for n in (4, 280))
    signs = np.array([e[0] for t in texts for e in pii.examples(t)])
    assert small.trees and np.allclose(small.probability(signs), large.probability(signs))


@pytest.mark.parametrize("kind, text", [(0, "ann@example.com"), (0, "ann (at) example (dot) com"), (0, "ann[at]example[dot]com"), (0, "ann at example.com"),
                                        (1, "1,2,3,4"), (2, "4111.1111.1111.1111"), (3, "555-0199")])
def test_candidates_in_texts_with_nothing_else(kind, text):
    # Invented addresses and numbers.
    assert (kind, 0, len(text)) in pii.candidates(text)


def test_trees_learn_a_format():
    signs = np.random.default_rng(1).integers(0, 8, (2000, pii.SIGNS))
    confirmed = ((signs[:, 2] > 4) & (signs[:, 5] < 3)).astype(float)
    assert ((pii.fit_trees(signs, confirmed).probability(signs) >= 0.5) == confirmed).mean() > 0.99


def test_quoted_mail(spark):
    # Invented mail.
    mail = [(1, 10, "Shall we meet on Monday?\nBring the plans."), (1, 11, "> shall we meet on monday?\n> Bring the plans\nYes, at nine."),
            (1, 12, "> > Shall we meet on Monday?\n> > Bring the plans.\n> Yes, at nine.\nGood."), (1, 13, None), (2, 14, "> Good.\nother box"), (1, None, "x")]
    rows = quoted_mail.link_quotes(spark.createDataFrame([*mail, mail[0]], "mailbox long, message_id long, text string"))
    assert sorted(map(tuple, rows.collect())) == [
        (10, 0, 10, None, 0, mail[0][2]), (10, 1, 11, 10, 1, "Yes, at nine."), (10, 2, 12, 11, 2, "Good."), (13, 0, 13, None, 0, ""), (14, 0, 14, None, 1, "other box")]


def test_quoted_mail_in_parts(spark):
    # Invented mail: a trimmed quote, answers between quoted paragraphs, a quoted line, and a signature shared with an unknown original.
    first = "Shall we meet on Monday?\nAt nine, say.\n\nWho brings\nthe plans?\n\nRegards,\nAnn"
    mail = [(1, first), (2, "> Who brings the plans?\nI do."), (3, "> Shall we meet on Monday?\n> At nine, say.\nYes.\n> Who brings\n> the plans?\nNot me."),
            (4, "> At nine, say.\n> [...]\nTen is better."), (5, "The other day.\n\nRegards,\nAnn"), (6, "> Something lost.\n> Regards,\n> Ann\nThanks for that.")]
    rows = quoted_mail.link_quotes(spark.createDataFrame([(1, *m) for m in mail], "mailbox long, message_id long, text string"))
    assert {r.message_id: r.reply_to for r in rows.collect()} == {1: None, 2: 1, 3: 1, 4: 1, 5: None, 6: None}


def test_quoted_mail_with_frequent_texts(spark):
    # Invented mail: two conversations whose second and third messages read the same, and a later one that starts alike.
    mail = [(1, "Lunch?"), (2, "The report is late."), (3, "> Lunch?\nThanks."), (4, "> The report is late.\nThanks."),
            (5, "> > Lunch?\n> Thanks.\nOK"), (6, "> > The report is late.\n> Thanks.\nOK"),
            (7, "> > > Lunch?\n> > Thanks.\n> OK\nSee you."), (8, "> > > The report is late.\n> > Thanks.\n> OK\nSent."), (9, "Lunch?"), (10, "> Lunch?\nNot today.")]
    rows = quoted_mail.link_quotes(spark.createDataFrame([(1, *m) for m in mail], "mailbox long, message_id long, text string")).collect()
    assert {r.message_id: r.reply_to for r in rows} == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 4, 7: 5, 8: 6, 9: None, 10: 9}
    assert {r.message_id: r.thread_id for r in rows} == {1: 1, 3: 1, 5: 1, 7: 1, 2: 2, 4: 2, 6: 2, 8: 2, 9: 9, 10: 9}


def test_pipeline_on_small_tables(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    docs.selectExpr("doc_id", "1 as quality").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, texts_by_id()[3])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    placed = {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert 2 in placed and 3 not in placed and len(placed & {1, 12, 13}) == 1


def test_line_model_climbs_the_likelihood_of_document_labels():
    """The gradient equals differences of the likelihood, summed over all labels of short chains."""
    import itertools
    rng = np.random.default_rng(3)
    first, labels = np.array([0, 1, 5, 8]), np.array([1.0, 0.0, 1.0])
    inputs, weights, stay = rng.normal(size=(8, 4)), rng.normal(size=4), 0.6

    def likelihood(weights, stay):
        total = 0.0
        for a, b, label in zip(first, first[1:], labels):
            odds = inputs[a:b] @ weights
            sums = []
            for reading in (quality_lines.READING * (2 * label - 1), 0.0):
                ways = itertools.product((0, 1), repeat=b - a)
                sums.append(np.logaddexp.reduce([np.dot(w, odds + reading) + stay * sum(x == y for x, y in zip(w, w[1:])) for w in ways]))
            total += (sums[0] - sums[1]) / (b - a) / len(labels)
        return total

    slope, pull = quality_lines.slopes(inputs, first, labels, weights, stay)
    for i in range(4):
        step = np.eye(4)[i] * 1e-5
        assert slope[i] == pytest.approx((likelihood(weights + step, stay) - likelihood(weights - step, stay)) / 2e-5, abs=1e-6)
    assert pull == pytest.approx((likelihood(weights, stay + 1e-5) - likelihood(weights, stay - 1e-5)) / 2e-5, abs=1e-6)


def test_benchmark_runs_are_cut_out(spark):
    """Invented texts: one with a short share of an item, one where a cut joins a new run, one mostly copied, one with an everyday phrase."""
    item, other = [f"q{i}" for i in range(40)], [f"p{i}" for i in range(13)]
    plain = words(1000, 1)
    texts = [" ".join(plain), " ".join(plain[:500] + item[3:33] + plain[500:]).replace("q9 ", "Q9,  "), " ".join(plain[:30] + other[:6] + item[:20] + other[6:] + plain),
             " ".join(item + plain[:200]), " ".join(plain[:900] + ["good", "day"]), None, "", " ".join([*plain, *item[:14]]) + "!"]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)] + [(1, texts[1], "y", 9), (1, texts[0], "y", 9)],
                                 "doc_id long, text string, runs string, hit_key int").repartition(3)
    benchmark = spark.createDataFrame([("a", " ".join(item)), ("b", " ".join(other)), ("c", "good day")], "item_id string, text string")
    left = decontaminate.remove_benchmark_text(docs, benchmark)
    assert left.columns == docs.columns
    want = {(0, texts[0], "x", 0), (1, texts[0], "x", 1), (1, texts[0], "y", 9), (2, " ".join(plain[:30] + plain), "x", 2), (4, texts[4], "x", 4), (5, None, "x", 5),
            (6, "", "x", 6), (7, texts[0] + " !", "x", 7)}
    got = [tuple(r) for r in left.collect()]
    assert set(got) == want and len(got) == 9
    assert decontaminate.remove_benchmark_text(docs, benchmark.limit(0)).count() == docs.count()


def plain_costs(texts, tried):
    """Bits of each byte of ``tried`` by a tree of contexts up to four bytes deep, built as plain dictionaries."""
    import math
    lower = lambda t: t.translate(LOWER).encode()
    seen = {k: collections.Counter() for k in range(3, 6)}
    for t in map(lower, texts):
        seen[3].update((b"  " + t)[i:i + 3] for i in range(len(t)))
        for k in (4, 5):
            seen[k].update(t[i:i + k] for i in range(len(t) - k + 1))
    tree = {3: dict(seen[3]), **{k: {g: n for g, n in seen[k].items() if n >= least} for k, least in language.LEAST.items()}}
    for k in (2, 1):
        tree[k] = collections.Counter()
        for g, n in tree[3].items():
            tree[k][g[3 - k:]] += n

    def chance(gram):
        if not gram:
            return 1 / 256
        after = {g: n for g, n in tree[len(gram)].items() if g[:-1] == gram[:-1]}
        room = sum(after.values()) + len(after)
        if gram in after:
            return after[gram] / room
        return (len(after) / room if after else 1) * chance(gram[1:])

    return [sum(-math.log2(chance(t[max(0, i - 4):i + 1] if i > 2 else (b"  " + t)[i:i + 3])) for i in range(len(t))) for t in map(lower, tried)]


def test_code_lengths_equal_plain_trees(spark):
    rng = random.Random(8)
    # Invented words in two made-up languages that share some syllables.
    say = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(12))
    texts = {"aa": [say(["the", "an", "at", "ou", "é"]) for _ in range(12)], "bb": [say(["der", "an", "ei", "ou"]) for _ in range(12)]}
    model = language.train(spark.createDataFrame([(t, k) for k, v in texts.items() for t in v], "text string, lang string"))
    assert [x.size for x in model.longer] == [4, 5] and all(len(x.grams) for x in model.longer)
    tried = [texts["aa"][0], "the an", "zzz the", "d", "deran ouder Anthe", "ab", "abc"]
    got = model.code_lengths(pa.array(tried), model.slots())
    for i, lang in enumerate(("aa", "bb")):
        assert np.allclose(got[:, i], plain_costs(texts[lang], tried), atol=1e-3)
