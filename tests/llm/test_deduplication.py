"""Near duplicates and repeated passages against brute force on small made-up corpora."""

import hashlib
import random
from collections import Counter

import numpy as np

from termsift.llm import near_duplicates, repeated_text
from termsift.llm.components import connected_components


def prose(rng, n):
    return [f"w{rng.randrange(4000)}" for _ in range(n)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return words


def test_classes_hold_near_copies_and_nothing_else(spark):
    rng = random.Random(1)
    rows, truth = [], {}
    for group in range(12):
        original = prose(rng, 300)
        for _ in range(1 + 3 * (group % 4)):
            doc_id = rng.randrange(10 ** 9)
            truth[doc_id] = group
            rows.append((doc_id, " ".join(edited(rng, original, 2 if group % 2 else 0)), "x"))
    halves = prose(rng, 300)  # half of the text in common is not near
    for k in range(5):
        truth[k] = 100 + k
        rows.append((k, " ".join(halves[:150] + prose(rng, 150)), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    smallest = {g: min(d for d in truth if truth[d] == g) for g in truth.values()}
    assert got == {d: smallest[g] for d, g in truth.items()}


def test_odd_texts_and_repeated_rows(spark):
    long = " ".join(f"word{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b"), (5, "A  B"), (6, long), (7, long + " end"), (7, long + " end"),
            (8, "spam " * 500), (None, "a b"), (9, "b a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    classes = {r.doc_id: r.class_id for r in got}
    assert classes == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8, None: 4, 9: 9}
    assert sorted(r.doc_id or 0 for r in near_duplicates.keep_one_per_class(docs).collect()) == [0, 1, 2, 3, 4, 6, 8, 9]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_alignment_needs_the_same_order():
    rng = random.Random(2)
    words = prose(rng, 200)
    a, turned, edit = (near_duplicates.shingles(" ".join(w)) for w in (
        words, words[100:] + words[:100], edited(rng, words, 2)))
    assert near_duplicates.aligned_similarity(a, a, 0.8) == 1
    assert near_duplicates.aligned_similarity(a, edit, 0.8) > 0.8
    assert near_duplicates.aligned_similarity(a, turned, 0.8) < 0.8


def test_components_of_chains_stars_and_rings(spark):
    edges = ([(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 50)] + [(300, 301), (301, 302), (302, 300)]
             + [(7, 7)])
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: (0 if n < 100 else 100 if n < 300 else 300) for e in edges for n in e}


def plain_cut(texts, length=200):
    """Every text's bytes without those in strings that start at another place too."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p:p + length] for d in data for p in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for p in range(len(d) - length + 1):
            if seen[d[p:p + length]] > 1:
                gone[p:p + length] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        runs = int(np.sum(np.diff(np.concatenate(([0], gone.astype(int)))) == 1))
        out.append((len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return out


def test_repeated_passages_go_to_the_byte(spark):
    rng = random.Random(3)
    passages = ["".join(rng.choice("abcdeé \n") for _ in range(n)) for n in (150, 198, 199, 200, 201, 330, 900)]
    texts = [None, "", "x" * 199, "y" * 200, "z" * 201, "ab" * 900, "same text " * 60, "same text " * 60]
    for _ in range(60):
        texts.append("".join(rng.choice(passages)[rng.randrange(60):] if rng.random() < .5 else
                             "".join(rng.choice("fghij ") for _ in range(rng.randrange(200))) for _ in range(4)))
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, `cut-no. 1` int").repartition(3)
    got = repeated_text.remove_repeats(docs, keep_first=False).orderBy("doc_id").collect()
    assert [(*r.cut,) for r in got] == plain_cut(texts)
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_texts_with_nul_bytes_are_cut_to_the_byte(spark):
    rng = random.Random(9)
    texts = []
    for _ in range(40):  # many small corpora in one, each with its own letters
        letters = "\0\0" + rng.choice("abcdefgh") + chr(200 + len(texts))
        passages = ["".join(rng.choice(letters) for _ in range(n)) for n in (150, 190, 205, 260)]
        texts += ["".join(rng.choice(passages)[rng.randrange(40):] + "\0" * rng.randrange(3) for _ in range(3)) for _ in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeated_text.remove_repeats(docs, keep_first=False).orderBy("doc_id").collect()
    assert [(*r.cut,) for r in got] == plain_cut(texts)


def test_the_first_of_several_passages_stays(spark):
    rng = random.Random(4)
    passage, *own = ["".join(rng.choice("abcdefgh ") for _ in range(n)) for n in (500, 300, 300, 300)]
    docs = spark.createDataFrame([(k, t + passage, "x") for k, t in enumerate(own)], "doc_id long, text string, row string")
    got = {r.doc_id: r.text for r in repeated_text.remove_repeats(docs).collect()}
    assert got[0] == own[0] + passage
    # A few bytes before the passage can agree by chance.
    assert all(own[k].startswith(got[k]) and len(got[k]) > 290 for k in (1, 2))


def test_long_unique_text_stays_whole(spark):
    text = np.random.default_rng(3).bytes(4_500_000).hex()
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert repeated_text.remove_repeats(docs, keep_first=False).first().cut.n_removed == 0


def similar_pairs(texts, least=0.8):
    """Every pair of texts that align with at least the given similarity, by comparing all pairs."""
    prints = {d: near_duplicates.shingles(t) for d, t in texts.items()}
    ids = sorted((d for d in prints if len(prints[d])), key=lambda d: len(prints[d]))
    return [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:] if len(prints[a]) >= least * len(prints[b])
            and near_duplicates.aligned_similarity(prints[a], prints[b], least) >= least - 1e-9]


def test_every_link_of_all_pairs_lies_within_a_class(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    links = similar_pairs({r.doc_id: r.text for r in docs.collect()})
    assert len(links) > 50
    assert [(a, b) for a, b in links if found[a] != found[b]] == []


def test_no_link_is_lost_around_the_threshold(spark):
    """Variants of one text that mostly aren't similar to their hub, some with a second passage in common."""
    rng = random.Random(8)
    original, second = prose(rng, 150), prose(rng, 30)
    texts = {}
    for k in range(400):
        words = edited(rng, original, rng.randrange(1, 6))
        at = rng.randrange(120)
        del words[at:at + rng.randrange(3)]
        texts[k] = " ".join(words[:-30] + second if k % 3 == 0 else words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    classes = connected_components(spark.createDataFrame(similar_pairs(texts), "a long, b long")).collect()
    want = {k: k for k in texts} | {r.node: r.component for r in classes}
    assert 1 < len({*want.values()}) < len(texts)
    assert found == want
