"""Corpus operators on small made-up documents, with nulls, repeats, empty tables and clashing columns."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnlab.llm import (fingerprints, language_id, mixing, near_duplicates, packing, quality, suffix_tree_lm,
                          tool_calls, toxicity, vector_search, words)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Score double"
WORDS = [f"{a}{b}" for a in ("mar", "ton", "vel", "kis", "dro") for b in ("a", "ino", "eth", "ulo", "ing", "os")]


def text_of(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    long = text_of(1, 3000)
    rows = [(1, long, "x", "a", 1, 0.5), (2, long, None, "a", 1, None), (3, None, "x", None, None, None),
            (4, "", "x", "b", 0, None), (5, " \n", "x", "b", 2, None), (6, text_of(6, 80), "x", "b", 2, None),
            (6, text_of(6, 80), "x", "b", 2, None), (None, text_of(7, 80), "x", "c", 2, None),
            (8, text_of(6, 79) + " changed", "x", "c", 2, None), (9, "one", "x", "c", 3, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_copies_share_a_class_and_one_stays(docs):
    rows = near_duplicates.classes(docs).collect()
    assert len(rows) == docs.count()
    found = {r["doc_id"]: r["class_id"] for r in rows}
    assert found[2] == found[1] == 1 and found[8] == found[6] == 6 and found[9] == 9 and found[3] == found[4] == 3
    kept = near_duplicates.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 5, 6, 9]
    assert near_duplicates.classes(docs.limit(0)).count() == 0


def test_distant_versions_find_each_other(spark):
    # Made-up families: versions differ from the first text in one or two places, each pair of them in others.
    rng = np.random.default_rng(8)
    texts = []
    for family in range(12):
        first = [f"w{x}" for x in rng.integers(0, 10**6, 100)]
        for version in range(25):
            own = list(first)
            for at in rng.integers(0, 100, rng.integers(1, 5)):
                own[at] = f"v{rng.integers(0, 10**6)}"
            texts.append(" ".join(own))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    runs, offsets = near_duplicates.labelled_runs(near_duplicates.split_words(pa.array(texts)))
    cut = [runs[a:b] for a, b in zip(offsets, offsets[1:])]
    for i in range(len(texts)):
        for j in range(i - i % 25, i):
            if near_duplicates.aligned_share(cut[i], cut[j]):
                assert found[i] == found[j]


def test_alignment_needs_order():
    a = np.arange(100, dtype=np.uint64)
    assert near_duplicates.aligned_share(a, a) == 1
    assert near_duplicates.aligned_share(a, np.roll(a, 50)) == 0


def test_language_costs_match_a_plain_count():
    model = language_id.fit({"p": ["aba abc"], "q": ["zz zz"]}, order=1)
    # Plain recursion over the same counts, for the byte after one context byte or none.
    def bits(text, own):
        total, grams = 0.0, {}
        for word in own.split():
            coded = b"\xff" + word.encode() + b"\xfe"
            for i in range(1, len(coded)):
                for c in (b"", coded[i - 1:i]):
                    grams.setdefault(c, {}).setdefault(coded[i], 0)
                    grams[c][coded[i]] += 1
        for word in text.split():
            coded = b"\xff" + word.encode() + b"\xfe"
            for i in range(1, len(coded)):
                for c in (coded[i - 1:i], b""):
                    seen = grams.get(c, {})
                    n, q = sum(seen.values()), len(seen)
                    if coded[i] in seen:
                        total -= np.log2(seen[coded[i]] / (n + q))
                        break
                    total -= np.log2(q / (n + q)) if n else 0
                else:
                    total += 8
        return total
    costs = model.costs.of_words(pa.array(["abz"]))[0]
    assert costs == pytest.approx([bits("abz", "aba abc"), bits("abz", "zz zz")])
    assert model.predict(pa.array(["ab", "zz", None, "12"]))[0] == ["p", "q", "und", "und"]


def test_quality_and_toxicity_learn_from_labels(docs):
    good = [text_of(s, 60) for s in range(60)]
    poor = [" | ".join(t.split()) + " |" for t in good[:30]]
    model = quality.fit(good[:30] + poor, np.repeat([1, 0], 30))
    scores = model.score(pa.array(good[30:] + [" | ".join(t.split()) for t in good[30:]] + ["", None]))
    assert (scores[:30] > 0.5).all() and (scores[30:60] < 0.5).all()
    rude = [t + " blockhead " + t for t in good[:30]]  # a made-up insult
    model = toxicity.fit(good + rude, np.repeat([0, 1], [60, 30]))
    scores = model.score(pa.array(["a b l o c k h e a d", "vela block-head", "ton blockxhead", "vela tonos", "", None]))
    assert (scores[:3] > scores[3]).all() and scores[1] > 0.5 and (scores[3:] < 0.5).all()
    out = toxicity.score_toxicity(docs, toxicity.fit([], np.zeros(0, int)))
    assert out.columns[-1] == "score" and "Score" not in out.columns and out.where("score < 0.5").count() == docs.count()


def test_models_learn_in_a_task_from_texts_outside_the_held_out_fold(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in [*range(1, 10), 6, 99]], "doc_id long, toxic int")
    learn = lambda texts, found: (os.getpid(), list(zip(texts, found.tolist())))
    process, learnt = words.fit_on_sample(docs, labels, "toxic", 100, learn)
    assert process != os.getpid()
    own = [(r["doc_id"], r["text"]) for r in docs.collect() if r["doc_id"] and r["text"] is not None]
    assert learnt == [(text, i % 2) for i, text in sorted(own) if zlib.crc32(str(i).encode()) % 5]
    assert words.fit_on_sample(docs, labels.limit(0), "toxic", 100, learn)[1] == []
    assert words.fit_on_sample(docs.limit(0), labels, "toxic", 100, learn)[1] == []


def test_fingerprints_follow_the_next_document(docs):
    rows = fingerprints.compare_edited(docs, fingerprints.lexicon(docs), 3).collect()
    own = sorted(((r["doc_id"] or -9, r["text"] or "") for r in docs.collect()))
    assert sorted(r["n_chars"] for r in rows) == sorted(len(t) for _, t in own)
    found = {r["doc_id"]: r for r in rows}
    assert found[1]["fingerprint"] == found[2]["fingerprint"] and found[1]["near_next"] == 1
    last = own[-1][1]
    import hashlib
    assert found[9]["edited_sha256"] == hashlib.sha256((last[:2] + own[0][1][:1]).encode()).hexdigest()
    assert fingerprints.compare_edited(docs.limit(0), np.zeros(0, np.uint64), 2).count() == 0


def test_copies_in_a_large_group_stay_alike(spark):
    # Made-up documents: a third are versions of one text, each with one word changed.
    rng = np.random.default_rng(4)
    first = [f"g{i}" for i in range(100)]
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 4000, 60)) for _ in range(200)]
    for i in range(100):
        texts.append(" ".join([*first[:i], f"w{rng.integers(0, 4000)}", *first[i + 1:]]))
    terms = fingerprints.lexicon(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert np.isin(fingerprints.hash_words(pa.array(first)), terms).all()
    for own in (terms, np.sort(fingerprints.hash_words(pa.array([f"w{x}" for x in range(4000)])))):
        prints = fingerprints.fingerprints(pa.array([" ".join(first), *texts[200:]]), own)
        assert (fingerprints.likeness(np.repeat(prints[:1], 100, axis=0), prints[1:]) > 0.7).all()


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 4) / 8]) for i in range(90)]
    odd = [(100, None), (101, [float("nan")] * 4), (102, [None, 1.0, 1.0, 1.0]), (5, vectors[5][1])]
    table = vector_search.integer_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"))
    got = vector_search.top_k(table, F.col("vec_id") % 20 == 0, k=7, block=16).collect()
    whole = {i: np.floor(64 * np.array(v)) for i, v in vectors}
    want = []
    for q in range(0, 90, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_mix_meets_targets(spark, docs):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 100), (None, 0)], "source string, source_size long")
    target = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert target == {"a": pytest.approx(45), "b": 30, "c": pytest.approx(135), None: 0}
    table = spark.range(2000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"),
                                     (F.col("id") % 9).alias("size"))
    mixed = mixing.with_copies(table, mixing.plan_mix(table))
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("t"),
                                         F.max("copies").alias("most")).collect():
        assert abs(r["taken"] - r["t"]) <= 8 and r["most"] <= 3
    # The same ranking worked out plainly: of each source, the documents of lowest rank are the ones sampled.
    mean = {r["source"]: r["mean_size"] for r in mixing.plan_mix(table).collect()}
    rows = mixed.withColumn("draw", F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 52))).collect()
    for source in mean:
        own = [r for r in rows if r["source"] == source]
        rank = {r["doc_id"]: (u := (r["draw"] + 0.5) / 2 ** 52) / (1 - u) / np.sqrt((r["size"] + 1) / (mean[source] + 1)) for r in own}
        copies = [r["copies"] for r in sorted(own, key=lambda r: rank[r["doc_id"]])]
        assert copies == sorted(copies, reverse=True)
    part = next(s for s in mean if len({r["copies"] for r in rows if r["source"] == s}) == 2)
    often = [np.mean([r["copies"] for r in rows if r["source"] == part and (r["size"] > 4) == long]) for long in (False, True)]
    assert often[1] > often[0]
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(docs.limit(0)).count() == 0


def test_scores_match_token_counts(docs):
    marked = docs.select("doc_id", "text", (F.coalesce("doc_id", F.lit(0)) != 9).alias("training"))
    rows = suffix_tree_lm.score_texts(marked).collect()
    counts = {}
    for r in marked.where("training").collect():
        for w in (r["text"] or "").split() + [None]:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    held_out = next(r for r in rows if r["doc_id"] == 9)
    assert (held_out["n_tokens"], held_out["n_known"], held_out["train_tokens"]) == (2, 1, total)
    below = total + 0.5 * (len(counts) + 1)
    assert held_out["base_score"] == pytest.approx(np.log10(0.5 / below) + np.log10((counts[None] + 0.5) / below))


def test_packing_keeps_every_token(docs):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = packing.pack(docs.where("doc_id != 6"), f"{folder}/{packing.VOCABULARY}").collect()
    for r in docs.where("doc_id != 6").collect():
        ids = np.array(plain.encode(r["text"] or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted((x["start"], x["length"], x["ids_crc32"]) for x in rows if x["doc_id"] == r["doc_id"])
        assert sum(n for _, n, _ in own) == len(ids)
        assert all(zlib.crc32(ids[a:a + n].tobytes()) == c for a, n, c in own)
    for s in {r["sequence_id"] for r in rows}:
        parts = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == s)
        assert [a for a, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
        assert sum(n for _, n in parts) <= 1024


def test_added_tokens_in_a_text_are_one_id_each():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    with open(f"{folder}/{packing.VOCABULARY}", "rb") as file:
        encoding = packing.load_encoding(file.read())
    for text in ("one <|endoftext|> two", "<|endoftext|><|endoftext|>\n", "a  <|endoftext|>b <|endoftext"):
        ids = packing.encode(encoding, text)
        assert ids == plain.encode(text, add_special_tokens=False).ids and 50256 in ids


def test_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: a chain, a cycle, bad arguments and a lost result.
    calls = spark.createDataFrame(
        [(1, "a", 1, "f", '{"y": 2, "x": "s"}', None), (1, "b", 2, "f", '{"x": 3}', "a"), (1, "c", 3, "f", "oops", "b"),
         (2, "p", 1, "g", "{}", "q"), (2, "q", 2, "f", '{"x":"s","z":1}', "p"), (None, "n", 1, "f", "{}", None)],
        "conv_id long, call_id string, turn long, name string, arguments string, after string")
    results = spark.createDataFrame([(1, "a", 5, "late"), (1, "a", 2, "first"), (3, "z", 1, "lost")],
                                    "conv_id long, call_id string, turn long, content string")
    rows = {r["call_id"]: r for r in tool_calls.link_calls(
        calls, results, {"f": {"x": ("string", True), "y": ("integer", False)}}).collect()}
    assert [rows[c]["level"] for c in "abcpqz"] == [0, 1, 2, None, None, None]
    assert rows["a"]["arguments"] == '{"x":"s","y":2}' and rows["a"]["result"] == "first" and rows["a"]["errors"] == []
    assert rows["b"]["errors"] == ["x is not string"] and rows["c"]["errors"] == ["not a JSON object"]
    assert rows["p"]["errors"] == ["unknown tool"] and rows["q"]["errors"] == ["unexpected z"]
    assert rows["z"]["errors"] == ["no call"]


def test_scores_use_the_longest_context_kept(spark):
    # Few words, so nearly all are common; one is half of all, and what follows it depends on the word before it.
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(300):
        texts.append(" ".join(f"a{x} the b{(x + 1) % 4} the" for x in rng.integers(0, 4, 20)))
    texts += ["a1 the b2 once", "the a1 once the", None]
    rows = [(i, t, i % 5 > 0) for i, t in enumerate(texts)]
    # "once" is rare at this share, and each task takes its positions in several turns.
    share = 1e-4
    got = {r["id"]: r for r in suffix_tree_lm.score_texts(
        spark.createDataFrame(rows, "id long, text string, training boolean").repartition(3), share, judged=1000).collect()}

    def read(text):
        words = ["", "", *(text or "").split(), ""]
        return [(words[i], (words[i - 1],), (words[i - 1], words[i - 2])) for i in range(2, len(words))]
    root, after = {}, {}
    for _, text, _ in filter(lambda r: r[2], rows):
        for word, *states in read(text):
            root[word] = root.get(word, 0) + 1
            for s in states:
                after.setdefault(s, {}).setdefault(word, 0)
                after[s][word] += 1
    below = sum(root.values()) + 0.5 * (len(root) + 1)

    def chance(word, state, rare=None):  # ``rare`` is the probability that a word which is not common is judged with
        if not state:
            return rare if rare and word == "once" else (root.get(word, 0) + 0.5) / below
        seen, shorter = after.get(state, {}), state[:-1]
        n, d = sum(seen.values()), len(seen)
        own = lambda w, r=None: (seen.get(w, 0) + d * chance(w, shorter, r)) / (n + d)
        kept = n > 1 and sum(c * np.log2(own(w, share) / chance(w, shorter, share)) for w, c in seen.items()) >= 16
        return own(word, rare) if kept else chance(word, shorter, rare)
    for i, text, _ in [*rows[:20], *rows[-3:]]:
        assert got[i]["score"] == pytest.approx(sum(np.log10(chance(w, s)) for w, _, s in read(text)))
    assert sum(got[i]["score"] for i in range(0, 300, 5)) > 0.7 * sum(got[i]["base_score"] for i in range(0, 300, 5))
