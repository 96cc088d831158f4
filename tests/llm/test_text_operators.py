"""Toxicity, SimHash groups, personal data, source mix and language model on
small built rows, against plain loops.  All texts, numbers and addresses are
made up for the tests."""

import math
import os
import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from trialscope.llm import language_model, mixing, packing, personal_data, simhash, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"
ODD = [(None, None, None, None, None, None), (1, "", None, "", 0, "x"), (1, "", None, "", 0, "x"), (2, " \n\t ", "en", None, 3, None)]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", 0, "clash") for i, t in enumerate(texts, 10)] + ODD, DOCS)


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_toxicity_finds_known_words_and_keeps_odd_rows(spark):
    rng = random.Random(3)
    words = ["tree", "house", "river", "stone", "cloud", "field", "bread", "window"]
    rows = []
    for i in range(240):
        text = rng.choices(words, k=rng.randint(5, 40))
        if i % 4 == 0:
            text[rng.randrange(len(text))] = rng.choice(["grumblefool", "grumblefools", "Mudbrain!"])
        rows.append(" ".join(text))
    table = docs(spark, rows)
    labels = spark.createDataFrame([(i + 10, int(i % 4 == 0)) for i in range(160)] + [(None, 1), (11, None)], "doc_id long, toxic int")
    model = toxicity.fit(table, labels)
    got = toxicity.score(table, model)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "predicted"]
    held = [(r.doc_id, r.predicted) for r in got.collect() if r.doc_id and r.doc_id >= 170]
    assert sum(p == ((i - 10) % 4 == 0) for i, p in held) >= 0.95 * len(held)
    assert got.count() == 244 and got.where("score is null or score < 0 or score > 1").isEmpty()
    long_text = " ".join(["tree"] * 150_000 + ["grumblefool"])
    assert model.scores([long_text])[0] > 0.5 > model.scores(["tree " * 150_000])[0]
    assert toxicity.score(empty(spark), toxicity.fit(empty(spark), labels)).isEmpty()


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choices("abcdefghij", k=60)) for _ in range(25)]
    texts = base + [t + " z" for t in base[:12]] + base[:3] + ["one Two", "ONE two"]
    rows = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 10)} | {1: 0, 2: 0}
    root = {i: i for i in prints}
    for _ in prints:
        for i, j in ((i, j) for i in prints for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3):
            root[i] = root[j] = min(root[i], root[j])
    assert rows == {(i, f"{p:016x}", root[i]) for i, p in prints.items()} | {(None, "0" * 16, 1)}
    assert simhash.near_duplicates(empty(spark)).isEmpty()


def test_personal_data_spans(spark):
    texts = [
        "mail a.b@x-y.org, from 10.0.0.255 not 10.0.0.256",
        "😀 +1 (555) 010-9999 and 4111 1111 1111 1111.",
        "call +1 (555) 010-9999 4111111111111111 now",  # one run of digits for the plain patterns
        "no data: 12 34, a@b, 4111111111111112",
        "a" * 200_000 + "@",
    ]
    found = personal_data.find(docs(spark, texts), ["doc_id", "text"])
    rows = {
        r.doc_id: (r.exact, r.spans, r.masked)
        for r in found.select(
            "doc_id", personal_data.listed(F.col("exact")).alias("exact"), personal_data.listed(F.col("spans")).alias("spans"),
            personal_data.masked(F.col("text"), F.col("spans")).alias("masked"),
        ).collect()
    }
    assert rows[10][0] == "email:5:16,ip:23:33"
    assert rows[10][2] == "mail [EMAIL], from [IP] not 10.0.0.256"
    assert rows[11][0] == "phone:2:19,card:24:43"
    assert rows[12][0] == "" and "card:23:39" in rows[12][1]
    assert rows[13][:2] == rows[14][:2] == rows[1][:2] == ("", "")
    assert rows[None] == ("", "", None)
    assert personal_data.find(empty(spark), ["doc_id"]).isEmpty()


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 90), "en", f"s{i * i % 7 % 4}", 0, "") for i in range(3000)]
    got = mixing.mix(spark.createDataFrame(rows + ODD, DOCS)).toPandas()
    assert len(got) == 3004 and (got["copies"] <= 2).all()
    taken = (got["copies"] * got["size"]).groupby(got["target"]).sum()
    for target, words in taken.items():
        assert abs(words - target) <= 0.02 * target + 90
    again = mixing.mix(spark.createDataFrame(rows + ODD, DOCS).repartition(7)).toPandas()
    key = ["doc_id", "copies"]
    assert sorted(map(str, got[key].values.tolist())) == sorted(map(str, again[key].values.tolist()))
    assert mixing.mix(empty(spark)).isEmpty()


def test_mix_balances_lengths_over_all_sources(spark):
    rng = random.Random(7)
    lengths = {"a": (5, 60), "b": (40, 400), "c": (100, 900)}
    rows = [(s, rng.randint(*between)) for s, between in lengths.items() for _ in range(250)]
    got = mixing.mix(spark.createDataFrame([(i, "w " * n, "en", s, 0, "") for i, (s, n) in enumerate(rows)], DOCS), share=0.5).toPandas()
    size, source = np.array([n for _, n in rows], float), np.array([s for s, _ in rows])
    far = np.log(size) - (size * np.log(size)).sum() / size.sum()
    target = {s: got[[rows[i][0] == s for i in got.doc_id]].target.iloc[0] for s in lengths}

    def rates(weight):
        """Rates with this multiplier of the length that give each source its target."""
        found = np.zeros(len(size))
        for s, words in target.items():
            own, low, high = source == s, -50.0, 50.0
            for _ in range(100):
                tilt = (low + high) / 2
                found[own] = np.minimum(np.exp(tilt + weight * far[own]), 2)
                low, high = (tilt, high) if (found[own] * size[own]).sum() < words else (low, tilt)
        return found

    low, high = -5.0, 5.0
    for _ in range(60):
        weight = (low + high) / 2
        slope = (rates(weight) * size * far).sum() + mixing.STRAIN * sum(target.values()) * weight
        low, high = (weight, high) if slope < 0 else (low, weight)
    want = rates(weight)
    assert weight > 0.1 and want[source == "c"].std() > 0.01
    copies = got.set_index("doc_id").copies.sort_index().to_numpy()
    for s, words in target.items():
        own = source == s
        assert abs((copies * size)[own].sum() - words) <= size[own].min()
        # Long and short halves of a source are taken as the rates say.
        long = own & (size > np.median(size[own]))
        assert abs((copies - want)[long].sum()) <= 6


def test_mix_settles_long_documents(spark):
    lengths = [30_000 + i % 3 for i in range(10)] + [40 + i % 5 for i in range(2550)]
    rows = [(i, "w " * n, "en", "mixed", 0, "") for i, n in enumerate(lengths)]
    got = mixing.mix(spark.createDataFrame(rows, DOCS), share=0.4).toPandas()
    assert abs((got["copies"] * got["size"]).sum() - got["target"][0]) <= 40
    assert got["copies"][got["size"] >= 30_000].sum() == 4
    assert 0.35 < got["copies"][got["size"] < 30_000].mean() < 0.45


def test_language_model_base_and_gain(spark):
    texts = ["the cat sat on the mat"] * 6 + ["The dog sat on a log", "unheard words only", "the cat sat on the mat"]
    table = docs(spark, texts)
    trains = F.col("doc_id") < 17
    rows = {r.doc_id: r for r in language_model.log_probabilities(table, trains).collect()}
    words = {i: t.lower().split() + [""] for i, t in enumerate(texts, 10)} | {1: [""], 2: [""]}
    counts = Counter(w for i, ws in words.items() if i < 17 for w in ws for _ in range(2 if i == 1 else 1))
    total = sum(counts.values())
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert math.isclose(rows[i].base_score, base) and rows[i].train_tokens == total
        assert (rows[i].n_tokens, rows[i].n_known) == (len(ws), sum(w in counts for w in ws))
    assert rows[18].score > rows[18].base_score and rows[None].n_tokens == 1
    assert language_model.log_probabilities(empty(spark), trains).isEmpty()


def test_packing_is_whole_and_tight(spark):
    rng = random.Random(4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["word " * rng.randint(1, 1500) for _ in range(300)] + ["x y " * 9000, "<|endoftext|>"]
    got = packing.packed_documents(docs(spark, texts), path).toPandas()
    assert (got.groupby("sequence_id")["length"].sum() <= 2048).all()
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
    assert got["sequence_id"].nunique() <= math.ceil(got["length"].sum() / 2048) * 1.02 + 1
    assert got[got["doc_id"].isna()]["length"].tolist() == [1]
    assert got[got["doc_id"] == 311]["length"].tolist() == [2]
    assert packing.packed_documents(empty(spark), path).isEmpty()
