"""Licences, periodic runs and phrases on small built rows, against plain loops.
All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from trialscope.llm import license_scan, periodic_runs, phrase_mining, queries
from trialscope.llm.license_texts import NOTICES

DOCS = "doc_id long, text string, lang string, n_words long, matches string, runs string"
ODD = [(None, None, None, None, None, None), (1, "", None, 0, "x", "y"), (1, "", None, 0, "x", "y"), (2, " \n\t ", "en", None, None, None)]


def docs(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, 0, "clash", "clash") for i, t in enumerate(texts, 10)] + ODD, DOCS)


def plain_statements(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    found = [
        (i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
    ]
    return len(words), sorted(found)


def test_licence_statements_and_notices(spark):
    rng = random.Random(2)
    words = "under the MIT license apache version 2 cc by nc é 日本 of".split()
    texts = [rng.choice([" ", "-", "\x7f", "\n//"]).join(rng.choices(words, k=rng.randint(0, 400))) for _ in range(60)]
    mit, gpl = NOTICES[0][1], next(text for label, text, _ in NOTICES if label == "gpl")
    texts += [
        "int main() {}\n# " + mit.replace(",", ",\n# ").replace("this software and", "this software (the tool) and") + "\nreturn 0;",
        "permission free software rights merge publish sublicense copies",
        f"{gpl} {'and so on ' * 60_000} {mit}",
        "Released under the MIT License. " * 3,
    ]
    table = docs(spark, texts)
    rows = license_scan.scan(table).collect()
    assert len(rows) == len(texts) + 4
    found = {r.doc_id: r for r in rows}
    for i, text in [*enumerate(texts, 10), (None, None), (1, ""), (2, "")]:
        n, stated = plain_statements(text)
        assert found[i].n_words == n
        assert sorted((m.start, m.label) for m in found[i].matches if m.stated) == stated
    noticed = [[(m.label, m.start) for m in found[70 + k].matches if not m.stated] for k in range(4)]
    assert noticed[0][0][0] == "mit" and abs(noticed[0][0][1] - 2) <= 4 and len(noticed[0]) == 1
    assert noticed[1] == [] and [m[0] for m in noticed[2]] == ["gpl", "mit"]
    assert license_scan.scan(spark.createDataFrame([], DOCS)).isEmpty()


def plain_runs(words, shortest=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + q - start >= max(shortest, 2 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_direct_comparison(spark):
    rng = random.Random(4)
    texts = ["a" + " b a" * 30, "x " * 5000, "one two three"]
    for _ in range(250):
        words = rng.choices("abcdefgh"[: rng.choice([1, 2, 3, 8])], k=rng.randint(0, 80))
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randint(0, len(words)), rng.randint(1, 9)
            words[at:at] = rng.choices("abcxyz", k=period) * rng.randint(2, 5)
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    rows = periodic_runs.periodic_runs(docs(spark, texts)).collect()
    assert len(rows) == len(texts) + 4
    found = {r.doc_id: r for r in rows}
    for i, text in [*enumerate(texts, 10), (None, ""), (1, ""), (2, "")]:
        words = text.split()
        runs = [tuple(r) for r in found[i].runs]
        if len(words) < 1000:
            assert runs == plain_runs(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert found[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert [tuple(r) for r in found[11].runs] == [(0, 5000, 1)] and found[11].text == "x"
    assert periodic_runs.periodic_runs(spark.createDataFrame([], DOCS)).isEmpty()
    longest = queries.run_digests(docs(spark, ["a b " * 10 + "c " * 20])).where("doc_id = 10").first()
    assert (longest.n_runs, longest.start, longest.length, longest.period, longest.exponent_milli) == (2, 0, 20, 2, 10_000)


def plain_collocations(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts.update((lang or "und", *words[i : i + n]) for i in range(len(words) - n + 1))
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = []
    for (lang, *words), a in often.items():
        holders = [b for (other, *w), b in often.items() if other == lang and len(w) > len(words) and f" {' '.join(words)} " in f" {' '.join(w)} "]
        if any(100 * b >= 80 * a for b in holders):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), *cuts[k], totals[lang]))
    ranked, result = Counter(), set()
    for lang, score, a, phrase, left, right, n in sorted(found):
        ranked[lang] += 1
        if ranked[lang] <= top:
            result.add((lang, ranked[lang], phrase.decode(), -a, left, right, n, -score))
    return result


def test_collocations_match_direct_counts(spark):
    rng = random.Random(6)
    words = ["New", "york", "city", "é", "a", "a\x01", "the", "\x01", *(f"w{i}" for i in range(30))]
    rows = [(None, None), ("en", ""), ("de", " \t. ")]
    for _ in range(400):
        own = []
        while len(own) < 60:
            own += rng.choice([["new", "York", "city"], ["the", "a"], [rng.choice(words)], rng.choices(words[:4], k=2), [rng.choice(".,!\n")]])
        rows.append((rng.choice(["en", "en", "de", None, "e n"]), rng.choice([" ", "\t "]).join(own)))
    table = spark.createDataFrame([(t, g, 1, "x") for g, t in rows], "text string, lang string, count int, phrase string").repartition(5)
    expected = plain_collocations(rows, 20, 50)
    assert {tuple(r) for r in phrase_mining.collocations(table, least=20, top=50).collect()} == expected
    assert phrase_mining.collocations(table.limit(0)).isEmpty()


def test_phrases_that_span_ranges_are_summed():
    rng = random.Random(8)
    texts = [(b"65 ", b" ".join(rng.choices([b"a", b"b", b"c", b"dd"], k=50))) for _ in range(60)]
    suffixes, counts = phrase_mining.sorted_suffixes(texts, 4)
    assert suffixes.to_pylist() == sorted(suffixes.to_pylist()) and counts.sum() == 3000
    for size in (len(suffixes), 97, 40, 7):
        total = Counter()
        for at in range(0, len(suffixes), size):
            total.update(dict(phrase_mining.range_counts(suffixes[at : at + size], counts[at : at + size], 30)))
        plain = Counter()
        for _, text in texts:
            words = text.split()
            plain.update((b"65", *words[i : i + n]) for n in range(0, 5) for i in range(50 - n + (n > 0)))
        assert {p: n for p, n in total.items() if n >= 30} == {p: n for p, n in plain.items() if n >= 30}


def test_suffixes_leave_tasks_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(phrase_mining, "RANGE_BYTES", 1 << 18)
    rng = random.Random(8)
    texts = [(rng.choice(["en", "de"]), " ".join(f"w{rng.randint(0, 300)}" for _ in range(20_000))) for _ in range(30)]
    table = spark.createDataFrame(texts, "group string, text string").repartition(2)
    bounds = phrase_mining.range_bounds(table, 4)
    parts = phrase_mining.suffix_ranges(table, bounds, 4).collect()
    assert len(bounds) > 5 and max(len(p.block) for p in parts) < 1 << 20
    words = Counter()
    for part in parts:
        suffixes, counts = phrase_mining.unpacked([part.block])
        words[part.range] += int(counts.sum())
        assert part.range == 0 or suffixes[0].as_py() >= bounds[part.range - 1]
        assert part.range == len(bounds) or suffixes[-1].as_py() < bounds[part.range]
    assert sum(words.values()) == 30 * 20_000 and set(words) == set(range(len(bounds) + 1))


def test_counts_beyond_64_bits_of_product_stay_exact(spark):
    a, b = 9_000_000_000_000_001, 9_000_000_000_000_002
    score = spark.range(1).select(phrase_mining.cohesion(F.lit(a), F.lit(a), F.lit(b)).alias("s")).first().s
    assert score == 2_000_000 * a // (a + b) and math.isclose(score, 1_000_000, rel_tol=1e-5)
