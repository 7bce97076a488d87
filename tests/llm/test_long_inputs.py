"""Benchmark phrases and personal data against plain searches, with many phrases and with many matches in one text."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from loomkit.llm import contamination, language, link_trust, personal_data


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_contamination_matches_a_plain_search(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(contamination.arrays, "SLICE_BYTES", 2000)
    rng = random.Random(4)
    say = lambda n: " ".join(f"w{rng.randrange(60)}" for _ in range(n))
    items = [(f"i{k}", say(rng.choice([3, 5, 20, 40]))) for k in range(300)] + [("none", ""), ("null", None), (None, "w1"), ("i0", "w1 w2 w3 w4")]
    texts = [say(40) + " " + " ".join((rng.choice(items)[1] or "").split()[:30]) + ". " + say(5) for _ in range(120)] + ["", None, "w1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    windows = {(" ".join(w[i:i + 5]), item) for item, text in items if item is not None for w in [plain_words(text)] if w
               for i in range(max(1, len(w) - 4))}
    want = set()
    for i, text in enumerate(texts):
        w, hit, found = plain_words(text), set(), set()
        for phrase, item in windows:
            n = phrase.count(" ") + 1
            for at in range(len(w) - n + 1):
                if w[at] == phrase.split(" ", 1)[0] and " ".join(w[at:at + n]) == phrase:
                    hit.update(range(at, at + n))
                    found.add(item)
        want.add((i, len(w), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(w)))
    index = contamination.build_index(docs, str(tmp_path / "index"))
    found = contamination.contamination(index, spark.createDataFrame(items, "item_id string, text string"), words=5)
    assert {(r.id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in found.collect()} == want


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    """(start, kind, end) of the four known forms, straight from their definition."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    forms = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             (r"[0-9](?:[\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (form, good) in enumerate(forms)
                  for m in re.finditer(form, text or "") if good(m))


def test_known_forms_match_their_definition(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).select("doc_id", "text")
    # Made up: overlapping kinds, and one text with thousands of addresses.
    made = [(-1, "+4111 1111 1111 1111 é 1.2.3.4.5 a@b.c@d.e 999.1.1.1"), (-2, "é ".join(f"10.0.{i % 300}.1 x{i}@y.example" for i in range(6000)))]
    docs = docs.unionByName(spark.createDataFrame(made, "doc_id long, text string"))
    found = {(r.id, tuple((s.start, s.kind, s.end) for s in r.base)) for r in personal_data.find_personal_data(docs).collect()}
    assert found == {(r.doc_id, tuple(plain_spans(r.text))) for r in docs.collect()}


def test_contexts_find_grouped_numbers_and_names(spark):
    # Invented accounts: most have an address or a phone number, a few another kind of identifier.
    others = ["anna_k", "DE45 5001 0517 5408", "(030) 123 456", "j.doe"]
    rows = [(i, f"the user account: x{i}@mail.example, thanks" if i < 80 else f"the user account: {others[i - 80]}, thanks") for i in range(84)]
    found = {r.id: [s.value for s in r.spans] for r in personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [found[80 + i] for i in range(4)] == [[o] for o in others]


def test_redaction_of_overlapping_and_many_spans(spark):
    text = "é ".join(f"+1 (202) 555-{i:04d}" for i in range(3000)) + " \U0001f600 +4111 1111 1111 1111 end"
    df = spark.createDataFrame([(text,), (None,), ("none",)], "text string")
    clean = [r.x for r in df.select(personal_data.redact(F.col("text"), personal_data.known_forms(F.col("text"))).alias("x")).collect()]
    want, at = [], 0
    for start, kind, end in plain_spans(text):
        if start >= at:
            want.append(text[at:start] + f"[{personal_data.KINDS[kind]}]")
        at = max(at, end)
    assert clean == ["".join(want) + text[at:], None, "none"]


def test_only_texts_without_letters_have_no_language(spark):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr")], "text string, lang string")
    docs = spark.createDataFrame([(1, "the dog and the cat"), (2, "\ufdfa"), (3, "123 !"), (4, None), (5, "")], "doc_id int, text string")
    found = {r.doc_id: (r.language.lang_pred, r.language.score) for r in language.identify(docs, language.train_profiles(known)).collect()}
    assert found[1][0] == "en" and found[1][1] > 0 and found[2] == ("en", 0.0)
    assert [found[i] for i in (3, 4, 5)] == [("und", 0.0)] * 3


def test_scores_of_links_keep_their_sum(spark):
    edges = [("a", "b", 1), ("b", "c", 3), ("b", "d", 1), ("e", "a", 1)]
    seeds = {"a": 0.75, "e": 0.25}
    want, out = dict(seeds), {"a": 1, "b": 4, "e": 1}
    for _ in range(8):
        moved = {}
        for src, dst, n in edges:
            moved[dst] = moved.get(dst, 0) + 0.85 * want.get(src, 0) * n / out[src]
        lost = 1 - sum(moved.values())
        want = {h: moved.get(h, 0) + lost * seeds.get(h, 0) for h in "abcde"}
    found = link_trust.spread(spark.createDataFrame(edges, "src string, dst string, n long"),
                              spark.createDataFrame([("a", 3.0), ("e", 1.0)], "host string, weight double")).collect()
    assert {r.host: round(r.score, 9) for r in found} == {h: round(x, 9) for h, x in want.items()}
    assert abs(sum(r.score for r in found) - 1) < 1e-9
