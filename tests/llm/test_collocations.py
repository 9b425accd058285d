"""Collocations against counting everything in plain Python; all texts are made up for the tests."""

import random
import re
from collections import Counter

from wardstat.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string"


def brute_force(rows, support, top):
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                count.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= support}
        found = []
        for p, a in candidates.items():
            longer = (b for q, b in candidates.items() if len(q) > len(p) and p in (q[:2], q[1:]))
            if any(100 * b >= 50 * a for b in longer):
                continue
            score, k = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_collocations_match_brute_force(spark):
    rng = random.Random(6)
    words = ["New", "york", "city", "the", "of", "é", "日本", "A", "a", "x\x1cy", "it's", "end"]
    gaps = [" "] * 12 + ["  ", "\t", " \t", ", ", ".", "\n", "\r\n", " ! ", "\x0b"]
    rows = [(1, None, "en", ""), (2, "", None, ""), (None, "a a a a", "und", None), (4, " . ", "xx", "")]
    for i in range(600):
        text = "".join(w + rng.choice(gaps) for w in rng.choices(words, range(12, 0, -1), k=rng.randint(1, 40)))
        rows.append((i, text, rng.choice(["en", "en", "fr", None]), "clash"))
    rows += [(7, "one same line here", "en", "")] * 50 + [(8, "very long text " * 60_000, "de", "")]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(9)
    for support, top in ((10, 2000), (25, 7)):
        got = collocations(documents, support, top)
        assert sorted(map(tuple, got.collect())) == brute_force(rows, support, top)
    assert [t for _, t in got.dtypes] == ["string", "bigint", "string"] + ["bigint"] * 5
    assert collocations(documents.limit(0)).count() == 0
