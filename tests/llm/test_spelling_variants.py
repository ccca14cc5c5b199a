"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from lablens.llm.spelling_variants import group_spellings


def one_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return any(a[at + i:] == b[at + j:] for i, j in ((0, 1), (1, 0), (1, 1)))


def test_matches_all_pairs(spark):
    draw = random.Random(8)
    # Made-up words over few letters, so that many are near each other; some hold accented letters.
    words = ["".join(draw.choices("abé", k=draw.randint(4, 7))) for _ in range(300)] + ["Colour", "color", "colouR", "ÀBCDE", "àbcde"]
    texts = [" ".join(draw.choices(words, weights=range(1, len(words) + 1), k=400)) for _ in range(20)]
    for size in (62, 63, 64, 65, 300):
        long = "".join(draw.choices("abé", k=size))
        texts += [f"{long} {long} {long} {long}b {long}b {long}b {long[:40]}{long[41:]} b{long} b{long}"] * 3
    texts += [None, "", "1 2", "colour-colour colour,color color.color color color color", "aaaaab" * 3000, texts[0]]
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    want, forms = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_apart(word, other))
        forms[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
        want[word] = (n, len(near), counts[forms[word]] if forms[word] else None)
    def root(word):
        return root(forms[word]) if forms[word] else word
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = group_spellings(docs).collect()
    assert {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == {
        (w, forms[w], root(w), *v) for w, v in want.items()} and len(got) == len(want)
    assert any(forms.get(forms[w]) for w in forms if forms[w])
    assert group_spellings(docs.limit(0)).collect() == []
