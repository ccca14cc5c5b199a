"""Personal data search against a plain reading with Python's re module."""

import hashlib
import re

from lablens.llm.personal_data import find_personal_data, personal_data_report

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def passes(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text):
    spans = sorted(
        (m.start(), i, f"{kind}:{m.start()}:{m.end()}")
        for i, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "") if passes(kind, m.group()))
    return [s[2] for s in spans]


# Invented texts; no address, number or card in them is real.
TEXTS = [
    None, "", " ", "a@b.com_x@y.com and c@d e@f.g.h.", "1.2.3.4.5.6.7.8 300.1.1.1 0255.1.1.1 99999999999999999999999.1.1.1",
    "é😀 4111 1111 1111 1111, 4111-1111-1111-1112 x +1 (017) 555-7713 +1234", "x@y.z" * 50, "+1+12345678901 +1 2 3 4 5 6 7 8 9 0 -",
    "1" * 20000, "a" * 20000 + "@", "a@" + "b." * 5000, "4111111111111111 " * 300,
    "my iban GB82 WEST 1234 5698 7654 32 here, GB83 WEST 1234 5698 7654 32", "ssn 123-45-6789", "part 123-45-6789",
]


def test_matches_plain_reading(spark, sf0001):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "q@r.st", None)]
    made = spark.createDataFrame(rows, "doc_id long, text string, findings string")
    docs = made.select("doc_id", "text").union(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text"))
    texts = sorted(((r.doc_id is None, r.doc_id or 0, r.text or "") for r in docs.collect()))
    got = sorted(personal_data_report(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0, r.base_sha256))
    want = sorted((n, i, hashlib.sha256(",".join(plain(t)).encode()).hexdigest(), len(plain(t))) for n, i, t in texts)
    assert [(r.doc_id is None, r.doc_id or 0, r.base_sha256, r.n_email + r.n_ip + r.n_card + r.n_phone) for r in got] == want
    assert personal_data_report(made).count() == len(rows)
    assert personal_data_report(made.limit(0)).collect() == []


def test_checksum_and_context_kinds(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: [(f.kind, f.found) for f in r.findings] for r in find_personal_data(docs).collect()}
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in found[12]
    assert not any(f == "GB83 WEST 1234 5698 7654 32" for _, f in found[12])
    assert found[13] == [("ssn", "123-45-6789")] and found[14] == []


def test_lists_and_neighbouring_words(spark):
    # Made-up numbers; the account numbers are the usual public examples.
    several = [f"{n}-45-6789" for n in range(123, 131)]
    texts = ["SSN 123-45-6789, 987-65-4321", "SSN " + ", ".join(several), "AT611904300234573201 BIC", "AT611904300234573201 BANK BIC",
             "AT61 1904 3002 3457 3201 DE89 3704 0044 0532 0130 00"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [f.found for f in r.findings if f.kind in ("ssn", "iban")] for r in find_personal_data(docs).collect()}
    assert found == {0: ["123-45-6789", "987-65-4321"], 1: several, 2: ["AT611904300234573201"], 3: ["AT611904300234573201"],
                     4: ["AT61 1904 3002 3457 3201", "DE89 3704 0044 0532 0130 00"]}


def test_many_findings_in_one_text(spark):
    # Made-up addresses. The time grows with the text, not with its square.
    text = " ".join(f"user{i}@mail.example.com wrote," for i in range(50000))
    report = personal_data_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    want = hashlib.sha256(",".join(plain(text)).encode()).hexdigest()
    assert (report.n_email, report.base_sha256) == (50000, want)
