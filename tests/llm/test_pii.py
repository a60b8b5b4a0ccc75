import hashlib
import re

from blazeline.llm import pii

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    spans = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                spans.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(spans)]


def test_strict_spans_match_the_formats(spark):
    # All data below are made up for the test.
    texts = ["a é😀 x.y@mail.example.com, b@c.org_d@e.org and +1 (607) 555-1595.", "10.0.0.255 1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4",
             "4111 1111 1111 1111 or 4111111111111112 or 4111-1111-1111-1111x", "", None, "@ @@ a@b @b.c +1 2", "9" * 30_000,
             "a" * 50_000 + "@x.io", "+44 20 7946 0958, +1", "4111111111111111", "call 555-0100 1.2.3.4"] + [
             f"write to user{i}@example.com or +1 607 555 {1000 + i} about order {i * 7919} of 12.{i}" for i in range(60)]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = pii.find_personal_data(docs).collect()
    assert len(got) == len(rows)
    text_of = dict(rows)
    for r in got:
        strict = expected(text_of[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(strict).encode()).hexdigest(), r
        assert set(strict) <= set(filter(None, r.spans.split(",")))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k + ":") for s in strict) for k in PATTERNS]
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def found_beyond_strict(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pii.find_personal_data(docs).collect()
    return {r.doc_id: {texts[r.doc_id][int(a):int(b)] for _, a, b in (s.split(":") for s in r.spans.split(",") if s)}
            - {texts[r.doc_id][int(a):int(b)] for a, b in ((s.split(":")[1:]) for s in expected(texts[r.doc_id]))}
            for r in rows}


def with_check_digit(digits):
    return next(digits + str(c) for c in range(10) if luhn(digits + str(c)))


def test_trees_find_numbers_outside_the_strict_formats(spark):
    # All numbers below are made up for the test.
    card = lambda i: with_check_digit(f"4111{i * 7919 % 10**11:011d}")
    spaced = lambda c: " ".join(c[k:k + 4] for k in range(0, 16, 4))
    texts = [f"Call +1 607 555 {1000 + i} or (607) 555-{2000 + i} about order {10**8 + i * 7919} of 2021-03-{10 + i % 20}."
             for i in range(300)]
    texts += [f"Paid by card {spaced(card(i))} on time." for i in range(300)]
    texts += [f"Cards {spaced(card(1000 + i))} {spaced(card(2000 + i))} were used." for i in range(50)]
    got = found_beyond_strict(spark, texts)
    phones = sum(f"(607) 555-{2000 + i}" in got[i] for i in range(300))
    assert phones > 270, phones
    assert sum(any(s.isdigit() or s.startswith("2021") for s in got[i]) for i in range(300)) < 15
    pairs = sum({spaced(card(1000 + i)), spaced(card(2000 + i))} <= got[600 + i] for i in range(50))
    assert pairs > 45, (pairs, got[600], got[601])


def test_parts_of_a_run(spark):
    runs = spark.createDataFrame([("a", 5, "(607) 555-1595 12", "", "")], "key string, start int, match string, before string, after string")
    got = {(r.start, r.end, r.match, r.more_before, r.more_after) for r in pii.number_parts(runs).collect()}
    assert got == {(5, 19, "(607) 555-1595", False, True), (5, 22, "(607) 555-1595 12", False, False),
                   (11, 19, "555-1595", True, True), (11, 22, "555-1595 12", True, False)}


def test_trees_learn_from_every_candidate(spark, monkeypatch):
    # All data below are made up for the test.
    docs = spark.createDataFrame([(i, f"write to user{i}@example.com or call +1 607 555 {1000 + i}, order {1_000_000 + i * 7919}") for i in range(80)],
                                 "doc_id long, text string")
    written, fitted, materialize = {}, [], pii.materialize

    class Recorded(pii.GBTClassifier):
        def fit(self, rows):
            fitted.append(rows.count())
            return super().fit(rows)

    def kept(df, name):
        written[name] = materialize(df, name)
        return written[name]

    monkeypatch.setattr(pii, "GBTClassifier", Recorded)
    monkeypatch.setattr(pii, "materialize", kept)
    pii.find_personal_data(docs).collect()
    assert max(fitted) == written["pii-candidates"].count()
