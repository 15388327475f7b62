"""All persons, numbers and addresses here are made up for the tests."""
import hashlib
import re

from attrition.llm.personal_data import CARD, account_spans, find_personal_data, luhn, mod_97

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                  "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if ok:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


ODD = [
    "a@b.c_d@e.f x@y@z.org @q.de a@b a@.b é.ö@x.y.z", "1.2.3.4.5.6.7.8 999.1.1.1 12.34.56 0001.2.3.4 1.2.3.4.",
    "4111 1111 1111 1111-4111-1111-1111-1111 4111111111111112 +1 (555) 010-9999 +49.30.12 ++12 345 6789",
    "IBAN DE89 3704 0044 0532 0130 00, IBAN DE88370400440532013000 é 4111111111111111", "", "\n", "a" * 3000 + "1" * 6000 + "@", None,
]


def test_spans_match_plain_patterns(spark, sf_small, make_docs):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").union(make_docs([(1000 + i, t) for i, t in enumerate(ODD)]))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[r.doc_id][:80]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in want) for k in PATTERNS]
        spans = r.spans.split(",") if r.spans else []
        assert spans[:len(want)] == want and len(spans) == len(r.scores)
    assert "iban:5:32" in next(r.spans for r in rows if r.doc_id == 1003)


def test_context_raises_the_score(make_docs):
    near, far = find_personal_data(make_docs([(1, "visa card 4111111111111111"), (2, "xx 4111111111111111")])).orderBy("doc_id").collect()
    assert near.scores[0] > far.scores[0]


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112") and CARD.fullmatch("4111 1111")
    assert mod_97("DE89370400440532013000") and not mod_97("DE88370400440532013000")


def test_account_numbers_end_where_their_country_says():
    number = "DE89370400440532013000"
    for after in (" BIC COBADEFFXXX", " 2024", " GB82 WEST 1234 5698 7654 32", ", paid", ""):
        assert account_spans(f"IBAN {number}{after}")[0] == ("iban", 5, 27)
    assert account_spans(f"{number} GB82 WEST 1234 5698 7654 32 X") == [("iban", 0, 22), ("iban", 23, 50)]
    assert account_spans(f"AB12 {number} BIC") == [("iban", 5, 27)]
    assert account_spans(f"{number}1") == []
