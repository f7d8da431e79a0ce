"""Personal data compared with Python's own pattern search. All identifiers are made up for the test."""

import random
import re

from playrec.llm.personal_data import find_identifiers

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def seeds(text: str | None) -> list[tuple[str, int, int]]:
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_seeds_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", "a@b.c@d.e a.b@c.d.f_g@h.i", "1.2.3.4.5.6.7.8 001.2.3.0255 1.2.3.256", "😀 4539 1488 0343 6467 😀 +1 (555) 010-9999."]
    texts += ["1" * 50_000 + " " + "x" * 50_000 + "@", "4539148803436467 " * 3]
    parts = ["a@b.co", "@", ".", "1.2.3.4", "+", "4539148803436467", "4539148803436468", " ", "-", "+44 20 7946 0000", "(", "é", "99"]
    texts += ["".join(rng.choice(parts) for _ in range(12)) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, "x", 3) for k, t in enumerate(texts)], "doc_id int, text string, kind string, row_id int")
    found = find_identifiers(docs.union(docs.limit(3)))
    assert found.columns == ["doc_id", "kind", "row_id", "identifiers"]
    rows = found.collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        assert [(e["kind"], e["start"], e["end"]) for e in row["identifiers"] if e["seed"]] == seeds(texts[row["doc_id"]])


def test_contexts_reveal_unseen_identifiers(spark):
    texts = [f"Questions? Please call me on +1 (555) 010-{1000 + k} today" for k in range(8)]
    texts += ["So please call me on 555 0199 123 now", "the number 555 0199 123 again", "order no 12345678 went out"]
    texts += [f"we sold it for {n} euros" for n in ("1 000 000", "+44 20 7946 0000", "+44 20 7946 0001", "+44 20 7946 0002")]
    texts += ["we sold it for nothing"] * 20
    found = find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    learned = {r["doc_id"]: [texts[r["doc_id"]][e["start"] : e["end"]] for e in r["identifiers"] if not e["seed"]] for r in found}
    assert {k: v for k, v in learned.items() if v} == {8: ["555 0199 123"], 9: ["555 0199 123"]}


def test_no_texts(spark):
    assert find_identifiers(spark.createDataFrame([], "doc_id int, text string")).count() == 0
