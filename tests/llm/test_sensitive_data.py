"""Personal data and credentials against the patterns as stated, and what the learned parts
add.  All addresses, numbers and keys are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import pytest
import regex

from tarmac.llm import private_data, secret_scan
from tarmac.llm.documents import read_documents

SCHEMA = "doc_id bigint, text string, spans string"


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)


def luhn(digits):
    return sum(d if i % 2 == 0 else (2 * d, 2 * d - 9)[d > 4] for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def digits_of(found):
    return re.sub("[^0-9]", "", found)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits_of(m[0])) <= 19 and luhn(digits_of(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits_of(m[0])) <= 15),
}
SECRET = {
    "assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def by_pattern(text, kinds):
    found = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, (pattern, holds)) in enumerate(kinds.items())
             for m in regex.finditer(pattern, text) if holds(m)]
    spans = [s for _, _, s in sorted(found)]
    return (*(sum(s.startswith(name) for s in spans) for name in kinds), ",".join(spans))


def odd_texts():
    draw = random.Random(5)
    parts = ["+1 (415) 555-0100", "a.b@c.example.com", "@x.y", "10.0.0.1", "999.1.1.1.1", "4111 1111 1111 1111", "4111-1111",
             "é", "\n", " ", "-", ".", "+", "0", "255", "password", "PassWord: '", "api_key=", "secret", "AKIA", "Z9Y8X7W6V5U4T3S2",
             "0123456789abcdef", "token = ", "Kelvin", "K", "=", "\"", "tail"]
    return [None, "", *("".join(draw.choices(parts, k=draw.randrange(1, 40))) for _ in range(600))]


@pytest.mark.parametrize("find, kinds", [
    (lambda docs: private_data.find_private_data(docs, None), PERSONAL), (secret_scan.find_secrets, SECRET)])
def test_clear_cases_equal_the_patterns(spark, sf01, find, kinds):
    texts = odd_texts() + [r.text for r in read_documents(spark, sf01).limit(500).collect()]
    counts = [f"n_{name}" for name in kinds]
    rows = sorted(find(frame(spark, texts)).select("row.doc_id", *counts, "base_sha256", "spans").collect())
    found_any = 0
    for r, text in zip(rows, texts, strict=True):
        *expected, spans = by_pattern(text or "", kinds)
        assert [r[c] for c in counts] == expected and r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert set(spans.split(",")) <= set(r.spans.split(",")) or not spans
        found_any += bool(spans)
    assert found_any > 100


def test_disguised_numbers_are_found_and_dates_left_alone(spark):
    draw = random.Random(2)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    words = lambda: " ".join(f"w{draw.randrange(99)}x" for _ in range(8))  # no digits next to the numbers
    card = lambda: next(c for c in iter(lambda: number(16), None) if luhn(c))
    clear = [f"{words()} +1 ({number(3)}) 555-{number(4)} {words()} {card()} {words()} {number(9)}" for _ in range(300)]
    hidden = [f"{number(3)} 555 {number(4)}" for _ in range(100)] + [".".join(re.findall("....", card())) for _ in range(100)]
    harmless = ["2024-01-15 10", "2024-01-15 10:30", "1990-2000 1995-2005", "15.01.2024", "978-3-16-148410-0", "1999/2003",
                "31/12/1999 23.59", "2001-02-03"] * 25
    docs = frame(spark, clear + [f"{words()} {n} {words()}" for n in hidden + harmless])
    rows = sorted(private_data.find_private_data(docs, private_data.train(docs)).select("row.doc_id", "spans").collect())
    found = [bool(r.spans) for r in rows[300:]]
    recall, alarms = sum(found[:200]) / 200, sum(found[200:])
    assert recall > 0.9 and alarms == 0, (recall, alarms)


def test_long_texts_take_time_in_proportion(spark):
    part = "jo12@mail3.example.com or +1 (415) 555-0100, token=abcdef123456xyz, key q7Zt0PxW3mVb9LrKs2Yd, 415 555 0100\n"
    docs = frame(spark, [part * 50_000])  # more than 5 MB, on which comparing all spans would take hours
    began = time.perf_counter()
    found = private_data.find_private_data(docs, None).first()
    assert (found.n_email, found.n_phone) == (50_000, 50_000)
    found = secret_scan.find_secrets(docs).first()
    assert found.n_assign == 50_000 and found.spans.count("novel") <= 50_000
    assert time.perf_counter() - began < 120


def test_tokens_that_repeat_their_surroundings_are_no_secrets(spark):
    name = "order_item_2_quantity_total"
    texts = [f"the secret {name} of {name}s: {name}", "the secret x9Kq2mW7pLz4Tn8Rv5Yb of it"]
    found = sorted(secret_scan.find_secrets(frame(spark, texts)).select("row.doc_id", "spans").collect())
    assert [r.spans.split(":")[0] for r in found] == ["", "novel"]
    assert secret_scan.find_secrets(frame(spark, texts[:1]), threshold=0).first().spans.count("novel") == 2  # the third is far from "secret"
