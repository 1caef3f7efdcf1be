"""Surrogates: found data, format, distinctness, and references that stay intact.

All names, numbers, addresses and tokens are made up for the test.
"""

import random

from quarry.llm import surrogates as S

KEY = b"test"


def _values(text):
    return [(kind, text[a:b]) for a, b, kind in S.find_entities(text)]


def test_kinds_are_found_and_ordinary_text_is_not():
    text = ('Dr. Ada Smith <ada.smith@mail.example.com>, +1 (714) 555-9345, 10.20.30.40, '
            '4111 1111 1111 1111 4111111111111111, token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"')
    assert _values(text) == [
        ("name", "Ada"), ("name", "Smith"), ("email", "ada.smith@mail.example.com"),
        ("phone", "+1 (714) 555-9345"), ("ip", "10.20.30.40"), ("card", "4111 1111 1111 1111"),
        ("card", "4111111111111111"), ("token", "04dbebab91ab85687d33eeaaf9ac699e1188f962")]
    for plain in ("Version 2.0 of 2020-01-01 12:30, page 1,234,567", "Leon said a token of thanks",
                  "a @ b", "", "x" * 500, "www.example.com/" + "a-" * 40):
        assert _values(plain) == [], plain


def test_numbers_beside_dates_and_times_and_short_phone_numbers_are_found():
    for text, expected in {
            "2024-01-05 192.168.1.20": [("ip", "192.168.1.20")],
            "12:00:03 10.0.0.5": [("ip", "10.0.0.5")],
            "12:00:03 192.168.10.25": [("ip", "192.168.10.25")],
            "from 10.0.0.5:8080, 10.0.0.6.": [("ip", "10.0.0.5"), ("ip", "10.0.0.6")],
            "(2024-01-05) +1 714 555 9345": [("phone", "+1 714 555 9345")],
            "05.01.2024 12:30 612 345 678": [("phone", "612 345 678")],
            "call 612345678 or 555-1234": [("phone", "612345678"), ("phone", "555-1234")],
            "06.12.34.56.78, (030) 12345": [("phone", "06.12.34.56.78"), ("phone", "(030) 12345")],
    }.items():
        assert _values(text) == expected, text
    for plain in ("1990-1995", "2024-01-05T12:00:03Z", "3.1415926", "1 234 567", "20240105"):
        assert _values(plain) == [], plain


def test_names_are_found_after_any_mark():
    for mark in "“‘[(/—":
        assert _values(f"{mark}Dr. Smith said") == [("name", "Smith")], mark


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 10, 97, 1000):
        assert sorted(S.permute(i, size, KEY) for i in range(size)) == list(range(size))


def test_format_script_and_gender_are_kept():
    assert S.surrogate("name", "Smith", KEY).istitle()
    for names in S.GIVEN_NAMES:
        new = [S.surrogate("name", n, KEY) for n in names.split()]
        assert sorted(new) == sorted(names.split()) and all(a != b for a, b in zip(new, names.split()))
    russian = S.surrogate("name", "Волков", KEY)
    assert len(russian) == 6 and all("а" <= ch <= "я" for ch in russian.lower())
    rng = random.Random(1)
    for _ in range(200):
        body = "".join(rng.choices("0123456789", k=15))
        good = body + str(S._check_digit(body))
        new = S.surrogate("card", good, KEY)
        assert len(new) == 16 and new[-1] == str(S._check_digit(new[:-1])) and new != good


def test_references_stay_intact(spark):
    docs = spark.createDataFrame(
        [(1, "Ms. Ada Smith wrote. Smith (ada@x.example.com) called +1 (714) 555-9345.", "a"),
         (2, "Ms. Smith, 714-555-9345 or Ada@X.example.com", "b"), (3, None, "c"), (4, "nothing", "d")],
        "doc_id bigint, text string, n_replaced string")
    out = {r["doc_id"]: r for r in S.replace_personal_data(docs, "secret").collect()}
    assert out[3]["text"] == "" and out[4]["text"] == "nothing"
    first, second = out[1]["text"], out[2]["text"]
    surname = second.split()[1].rstrip(",")
    assert first.count(surname) == 2 and surname != "Smith"
    assert "Ada" not in first + second and "555-9345" not in first + second
    assert second.split()[-1] in first
    digits = lambda t: "".join(ch for ch in t if ch.isdigit())
    assert digits(first)[-10:] == digits(second)


def test_no_two_values_share_a_surrogate(spark):
    rows = [(i, f"mail u{i}@m{i % 7}.example.com from 10.0.{i % 250}.{i // 250} or +1 (200) 555-{i:04d}")
            for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    pairs = S.surrogate_pairs(docs, S.safe_key(docs, "secret")).collect()
    assert len(pairs) == len({(r["kind"], r["surrogate"]) for r in pairs}) == 2700
    assert S.replace_personal_data(docs.limit(0), "secret").count() == 0
