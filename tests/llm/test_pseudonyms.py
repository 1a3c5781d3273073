"""Pseudonyms keep formats and links. All personal data here is made up for the test."""

import time

from linkstats.llm.pseudonyms import Feistel, luhn_digit, pseudonymize, replace_values


def test_feistel_is_a_permutation():
    permute = Feistel(b"k")
    for size in (1, 2, 3, 10, 97, 1000):
        assert sorted(permute("x", i, size) for i in range(size)) == list(range(size))


def test_formats_and_links():
    replace = replace_values(b"key")
    values = [
        "4539 1488 0343 6467", "+1 (152) 555-8590", "10.20.30.40", "1987-02-28", "31.12.1999", "12/25/2001", "25/12/2001", "7/4/1987",
        "078-05-1120", "GB82 WEST 1234 5698 7654 32", "jo.doe7@mail.example.com", 'token = "0641917ea4e9feb9"', "password=5aB19xQ_2",
        "+44 20 7946 0958",
    ]
    for value in values:
        new, n = replace(f"x {value}, y {value}.")
        a = new[2 : 2 + len(value)]
        assert n == 2 and new == f"x {a}, y {a}." and a != value, (value, new)
        assert [c.isalnum() for c in a] == [c.isalnum() for c in value]
        assert replace(a)[1] == 1, a
    card, spaced = replace("4539148803436467")[0], replace("4539 1488 0343 6467")[0]
    assert spaced.replace(" ", "") == card and luhn_digit(card[:-1]) == card[-1]
    assert replace("555-867-5309")[0].replace("-", "") == replace("+1 555 867 5309")[0].replace(" ", "")[2:]


def test_clean_text_stays():
    replace = replace_values(b"key")
    for text in ("", "In 1999 we sold 12 of 4539148803436468", "v1.2.3.4.5", "300.1.2.3", "2001-02-30", "a@b", "my token of love", "1234567890123"):
        assert replace(text) == (text, 0)


def test_value_after_a_number_that_fails(spark):
    text = "ab 555-3296 4524132264652876 cd 7 4524132264652876"
    new, n = replace_values(b"key")(text)
    assert n == 2 and "4524132264652876" not in new and "555-3296" in new


def test_values_followed_by_short_words_and_numbers():
    replace = replace_values(b"key")
    values = {
        "4539 1488 0343 6467": [" 12/27", " 124", " 12 27", "-124"],
        "3782 822463 10005": [" 1234", " 12/27"],
        "4539148803436467": [" 12/27", " 124"],
        "NL91 ABNA 0417 1643 00": [" for", " is mine"],
        "BE68 5390 0754 7034": [" for", " from us", " with this note"],
        "BE68539007547034": [" for", " from us"],
        "ES91 2100 0418 4502 0005 1332": [" for", " 12"],
        "+44 20 7946 0958": [" 10 30 45"],
    }
    for value, rests in values.items():
        alone = replace(value)[0]
        for rest in rests:
            new, n = replace(f"pay {value}{rest}.")
            assert n == 1 and value not in new, (value, rest, new)
            if value[0] != "+":
                assert new == f"pay {alone}{rest}.", (value, rest, new)
    new, n = replace("4539 1488 0343 6467 123")  # all 19 digits pass the check too, so all are hidden
    assert n == 1 and not new.startswith("4539 1488 0343 6467") and luhn_digit(new.replace(" ", "")[:-1]) == new[-1]


def test_rows_and_columns(spark):
    docs = [(1, None, 1), (None, "", 2), (3, "call 555-867-5309 " * 3000, 3), (3, "call 555-867-5309 " * 3000, 3), (4, "fine", None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, replaced int")
    out = pseudonymize(df, b"key")
    assert out.schema == df.schema
    rows = {r.replaced: r for r in out.collect()}
    assert rows[1].text is None and rows[2].text == "" and rows[None].text == "fine"
    assert "5309" not in rows[3].text and len(rows[3].text) == len(docs[2][1])
    assert pseudonymize(df.limit(0), b"key", count_col="n").columns == [*df.columns, "n"]


def test_addresses_and_very_long_texts():
    replace = replace_values(b"key")
    for text, name in {"x jo.e-5@mail.test.": "jo.e-5", "<..b@a.test>": "..b", "é_c+d@a.test": "_c+d"}.items():  # made-up addresses
        new, n = replace(text)
        assert n == 1 and len(new) == len(text) and name not in new and "@" in new
    start = time.monotonic()
    for part in ("ab.", "a@b.", "password ", "12 ", "+44 ", "DE12 "):
        replace(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 60
