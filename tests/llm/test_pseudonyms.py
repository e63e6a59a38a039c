"""Pseudonyms keep formats, stay linked, and leave everything else alone. All personal data is made up."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F

from commerce_marts.llm import pseudonyms as p


def _valid_card(digits):
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(map(int, str(2 * int(d)))) for d in even)) % 10 == 0


def test_texts_keep_their_shape(spark):
    text = (
        "Ann <ann.b-7@mail.example.com> paid 4539 1488 0343 6467 and 4539148803436467, not 4539148803436468. "
        "Call +1 (487) 555-7209! From 10.0.0.255 on 2024-02-29, not 2023-02-30. v1.2.3, 12:30, $5. "
        'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'
    )
    rows = [(1, text), (2, "4539148803436467"), (3, None), (4, ""), (5, "no numbers"), (6, "x " * 50_000 + "10.0.0.255"), (1, text)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_replaced int")
    got = {r.doc_id: r for r in p.with_pseudonyms(docs, "secret").collect()}
    new = got[1].text
    plain = lambda t: re.sub(r"\d+(\.\d+){3}", "ADDRESS", re.sub(r"[\w.-]+@", "NAME@", t))
    shape = lambda t: re.sub(r"[0-9a-z]", "x", plain(t))
    assert shape(new) == shape(text) and got[1].n_replaced == 7
    assert "4539148803436468" in new and "2023-02-30" in new and "v1.2.3, 12:30, $5" in new
    card = got[2].text
    assert card in new and card != "4539148803436467" and _valid_card(card)
    assert re.sub(" ", "", re.search(r"paid ([\d ]+) and", new)[1]) == card
    assert datetime.date.fromisoformat(re.search(r"on (\d{4}-\d\d-\d\d),", new)[1]) != datetime.date(2024, 2, 29)
    address = re.search(r"From ([\d.]+) on", new)[1]
    assert all(int(o) < 256 for o in address.split(".")) and got[6].text.endswith(" " + address)
    assert (got[3].text, got[4].text, got[5].text) == (None, "", "no numbers")
    assert p.with_pseudonyms(docs.limit(0), "secret").count() == 0


def test_digits_are_permuted(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    permuted = [r[0] for r in numbers.select(p.permuted_digits(F.col("n"), "secret")).collect()]
    assert sorted(permuted) == [f"{i:03}" for i in range(1000)]


def test_names_are_permuted(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [a + b for a in letters for b in letters] + ["x.7", "x.8", "a", "b"]
    rows = spark.createDataFrame([(n,) for n in names], "n string")
    new = [r[0] for r in rows.select(p.permuted_name(F.col("n"), "secret")).collect()]
    assert sorted(new[:676]) == names[:676] and new[:676] != names[:676]
    assert all(re.fullmatch(r"[a-z]\.\d", n) for n in new[676:678]) and len(set(new)) == len(new)


def test_telephone_numbers_without_country_code(spark):
    texts = ["+1 (487) 555-7209", "(487) 555-7209", "call 487-555-7209.", "1487-555-7209", "487-555-7209-1", "v487.555.7209"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in p.with_pseudonyms(docs, "secret").collect()}
    digits = lambda t: re.sub(r"\D", "", t)
    assert new[0] == "+1 " + new[1] and new[1] != texts[1] and digits(new[2]) == digits(new[1])
    assert [new[i] for i in (3, 4, 5)] == texts[3:]


def test_values_next_to_other_numbers_and_in_other_formats(spark):
    card = "4539148803436467"
    texts = [
        card, f"{card} 123", f"{card} 12/27", f"2 {card}", f"11 22 33 44 55 {card} 7th", f"{card} 12/03/1985", f"{card} {card}",
        "+33 1 23 45 67 89", "+7 (912) 345-67-89", "+65 6123 4567", "12/03/1985", "03/25/1985", "5.3.1985", "1985-03-12T08:00", "1985-03-12",
        "31/02/1985", "1 2 3", "7 " * 20_000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {texts[r.doc_id]: r.text for r in p.with_pseudonyms(docs, "secret").collect()}
    new = got[card]
    assert new != card and _valid_card(new)
    assert [got[t] for t in texts[1:5]] == [t.replace(card, new) for t in texts[1:5]]
    assert got[f"{card} 12/03/1985"] == f"{new} {got['12/03/1985']}" and got[f"{card} {card}"] == f"{new} {new}"
    for phone in texts[7:10]:
        assert got[phone] != phone and re.sub(r"\d", "0", got[phone]) == re.sub(r"\d", "0", phone)
    assert got["1985-03-12T08:00"] == got["1985-03-12"] + "T08:00" != "1985-03-12T08:00"
    day = datetime.date.fromisoformat(got["1985-03-12"])
    assert got["12/03/1985"] == day.strftime("%d/%m/%Y")
    month_first = datetime.datetime.strptime(got["03/25/1985"], "%m/%d/%Y")
    assert month_first.day > 12 and got["03/25/1985"] != "03/25/1985"
    assert re.fullmatch(r"[1-9]\d?\.[1-9]\d?\.\d{4}", got["5.3.1985"]) and got["5.3.1985"] != "5.3.1985"
    assert got["31/02/1985"] == "31/02/1985" and got["1 2 3"] == "1 2 3"
