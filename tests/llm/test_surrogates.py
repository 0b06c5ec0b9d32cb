"""Stand-ins for personal data. All names, addresses and numbers are made up."""

import random

from hubsat.llm.surrogates import GIVEN_NAMES, Surrogates, _checksum, find_entities, replace_private_data, surrogate_collisions

TEXT = "Mrs. Anna Schmidt wrote to b.smith@mail5.example.com or +1 (319) 555-5132. Schmidt paid 4111 1111 1111 1111 from 10.0.0.1."


def test_entities_and_clean_texts():
    assert [TEXT[e.start : e.end] for e in find_entities(TEXT)] == [
        "Anna", "Schmidt", "b.smith@mail5.example.com", "+1 (319) 555-5132", "Schmidt", "4111 1111 1111 1111", "10.0.0.1",
    ]
    for clean in ("", "In 2019 version 2.0 of 1,234 things @ home.", "The Apache License, Version 2.0.", "a@b", "1.2.3"):
        assert find_entities(clean) == []


def test_names_without_title_and_national_numbers():
    people = {
        "Then Anna Schmidt left.": ["Anna", "Schmidt"], "Dr. Schmidt's car": ["Schmidt"], "Herr Prof. Dr. med. Weber": ["Weber"], "le docteur Morel": ["Morel"],
        "Mr Smith and Mrs Jones": ["Smith", "Jones"], "Ms. J. R. van der Berg": ["Berg"], "Anna Schmidt and Peter Braun": ["Anna", "Schmidt", "Peter", "Braun"],
    }
    for text, names in people.items():
        assert [text[e.start : e.end] for e in find_entities(text)] == names, text
    own, numbers = Surrogates("one"), ["030 1234567", "06 12 34 56 78", "0171/1234567", "(030) 12345678", "020 7946 0958", "044 123 45 67", "0049 30 1234567", "+33 6 12 34 56 78", "01711234567", "319 555 5132"]
    for number in numbers:
        text = f"Call {number}, please."
        assert [(e.kind, text[e.start : e.end]) for e in find_entities(text)] == [("phone", number)], number
        found = own.replace("phone", number)
        assert found != number and found[:2].replace("(", "")[:1] == number.replace("(", "")[:1] or number[0] == "3", number
    for clean in ("Anna left. The end.", "St. Paul Minnesota", "On 01.02.2020 and 01-02-2020 10:30, 0.0612345678 of 05/12/2019", "01 02 03 04 05 06 07", "ISBN 0306406157", "Emma The Film"):
        assert find_entities(clean) == [], clean


def test_type_gender_and_format_stay():
    own = Surrogates("one")
    name = own.replace("person", "Anna")
    assert name != "Anna" and name in GIVEN_NAMES[0]
    cyrillic = own.replace("person", "Смирнов")
    assert cyrillic != "Смирнов" and all("а" <= c.lower() <= "я" for c in cyrillic) and cyrillic.istitle()
    card = own.replace("card", "4111 1111 1111 1111")
    assert card[0] == "4" and card.count(" ") == 3 and _checksum(card) == 0
    assert own.replace("phone", "+1 (319) 555-5132")[:4] == "+1 (" and own.replace("email", "a@b.org").endswith(".example")
    assert Surrogates("two").replace("phone", "+1 (319) 555-5132") != own.replace("phone", "+1 (319) 555-5132")


def test_no_letter_of_any_script_stays():
    """Invented names behind titles, in every script that has capitals."""
    own = Surrogates("one")
    for name in ("Արմեն", "Őry", "Þórøý", "Ðýæ", "Ѝѓћ", "Ἀθᾱνᾶ", "Ꭰꭰꭱ", "Ⰰⰰⰱ", "Ⲁⲁⲃ", "𐐀𐐨𐐩"):
        text, entities = own.apply(f"Dr. {name} left.")
        found = text[4:-6]
        assert len(entities) == 1 and len(found) == len(name) and found[0].isupper() == name[0].isupper()
        assert all(a != b for a, b in zip(found, name)), name
    letters = [chr(n) for n in range(0x20000) if chr(n).isalpha() and chr(n).isupper()]
    stand_ins = {own._letters(c, "person") for c in letters}
    assert len(stand_ins) == len(letters) and not any(own._letters(c, "person") == c for c in letters)


def test_digits_of_other_scripts():
    """Only ASCII digits make a number; others beside them do no harm."""
    assert Surrogates("one").apply("1 of ٠٣٠-١٢٣-٤٥٦٧, ٠٣٠ 1234567") != (None, [])


def test_given_names_are_permuted():
    own = Surrogates("one")
    for names in GIVEN_NAMES:
        found = [own.replace("person", n) for n in names]
        steps = {(names.index(b) - names.index(a)) % len(names) for a, b in zip(names, found)}
        assert sorted(found) == sorted(names) and 0 not in steps and (len(steps) > 1 or len(names) < 9)


def test_different_originals_stay_different(spark):
    draw, own = random.Random(3), Surrogates("one")
    made = {
        "card": lambda: f"4{draw.randrange(10**4):04d}00000000000", "phone": lambda: f"({draw.randrange(1000):03d}) 555-{draw.randrange(20):04d}",
        "ip": lambda: f"10.{draw.randrange(256)}.0.{draw.randrange(9)}", "person": lambda: "".join(draw.choices("aebné", k=4)).title(),
        "email": lambda: f"{draw.choice('abc')}{draw.randrange(99)}@{draw.choice('xyz')}.{draw.choice(['com', 'org'])}",
    }
    pairs = {(kind, value, own.replace(kind, value)) for kind, make in made.items() for value in {make() for _ in range(1500)}}
    assert all(original != surrogate for _, original, surrogate in pairs)
    table = spark.createDataFrame(sorted(pairs), "kind string, original string, surrogate string")
    assert surrogate_collisions(table).count() == 0
    assert surrogate_collisions(table.withColumn("surrogate", table.kind)).count() == 5


def test_documents(make_docs):
    rows = sorted(replace_private_data(make_docs([TEXT, None, "", "clean text", TEXT]), "one").collect())
    assert rows[0].text == rows[4].text and "Schmidt" not in rows[0].text and "5132" not in rows[0].text
    assert [r.text for r in rows[1:4]] == [None, "", "clean text"] and [len(r.entities) for r in rows] == [7, 0, 0, 0, 7]
