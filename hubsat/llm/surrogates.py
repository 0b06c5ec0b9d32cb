"""Replace personal data by keyed stand-ins of the same type, script and format.

A stand-in is a reversible function of the original and a secret key. The same
person or address therefore gets the same stand-in in every document, different
ones never share one, and no table of replacements has to be kept or shuffled.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubsat.llm.common import Texts, with_text_columns

#: Characters that may stand for each other: by script, case, and whether they are vowels.
ALPHABETS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "àáâãäåèéêëìíîïòóôõöùúûü", "ÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜ", "çñßšžčćł", "ÇÑŠŽČĆŁ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ", "άέήίόύώ",
)
#: Common given names; a name is replaced by another of its list, so gender and script stay.
GIVEN_NAMES = (
    "Alice Anna Clara Elena Emma Eva Hannah Jane Julia Laura Linda Lucia Maria Marie Mary Nina Olivia Paula Sarah Sophie".split(),
    "Adam Carlos David Erik Frank Hans James John Jonas Jorge Louis Lucas Mark Michael Oliver Paul Peter Robert Thomas William".split(),
    "Анна Мария Елена Ольга Ирина Наталья Татьяна Светлана".split(), "Иван Алексей Дмитрий Сергей Андрей Михаил Николай Павел".split(),
    "Μαρία Ελένη Άννα Σοφία Κατερίνα".split(), "Γιώργος Νίκος Δημήτρης Κώστας Γιάννης".split(),
    (
        "Amy Andrea Angela Anne Barbara Brigitte Camille Carmen Carol Caroline Catherine Chantal Christina Christine Claudia Deborah Diana Dorothy "
        "Elisabeth Elizabeth Emily Esther Fatima Françoise Gabriele Giulia Heike Helen Helga Ingrid Isabel Isabelle Jennifer Jessica Joanna Johanna Judith "
        "Karen Karin Katharina Katherine Kathrin Lena Lisa Louise Manuela Margaret Margarita Marta Martina Megan Melissa Monica Monika Nancy Natalie Nathalie "
        "Nicole Patricia Petra Pilar Rachel Rebecca Renate Ruth Sabine Sandra Sara Silvia Simone Sofia Stefanie Stephanie Susan Susanne Sylvie Teresa Ursula Vanessa"
    ).split(),
    (
        "Alain Albert Alejandro Alexander Alfred Andreas Andrew Anthony Antoine Antonio Arthur Benjamin Bernard Bernd Brian Charles Christian Christopher Daniel "
        "Dennis Diego Dieter Donald Edward Emmanuel Eric Fernando Florian Francisco François Franz Friedrich Gary Georg George Giovanni Giuseppe Gregory Guillaume "
        "Günter Heinrich Helmut Henri Henry Jack Jacques Jan Javier Jean Jeffrey Jens Joachim Joe José Joseph Joshua Juan Jürgen Karl Kenneth Kevin Klaus Kurt Larry "
        "Luis Manuel Marcel Marco Marcus Mario Markus Martin Matthew Matthias Max Miguel Mohamed Mohammed Nicolas Olivier Oscar Pablo Pascal Patrick Pedro Philipp "
        "Philippe Pierre Rafael Rainer Ralf Raymond Richard Roberto Roger Ronald Rudolf Ryan Samuel Scott Sebastian Sergio Simon Stefan Stephen Steven Sven Thierry "
        "Timothy Tobias Tom Uwe Vincent Walter Werner Wolfgang Xavier Yves"
    ).split(),
)
#: Words before a personal name; they stay, and so does the gender that they tell.
TITLES = (
    "Mr Mrs Ms Miss Mx Dr Prof Professor Doctor Sir Lady Lord Rev Herr Herrn Frau Doktor Professorin Monsieur Madame Mademoiselle Mme Mlle Docteur Professeur "
    "Señor Señora Señorita Sr Sra Srta Dra Doña Doctora Profesor Profesora Signor Signora Dott Господин Госпожа Доктор Профессор Κύριος Κυρία "
    "monsieur madame mademoiselle docteur professeur señor señora señorita doctor doctora profesor profesora господин госпожа доктор профессор κύριος κυρία"
).split()
#: Words inside a name that stay.
PARTICLES = frozenset("von van der den de del della di da dos du la le ter ten zu zum zur bin al el".split())
#: Capitalised words that end a name, as in headings.
NOT_NAMES = frozenset(TITLES) | frozenset(
    "The And Or Of In Is Was Are Has Had At For With On To By From An As But If It He She His Her This That Und Der Die Das Ist Et Est Les Los Las "
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday University College School Hospital Church Airport Street Road Avenue County".split()
)

_NAME = r"[^\W\d_]+(?:(?!['’]s\b)['’-][^\W\d_]+)*"
#: Up to five words with initials before them, looked at but not passed, so that a name among them is found too.
_WORDS = rf"(?=((?:[ \u00a0](?:[^\W\d_]\.[ \u00a0]?)*{_NAME}){{1,5}}))"
_title = "|".join(TITLES)
_person = re.compile(rf"\b(?:{_title})\b\.?(?:[ \u00a0](?:{_title}|med|phil|rer|nat|jur)\b\.?)*{_WORDS}")
_given = re.compile(rf"(?<![^\W\d_]-)(?:{'|'.join(name for names in GIVEN_NAMES for name in names)})(?:-[^\W\d_]+)*+{_WORDS}")
_places = ("San ", "Santa ", "St. ", "St ", "Saint ", "Sankt ")
_name = re.compile(_NAME)
_octet = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What follows the area code of a national phone number.
_subscriber = r"(?:\d{5,8}(?:-\d{1,4})?|\d{3,4}[ -]\d{3,4}|\d{2,3}(?:[ -]\d\d){2,3})"
#: Phone numbers that begin with 0 or 00, in pairs, with an area code, with a country code or in one piece; no dates.
_national = (
    r"(?!\d\d[./-]\d\d[./-](?:19|20)\d\d)(?:(?<!\b\d\d )0[1-9](?:[ .-]\d\d){4}(?![ .-]\d\d(?!\d))"
    rf"|0[1-9]\d{{1,3}}[ /-]{_subscriber}|\(0\d{{1,4}}\)[ /-]?{_subscriber}"
    r"|00[1-9]\d{0,2}[ ./-]\d{1,5}(?:[ ./-]?\d{2,8}){1,4}|(?<!ISBN )(?<!ISBN: )0[1-9]\d{8,9})"
)
_number = re.compile((
    rf"(?<![\w.])(?:(?P<ip>(?:{_octet}\.){{3}}{_octet})|(?P<social>\d{{3}}-\d{{2}}-\d{{4}})|(?P<card>[2-6]\d{{3}}(?:[ -]?\d{{4}}){{2}}[ -]?\d{{1,7}})"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?(?:\d{2,5}|\d(?=(?:[ .-]\d\d){4}))(?:[ ./-]?\d{2,5}){1,4}|\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|[2-9]\d\d \d{3} \d{4}"
    rf"|{_national}))(?!\w|\.\d)"
).replace(r"\d", "[0-9]"))
_local = re.compile(r"[\w.%+'-]{1,64}$").search
_domain = re.compile(r"[^\W_](?:[\w-]{0,62})(?:\.[^\W_][\w-]{0,62})+").match


@dataclass(frozen=True)
class Entity:
    kind: str
    start: int
    end: int


@cache
def _alphabets() -> dict[str, str]:
    """For every letter and digit of Unicode, those that may stand for it, itself included.

    What ALPHABETS doesn't list is grouped by script, case and code block.
    Letters that would be alone form one group for each case.
    """
    listed = {character: letters for letters in ALPHABETS for character in letters}
    groups, alone = defaultdict(list), defaultdict(list)
    for character in map(chr, range(sys.maxunicode + 1)):
        kind = unicodedata.category(character)
        if (kind[0] == "L" or kind == "Nd") and character not in listed:
            script = unicodedata.name(character, "").partition(" ")[0]
            groups[kind, script, ord(character) >> 7].append(character)
    for (kind, *_), letters in groups.items():
        if len(letters) == 1:
            alone[kind] += letters
    joined = ["".join(letters) for letters in (*groups.values(), *alone.values()) if len(letters) > 1]
    return listed | {character: letters for letters in joined for character in letters}


def _names(text: str) -> Iterator[Entity]:
    """Names behind a title, listed given names with a surname, and the same names wherever the text repeats them."""
    known = {name for m in _person.finditer(text) for name in _leading_names(m[1])}
    for m in _given.finditer(text):
        if not text[m.start() - 1 : m.start()].isalpha() and not text.endswith(_places, 0, m.start()):
            if surnames := set(_leading_names(m[1])):
                known |= surnames | {m[0]}
    if known:
        yield from (Entity("person", *m.span()) for m in _name.finditer(text) if m[0] in known)


def _leading_names(words: str) -> Iterator[str]:
    """The capitalised words at the start, past initials and particles."""
    for match in _name.finditer(words):
        word = match[0]
        if word.lower() in PARTICLES or len(word) == 1 and words[match.end() : match.end() + 1] == ".":
            continue
        if not word[0].isupper() or len(word) < 2 or word in NOT_NAMES:
            return
        yield word


def find_entities(text: str) -> list[Entity]:
    """Mail addresses, IP addresses, phone, card and social security numbers, and persons; none overlap."""
    found, at = [], text.find("@")
    while at >= 0:
        left, right = _local(text[max(0, at - 64) : at]), _domain(text, at + 1)
        if left and right:
            found.append(Entity("email", at - len(left[0]), right.end()))
        at = text.find("@", at + 1)
    if any(digit in text for digit in "0123456789"):
        found += [Entity(m.lastgroup, *m.span()) for m in _number.finditer(text)]
    found += _names(text)
    out, behind = [], 0
    for entity in sorted(found, key=lambda e: (e.start, -e.end)):
        if entity.start >= behind:
            out.append(entity)
            behind = entity.end
    return out


class Surrogates:
    """Stand-ins under one secret key; every method maps different originals to different results."""

    def __init__(self, key: str) -> None:
        self.key = blake2b(key.encode()).digest()
        self.replace = lru_cache(maxsize=1 << 16)(self._replace)

    def _draw(self, label: str, below: int) -> int:
        return int.from_bytes(blake2b(label.encode(), key=self.key, digest_size=8).digest()) % below

    def _letters(self, word: str, label: str) -> str:
        """Move each character along its alphabet by a step drawn from those before it.

        Reading from the left gives the original back, so results differ if
        originals do; a step is never zero, so no letter of any script stays.
        Words that begin alike still do, which keeps inflected names recognisable.
        """
        out = []
        for at, character in enumerate(word):
            letters = _alphabets().get(character, character)
            step = 1 + self._draw(f"{label}\0{word[:at]}", len(letters) - 1) if len(letters) > 1 else 0
            out.append(letters[(letters.index(character) + step) % len(letters)])
        return "".join(out)

    def _person(self, name: str) -> str:
        for names in GIVEN_NAMES:
            if name in names:  # the next one in an order that only the key tells
                order = sorted(names, key=lambda n: (self._draw(f"order\0{n}", 1 << 64), n))
                return order[(order.index(name) + 1) % len(order)]
        word = self._letters(name, "person")
        while any(word in names for names in GIVEN_NAMES):  # taken by a given name: go on to the next free word
            word = self._letters(word, "person")
        return word

    def _number(self, number: str, label: str, fixed: int) -> str:
        """Change all digits but the first ``fixed``; the layout stays, and a group's first digit stays above 1."""
        out, before = [], ""
        for at, character in enumerate(number):
            if character.isdigit() and len(before) >= fixed:
                first = not number[at - 1 : at].isdigit() and character > "1"
                digits = "23456789" if first else "0123456789"
                # a first digit of 0 or 1 only changes to the other, as the rest is reserved for those above
                digits = "01" if not first and not number[at - 1 : at].isdigit() else digits
                step = 1 + self._draw(f"{label}\0{before}", len(digits) - 1)
                out.append(digits[(digits.index(character) + step) % len(digits)])
            else:
                out.append(character)
            before += character if character.isdigit() else ""
        return "".join(out)

    def _card(self, number: str) -> str:
        """Keep the issuer's digit, and give the last digit so that the checksum is as right or wrong as it was."""
        last = len(number) - 1
        body = self._number(number[:last], "card", 1)
        rest = (_checksum(number) - _checksum(body + "0")) % 10
        return body + str(rest)

    def _ip(self, address: str) -> str:
        parts = address.split(".")
        moved = [str((int(p) + 1 + self._draw(f"ip\0{'.'.join(parts[:n])}", 255)) % 256) for n, p in enumerate(parts)]
        return ".".join(moved)

    def _email(self, address: str) -> str:
        """A well-formed address under the top-level domain ``example``, which nobody can own."""
        local, _, domain = address.rpartition("@")
        return f"{self._letters(local, f'mail{domain}')}@{self._letters(domain, 'domain')}.example"

    def _replace(self, kind: str, value: str) -> str:
        if kind == "person":
            return self._person(value)
        if kind == "phone":
            # the country code stays, or the 0 and the digit after it, which tells mobile numbers from others
            code = re.match(r"\+(\d{1,3}(?=\D)|\d)|\(?(?:00[1-9]\d{0,2}(?=[ ./-])|0\d|1)", value)
            return self._number(value, "phone", sum(map(str.isdigit, code[0])) if code else 0)
        return {"email": self._email, "ip": self._ip, "card": self._card}.get(kind, lambda v: self._number(v, kind, 0))(value)

    def apply(self, text: str | None) -> tuple[str | None, list[dict]]:
        """The text with all entities replaced, and their kind and place in the original."""
        entities = find_entities(text) if text else []
        parts, behind = [], 0
        for e in entities:
            parts += [text[behind : e.start], self.replace(e.kind, text[e.start : e.end])]
            behind = e.end
        return ("".join(parts) + text[behind:] if entities else text), [vars(e) for e in entities]


def _checksum(number: str) -> int:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if n % 2 == 0 else sum(divmod(2 * d, 10)) for n, d in enumerate(digits)) % 10


def replace_private_data(docs: DataFrame, secret: str, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Rewrite the text with stand-ins, and add ``entities``: kind, start and end of each in the original text.

    Equal originals get equal stand-ins in all documents and runs with the same
    ``secret``; different ones get different ones. Texts without personal data,
    NULL and empty texts stay as they are, with no entities. One pass over whole
    texts, without a shuffle. An existing ``entities`` column is replaced.
    """

    def start():
        own = Surrogates(secret)

        def rewrite(texts: Texts) -> list:
            return [list(column) for column in zip(*map(own.apply, texts))]

        return rewrite

    return with_text_columns(docs, f"`{text}` string, entities array<struct<kind: string, start: int, end: int>>", start, text, keep)


def surrogate_collisions(pairs: DataFrame) -> DataFrame:
    """Stand-ins that more than one original got, from columns ``kind, original, surrogate``; empty if all is well."""
    spread = pairs.groupBy("kind", "surrogate").agg(F.min("original").alias("one"), F.max("original").alias("other"))
    return spread.where(F.col("one") != F.col("other"))
