"""Personal data replaced by surrogates: other values of the same kind, chosen by a secret key.

Found are e-mail addresses, phone numbers, IP addresses, card and account numbers, access tokens,
and people named with a title or a known given name. Every value is a number in the space of its
format (digits stay digits, vowels vowels, letters keep case and script), and a keyed permutation of
that space gives the surrogate. So equal values get equal surrogates in all texts, which keeps
references between them, and different values stay different. Known given names change places with
others of their gender and script; surnames are replaced on their own, so "Ms. Ada Smith" and
"Ms. Smith" still name one person.

As surrogates of different formats could still coincide, all of them are compared over the corpus
before use; on a collision another key is derived and checked.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.tables import load

#: Characters that may stand for each other: by script, case, and vowel or consonant.
ALPHABETS = ["0123456789", "aeiouy", "bcdfghjklmnpqrstvwxz", "àáâãäåèéêëìíîïòóôõöøùúûü", "çñß",
             "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
GIVEN_NAMES = [  # by gender and script
    "Ada Alice Amelia Anna Carla Clara Emma Eva Fiona Grace Hanna Helen Ines Julia Laura Lena Lucy "
    "Maria Nora Olivia Paula Rosa Sarah Sofia",
    "Adam Albert Andrew Anton Arthur Carlos Daniel David Edward Felix George Hans Henry Hugo Jack "
    "James John Leon Louis Martin Oscar Paul Peter Thomas",
    "Анна Вера Галина Дарья Елена Ирина Мария Нина Ольга Юлия",
    "Алексей Борис Виктор Дмитрий Иван Игорь Николай Олег Павел Сергей",
    "Άννα Ελένη Ειρήνη Κατερίνα Μαρία Σοφία", "Αλέξης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος"]
TITLES = ("Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Srta "
          "господин госпожа κύριος κυρία")
SECRET_WORDS = "token secret password passwd apikey api_key access_key bearer"

_PLACES = {ch: (alphabet, k) for small in ALPHABETS for alphabet in (small, small.upper())
           for k, ch in enumerate(alphabet) if len(alphabet) == len(small)}
_HEX = "0123456789abcdef"
_NAMES = {name: names.split() for names in GIVEN_NAMES for name in names.split()}
_SECRET_WORDS = SECRET_WORDS.split()
_LEADS = set(TITLES.split()) | set(_NAMES)
_DIGIT = re.compile(r"\d")
_WORD = re.compile(r"\w+")
_NAME = r"[^\W\d_]+(?:['’-][^\W\d_]+)*"
_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
_NUMBER = re.compile(r"(?<![\w.])[+(]?\d[\d ().-]{5,}\d(?![\w])")
_OCTET, _YEAR = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)", r"(?:1\d|20)\d\d"
#: Numbers with a form of their own, which no phone or card number reaches into: IP addresses,
#: dates and times.
_APART = re.compile(
    rf"(?<![\w.])(?P<ip>(?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.\d)"
    rf"|(?<![\d.+-])(?:{_YEAR}([-/.])(?:0[1-9]|1[0-2])\2(?:0[1-9]|[12]\d|3[01])"
    rf"|(?:0[1-9]|[12]\d|3[01])([-/.])(?:0[1-9]|[12]\d|3[01])\3{_YEAR})(?![.-]?\d)"
    r"|(?<![\d:.])\d?\d:[0-5]\d(?::[0-5]\d(?:[.,]\d+)?)?(?![\d:])")
_CARD = re.compile(r"\d{13,19}(?!\d)|\d{4}(?:[ -]\d{3,6}){2,4}(?!\d)")
_PHONE = re.compile(r"\+?[\d ().-]+")
#: Phone numbers of 7 to 9 digits: with a country or area code, nine digits in a row, or in groups.
_SHORT = re.compile(
    r"\+\d[\d ().-]+\d|\(\d{2,5}\) ?\d[\d -]+\d|(?<![\d.])(?:0\d{1,4}[ -]\d[\d -]+\d|\d{9}"
    rf"|(?!{_YEAR}[ -]{_YEAR}(?!\d))\d{{2,4}}(?:[ -]\d{{2,4}})+|\d{{2,4}}(?:\.\d{{2,4}}){{2,}})(?!\d)")
_SECRET = re.compile(rf"(?i)\b(?:{'|'.join(SECRET_WORDS.split())})\b[\"']?\s*[:= ]\s*[\"']?([\w/+=.-]{{12,}})")
_LONG = re.compile(r"(?<![\w/+=-])(?=[A-Za-z_/+=-]*\d)(?=[\d_/+=-]*[A-Za-z])[\w/+=-]{32,}(?![\w/+=-])")
_PERSON = re.compile(rf"\b(?:(?:{'|'.join(TITLES.split())})\.?\s+(?P<a>{_NAME})(?:\s+(?P<b>{_NAME}))?"
                     rf"|(?P<c>{'|'.join(_NAMES)})\s+(?P<d>{_NAME}))")


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of 0 .. size - 1: a Feistel network over the next even number of bits,
    repeated until the result lies in the range again."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, n_bytes = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for turn in range(6):
            mixed = hashlib.shake_256(key + bytes([turn]) + right.to_bytes(n_bytes)).digest(n_bytes)
            left, right = right, left ^ (int.from_bytes(mixed) & mask)
        value = left << half | right
        if value < size:
            return value


def scramble(text: str, key: bytes, places: dict[str, tuple[str, int]] = _PLACES) -> str:
    """Another text of the same format. Characters outside all alphabets stay as they are."""
    form = [places.get(ch) for ch in text]
    value, size = 0, 1
    for place in form:
        if place:
            value, size = value * len(place[0]) + place[1], size * len(place[0])
    if size == 1:
        return text
    shape = "".join(place[0][0] if place else ch for ch, place in zip(text, form, strict=True))
    value, out = permute(value, size, key + shape.encode()), []
    for ch, place in zip(reversed(text), reversed(form), strict=True):
        if place:
            value, k = divmod(value, len(place[0]))
            ch = place[0][k]
        out.append(ch)
    return "".join(reversed(out))


def _check_digit(digits: str) -> int:
    total = sum(sum(divmod(int(d) * (1 + (k % 2 == 0)), 10)) for k, d in enumerate(reversed(digits)))
    return -total % 10


def _digits(text: str, change: Callable[[str], str]) -> str:
    """Change all digits of a text together and leave its punctuation alone, so that a number gets
    one surrogate however it is written."""
    new = iter(change(re.sub(r"\D", "", text)))
    return "".join(next(new) if ch.isdigit() else ch for ch in text)


def _card(digits: str, key: bytes) -> str:
    """Right numbers stay right: the last digit keeps its distance from the check digit."""
    off = int(digits[-1]) - _check_digit(digits[:-1])
    body = scramble(digits[:-1], key)
    return body + str((_check_digit(body) + off) % 10)


def _ip(text: str, key: bytes) -> str:
    value = permute(int.from_bytes(bytes(map(int, text.split(".")))), 1 << 32, key)
    return ".".join(map(str, value.to_bytes(4)))


def _email(text: str, key: bytes) -> str:
    """The surrogate's domain is a reserved one, so it can't be anybody's address."""
    local, _, domain = text.lower().rpartition("@")
    return f"{scramble(local, key)}@{scramble(domain.replace('.', '-'), key)}.example"


def _token(text: str, key: bytes) -> str:
    if set(text) <= set(_HEX):
        return scramble(text, key, {ch: (_HEX, k) for k, ch in enumerate(_HEX)})
    return scramble(text, key)


def _name(text: str, key: bytes) -> str:
    if names := _NAMES.get(text):  # the next one in a secret order, so never the name itself
        ring = sorted(names, key=lambda n: hashlib.blake2b(n.encode(), key=key[:64]).digest())
        return ring[(ring.index(text) + 1) % len(ring)]
    return scramble(text, key)


KINDS: dict[str, Callable[[str, bytes], str]] = {
    "email": _email, "phone": lambda t, k: _digits(t, lambda d: d[:-10] + scramble(d[-10:], k)),
    "ip": _ip, "card": lambda t, k: _digits(t, lambda d: _card(d, k)), "token": _token, "name": _name}


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data, in order and without overlaps.

    Cheap looks at the whole text and its words decide which patterns are worth a search. Grouped
    digits that may be a phone number or a plain number count as a phone number.
    """
    found = []
    low = text.lower()
    if "@" in text:
        found += [(*m.span(), "email") for m in _EMAIL.finditer(text)]
    numbers = ""
    if _DIGIT.search(text):
        found += [(*m.span("ip"), "ip") for m in _APART.finditer(text) if m["ip"]]
        numbers = _APART.sub(lambda m: "|" * len(m[0]), text)
    for m in _NUMBER.finditer(numbers):
        at, number = m.start(), m[0]
        while number:  # several values may stand side by side
            n_digits = sum(map(str.isdigit, number))
            if n_digits < 10:
                found += [(at + p.start(), at + p.end(), "phone") for p in _SHORT.finditer(number)
                          if sum(map(str.isdigit, p[0])) >= 7]
                break
            if number[0] in "+(" or n_digits < 13:
                stop = re.match(r"(?:\D*\d){10,11}(?!\d)|(?:\D*\d){12,15}", number)
                part, kind = stop or _PHONE.match(number), "phone"
            else:
                part, kind = _CARD.match(number) or _PHONE.match(number), "card"
            found.append((at, at + part.end(), kind))
            rest = number[part.end():]
            number = rest.lstrip(" .-)")
            at += part.end() + len(rest) - len(number)
    if any(w in low for w in _SECRET_WORDS):
        found += [(*m.span(1), "token") for m in _SECRET.finditer(text) if _DIGIT.search(m[1])]
    if any(len(w) >= 32 for w in text.split()):
        found += [(*m.span(), "token") for m in _LONG.finditer(text)]
    people = set()
    if not _LEADS.isdisjoint(_WORD.findall(text)):
        for m in _PERSON.finditer(text):
            names = [n for n in m.groups() if n]
            if names[0][0].isupper() and (m["a"] or names[1][0].isupper()):
                people.update(n for n in names if n[0].isupper())
    if people:
        any_name = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(people, key=len, reverse=True)))})\b")
        found += [(*m.span(), "name") for m in any_name.finditer(text)]
    found.sort(key=lambda e: (e[0], -e[1]))
    kept, end = [], 0
    for entity in found:
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    return kept


@functools.lru_cache(maxsize=50_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    return KINDS[kind](value, key + kind.encode())


def _replaced(text: str, key: bytes) -> tuple[str, list[tuple[str, str, str]]]:
    out, pairs, at = [], [], 0
    for start, end, kind in find_entities(text):
        value = text[start:end]
        new = surrogate(kind, value, key)
        out += [text[at:start], new]
        pairs.append((kind, value, new))
        at = end
    return "".join([*out, text[at:]]), pairs


def surrogate_pairs(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """(kind, value, surrogate): every value found in the texts, once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = {p for text in batch.column(0) for p in _replaced(text.as_py() or "", key)[1]}
            columns = list(zip(*pairs, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns],
                                             names=["kind", "value", "surrogate"])

    return docs.select(text_col).mapInArrow(
        run, "kind string, value string, surrogate string").distinct()


def safe_key(docs: DataFrame, secret: str, text_col: str = "text") -> bytes:
    """A key derived from ``secret`` under which no two values of the corpus share a surrogate.

    Values that only differ in how a number or an address is written count as one.
    """
    for attempt in range(2**31):
        key = hashlib.blake2b(f"{attempt}:{secret}".encode(), digest_size=16).digest()
        pairs = stored(surrogate_pairs(docs, key, text_col), "surrogates")
        plain = lambda c: F.when(F.col("kind").isin("phone", "card"), F.regexp_replace(c, r"\D", "")) \
            .when(F.col("kind") == "email", F.lower(c)).otherwise(F.col(c))
        shared = (pairs.select("kind", plain("surrogate").alias("s"), plain("value").alias("v"))
                  .distinct().groupBy("kind", "s").count().where("count > 1"))
        if not shared.head(1):
            return key
    raise ValueError("no key without collisions")


def replace_personal_data(docs: DataFrame, secret: str, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(id, text, n_replaced): every text with its personal data replaced, NULL as empty.

    The same secret gives the same surrogates in every run over the same data.
    """
    key = safe_key(docs, secret, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [_replaced(text.as_py() or "", key) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([d[0] for d in done], pa.string()),
                 pa.array([len(d[1]) for d in done], pa.int32())], names=["id", "text", "n_replaced"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, text string, n_replaced int")
            .withColumnsRenamed({"id": id_col, "text": text_col}))


def replace_personal_data_job(spark: SparkSession, data_dir: str,
                              secret: str = "quarry") -> DataFrame:
    """Replace personal data in all documents. Pass a secret of your own for real data."""
    return replace_personal_data(load(spark, data_dir, "documents"), secret)
