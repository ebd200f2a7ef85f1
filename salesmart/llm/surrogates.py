"""Replace personal data by keyed surrogates of the same type and format."""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterator
from ipaddress import IPv6Address
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALPHABETS = [
    "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœß", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝŸŒ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
    "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
]
_CLASS = {letter: letters for letters in ALPHABETS for letter in letters}

_VOWELS = "aeiouyæøœаеиоуыэюяαεηιουω"
_SOUND = {
    letter: "".join(x for x in letters if (normalize("NFD", x.lower())[0] in _VOWELS) == (normalize("NFD", letter.lower())[0] in _VOWELS))
    for letter, letters in _CLASS.items()
}

#: Forms of address and titles before a name.
ADDRESS = "Mr Mrs Ms Miss Dr Doctor Prof Professor Sir Herr Frau Monsieur Madame Mme Docteur Señor Señora Sr Sra г-н г-жа Κύριος Κυρία".split()
#: Phrases with which people give their name, without the first letter, which may be a capital.
INTRODUCTIONS = ["y name is", "ein Name ist", "ch heiße", "e m'appelle", "e m’appelle", "on nom est", "e llamo", "i nombre es", "еня зовут", "ε λένε"]
#: Given names, each line of one script and gender.
GIVEN = [
    "Adam Ben Carl David Emil Felix Hugo Ivan Jonas Karl Leo Max Nico Oscar Paul Simon".split(),
    "Ada Bella Clara Diana Emma Flora Hanna Ida Julia Klara Lena Maria Nora Olga Paula Sara".split(),
    "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел Роман Степан Тимур Юрий".split(),
    "Анна Вера Галина Дарья Елена Жанна Зоя Инна Кира Лидия Мария Нина Ольга Полина Софья Юлия".split(),
    "Αλέξης Βασίλης Γιάννης Δημήτρης Ηλίας Θάνος Κώστας Λουκάς Μάριος Νίκος Πάνος Πέτρος Σπύρος Στέλιος Τάσος Χρήστος".split(),
    "Άννα Βάσω Γιώτα Δήμητρα Ελένη Ζωή Ιωάννα Κατερίνα Λένα Μαρία Νίκη Όλγα Ρένα Σοφία Τίνα Χρύσα".split(),
]
_GROUP = {name: names for names in GIVEN for name in names}

EMAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
NUMBER = re.compile(r"[+(\d][\d ().\-]{5,}\d(?!\w)")
ADDRESS_V4 = re.compile(r"(?:\d{1,3}\.){3}\d{1,3}$")
#: Numbers whose format tells where they end, whatever digits stand next to them.
FORMATS = re.compile(
    r"(?<!\d)(?:"
    r"(?P<ip>(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.\d))"
    r"|(?P<card>\d{4}([ -])\d{4}\3\d{4}\3\d{4}|\d{4}[ -]\d{6}[ -]\d{5})"
    r"|(?P<phone>(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+(?:[ ().-]{0,2}\d){7,15}"
    r"|0\d(?:[ .-]\d\d){4}"
    r"|\(?0\d{2,4}\)?[ -](?:\d{3,4}[ -]\d{4}|\d{5,8}))"
    r"|(?P<number>\d{3}-\d\d-\d{4})"
    r")(?!\d)"
)
SECRET = re.compile(r"[=:]\s{0,3}[\"']?([A-Za-z0-9_+/\-]{8,}=*)")
#: Access keys and tokens that their first characters give away, and what follows "Bearer".
SECRET_MARKS = "AKIA ASIA gho_ ghp_ ghs_ ghu_ ghr_ github_pat_ sk- sk_ rk- rk_ xox AIza eyJ earer".split()
MARKED_SECRET = re.compile(
    r"(?<![\w-])(?:(?:AKIA|ASIA)(?=[A-Z0-9]{16}\b)|gh[opsur]_(?=\w{30})|github_pat_(?=\w{30})|[rs]k[-_](?:live_|test_|proj-)?(?=[\w-]{20})"
    r"|xox[abprs]-(?=[\w-]{10})|AIza(?=[\w-]{35})|eyJ(?=[\w-]{8,}\.[\w-]{8,}\.)|[Bb]earer\s{1,3}(?=[\w.~+/-]{8}))([\w.~+/-]+(?<![.-])=*)"
)
SECRET_NAME = re.compile(r"(?:token|secret|password|passwd|key|credential)s?[\"']?\s{0,3}$", re.IGNORECASE)
PASSWORD = re.compile(r"(?:password|passwd|passphrase|pwd)[\"']?\s{0,3}[=:]\s{0,3}(?:\"([^\"\n]+)\"|'([^'\n]+)'|([^\s\"',;]+))", re.IGNORECASE)
#: A password in a sentence, told from "password is required" by a digit.
SPOKEN_PASSWORD = re.compile(r"(?:password|passwd|passphrase|pwd)\s{1,3}(?:is|was)\s{1,3}[\"']?((?=[^\s\"',;]{0,64}\d)[^\s\"',;]{4,}(?<![.!?]))", re.IGNORECASE)
IBAN = re.compile(r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
ADDRESS_V6 = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])")
_STREETS = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Square|Terrace"
#: What stays in a street address: the kind of street and small words.
STREET_KIND = re.compile(
    rf"(\b(?:{_STREETS}|rue|avenue|boulevard|chemin|quai|Calle|Avenida|Paseo|de|del|des|du|la|las|le|les|los)\b|(?:straße|strasse|gasse|allee)\b)"
)
_CAPITAL = r"(?=[^\W\d_a-z])[\w'’-]{2,30}"
STREET = re.compile(
    rf"\d(?<![\w.,].)\d{{0,4}}[A-Za-z]? (?:{_CAPITAL} ){{1,3}}(?:{_STREETS})\b"
    rf"|\d(?<![\w.,].)\d{{0,3}},? (?:rue|avenue|boulevard|chemin|quai) (?:(?:de|des|du|la|le|les) ){{0,2}}{_CAPITAL}"
    rf"|(?:Calle|Avenida|Paseo) (?:(?:de|del|la|las|los) ){{0,2}}{_CAPITAL},? \d{{1,4}}\b"
)
STREET_END = re.compile(r"(?:straße|strasse|gasse|allee) \d{1,4}[a-z]?\b")  # of one word with the street's name
STREET_NAME = re.compile(r"[\w-]{2,30}$")
LETTERS = re.compile(r"[^\W\d_]+")
_WORD = r"[^\W\d_]+(?:(?:-|['’](?!s\b))[^\W\d_]+)*"
_PARTICLE = r"(?:von|van|der|den|de|del|della|di|da|dos|du|la|le|zu|zur|ter|ten|bin|ibn|al|y)"
TITLE = re.compile(r"\b(?=[A-ZΚг])(?:" + "|".join(map(re.escape, ADDRESS)) + r")\.?(?= )")
INTRODUCTION = re.compile(r"\b\w(?:" + "|".join(INTRODUCTIONS) + r")(?= )")
CAPITALISED = re.compile(r"\b[A-ZΆΈ-ΏΑ-ΩА-Я]\w+(?= [^\W\d_a-z])")  # and another such word behind it
FIRST = re.compile(rf"(?:{_PARTICLE} )*({_WORD})")
NEXT = re.compile(rf"(?: [^\W\d_]\.)? (?:{_PARTICLE} )*({_WORD})")
#: Words that begin a sentence more often than they continue a name.
NO_NAMES = set(
    "A An And As At But By For From He Her His I If In Is It My No Not Of On Or Our She So That The Their Then They This To Was We When With You "
    "Das Der Die Ein Eine Er Es Im Ist Sie Und Wir El Elle En Et Il La Las Le Les Los Un Une Y В И Из Мы На Он Она Они По С Это Η Ο Οι Και Το Τα".split()
)


#: Names that are ordinary words too; at the start of a sentence they count as such.
WORDS_TOO = set("Art Bill Black Brown Chase Cook Dawn Drew Faith Frank Grace Grant Green Hope Joy Long Mark May Pat Price Rich Rob Rose Stone Sue White Will Young".split())
SENTENCE_START = re.compile(r"(?:^|[.!?:;\n\"“«¿¡(])\s{0,3}$")


def permuted(symbols: list[int], sizes: list[int], draw: Callable[[bytes], bytes]) -> list[int]:
    """A keyed permutation of all sequences with these alphabet sizes: eight Feistel rounds over alternate places.

    Different inputs therefore never meet in one surrogate.
    """
    out = list(symbols)
    for turn in range(8):
        fixed = bytes([turn]) + repr(out[1 - turn % 2 :: 2]).encode() + repr(sizes).encode()
        stream = b""
        places = range(turn % 2, len(out), 2)
        while len(stream) < 8 * len(places):
            stream += draw(fixed + len(stream).to_bytes(4, "little"))
        for i, place in enumerate(places):
            out[place] = (out[place] + int.from_bytes(stream[8 * i : 8 * i + 8], "little")) % sizes[place]
    return out


def _text(value: str, draw: Callable, alphabets: dict[str, str] = _CLASS) -> str:
    """Replace each character within its alphabet; characters without one stay."""
    places = [i for i, c in enumerate(value) if c in alphabets]
    letters = [alphabets[value[i]] for i in places]
    new = permuted([a.index(value[i]) for a, i in zip(letters, places)], [len(a) for a in letters], draw)
    out = list(value)
    for i, a, s in zip(places, letters, new):
        out[i] = a[s]
    return "".join(out)


def _checksum(digits: str) -> int:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10


def _card(value: str, draw: Callable) -> str:
    """Valid card numbers give valid ones, and others others, by permuting until the checksum says the same."""
    valid = _checksum(re.sub(r"\D", "", value)) == 0
    while True:
        value = _text(value, draw)
        if (_checksum(re.sub(r"\D", "", value)) == 0) == valid:
            return value


def _secret(value: str, draw: Callable) -> str:
    """Hexadecimal secrets stay hexadecimal."""
    alphabet = next((a for a in ("0123456789abcdef", "0123456789ABCDEF") if set(value) <= set(a)), "")
    return _text(value, draw, dict.fromkeys(alphabet, alphabet) or _CLASS)


def _name(value: str, draw: Callable) -> str:
    """One word of a name.

    A known given name becomes the next one in a keyed order of its script and
    gender.  In others vowels and consonants are permuted, and the last letter,
    which often tells the gender, stays; a result that is a known given name
    is permuted again, so that no two names meet in one surrogate.
    """
    if value in _GROUP:
        order = sorted(_GROUP[value], key=lambda name: draw(name.encode()))
        return order[(order.index(value) + 1) % len(order)]
    while True:
        value = _text(value[:-1], draw, _SOUND) + value[-1] if len(value) > 3 else _text(value, draw, _SOUND)
        if value not in _GROUP:
            return value


def _remainder(account: str) -> int:
    """The number modulo 97 that an international account number's check digits are made from."""
    compact = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97


def _iban(value: str, draw: Callable) -> str:
    """The country stays, and the new number has right check digits."""
    new = value[:4] + _text(value[4:], draw)
    return f"{new[:2]}{98 - _remainder(new[:2] + '00' + new[4:]):02d}{new[4:]}"


def _hexadecimal(value: str, draw: Callable) -> str:
    digits = "0123456789ABCDEF" if any(c.isupper() for c in value) else "0123456789abcdef"
    return _text(value if value.isupper() else value.lower(), draw, dict.fromkeys(digits, digits))


def _street(value: str, draw: Callable) -> str:
    """Numbers and names change; the kind of street and small words stay."""
    parts = STREET_KIND.split(value)
    parts[::2] = _text("\0".join(parts[::2]), draw, _SOUND).split("\0")
    return "".join(parts)


def _is_address_v6(value: str) -> bool:
    try:
        return bool(IPv6Address(value))
    except ValueError:
        return False


def _address(value: str, draw: Callable) -> str:
    return ".".join(map(str, permuted([int(x) for x in value.split(".")], [256] * 4, draw)))


class Surrogates:
    """Finds personal data in a text and replaces it; equal values get equal surrogates in every text."""

    def __init__(self, key: bytes) -> None:
        self.key, self.known = key, {}

    def draw(self, kind: str) -> Callable[[bytes], bytes]:
        return lambda message: hmac.new(self.key, kind.encode() + b"\0" + message, hashlib.sha256).digest()

    def surrogate(self, kind: str, value: str) -> str:
        if (kind, value) not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            make = {"card": _card, "ip": _address, "secret": _secret, "name": _name, "iban": _iban, "ip6": _hexadecimal, "street": _street}.get(kind, _text)
            self.known[kind, value] = make(value, self.draw(kind))
        return self.known[kind, value]

    def found(self, text: str) -> list[tuple[int, int, str, str]]:
        """start, end, kind and surrogate of each entity, in order and without overlaps."""
        out = []
        if "@" in text:
            for m in EMAIL.finditer(text):
                stem, dot, top = m[0].rpartition(".")
                out.append((*m.span(), "email", self.surrogate("email", stem) + dot + top))
        for m in SECRET.finditer(text):
            if SECRET_NAME.search(text, max(0, m.start() - 24), m.start()):
                if len(m[1]) >= 16 or re.search(r"\d", m[1]) and re.search(r"[A-Za-z]", m[1]):
                    out.append((*m.span(1), "secret", self.surrogate("secret", m[1])))
        marked = any(mark in text for mark in SECRET_MARKS)
        for pattern in (PASSWORD, SPOKEN_PASSWORD, *[MARKED_SECRET] * marked):
            for m in pattern.finditer(text):
                out.append((*m.span(m.lastindex), "secret", self.surrogate("secret", m[m.lastindex])))
        for m in IBAN.finditer(text):
            if _remainder(m[0]) == 1:
                out.append((*m.span(), "iban", self.surrogate("iban", m[0])))
        if "::" in text or text.count(":") > 6:
            for m in ADDRESS_V6.finditer(text):
                if len(m[0]) > 6 and _is_address_v6(m[0]):
                    out.append((*m.span(), "ip", self.surrogate("ip6", m[0])))
        streets = [m.span() for m in STREET.finditer(text)]
        for m in STREET_END.finditer(text):
            if name := STREET_NAME.search(text, max(0, m.start() - 30), m.start()):
                streets.append((name.start(), m.end()))
        out += [(a, b, "street", self.surrogate("street", text[a:b])) for a, b in streets]
        for m in NUMBER.finditer(text):
            if m.start() and (text[m.start() - 1].isalnum() or text[m.start() - 1] in "_@."):
                continue
            out += self._numbers(m[0], m.start())
        out += self._names(text)
        out.sort(key=lambda entity: (entity[0], -entity[1]))
        kept: list[tuple[int, int, str, str]] = []
        for entity in out:
            if not kept or entity[0] >= kept[-1][1]:
                kept.append(entity)
        return kept

    def _names(self, text: str) -> Iterator[tuple[int, int, str, str]]:
        """Names after a title or an introduction, known given names with a family name, and later mentions of their words."""
        words, upto = set(), 0
        starts = {m.start(): True for m in CAPITALISED.finditer(text) if m[0] in _GROUP}
        starts |= {m.end() + 1: False for m in TITLE.finditer(text)}
        if any(phrase in text for phrase in INTRODUCTIONS):
            starts |= {m.end() + 1: False for m in INTRODUCTION.finditer(text)}
        for start, given in sorted(starts.items()):
            first = FIRST.match(text, start)
            if start < upto or not first or not first[1][0].isupper():
                continue
            end = first.end()
            while (more := NEXT.match(text, end)) and more[1][0].isupper() and more[1] not in NO_NAMES and more[1] not in ADDRESS:
                end = more.end()
            if given and end == first.end():
                continue
            name, upto = text[start:end], end
            words.update(word for word in LETTERS.findall(name) if word[0].isupper() and len(word) > 1)
            yield start, end, "name", LETTERS.sub(lambda w: self.surrogate("name", w[0]) if w[0][0].isupper() else w[0], name)
        for word in words:
            at = text.find(word)
            while at >= 0:
                end = at + len(word)
                alone = not (text[at - 1 : at].isalnum() or text[end : end + 1].isalnum())
                if alone and not (word in WORDS_TOO and SENTENCE_START.search(text, max(0, at - 4), at)):
                    yield at, end, "name", self.surrogate("name", word)
                at = text.find(word, end)

    def _numbers(self, run: str, start: int) -> Iterator[tuple[int, int, str, str]]:
        """Numbers of a known format in a run of digits and separators, and what the rest of it holds."""
        at = 0
        for m in FORMATS.finditer(run):
            if m.lastgroup == "ip" and any(int(x) > 255 for x in m[0].split(".")):
                continue
            yield from self._others(run[at : m.start()], start + at)
            yield start + m.start(), start + m.end(), m.lastgroup, self.surrogate(m.lastgroup, m[0])
            at = m.end()
        yield from self._others(run[at:], start + at)

    def _others(self, run: str, start: int) -> Iterator[tuple[int, int, str, str]]:
        """Card numbers, addresses and telephone numbers in a run without known formats."""
        start += len(run) - len(run := run.lstrip(" ).-"))
        run = run.rstrip(" (.-")
        if not run:
            return
        whole = re.sub(r"\D", "", run)
        if run[0] in "+(" or 7 <= len(whole) <= 11 and re.search(r"\d[ ().\-]+\d", run) and not re.search(r"\d\.\d", run):
            if 7 <= len(whole) <= 15:
                yield start, start + len(run), "phone", self.surrogate("phone", run)
                return
        if 13 <= len(whole) <= 19 and re.fullmatch(r"\d{4}(?:[ -]\d{2,7}){2,4}", run):
            yield start, start + len(run), "card", self.surrogate("card", run)
            return
        for m in re.finditer(r"[^ ()]+", run):
            part = m[0].strip(".-")
            at = start + m.start() + m[0].index(part) if part else 0
            if ADDRESS_V4.match(part) and all(int(x) < 256 for x in part.split(".")):
                yield at, at + len(part), "ip", self.surrogate("ip", part)
            elif part.isdigit() and 13 <= len(part) <= 19:
                yield at, at + len(part), "card", self.surrogate("card", part)
            elif re.fullmatch(r"\d{3}-\d{2}-\d{4}", part) or part.isdigit() and 9 <= len(part) <= 12:
                yield at, at + len(part), "number", self.surrogate("number", part)

    def replaced(self, text: str) -> tuple[str, list[tuple[int, int, str, str]]]:
        out, at, entities = [], 0, self.found(text)
        for start, end, _, new in entities:
            out += [text[at:start], new]
            at = end
        return "".join(out) + text[at:] if entities else text, entities


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """doc_id, text with surrogates, and the entities replaced (start, length, kind) in the original text.

    Covers e-mail, IP and street addresses, telephone, card, account and identity
    numbers, secrets that their form or the words before them give away, and names
    after a title or an introduction, or with a known given name, with all other
    mentions of them in the same text.  A name that is also an ordinary word stays
    at the start of a sentence, where nothing tells them apart.  Surrogates depend on
    the key and the value alone, so an entity keeps one surrogate across
    documents, and a person named in full shares the family name with later
    mentions of it alone.  Surrogates are permutations, so that different entities
    of a kind stay different without a table of all of them.  Null and empty texts
    stay as they are; repeated rows are each returned.
    """
    entity = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("kind", pa.string())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.slice(at, 512)
                done = [surrogates.replaced(t) if t else (t, []) for t in some["text"].to_pylist()]
                spans = [[{"start": a, "length": b - a, "kind": kind} for a, b, kind, _ in found] for _, found in done]
                columns = [some["doc_id"], pa.array([t for t, _ in done], pa.string()), pa.array(spans, entity)]
                yield pa.record_batch(columns, names=["doc_id", "text", "entities"])

    kind = "doc_id long, text string, entities array<struct<start:long,length:long,kind:string>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(replace, kind)
