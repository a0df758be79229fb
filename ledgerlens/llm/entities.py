"""Personal data in text: where it is, and stand-ins that keep its kind and form."""

from __future__ import annotations

import functools
import hashlib
import re
import unicodedata
from math import prod
from typing import NamedTuple

#: Given names by script and gender; the stand-in of a name comes from its own list.
GIVEN_NAMES = {
    ("latin", "m"): "James John Robert Michael David Thomas Daniel Peter Hans Karl Klaus Jürgen Pierre Jean Luc Antoine Carlos Juan Miguel José".split(),
    ("latin", "f"): "Mary Anna Linda Susan Karen Emily Laura Julia Greta Ingrid Sabine Heike Marie Claire Sophie Amélie Carmen Lucía Elena Isabel".split(),
    ("cyrillic", "m"): "Иван Пётр Алексей Дмитрий Сергей Николай Михаил Андрей".split(),
    ("cyrillic", "f"): "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана".split(),
    ("greek", "m"): "Γιώργος Νίκος Κώστας Γιάννης Δημήτρης Παναγιώτης Χρήστος Βασίλης".split(),
    ("greek", "f"): "Μαρία Ελένη Κατερίνα Βασιλική Σοφία Αναστασία Ειρήνη Γεωργία".split(),
    ("arabic", "m"): "أحمد محمد علي حسن عمر خالد يوسف إبراهيم".split(),
    ("arabic", "f"): "فاطمة عائشة مريم زينب سارة ليلى هدى سلمى".split(),
}
#: More given names by which people are found.
OTHER_NAMES = {
    "m": """William Richard Joseph Charles Christopher Matthew Anthony Mark Donald Steven Paul Andrew Joshua Kenneth Kevin Brian George Edward
        Ronald Timothy Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Frank
        Alexander Patrick Jack Dennis Henry Adam Luca Wolfgang Jürg Stefan Andreas Markus Matthias Tobias Uwe Jens François Philippe Nicolas
        Louis Olivier Laurent Julien Luis Javier Francisco Antonio Manuel Pedro Diego Pablo Fernando Giovanni Marco Piotr Wei Hiroshi Kenji
        Raj Arjun Rahul Vikram Ahmed Mohammed Omar Yusuf Александр Владимир Павел Никита Илья""".split(),
    "f": """Patricia Jennifer Elizabeth Barbara Jessica Sarah Nancy Lisa Betty Margaret Sandra Ashley Kimberly Donna Michelle Carol Amanda Dorothy
        Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Helen Samantha Katherine Christine
        Rachel Carolyn Janet Catherine Maria Heather Diane Ruth Olivia Monika Petra Ursula Claudia Birgit Katharina Nathalie Isabelle Camille
        Chloé Élodie Sylvie Ana Pilar Teresa Rosa Cristina Marta Paula Giulia Agnieszka Yuki Priya Ananya
        Fatima Aisha Екатерина Юлия Людмила Галина""".split(),
}
#: Given names that are verbs too; before one of the words that follow they are no names.
VERBS = "Mark Frank Jack".split()
OBJECTS = "the a an this that these those your my our his her their its it all each every".split()
#: Titles that tell a gender, and some that don't.
TITLES = {
    "Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Herr": "m", "Frau": "f", "Señor": "m", "Señora": "f", "Monsieur": "m",
    "Madame": "f", "г-н": "m", "г-жа": "f", "κ": "m", "κα": "f", "κύριος": "m", "κυρία": "f", "السيد": "m", "السيدة": "f",
    "Dr": "u", "Prof": "u",
}
#: Parts from which surnames are made.
SYLLABLES = {
    "latin": "bar ber dal den far gar hal han kel lan lor mar mor nel ner ral ren sal sel tor van vel wes win".split(),
    "cyrillic": "бар бел вол гор дан кар кол лаз лук мар мор ник пав пет ром сав сер сол тар фед".split(),
    "greek": "βαρ γαλ δαν ζερ καλ λαμ μαν νικ παλ ραφ σαμ τακ".split(),
    "arabic": "بار حام دال راش زاه سال طال فار كار مان نور وار".split(),
}
#: Common Chinese surnames, by which a name before a title is told from the text before it, and letters of given names.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何高林罗"
HAN_GIVEN = {"m": "伟强磊军勇涛明杰超辉刚鹏", "f": "芳娜敏静丽艳娟霞秀玲燕雪"}


def _script(word: str) -> str:
    return unicodedata.name(word[0], "latin").split()[0].lower()


_GENDERS = {n: g for g, names in OTHER_NAMES.items() for n in names} | {n: g for (_, g), names in GIVEN_NAMES.items() for n in names}
# Arabic given names are everyday words too, so there a title is needed.
_NAMES = sorted((n for n in _GENDERS if _script(n) != "arabic"), key=len, reverse=True)
_NAME = r"[^\W\d_][^\W\d_'’-]+"
PATTERN = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})"
    r"|(?:\b(?=AKIA[0-9A-Z]{16}\b)|(?i:password|passwd|secret|api[_-]?key|token(?=\W{1,6}(?:\w*\d|\w{16})))[\"']?\s*[=:]\s*[\"']?)"
    r"(?P<secret>[^\s\"'`,;&<>(){}\[\]]{7,}[^\s\"'`,;&<>(){}\[\].!?:])"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<iban>\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<ssn>(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w))"
    # With a country code or a leading 0 the number of digits decides, however they are grouped; dates are none.
    r"|(?P<phone>(?<!\w)(?<!\d[.,])(?:\+\d(?:[ .()/-]{0,2}\d){7,14}|(?!\d\d?[./-]\d\d?[./-]\d{4})\(?0\d(?:[ .()/-]{0,2}\d){7,11}"
    r"|(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4})(?!\w))"
)
PEOPLE = re.compile(
    rf"\b(?:(?P<title>{'|'.join(sorted(TITLES, key=len, reverse=True))})\.?[ ]+(?P<first>{_NAME})(?:[ ]+(?P<last>{_NAME}))?"
    rf"|(?=[^\W\d_a-zа-я])(?P<given>{'|'.join(_NAMES)})(?:[ ]+(?P<family>{_NAME}))?)\b"
)
HAN_PEOPLE = re.compile(rf"(?P<name>[{HAN_SURNAMES}][\u4e00-\u9fff]{{1,2}})(?:(?P<m>先生)|女士|小姐)")
_OBJECT = re.compile(rf" +(?:{'|'.join(OBJECTS)})\b")
_HINT = re.compile(r"[0-9@=:]")


class Entity(NamedTuple):
    start: int
    end: int
    kind: str
    value: str


def _gender(name: str) -> str:
    """One gender per name, whatever title it has: as listed, else by its ending."""
    return _GENDERS.get(name.capitalize()) or ("f" if name.lower().endswith(("a", "а", "я", "α", "η", "ة")) else "m")


def _iban_check(country: str, account: str) -> str:
    """The two check digits of an IBAN."""
    digits = "".join(str(int(c, 36)) for c in f"{account}{country}00" if c != " ")
    return f"{98 - int(digits) % 97:02}"


def _as_verb(text: str, name: str, end: int) -> bool:
    return name in VERBS and _OBJECT.match(text, end) is not None


def find_entities(text: str) -> list[Entity]:
    """Emails, keys and passwords, IPv4 addresses, bank account, social security, card and phone
    numbers, and names of people, in order.

    A person needs a title or a listed given name, and capitals where the script has them. After a
    title a single name is a surname. Other places in the text where a person's given name or surname
    stands alone count too. A Chinese name needs a title after it and is one entity.
    """
    found, at = [], 0
    if _HINT.search(text) or "AKIA" in text:
        while m := PATTERN.search(text, at):
            kind, at = m.lastgroup, m.end()
            if kind == "iban" and _iban_check(m[kind][:2], m[kind][4:]) != m[kind][2:4]:
                at = m.start() + 2
            else:
                found.append(Entity(*m.span(kind), kind, m[kind]))
    taken, people = bytearray(len(text)), {}
    for e in found:
        taken[e.start : e.end] = b"\1" * (e.end - e.start)

    def add(start: int, end: int, kind: str, value: str) -> None:
        if not any(taken[start:end]):
            found.append(Entity(start, end, kind, value))
            taken[start:end] = b"\1" * (end - start)

    for m in PEOPLE.finditer(text):
        if not m["title"] and _as_verb(text, m["given"], m.end("given")):
            continue
        names = ("first", "last") if m["title"] else ("given", "family")
        parts = [(m.start(k), m.end(k), m[k]) for k in names if m[k] and not m[k][0].islower()]
        single = m["title"] and len(parts) == 1 and parts[0][2] not in _GENDERS
        kinds = ["surname"] if single else [f"given-{_gender(parts[0][2])}" if parts else "", "surname"]
        for (start, end, value), kind in zip(parts, kinds):
            add(start, end, kind, value)
            # In capitals, any word can follow a given name; without capitals, also one after a title.
            if (m["title"] or not value.isupper()) and (value[0].isupper() or start == parts[0][0]):
                people.setdefault(value, kind)
    if people:
        for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, sorted(people, key=len, reverse=True)))})\b", text):
            if not _as_verb(text, m.group(), m.end()):
                add(m.start(), m.end(), people[m.group()], m.group())
    han = {m["name"]: f"han-{'m' if m['m'] else 'f'}" for m in HAN_PEOPLE.finditer(text)}
    if han:
        for m in re.finditer("|".join(sorted(han, key=len, reverse=True)), text):
            add(m.start(), m.end(), han[m.group()], m.group())
    return sorted(found)


def _number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b("\x1f".join(map(str, parts)).encode(), key=key, digest_size=16).digest())


def _shuffled(key: bytes, tweak: str, digits: list[int], sizes: list[int]) -> list[int]:
    """A keyed one-to-one change of ``digits``, each below its size: rounds that add one half's hash to the other."""
    half = (len(digits) + 1) // 2
    parts = [(0, half), (half, len(digits))]
    for turn in range(8):
        (a, b), (c, d) = parts if turn % 2 == 0 else parts[::-1]
        total = prod(sizes[a:b])
        value = 0
        for digit, size in zip(digits[a:b], sizes[a:b]):
            value = value * size + digit
        value = (value + _number(key, tweak, turn, digits[c:d])) % total
        for i in range(b - 1, a - 1, -1):
            value, digits[i] = divmod(value, sizes[i])
    return digits


def _same_form(key: bytes, tweak: str, value: str, hexadecimal: bool = False, fixed: frozenset[int] = frozenset()) -> str:
    """Digits for digits, letters for letters of the same script and case; places in ``fixed`` and all else stay."""
    ranges = [("0", 10), ("a", 26), ("а", 32)]
    places, digits, sizes, starts = [], [], [], []
    for i, char in enumerate(value):
        low = "" if i in fixed else char.lower()
        if hexadecimal and low and low in "0123456789abcdef":
            places, digits, sizes, starts = [*places, i], [*digits, int(low, 16)], [*sizes, 16], [*starts, ""]
            continue
        for start, size in ranges:
            if len(low) == 1 and 0 <= ord(low) - ord(start) < size:
                places, digits, sizes, starts = [*places, i], [*digits, ord(low) - ord(start)], [*sizes, size], [*starts, start]
    out = list(value)
    shape = "".join("x" if i in set(places) else c for i, c in enumerate(value))
    for i, digit, start in zip(places, _shuffled(key, f"{tweak}|{shape}|{sizes}", digits, sizes), starts):
        char = chr(ord(start) + digit) if start else "0123456789abcdef"[digit]
        out[i] = char.upper() if value[i].isupper() else char
    return "".join(out)


@functools.cache
def _letters_like(char: str) -> str:
    """The plain letters of the same script, case and part of the code table."""
    first, name = ord(char) & ~255, unicodedata.name(char, "").split()[:1]
    near = [chr(c) for c in range(first, first + 256) if unicodedata.category(chr(c)) == unicodedata.category(char)]
    return "".join(c for c in near if (words := unicodedata.name(c, "").split())[:1] == name and len(words) <= 4) or char


def _luhn(digits: str) -> int:
    """The check digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The stand-in for ``value``: the same for the same key, of the same kind and form.

    Valid card numbers stay valid and keep their first digit, telephone numbers keep country code
    and the first digit of each group, names keep script and gender. Other than for names, two
    values never share a stand-in of one attempt.
    """
    tweak = f"{kind}|{attempt}"
    if kind == "email":
        name, domain = value.rsplit("@", 1)
        site, top = domain.rsplit(".", 1)
        return f"{_same_form(key, tweak, name)}@{_same_form(key, f'site|{attempt}', site)}.{top}"
    if kind == "ip":
        return ".".join(map(str, _shuffled(key, tweak, [int(x) for x in value.split(".")], [256] * 4)))
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        if _luhn(digits[:-1]) != int(digits[-1]):
            return _same_form(key, tweak, value, fixed=frozenset([0]))
        body = _same_form(key, tweak, value[:-1], fixed=frozenset([0]))
        return f"{body}{_luhn(re.sub(r'\D', '', body))}"
    if kind == "secret":
        prefix = frozenset(range(4)) if value.startswith("AKIA") else frozenset()
        return _same_form(key, tweak, value, re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value) is not None, prefix)
    if kind == "phone":
        code = re.match(r"\+\d{1,3}(?=\D)", value)
        lead = code.group() if code else ""
        rest = value[len(lead) :]
        return lead + _same_form(key, tweak, rest, fixed=frozenset(m.start() for m in re.finditer(r"(?<!\d)\d", rest[:-4])))
    if kind == "ssn":
        return _same_form(key, tweak, value, fixed=frozenset([0]))
    if kind == "iban":
        account = _same_form(key, f"{tweak}|{value[:2]}", value[4:])
        return f"{value[:2]}{_iban_check(value[:2], account)}{account}"
    script, pick = _script(value), _number(key, kind, value, attempt)
    if kind.startswith("han"):  # the surname stays: millions share it, and it may stand alone elsewhere
        out = value[0]
        for _ in range(len(value) - 1 + attempt // 4):
            pick, k = divmod(pick, len(HAN_GIVEN[kind[-1]]))
            out += HAN_GIVEN[kind[-1]][k]
        return out
    if script not in SYLLABLES:  # other letters of the script; the last one stays, since it often tells the gender
        out = ""
        for char in value[:-1] + value[:-1][: attempt // 4]:
            pick, k = divmod(pick, len(_letters_like(char)))
            out += _letters_like(char)[k]
        return out + value[-1]
    if kind == "surname":
        parts, out = SYLLABLES[script], ""
        for _ in range(2 + attempt):
            pick, k = divmod(pick, len(parts))
            out += parts[k]
        endings = {"cyrillic": "ова" if value.endswith(("а", "я")) else "ов", "greek": "ίδης" if value.endswith("ς") else "ίδου", "arabic": "ي"}
        ending = endings.get(script, "")
        out = (out + ending).capitalize()
    else:
        gender = kind[-1]
        names = [n for (s, g), own in GIVEN_NAMES.items() if s == script and gender in (g, "u") for n in own]
        chosen = []
        for _ in range(1 + attempt // 4):  # a full list goes on with double names
            pick, k = divmod(pick, len(names))
            chosen.append(names[k])
        out = "-".join(chosen)
    return out.upper() if value.isupper() and len(value) > 1 else out


def replace_entities(text: str, stand_ins: dict[tuple[str, str], str]) -> str:
    """``text`` with each entity replaced by its stand-in."""
    out, at = [], 0
    for e in find_entities(text):
        if e.start >= at:
            out += [text[at : e.start], stand_ins.get((e.kind, e.value), e.value)]
            at = e.end
    return "".join([*out, text[at:]])
