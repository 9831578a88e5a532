"""Replacing personal data with keyed surrogates of the same kind and form.

An address, number or secret becomes another one of the same form: digits stay
digits of their script, letters stay letters of their case, separators stay.
The replacement is a keyed permutation of all values of that form without
fixed points, so no two values share a surrogate, a value has the same
surrogate in every document, and none stands for itself. That needs no table of
entities and no shuffle. Each word of a name becomes an invented one of the same
script by a keyed one-to-one coding into syllables, alike in every document. Where
a title shows that it is a given name, an ending for the gender follows.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b
from ipaddress import AddressValueError, IPv6Address
from secrets import token_hex

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prudentia.llm.tables import read

#: The setting that holds the key; with the same one, runs give the same surrogates.
KEY_SETTING = "spark.prudentia.surrogateKey"
#: Kinds in the order in which they claim text. Of a secret, the group that matched is replaced.
PATTERNS = {
    "secret": re.compile(
        r"""(?i:\b(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key|auth)\b["']?\s*[=:]\s*["']?)([A-Za-z0-9_+/=.-]{8,})|\b((?:AKIA|ghp_|sk-|xox[bp]-)[A-Za-z0-9_-]{12,})"""
    ),
    "email": re.compile(r"[\w.+%-]+@[\w-]+(?:\.[\w-]+)+"),
    "iban": re.compile(r"(?<![\w-])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\w-])"),
    "ip6": re.compile(r"(?<![\w:.])(?=[\dA-Fa-f:]*\d)(?:[\dA-Fa-f]{1,4}:(?:[\dA-Fa-f]{0,4}:){1,6}[\dA-Fa-f]{1,4}|::(?:[\dA-Fa-f]{1,4}:){1,6}[\dA-Fa-f]{1,4})(?![\w:])"),
    "ip": re.compile(r"(?<![\w.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?![\w]|\.\d)"),
    "card": re.compile(r"(?<![\w.-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}([ -])\d{6}\2\d{5})(?![\w-])"),
    "phone": re.compile(r"(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,3}|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})(?!\w)"),
    "id": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
}
#: Forms of address before a name, by the gender they show.
TITLES = {
    "f": ("Mrs", "Ms", "Miss", "Madam", "Frau", "Mme", "Madame", "Mlle", "Señora", "Sra", "Señorita", "г-жа", "госпожа"),
    "m": ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "г-н", "господин"),
    "": ("Dr", "Prof"),
}
#: Small words inside family names, which stay.
PARTICLES = ("van", "von", "der", "den", "de", "del", "della", "di", "da", "dos", "du", "la", "le", "ter", "zu", "bin", "al")
#: A title and up to six words, initials and particles after it. The next title may be among them, so they are only looked at.
TITLED = re.compile(r"\b(" + "|".join(sorted((t for group in TITLES.values() for t in group), key=len, reverse=True)) + r")\b\.? (?=((?:(?:[^\W\d_]\.|[^\W\d_][^\W\d_'’-]+) ){0,5}[^\W\d_][^\W\d_'’-]+))")
#: Most words of a name that are replaced, given names included.
NAME_WORDS = 3
GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
#: Letters of names by script; others are spelled out by their code points.
LETTERS = {
    "latin": "abcdefghijklmnopqrstuvwxyzáéíóúñüöäçèêß'’-",
    "cyrillic": "абвгдеёжзийклмнопрстуфхцчшщъыьэюя'’-",
    "greek": "αβγδεζηθικλμνξοπρστυφχψωάέήίόύώ'’-",
}
#: Consonants, vowels and the endings of given names by gender. Endings begin with a consonant that no syllable has.
SYLLABLES = {
    "latin": ("bdfgklmnprstv", "aeiou", {"f": "za", "m": "zo", "": "ze"}),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", {"f": "ша", "m": "шон", "": "ше"}),
    "greek": ("βγδζκλμνπρστ", "αεηιο", {"f": "θα", "m": "θος", "": "θε"}),
}
#: Syllables of an invented name at least.
LEAST_SYLLABLES = 3
ROUNDS = 6


def _round(key: bytes, tweak: bytes, i: int, half: int, bits: int) -> int:
    data = half.to_bytes((bits + 7) // 8, "big")
    return int.from_bytes(blake2b(data, key=key, salt=bytes([i]), person=blake2b(tweak, digest_size=16).digest(), digest_size=min(64, (bits + 7) // 8 + 4)).digest(), "big") & ((1 << bits) - 1)


def _shuffle(value: int, n: int, key: bytes, tweak: bytes, order: range) -> int:
    """A keyed permutation of ``0 <= value < n``; the reversed order of rounds undoes it."""
    bits = max(1, ((n - 1).bit_length() + 1) // 2)
    mask = (1 << bits) - 1
    while True:
        left, right = value >> bits, value & mask
        for i in order:
            if i % 2:
                left ^= _round(key, tweak, i, right, bits)
            else:
                right ^= _round(key, tweak, i, left, bits)
        value = left << bits | right
        if value < n:
            return value


def permuted(value: int, n: int, key: bytes, tweak: bytes) -> int:
    """A keyed permutation of ``range(n)`` in which no value keeps its place (for n over 1)."""
    if n < 2:
        return value
    step = 1 + int.from_bytes(blake2b(tweak, key=key, digest_size=8).digest(), "big") % (n - 1)
    return _shuffle((_shuffle(value, n, key, tweak, range(ROUNDS)) + step) % n, n, key, tweak, range(ROUNDS - 1, -1, -1))


def _alphabet(c: str, is_hex: bool) -> tuple[int, int] | None:
    """First code point and size of the run of characters that may replace ``c``."""
    if c.isdecimal():
        return ord(c) - int(c), 10
    if is_hex:
        return None
    if "a" <= c <= "z":
        return 97, 26
    if "A" <= c <= "Z":
        return 65, 26
    return None


def scrambled(text: str, key: bytes, kind: str, start: int = 0) -> str:
    """``text`` with the letters and digits from ``start`` on replaced, in place and form alike."""
    is_hex = kind == "secret" and re.fullmatch(r"[0-9a-f]{16,}", text) is not None
    if is_hex:
        n = 16 ** len(text)
        return f"{permuted(int(text, 16), n, key, b'hex%d' % len(text)):0{len(text)}x}"
    runs = [(i, *a) for i, c in enumerate(text) if i >= start and (a := _alphabet(c, is_hex))]
    value, n = 0, 1
    for i, first, size in runs:
        value, n = value * size + ord(text[i]) - first, n * size
    # What stays the same tells the form; numbers have one form however they are spaced.
    form = kind if kind in ("card", "phone", "id") else kind + "".join("\0" if _alphabet(c, is_hex) else c for c in text)
    value, out = permuted(value, n, key, f"{form}{n}".encode()), list(text)
    for i, first, size in reversed(runs):
        value, digit = divmod(value, size)
        out[i] = chr(first + digit)
    return "".join(out)


def _luhn(digits: list[int]) -> int:
    """The check digit that belongs after ``digits``."""
    return -sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10


def _card(text: str, key: bytes) -> str:
    """Another card number; its check digit is right if that of ``text`` is."""
    last = max(i for i, c in enumerate(text) if c.isdecimal())
    body = scrambled(text[:last], key, "card")
    digits = lambda s: [int(c) for c in s if c.isdecimal()]
    check = (int(text[last]) - _luhn(digits(text[:last])) + _luhn(digits(body))) % 10
    return body + chr(ord(text[last]) - int(text[last]) + check)


def _ip(text: str, key: bytes) -> str:
    value = 0
    for part in text.split("."):
        value = value << 8 | int(part)
    value = permuted(value, 1 << 32, key, b"ip")
    return ".".join(str(value >> s & 255) for s in (24, 16, 8, 0))


def _email(text: str, key: bytes) -> str:
    """Another address under the same last label; the case of letters carries no meaning."""
    body, dot, top = text.rpartition(".")
    other = scrambled(body.lower(), key, "email")
    return "".join(o.upper() if c.isupper() and len(o.upper()) == 1 else o for c, o in zip(body, other, strict=True)) + dot + top if len(body) == len(other) else other + dot + top


def _number(word: str, letters: str) -> int:
    """A number of its own for every word; what is not among ``letters`` takes a mark and five digits."""
    base, value = len(letters) + 1, 0
    for c in word:
        at = letters.find(c)
        digits = [at] if at >= 0 else [base - 1, *(ord(c) // base**i % base for i in range(5))]
        for digit in digits:
            value = value * base + digit + 1  # no digit counts as nothing, so longer words have other numbers
    return value


@lru_cache(maxsize=50_000)
def _name(word: str, gender: str | None, key: bytes) -> str:
    """An invented name in the script of ``word``; ``gender`` is None where no given name is known.

    Different words never share one, with or without an ending.
    """
    word = word.casefold()
    script = "cyrillic" if "а" <= word[0] <= "я" or word[0] == "ё" else "greek" if "ά" <= word[0] <= "ώ" else "latin"
    consonants, vowels, ends = SYLLABLES[script]
    kinds, n = len(consonants) * len(vowels), LEAST_SYLLABLES
    value = _number(word, LETTERS[script])
    while value >= kinds**n:  # names of n syllables are taken by smaller numbers
        value -= kinds**n
        n += 1
    value, out = permuted(value, kinds**n, key, b"name%d" % n + script.encode()), ""
    for _ in range(n):
        value, syllable = divmod(value, kinds)
        out += consonants[syllable // len(vowels)] + vowels[syllable % len(vowels)]
    out += ends[gender] if gender is not None else ""
    # No other name ends in the consonant of the endings.
    return (out + ends[""][0] if out == word else out).capitalize()


def _ip6(text: str, key: bytes) -> str:
    """Another address, alike for all ways to write one; what is no address, such as a time, stays."""
    try:
        address = int(IPv6Address(text))
    except AddressValueError:
        return text
    return str(IPv6Address(permuted(address, 2**128, key, b"ip6")))


def _iban(text: str, key: bytes) -> str:
    """An account number of the same country and form, with right check digits if they were right."""
    def rest(account: str) -> int:
        plain = account.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97

    if rest(text) != 1:
        return scrambled(text, key, "iban", 2)
    new = text[:2] + "00" + scrambled(text[4:], key, "iban")
    return f"{new[:2]}{98 - rest(new):02d}{new[4:]}"


@lru_cache(maxsize=50_000)
def surrogate(kind: str, text: str, key: bytes) -> str:
    special: dict[str, Callable[[str, bytes], str]] = {"card": _card, "ip": _ip, "ip6": _ip6, "email": _email, "iban": _iban}
    if kind in special:
        return special[kind](text, key)
    start = 0
    if kind == "phone" and text[0] == "+":  # the country stays
        start = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d", text).end()
    if kind == "secret" and (known := re.match(r"AKIA|ghp_|sk-|xox[bp]-", text)):
        start = known.end()
    return scrambled(text, key, kind, start)


def _names(text: str, key: bytes) -> dict[str, str]:
    """Replacements of the name words that follow a title; only spellings of one word share one."""
    genders: dict[str, str | None] = {}
    for title, name in TITLED.findall(text):
        words = []
        for word in name.split(" "):
            if word[0].islower() and word not in PARTICLES or len(words) == NAME_WORDS:
                break
            if word not in PARTICLES and word[-1] != ".":
                words.append(word)
        for word in words:
            gender = GENDER[title] if len(words) > 1 and word == words[0] else None
            # A gender that one mention shows holds for all in the text.
            genders[word] = genders.get(word) or (gender if gender is not None else genders.get(word))
    return {word: _name(word, gender, key) for word, gender in genders.items()}


def replaced(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with surrogates, and how many mentions were replaced."""
    spans: list[tuple[int, int, str]] = []
    gates = {"secret": ("=", ":", "AKIA", "ghp_", "sk-", "xox"), "email": ("@",), "ip6": (":",)}
    has_digit, rest = re.search(r"\d", text) is not None, text
    for kind, pattern in PATTERNS.items():
        if not (any(g in text for g in gates[kind]) if kind in gates else has_digit):
            continue
        for m in pattern.finditer(rest):
            group = m.lastindex if kind == "secret" else 0
            a, b = m.span(group)
            other = surrogate(kind, m[group], key)
            if other == m[group]:
                continue
            spans.append((a, b, other))
            rest = rest[:a] + "\0" * (b - a) + rest[b:]  # claimed
    if names := _names(text, key):
        known = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
        spans += [(*m.span(), names[m[0]]) for m in re.finditer(rf"\b(?:{known})\b", rest)]
    out, at = [], 0
    for a, b, other in sorted(spans):
        out += [text[at:a], other]
        at = b
    return "".join(out) + text[at:], len(spans)


def with_surrogates(text: Column | str, key: str) -> Column:
    """A struct of the ``text`` without personal data and ``n_replaced``, the number of mentions replaced.

    Null stays null with 0 mentions; text without personal data stays as it is.
    The same ``key`` gives the same surrogates in every run; keep it secret.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()

    @F.arrow_udf("struct<text: string, n_replaced: bigint>")
    def column(texts: pa.Array) -> pa.Array:
        done = [(None, 0) if t is None else replaced(t, secret) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["text", "n_replaced"])

    return column(text)


def secret_key(spark: SparkSession) -> str:
    """The session's ``spark.prudentia.surrogateKey``, or else a new random one, which nobody can use to undo the surrogates."""
    return spark.conf.get(KEY_SETTING, None) or token_hex(32)


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced: doc_id, text and the number of mentions replaced."""
    docs = read(spark, root, "documents").select("doc_id", with_surrogates("text", secret_key(spark)).alias("clean"))
    return docs.select("doc_id", "clean.text", "clean.n_replaced")
