"""Find personal data in texts, plain or disguised, with its place in the source.

Emails, network addresses, card numbers and phone numbers are found as written.
Then small transducers rewrite disguises (look-alike characters, spelled digits,
"at" and "dot" in words) and keep, for each character they put out, the source
characters that it came from.  What is found in the rewritten text is mapped back.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.texts import slices
from shelfspark.session import ship_package

KINDS = ("email", "ip", "card", "phone")

_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Characters that look like, or stand for, a plain one.
_LETTERS = dict(zip(
    "АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαορυν",
    "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXaopuv", strict=True,
))
_SIGNS = {"。": ".", "․": ".", "‐": "-", "‑": "-", "–": "-"}
# First digits of the Arabic, Persian, Devanagari and Bengali scripts; the others follow them.
_DIGITS = {chr(zero + n): str(n) for zero in (0x0660, 0x06F0, 0x0966, 0x09E6) for n in range(10)}


def _compatible() -> dict[str, str]:
    """Characters that Unicode calls a form of a single ASCII one: wide, mathematical, circled and others."""
    forms = {}
    for code in range(0xA0, 0x20000):
        # A compatibility form is marked by its kind in angle brackets.
        if unicodedata.decomposition(chr(code)).startswith("<"):
            plain = unicodedata.normalize("NFKC", chr(code))
            if len(plain) == 1 and plain.isascii():
                forms[chr(code)] = sys.intern(plain)
    return forms


def _ranges(characters) -> str:
    """A pattern for any of the characters, as ranges."""
    codes, parts = sorted(map(ord, characters)), []
    for code in codes:
        if parts and parts[-1][1] == code - 1:
            parts[-1][1] = code
        else:
            parts.append([code, code])
    return "[" + "".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in parts) + "]"


_ALIKE = str.maketrans(_compatible() | _LETTERS | _SIGNS | _DIGITS)
_HAS_ALIKE = re.compile(_ranges(map(chr, _ALIKE)))
# Characters that take no room on the screen.
_INVISIBLE = re.compile("[\u00ad\u034f\u061c\u180e\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufe00-\ufe0f\ufeff]")

_SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT_WORD = "(?:" + "|".join(_SPELLED) + ")"
_HAS_DIGIT_WORD = re.compile(rf"(?i){_DIGIT_WORD}")
# Spelled digits and groups of written ones in a row, read as one number.
_DIGIT_GROUP = rf"(?:{_DIGIT_WORD}|(?=o*+[0-9])[0-9o]++)(?![a-z])"
_NUMBER = re.compile(rf"(?i)(?<![a-z0-9])(?:plus[\s-]+)?{_DIGIT_GROUP}(?:(?:\)?(?:[\s-]+|[.])\(?|[()]){_DIGIT_GROUP})+")
_NUMBER_WORD = re.compile(rf"(?i)plus[\s-]+|{_DIGIT_WORD}|o|[\s-]+")
# A letter O beside a digit.
_ZERO_LETTER = re.compile(r"(?i)(?<=[0-9])o|o(?=o*[0-9])")
# Shorter numbers with spelled digits are left as they are.
_NUMBER_DIGITS = 7
_WORD_IN_BRACKETS = r"\s*[\[({{<]\s*{}\s*[\])}}>]\s*"
_AT = rf"(?:{_WORD_IN_BRACKETS.format('(?:at|@)')}|\s+at\s+|_+at_+|\s*@\s*)"
_DOT = rf"(?:{_WORD_IN_BRACKETS.format('(?:dot|[.])')}|\s+dot\s+|_+dot_+|[.])"
# Besides "@" and "dot", what a disguised address holds at least.
_BRACKETED = re.compile(r"(?i)[\[({<]\s*(?:at|[.])\s*[\])}>]")
_ADDRESS = re.compile(rf"(?i)(?<=[a-z0-9_%+-])({_AT})([a-z0-9-]+(?:{_DOT}[a-z0-9-]+)*{_DOT}[a-z]{{2,}})(?![a-z0-9-])")
_DOTTED_NUMBERS = re.compile(rf"(?i)(?<![0-9])[0-9]++(?:{_DOT}[0-9]++){{3,}}")
_LOCAL_DOT = re.compile(rf"(?i)((?:[a-z0-9_%+-]+{_DOT})+[a-z0-9_%+-]+)\Z")
_DISGUISED_DOT = re.compile(r"(?i)(?<![a-z0-9])dot(?![a-z0-9])|[\[({<]")
# Parts between blanks that a name and a dot's disguise have at most, as in "jo ( dot )".
_DOT_PARTS = 4
_DOT_SIGN = re.compile(rf"(?i){_DOT}")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        # Local parts hold no "@", so one that matches reaches back to the last other character.
        start = at
        while start > end and (part := _LOCAL_END.search(text, max(end, start - 64), start)).start() < start:
            start = part.start()
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            for m in _IP.finditer(text, *run.span()):
                if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                    yield m.span()


def _numbers(pattern: re.Pattern, least: int, most: int, check=None):
    def find(text: str) -> Iterator[tuple[int, int]]:
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (check is None or check(digits)):
                yield m.span()

    return find


_FINDERS = (_emails, _ips, _numbers(_CARD, 12, 19, _luhn), _numbers(_PHONE, 9, 15))


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind, and end of all data written plainly, in order."""
    return sorted((a, k, b) for k, find in enumerate(_FINDERS) for a, b in find(text))


def _address_edits(text: str) -> Iterator[tuple[int, int, str]]:
    """Source spans that stand for "@" and "." in a disguised address, with what they mean."""
    for m in _ADDRESS.finditer(text):
        written = m[1].strip() == "@" and "dot" not in m[2].lower() and len(m[1]) == 1
        if written or (m[1].strip("_ \t\r\n").lower() == "at" and not _DISGUISED_DOT.search(m[2])):
            continue
        # Walk back until the parts of the name end before the window does.
        size = 64
        while True:
            window = max(0, m.start() - size)
            local = _LOCAL_DOT.search(text[window : m.start()])
            if not window or not local or len(text[window : window + local.start()].split()) > _DOT_PARTS:
                break
            size *= 2
        if local:
            for dot in _DOT_SIGN.finditer(local[1]):
                if len(dot[0]) > 1:
                    yield window + local.start() + dot.start(), window + local.start() + dot.end(), "."
        yield *m.span(1), "@"
        for dot in _DOT_SIGN.finditer(m[2]):
            yield m.start(2) + dot.start(), m.start(2) + dot.end(), "."


def _ip_edits(text: str) -> Iterator[tuple[int, int, str]]:
    """Source spans that stand for "." between four numbers or more."""
    for m in _DOTTED_NUMBERS.finditer(text):
        for dot in _DOT_SIGN.finditer(m[0]):
            if len(dot[0]) > 1:
                yield m.start() + dot.start(), m.start() + dot.end(), "."


def _number_edits(text: str) -> Iterator[tuple[int, int, str]]:
    for m in _NUMBER.finditer(text):
        spelled = len(_HAS_DIGIT_WORD.findall(m[0])) + len(_ZERO_LETTER.findall(m[0]))
        if not spelled or spelled + len(_NOT_DIGIT.sub("", m[0])) < _NUMBER_DIGITS:
            continue
        for word in _NUMBER_WORD.finditer(text, *m.span()):
            key = word[0].lower()
            yield *word.span(), _SPELLED.get(key, "+" if key.startswith("plus") else "0" if key == "o" else " ")


def undisguise(text: str) -> tuple[str, list[tuple[int, int, int]]] | None:
    """The text without disguises, and its pieces: place in it, place in the source, source end.

    None if there is no disguise.  Pieces are in order; within one that keeps its
    length, characters correspond one to one.
    """
    plain = text.translate(_ALIKE) if not text.isascii() and _HAS_ALIKE.search(text) else text
    lower = plain.lower() if plain.isascii() else plain.casefold()
    edits = []
    if "dot" in lower or "@" in lower or _BRACKETED.search(plain):
        edits += _address_edits(plain)
        edits += _ip_edits(plain)
    if any(word in lower for word in _SPELLED) or _ZERO_LETTER.search(plain):
        edits += _number_edits(plain)
    if not edits:
        return None if plain == text else (plain, [(0, 0, len(text))])
    out, pieces, at, size = [], [], 0, 0
    for start, end, meaning in sorted(edits):
        if start < at:
            continue
        for part, a, b in ((plain[at:start], at, start), (meaning, start, end)):
            pieces.append((size, a, b))
            out.append(part)
            size += len(part)
        at = end
    pieces.append((size, at, len(text)))
    return "".join([*out, plain[at:]]), pieces


def find_personal_data(text: str | None) -> list[tuple[int, int, int, bool]]:
    """Start, number of the kind, end and whether written plainly, of all personal data in order.

    Places count characters of the source, ends are exclusive.  Disguised data that
    overlaps plain data of its kind is left out.
    """
    text = text or ""
    plain = find_plain(text)
    found = [(*span, True) for span in plain]
    seen, places = text, None
    if not text.isascii() and _INVISIBLE.search(text):
        seen = _INVISIBLE.sub("", text)
        places = [i for i, c in enumerate(text) if not _INVISIBLE.match(c)]
    clear = undisguise(seen) or (places and (seen, [(0, 0, len(seen))]))
    if clear:
        rewritten, pieces = clear
        for start, kind, end in find_plain(rewritten):
            a, b = _source(pieces, start, rewritten)[0], _source(pieces, end - 1, rewritten)[1]
            if places:
                a, b = places[a], places[b - 1] + 1
            if not any(k == kind and x < b and a < y for x, k, y in plain):
                found.append((a, kind, b, False))
    return sorted(found)


def _source(pieces: list[tuple[int, int, int]], at: int, rewritten: str) -> tuple[int, int]:
    """Source span of one character of the rewritten text."""
    low, high = 0, len(pieces)
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if pieces[middle][0] <= at else (low, middle)
    place, start, end = pieces[low]
    size = (pieces[low + 1][0] if low + 1 < len(pieces) else len(rewritten)) - place
    return (start + at - place, start + at - place + 1) if size == end - start else (start, end)


def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every whole text: ``doc_id`` and ``found``, an array in order of place.

    Each entry has ``kind`` (email, ip, card or phone), ``start`` and ``end`` in
    characters, the latter exclusive, and ``plain``, false for disguised data.  A null
    text counts as empty; other columns than ``doc_id`` and ``text`` are ignored.
    """
    ship_package(documents.sparkSession)
    entry = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "plain": pa.bool_()})

    def run(batches):
        for batch in slices(batches):
            found = [
                [{"kind": KINDS[k], "start": a, "end": b, "plain": plain} for a, k, b, plain in find_personal_data(text.as_py())]
                for text in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(entry))], ["doc_id", "found"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, found array<struct<kind string, start long, end long, plain boolean>>"
    )
