"""Candidate span generation and feature extraction for the PII model.

Strict rules match the spans that are always redacted. High-recall generators produce many more
candidates, which may overlap. All patterns run in time linear in the text length.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Only the first four kinds have strict rules. "account" covers bank accounts and government IDs.
STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "account", "secret")
EMAIL, IP, CARD, PHONE, ACCOUNT, SECRET = range(len(KINDS))

# Cue words in English, French, German and Spanish that precede each PII kind, and non-PII numbers.
KIND_CUES = (
    "contact correo courriel email mail mailto write".split(),
    "address adresse client host ip login server servidor".split(),
    "amex card carte credit karte kreditkarte mastercard tarjeta visa".split(),
    "call fax handy mobile móvil phone portable tel telefon teléfono téléphone".split(),
    "account bank compte cuenta iban konto security ssn".split(),
    """apikey bearer clave contraseña key passe passphrase passwd password passwort pwd secret
    token""".split(),
)
OTHER_CUES = (
    """bestellung build checksum commande commit date datum digest factura facture fecha
    file hash invoice isbn item order pedido price rechnung release revision section serial sha sku
    timestamp total tracking version""".split()
)

_CUE_SETS = [frozenset(cues) for cues in (*KIND_CUES, OTHER_CUES)]
_CONTEXT_CHARS = 32
_CUE_WINDOW_WORDS = 3

# Optional suffixes let a non-matching prefix be consumed once instead of retried at every offset.
_STRICT_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_STRICT_IP = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_STRICT_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_STRICT_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"@|[\[({](?:at|AT)[\])}]"
_AT_SIGN = re.compile(_AT)
_DOT = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?| dot )"
_MAILBOX = re.compile(rf"[\w%+-]++(?:{_DOT}[\w%+-]++)*+( ?(?:{_AT}))?")
_DOMAIN = re.compile(rf" ?[\w-]++(?:{_DOT}[\w-]++)*+")
_NUMBER_RUN = re.compile(r"[0-9]++(?:(?:[ ./-]|\) ?| ?\()[0-9]++)*+")
_DIGIT_GROUP = re.compile(r"[0-9]+")
_COLON_PAIR = r":[0-9A-Fa-f]{0,4}:"
_COLON_GROUPS = re.compile(
    r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
)
_DATE = re.compile(
    r"(?:19|20)\d\d([./-])\d\d?\1\d\d?\b|\b\d\d?([./-])\d\d?\2(?:19|20)\d\d"
)
_WORD = re.compile(r"[^\W\d_]+")
_IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}")
_IBAN_GROUP = re.compile(r" ?[A-Z0-9]++")
_SECRET_CUE = f"(?i:{'|'.join(KIND_CUES[SECRET])})"
_NAMED_VALUE = re.compile(
    rf"""{_SECRET_CUE}["']?(?: ?[:=]| (?:is|ist|est|es) | ) ?["']?([^\s"',;]*[^\s"',;.!?])"""
)
_OPAQUE_RUN = re.compile(r"[A-Za-z0-9_+/-]{20,}+=*+")
_CHARACTER_RUN = re.compile(r"[0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+")
_HEXADECIMAL = re.compile(r"[0-9A-Fa-f-]+")

# Valid lengths for each kind of number, according to its standard. A phone number has up to 15
# digits, plus up to 3 for an international exit code.
_PHONE_DIGITS = range(7, 19)
_CARD_DIGITS = range(13, 20)
_IBAN_CHARS = range(15, 35)
_SOCIAL_SECURITY_DIGITS = 9

# A text that does not match this pattern cannot contain a span of any kind.
PREFILTER_PATTERN = f"[0-9]|{_AT}|{_COLON_PAIR}|{_SECRET_CUE}"


class Span(NamedTuple):
    """Half-open range of code points from `start` to `end`. Spans sort by start, then by kind."""

    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` passes the Luhn checksum used by payment cards."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass its validation."""
    spans = []
    if "@" in text:
        spans += [
            Span(m.start(), EMAIL, m.end())
            for m in _STRICT_EMAIL.finditer(text)
            if m[1]
        ]
    for match in _STRICT_IP.finditer(text):
        if match[1] and all(map(_is_octet, match[0].split("."))):
            spans.append(Span(match.start(), IP, match.end()))
    for match in _STRICT_CARD.finditer(text):
        if 14 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            spans.append(Span(match.start(), CARD, match.end()))
    for match in _STRICT_PHONE.finditer(text):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            spans.append(Span(match.start(), PHONE, match.end()))
    return sorted(spans)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every span that loosely matches the format of a PII kind."""
    if _AT_SIGN.search(text):
        for mailbox in _MAILBOX.finditer(text):
            if mailbox[1] and (domain := _DOMAIN.match(text, mailbox.end())):
                yield Span(mailbox.start(), EMAIL, domain.end())
    if re.search(_COLON_PAIR, text):
        yield from (Span(m.start(), IP, m.end()) for m in _COLON_GROUPS.finditer(text))
    yield from _find_number_candidates(text)
    yield from _find_iban_candidates(text)
    secret_ranges = {match.span(1) for match in _NAMED_VALUE.finditer(text)}
    secret_ranges |= {
        m.span() for m in _OPAQUE_RUN.finditer(text) if _DIGIT_GROUP.search(m[0])
    }
    yield from (Span(start, SECRET, end) for start, end in sorted(secret_ranges))


def _find_number_candidates(text: str) -> Iterator[Span]:
    """Yield every sequence of digit groups whose digit count fits a phone, card or SSN."""
    for run in _NUMBER_RUN.finditer(text):
        groups = [group.span() for group in _DIGIT_GROUP.finditer(text, *run.span())]
        for first_index, (start, _) in enumerate(groups):
            n_digits, next_index = 0, first_index
            while next_index < len(groups) and n_digits < _CARD_DIGITS.stop:
                group_start, end = groups[next_index]
                n_digits = n_digits + end - group_start
                next_index = next_index + 1
                if n_digits in _PHONE_DIGITS:
                    yield Span(
                        start - (text[start - 1 : start] in ("+", "(")), PHONE, end
                    )
                if n_digits in _CARD_DIGITS:
                    yield Span(start, CARD, end)
                if n_digits == _SOCIAL_SECURITY_DIGITS:
                    yield Span(start, ACCOUNT, end)


def _find_iban_candidates(text: str) -> Iterator[Span]:
    for prefix in _IBAN_START.finditer(text):
        n_chars, end = len(prefix[0]), prefix.end()
        while n_chars < _IBAN_CHARS.stop and (group := _IBAN_GROUP.match(text, end)):
            n_chars = n_chars + len(group[0].lstrip())
            end = group.end()
            if n_chars in _IBAN_CHARS:
                yield Span(prefix.start(), ACCOUNT, end)


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing the span's format and its surrounding context."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 3]
    groups = _DIGIT_GROUP.findall(value) or [""]
    digits = "".join(groups)
    group_lengths = [len(group) for group in groups]
    words = _WORD.findall(value) or [""]
    context_words = _WORD.findall(before.lower())[-_CUE_WINDOW_WORDS:]
    return [
        *(span.kind == kind for kind in range(len(KINDS))),
        len(value),
        len(digits),
        len(groups),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(digits[:1] or -1),
        digits.startswith("00"),
        passes_luhn(digits),
        span.kind == ACCOUNT and value[0].isalpha() and iban_remainder(value) == 1,
        len(_CHARACTER_RUN.findall(value)) / len(value),
        _HEXADECIMAL.fullmatch(value) is not None,
        value.isalpha(),
        *map(value.count, (" ", ".", "-", "/", ":", "::", "(", "+", "@")),
        value.count("(") == value.count(")"),
        len(re.findall(_DOT, _AT_SIGN.split(value)[-1])),
        _DATE.search(value) is not None,
        sum(map(len, words)),
        len(words[-1]) if value.endswith(words[-1]) else 0,
        before[-1:].isalpha(),
        after[:1].isalpha(),
        any(map(str.isdigit, before[-3:])),
        any(map(str.isdigit, after)),
        before[-1:] in ("#", "$", "€", "£"),
        *(not cue_set.isdisjoint(context_words) for cue_set in _CUE_SETS),
    ]


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT_GROUP.findall(value))


def _is_octet(part: str) -> bool:
    significant = part.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255
