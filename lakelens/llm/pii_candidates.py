"""PII candidate span extraction and the weak supervision labeling functions that vote on each span."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import regex

FOR, ABSTAIN, AGAINST = 1, 0, -1
CONTEXT_CHARS = 40

# Gazetteers: common given and family names, street suffixes, email providers, well-known access key prefixes,
# payment card prefixes, and IBAN country codes.
GIVEN_NAMES = frozenset(
    "ahmed alice ana andreas anna antonio barbara camille carlos carmen charles daniel david elena elizabeth emily "
    "emma fatima hans james jane javier jean jennifer jessica john josé joseph juan julia klaus laura linda lucía luis "
    "maria maría marie mary michael minjun mohammed nicolas olivia patricia paul peter pierre priya richard robert "
    "sarah sophie stefan susan thomas wei william".split()
)
FAMILY_NAMES = frozenset(
    "anderson becker bernard brown chen davis dubois fernández fischer garcia garcía gonzález johnson jones khan kim "
    "lee lópez martin martínez meyer miller moreau müller nguyen park patel rodríguez schmidt schneider singh smith "
    "taylor wagner wang weber williams wilson".split()
)
STREET_WORDS = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square st street way".split()
)
MAIL_PROVIDERS = frozenset(
    "daum gmail gmx hotmail icloud mail naver outlook proton yahoo".split()
)
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
IBAN_COUNTRIES = tuple("AT BE CH CZ DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split())

# Context keywords for each PII type, plus negative keywords that indicate a non-PII value with the same format.
MAIL_CUES = frozenset("contact correo courriel email kontakt mail mailto write".split())
IP_CUES = frozenset("client host ip login server".split())
CARD_CUES = frozenset(
    "amex card carte credit debit karte mastercard tarjeta visa".split()
)
PHONE_CUES = frozenset(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone".split()
)
ID_CUES = frozenset("security social ssn taxpayer".split())
BANK_CUES = frozenset("account bank compte cuenta iban konto".split())
SECRET_CUES = frozenset(
    "apikey bearer contraseña key passwd password passwort pwd secret token".split()
)
NAME_CUES = frozenset(
    "dear dr frau herr madame monsieur mr mrs ms name prof regards señor señora".split()
)
ADDRESS_CUES = frozenset("address adresse deliver dirección lives ship".split())
NEGATIVE_CUES = frozenset(
    "build checksum commit invoice isbn license licensed order release serial sku version".split()
)

LETTERS = regex.compile(r"\p{L}+")
DIGIT = regex.compile("[0-9]")
PLACEHOLDER_PATTERN = regex.compile(
    r"(\w)\1{5}|^(?:0|127)\.|^(?:no-?reply|changeme|your[_-])|^(\w+) \2$",
    regex.IGNORECASE,
)


class Span(NamedTuple):
    """A candidate span and its preceding context."""

    kind: "Kind"
    text: str
    before: str


class Kind(NamedTuple):
    """A PII type, with its search patterns and the rules used by the labeling functions.

    `hint` is a cheap prefilter: only texts that match it are searched for `pattern`. `is_valid` and `is_known` may
    return None to abstain. Valid matches of a base kind are treated as PII regardless of the votes.
    """

    name: str
    hint: str
    pattern: str
    cues: frozenset[str]
    is_valid: Callable[[str], bool | None] = lambda text: None
    is_known: Callable[[str], bool | None] = lambda text: None


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def _words(text: str) -> list[str]:
    return LETTERS.findall(text.lower())


def _is_ip(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    digits = [int(digit) for digit in reversed(_digits(text))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _is_national_id(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _has_mail_provider(text: str) -> bool | None:
    return not MAIL_PROVIDERS.isdisjoint(_words(text)) or None


def _is_person_name(text: str) -> bool:
    given_name, family_name = text.lower().split()
    return given_name in GIVEN_NAMES or (
        family_name in FAMILY_NAMES and given_name not in NAME_CUES
    )


# The lookbehinds only prevent a failed match from being retried within the same run of characters.
BASE_KINDS = (
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        MAIL_CUES,
        lambda text: True,
        _has_mail_provider,
    ),
    Kind("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", IP_CUES, _is_ip),
    Kind(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        CARD_CUES,
        _is_card,
        lambda text: text.startswith(CARD_PREFIXES),
    ),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", PHONE_CUES, _is_phone),
)
EXTENDED_KINDS = (
    Kind(
        "spelled_email",
        r"[\[(]at[\])]",
        r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63})+",
        MAIL_CUES,
        lambda text: text[-2:].isalpha(),
        _has_mail_provider,
    ),
    Kind(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        BANK_CUES,
        _is_iban,
        lambda text: text.startswith(IBAN_COUNTRIES),
    ),
    Kind(
        "local_phone",
        "[0-9]",
        r"(?<![\w+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![\w-])",
        PHONE_CUES,
        _is_phone,
    ),
    Kind(
        "national_id",
        "[0-9]",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        ID_CUES,
        _is_national_id,
    ),
    Kind(
        "secret",
        "[0-9]|" + "|".join(KEY_PREFIXES),
        rf"(?<![\w-])(?:(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])|(?={'|'.join(KEY_PREFIXES)}))[A-Za-z0-9_-]{{10,}}+",
        SECRET_CUES,
        is_known=lambda text: text.startswith(KEY_PREFIXES) or None,
    ),
    Kind(
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        r"\b(?=(\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++\b))",
        NAME_CUES,
        is_known=_is_person_name,
    ),
    Kind(
        "address",
        "[0-9]",
        r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}\b",
        ADDRESS_CUES,
        is_known=lambda text: not STREET_WORDS.isdisjoint(_words(text)[1:]),
    ),
)
KINDS = (*BASE_KINDS, *EXTENDED_KINDS)


def _to_vote(result: bool | None) -> int:
    return ABSTAIN if result is None else FOR if result else AGAINST


LABELERS: dict[str, Callable[[Span], int]] = {
    "format": lambda span: _to_vote(span.kind.is_valid(span.text)),
    "placeholder": lambda span: (
        AGAINST if PLACEHOLDER_PATTERN.search(span.text) else ABSTAIN
    ),
    "gazetteer": lambda span: _to_vote(span.kind.is_known(span.text)),
    "cue": lambda span: (
        ABSTAIN if span.kind.cues.isdisjoint(_words(span.before)[-4:]) else FOR
    ),
    "counter_cue": lambda span: (
        ABSTAIN if NEGATIVE_CUES.isdisjoint(_words(span.before)[-3:]) else AGAINST
    ),
}

# Features used by the span classifier in addition to the kind and the votes.
TRAITS: dict[str, Callable[[Span], bool]] = {
    "is_long": lambda span: len(span.text) >= 16,
    "is_very_long": lambda span: len(span.text) > 64,
    "is_varied": lambda span: len(set(span.text)) >= 10,
    "has_capitals": lambda span: span.text != span.text.lower(),
    "is_assigned": lambda span: span.before.rstrip(" \"'").endswith((":", "=")),
    "opens_sentence": lambda span: span.before.rstrip(" ")[-1:] in ".!?\n",
}


def candidates(text: str, kinds: Sequence[Kind]) -> Iterator[dict]:
    """Yield candidate spans for a subset of `KINDS`, ordered by kind and start offset.

    A match of an extended kind is skipped if it overlaps a valid match of an earlier kind, which takes precedence.
    """
    covered = bytearray(len(text))
    for kind in kinds:
        is_base = kind in BASE_KINDS
        for match in regex.finditer(kind.pattern, text):
            start, end = match.span(match.lastindex or 0)
            span = Span(
                kind, text[start:end], text[max(start - CONTEXT_CHARS, 0) : start]
            )
            is_valid = kind.is_valid(span.text)
            is_candidate = is_valid if is_base else not any(covered[start:end])
            if is_candidate:
                votes = [labeler(span) for labeler in LABELERS.values()]
                traits = [has_trait(span) for has_trait in TRAITS.values()]
                yield dict(
                    kind=kind.name,
                    start=start,
                    end=end,
                    is_base=is_base,
                    votes=votes,
                    traits=traits,
                )
            if is_valid:
                covered[start:end] = b"\x01" * (end - start)
