"""Detect personally identifiable information (PII) and credentials in text.

Every mention has a `kind` and a canonical `value` that is independent of formatting:
"+1 (202) 555-0143" and "202.555.0143" normalize to the same phone number.
"""

import ipaddress
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Common given names, keyed by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "alice amelia ana anna barbara camille carmen carol charlotte chloé claire claudia "
        "elena elizabeth emily emma fatima hannah helen isabel jane jennifer jessica julia karen "
        "katharina laura linda lisa lucía margaret maria marie mary monika nancy nathalie olivia "
        "patricia petra priya rachel sabine sarah sofia sophie susan ursula"
    ).split(),
    ("latin", "male"): (
        "ahmed alejandro andreas andrew anthony antonio bob carlos charles christopher daniel "
        "david diego françois george hans henry jacques james javier john josé joseph juan "
        "jürgen kevin klaus luis lukas manuel matthew michael miguel mohammed nicolas oliver "
        "pablo paul peter philippe pierre richard robert stefan steven thomas william wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "анна дарья елена ирина мария наталья ольга светлана татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "алексей андрей дмитрий иван михаил николай павел сергей юрий".split(),
    (
        "greek",
        "female",
    ): "άννα γεωργία δήμητρα ειρήνη ελένη κατερίνα μαρία σοφία".split(),
    (
        "greek",
        "male",
    ): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος πέτρος χρήστος".split(),
}

# Gender-specific suffixes of Russian and Greek surnames.
_GENDERED_ENDING = r"(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|ας|η)$"
# Identify phone numbers by their trailing digits to ignore any country or trunk prefix.
_PHONE_DIGITS = 10

_GIVEN_NAME = "|".join(
    name.capitalize() for names in GIVEN_NAMES.values() for name in names
)
_TITLE = r"(?:Mrs?|Ms|Miss|Dr|Prof|Herrn?|Frau|Mme|Madame|Monsieur|Sra?|Señora?)\.?"
_SURNAME = r"(?:Ma?c|O')?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
_INTRODUCTION = r"(?:[Mm]y name is|[Mm]ein Name ist|[Jj]e m'appelle|[Mm]e llamo)"
_PARTICLE = r"(?:v[ao]n(?: de[nr])?|de(?: la)?|del)"
_SECRET_NAME = (
    r"(?i:pass(?:wor)?d|passwort|pwd|secret|token|(?:api|access|secret)[_-]?key)"
)
_KEY_PREFIX = (
    r"(?:A[KS]IA|gh[pousr]_|github_pat_|xox[abps]-|[sr]k_(?:live|test)_|sk-|AIza)"
)
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_BASE64 = "[A-Za-z0-9+/=]"

# Street types in English, German, French and Spanish. These are preserved in address surrogates.
_ENGLISH_STREET = "(?:Street|Avenue|Road|Lane|Drive|Boulevard)"
_GERMAN_STREET = "(?:straße|strasse|gasse|allee)"
_FRENCH_STREET = "(?:rue|avenue|boulevard)(?: de la| des?| du)?"
_SPANISH_STREET = "(?:Calle|Avenida|Plaza)(?: de la| del?)?"
STREET_WORD = rf"(?:\b(?:{_ENGLISH_STREET}|{_FRENCH_STREET}|{_SPANISH_STREET})|{_GERMAN_STREET})\b"
_STREET_NAME = rf"{_SURNAME}(?: {_SURNAME}){{0,2}}"
_HOUSE_NUMBER = r"(?<!\w|[0-9][.,-])[1-9][0-9]{0,4}[A-Za-z]?(?!\w|[.-][0-9])"


class EntityMention(NamedTuple):
    """An entity with its canonical `value` and zero-based `start` and `end` character offsets."""

    start: int
    end: int
    kind: str
    value: str


class _Detector(NamedTuple):
    """An entity detector. `gate` is a fast RE2 prefilter that matches every text `pattern` does."""

    kind: str
    gate: str
    pattern: "regex.Pattern"
    is_valid: Callable[[str], bool] = bool


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid card number."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(term // 10 + term % 10 for term in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _keep_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _has_alphanumeric(written: str) -> bool:
    return any(map(str.isalnum, written))


def _is_ipv6(written: str) -> bool:
    try:
        return ipaddress.IPv6Address(written) >= ipaddress.IPv6Address("2000::")
    except ValueError:
        return False


# Ordered by priority: earlier detectors take precedence when matches overlap.
_DETECTORS = (
    _Detector(
        "secret",
        "PRIVATE KEY-----",
        regex.compile(
            rf"PRIVATE KEY-----\s+\K{_BASE64}{{16,}}(?:\s+{_BASE64}{{16,}})*"
            rf"(?:\s+{_BASE64}+(?=\s*-----END))?"
        ),
        _has_alphanumeric,
    ),
    _Detector(
        "secret",
        "@",
        regex.compile(r"://[^\s/:@]{0,64}:\K[^\s/@]+(?=@)"),
        _has_alphanumeric,
    ),
    _Detector(
        "email",
        "@",
        regex.compile(r"(?<![\w%+-])\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}\p{L}{2,}"),
    ),
    _Detector(
        "secret",
        _KEY_PREFIX,
        regex.compile(rf"\b{_KEY_PREFIX}\K(?=[\w-]*[A-Z0-9])[\w-]{{16,}}"),
    ),
    _Detector(
        "secret",
        rf"""{_SECRET_NAME}["']? ?[=:]""",
        regex.compile(
            rf"""{_SECRET_NAME}["']? ?(?:=|:(?= ?(?:["']|\S{{0,64}}[0-9]))) ?["']?"""
            r"""\K[^\s"',;&]{5,}[\w=]"""
        ),
        _has_alphanumeric,
    ),
    _Detector(
        "secret", "eyJ", regex.compile(r"(?<![\w-])eyJ\K[\w-]{8,}(?:\.[\w-]{8,}){2}")
    ),
    _Detector(
        "secret", "Bearer ", regex.compile(r"\bBearer \K(?=\S*[0-9])[\w.~+/-]{15,}\w")
    ),
    _Detector(
        "iban",
        "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        lambda written: iban_remainder(_keep_alphanumeric(written)) == 1,
    ),
    _Detector(
        "card",
        "[0-9]{4}[ -]?[0-9]{4}",
        regex.compile(
            r"(?<![\w+]|[0-9][.,])[2-6][0-9]{3}"
            r"(?:[0-9]{9,15}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[ -][0-9]{6}[ -][0-9]{4,5})\b"
        ),
        lambda written: luhn_checksum(_keep_alphanumeric(written)) == 0,
    ),
    _Detector(
        "ssn",
        "[0-9]{3}-[0-9]{2}-",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!\w|-[0-9])"),
    ),
    _Detector(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        regex.compile(rf"(?<!\w|[0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.[0-9])"),
    ),
    _Detector(
        "ipv6",
        "[0-9A-Fa-f]{4}:[0-9A-Fa-f]*:",
        regex.compile(
            r"(?i)(?<![\w:])[0-9a-f]{4}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4}\b"
        ),
        _is_ipv6,
    ),
    _Detector(
        "phone",
        r"\+[0-9]|[0-9]{2}[ ./-][0-9]{2}",
        regex.compile(
            r"(?<![\w+]|[0-9][.,-])(?:"
            r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
            r"|\+[1-9](?:[ ./-]?\(?[0-9]\)?){6,13}[ .-]?[0-9]"
            r"|0[1-9](?:[ .-][0-9]{2}){4}"
            r"|0[1-9][0-9]{1,3}[ /-][0-9]{3,4} ?[0-9]{3,4}"
            r")\b"
        ),
    ),
    _Detector(
        "address",
        f" {_ENGLISH_STREET}|{_GERMAN_STREET} [0-9]|[0-9],? {_FRENCH_STREET} |{_SPANISH_STREET} ",
        regex.compile(
            rf"{_HOUSE_NUMBER} {_STREET_NAME} {_ENGLISH_STREET}\b"
            rf"|\b\p{{Lu}}\p{{Ll}}{{2,30}}{_GERMAN_STREET} {_HOUSE_NUMBER}"
            rf"|{_HOUSE_NUMBER}(?<=[0-9]),? {_FRENCH_STREET} {_STREET_NAME}\b"
            rf"|\b{_SPANISH_STREET} {_STREET_NAME},? {_HOUSE_NUMBER}"
        ),
    ),
)

_NAME_PREFILTER = (
    rf"(?:{_GIVEN_NAME}|{_TITLE}|{_INTRODUCTION}) (?:{_PARTICLE} )?\p{{Lu}}"
)
# Match a title, introduction or known given name, followed by the remaining name parts.
_FULL_NAME = regex.compile(
    rf"\b(?:(?:{_TITLE}|{_INTRODUCTION}|(?P<part>{_GIVEN_NAME})) ){{1,6}}"
    rf"(?:(?:\p{{Lu}}\. )?(?:{_PARTICLE} )?(?!{_TITLE} )(?P<part>{_SURNAME})\b ?){{1,3}}"
)
_KNOWN_GIVEN_NAMES = frozenset(name for names in GIVEN_NAMES.values() for name in names)
_CAPITALISED = regex.compile(rf"\b(?:{_SURNAME}|\p{{Lu}}{{2,30}})\b")


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, list[EntityMention]]]:
    """Yield the row index and sorted, non-overlapping mentions of each text passing a prefilter."""
    prefilters = [*(detector.gate for detector in _DETECTORS), _NAME_PREFILTER]
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, "|".join(prefilters)))
    candidates = texts.take(rows)
    masks = [
        pc.match_substring_regex(candidates, prefilter).to_pylist()
        for prefilter in prefilters
    ]
    for row, text, *prefilter_hits, has_name in zip(
        rows.to_pylist(), candidates.to_pylist(), *masks, strict=True
    ):
        mentions = [
            mention
            for detector, is_candidate in zip(_DETECTORS, prefilter_hits, strict=True)
            if is_candidate
            for mention in _detect(detector, text)
        ]
        yield row, _resolve_overlaps(
            [*mentions, *(_detect_names(text) if has_name else ())], len(text)
        )


def _detect(detector: _Detector, text: str) -> Iterator[EntityMention]:
    for match in detector.pattern.finditer(text):
        if detector.is_valid(match[0]):
            yield EntityMention(
                *match.span(), detector.kind, _canonicalize(detector.kind, match[0])
            )


def _canonicalize(kind: str, written: str) -> str:
    if kind == "phone":
        return _keep_alphanumeric(written).lstrip("0")[-_PHONE_DIGITS:]
    if kind in ("card", "iban", "ssn"):
        return _keep_alphanumeric(written)
    return written if kind in ("secret", "address") else written.lower()


def _detect_names(text: str) -> Iterator[EntityMention]:
    """Detect full names and yield every capitalized occurrence of their parts in the text.

    Unknown given names are classified as surnames.
    """
    kind_by_part = {}
    for match in _FULL_NAME.finditer(text):
        for part in map(str.lower, match.captures("part")):
            kind_by_part[part] = (
                "given_name" if part in _KNOWN_GIVEN_NAMES else "surname"
            )
    for match in _CAPITALISED.finditer(text):
        word = match[0].lower()
        if kind := kind_by_part.get(word):
            stem = regex.sub(_GENDERED_ENDING, "", word) if kind == "surname" else word
            yield EntityMention(
                match.start(), match.end() - len(word) + len(stem), kind, stem
            )


def _resolve_overlaps(
    mentions_by_priority: Iterable[EntityMention], text_length: int
) -> list[EntityMention]:
    covered, selected = bytearray(text_length), []
    for mention in mentions_by_priority:
        if covered.find(1, mention.start, mention.end) < 0:
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            selected.append(mention)
    return sorted(selected)
