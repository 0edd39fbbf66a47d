"""PII candidate extraction and labeling functions, which vote 1 (PII), -1 (not PII) or 0 (abstain)."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from duewise.llm import gazetteers

_CONTEXT_CHARS = 40
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W\d_]+")


class Candidate(NamedTuple):
    """A candidate PII span. `is_valid` is the rule's validation result, or None if the rule has no validator."""

    kind: str
    start: int
    end: int
    is_base: bool
    is_valid: bool | None
    value: str
    before: str
    after: str

    def words_before(self) -> list[str]:
        """Return up to three words preceding the span, lowercased."""
        return _WORD.findall(self.before.lower())[-3:]


class _DetectionRule(NamedTuple):
    """A regex rule. Matches that capture group 1 are candidates; texts without `mark` ("0": any digit) are skipped."""

    kind: str
    mark: str
    pattern: str
    check: Callable[[str], bool | None] = lambda value: None


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_national_id(value: str) -> bool:
    return not re.match(r"000|666|9|...-00|.{7}0000", value)


# Valid matches of these patterns are always treated as PII. Optional groups let a pattern consume a whole
# non-matching run instead of retrying from each character, which keeps the scan linear.
_BASE_RULES = [
    _DetectionRule(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda value: True,
    ),
    _DetectionRule("ip", "0", r"[0-9][0-9]*+((?:\.[0-9]++){3})?", _is_ip),
    _DetectionRule("card", "0", r"([0-9](?:[ -]?[0-9]){11,}+)", _is_card),
    _DetectionRule(
        "phone",
        "+",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        lambda value: 9 <= len(_DIGIT.findall(value)) <= 15,
    ),
]

_CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}+"
_TITLES = "|".join(sorted(cue.title() for cue in gazetteers.CUES["name"]))
_STREET_TYPES = "|".join(
    sorted(street_type.title() for street_type in gazetteers.STREET_TYPES)
)

# Looser patterns, whose matches are treated as PII only if the classifier accepts them.
_PROPOSAL_RULES = [
    _DetectionRule(
        "email",
        "at]",
        r"[\w.+-]++( ?\[at\] ?[\w-]++(?:(?:\.| ?\[dot\] ?)[\w-]++)++)?",
        lambda value: True,
    ),
    _DetectionRule(
        "email",
        "at)",
        r"[\w.+-]++( ?\(at\) ?[\w-]++(?:(?:\.| ?\(dot\) ?)[\w-]++)++)?",
        lambda value: True,
    ),
    _DetectionRule(
        "ip", ":", r"\b([0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7})\b", lambda value: True
    ),
    _DetectionRule(
        "iban",
        "0",
        r"([A-Z][A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
        _is_iban,
    ),
    _DetectionRule(
        "national_id", "0", r"([0-9][0-9]{2}-[0-9]{2}-[0-9]{4})\b", _is_national_id
    ),
    _DetectionRule(
        "phone", "0", r"([(0-9][0-9]{2,4}\)?[ ./-][0-9]{2,4}(?:[ .-]?[0-9]{2}){2,3})\b"
    ),
    _DetectionRule(
        "birth_date",
        "0",
        r"([0-9](?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4}))\b",
    ),
    _DetectionRule(
        "address",
        "0",
        rf"([0-9][0-9]{{0,4}}(?: {_CAPITALISED}){{1,3}} (?:{_STREET_TYPES}))\b",
    ),
    _DetectionRule(
        "name",
        " ",
        rf"\b(?=[A-ZÀ-Þ])(?!(?:{_TITLES})\b)({_CAPITALISED}(?: {_CAPITALISED})++)\b",
    ),
]


def find_candidates(text: str) -> list[Candidate]:
    """Return all valid base matches, then the proposals and invalid base matches that overlap no earlier result."""
    has_digit = bool(_DIGIT.search(text))

    def iter_matches(
        rules: list[_DetectionRule], is_base_rule: bool
    ) -> Iterator[Candidate]:
        for rule in rules:
            if has_digit if rule.mark == "0" else rule.mark in text:
                for match in filter(
                    lambda m: m.lastindex, re.finditer(rule.pattern, text)
                ):
                    (start, end), is_valid = match.span(), rule.check(match[0])
                    context = (
                        text[max(start - _CONTEXT_CHARS, 0) : start],
                        text[end : end + _CONTEXT_CHARS],
                    )
                    yield Candidate(
                        rule.kind,
                        start,
                        end,
                        is_base_rule and is_valid,
                        is_valid,
                        match[0],
                        *context,
                    )

    selected, is_covered = [], bytearray(len(text))
    candidates = [
        *iter_matches(_PROPOSAL_RULES, False),
        *iter_matches(_BASE_RULES, True),
    ]
    for candidate in sorted(candidates, key=lambda span: not span.is_base):
        if candidate.is_base or not any(is_covered[candidate.start : candidate.end]):
            is_covered[candidate.start : candidate.end] = b"\1" * len(candidate.value)
            selected.append(candidate)
    return selected


def _format_vote(span: Candidate) -> int:
    """Vote on whether the value passes its rule's range and checksum validation."""
    return {True: 1, False: -1, None: 0}[span.is_valid]


def _layout_vote(span: Candidate) -> int:
    """Vote for phone or national ID digit grouping, and against a single repeated token or names over three words."""
    tokens = (
        span.value.split() if span.kind == "name" else re.findall(r"\w", span.value)
    )
    if len(set(tokens)) == 1 or span.kind == "name" and len(tokens) > 3:
        return -1
    return int(
        bool(
            re.search(
                r"(\([0-9]{3}\) [0-9]{3}|[0-9]{3}-[0-9]{2,3})-[0-9]{4}$", span.value
            )
        )
    )


def _gazetteer_vote(span: Candidate) -> int:
    """Vote by looking up parts of the value in the gazetteers for its PII type."""
    value = span.value.lower()
    words = _WORD.findall(value) or [""]
    match span.kind:
        case "name":
            return (
                (words[0] in gazetteers.GIVEN_NAMES)
                + (words[-1] in gazetteers.SURNAMES)
                - 1
            )
        case "address":
            return int(words[-1] in gazetteers.STREET_TYPES)
        case "email":
            return int(words[-1] in gazetteers.EMAIL_TLDS)
        case "iban":
            return 1 if value[:2] in gazetteers.IBAN_COUNTRIES else -1
        case "card":
            return (
                int(bool(span.is_valid))
                if value.startswith(gazetteers.CARD_PREFIXES)
                else -1
            )
        case "ip":
            return -value.startswith(gazetteers.LOCAL_IP_PREFIXES)
    return 0


def _cue_vote(span: Candidate) -> int:
    """Vote on positive or negative cues in the preceding words. Dates without a positive cue get a negative vote."""
    words = span.words_before()
    if not gazetteers.CUES[span.kind].isdisjoint(words):
        return 1
    return -(
        span.kind == "birth_date" or not gazetteers.NEGATIVE_CUES.isdisjoint(words)
    )


def _boundary_vote(span: Candidate) -> int:
    """Vote against spans embedded in a longer word, number or path."""
    return -bool(
        re.search(r"[\w/=#-]\Z|[0-9]\.\Z", span.before)
        or re.match(r"[\w/]|[.-][0-9]", span.after)
    )


LABELERS = {
    "format": _format_vote,
    "layout": _layout_vote,
    "gazetteer": _gazetteer_vote,
    "cue": _cue_vote,
    "boundary": _boundary_vote,
}
