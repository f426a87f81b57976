"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from macrotide.llm.columns import let
from macrotide.llm.spans import find_match_spans

TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"


@dataclass(frozen=True)
class IdentifierRule:
    """A detection rule for one identifier type: leftmost ``pattern`` matches that pass ``valid``.

    ``hint`` is a cheap prefilter regex; only texts that match it are searched. Values with the
    same ``canonical`` form are treated as the same entity.
    """

    kind: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column] = lambda value: F.lit(True)
    canonical: Callable[[Column], Column] = F.lower


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_card(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_number(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), compute_luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.length(digits).between(12, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), is_valid_number)


# The possessive quantifiers and lookbehinds do not change the matches. They keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
IDENTIFIER_RULES = (
    IdentifierRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    IdentifierRule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_ip),
    IdentifierRule(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card, _extract_digits
    ),
    IdentifierRule(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _is_phone, _extract_digits
    ),
)


def build_protected_terms_rule(*terms: str) -> IdentifierRule:
    """Build a case-insensitive rule for sensitive words or phrases, such as diagnoses."""
    escaped = (
        "".join(f"\\x{{{ord(c):x}}}" for c in term)
        for term in sorted(terms, key=len)[::-1]
    )
    pattern = (
        f"(?iu)(?<![{TERM_CHARACTERS}])(?:{'|'.join(escaped)})(?![{TERM_CHARACTERS}])"
    )
    return IdentifierRule("protected", pattern, pattern)


def find_identifier_spans(
    text: Column, rules: Sequence[IdentifierRule] = IDENTIFIER_RULES
) -> Column:
    """Return identifier spans with ``start``, ``rank``, ``end``, ``kind`` and hashed ``entity``.

    Spans are sorted by start, then by rank (the index in ``rules``). Different kinds may overlap.
    """

    def find_rule_spans(rank: int, rule: IdentifierRule) -> Column:
        def build_span(match: Column) -> Column:
            return F.struct(
                match["start"].alias("start"),
                F.lit(rank).alias("rank"),
                match["end"].alias("end"),
                F.lit(rule.kind).alias("kind"),
                F.xxhash64(F.lit(rule.kind), rule.canonical(match["value"])).alias(
                    "entity"
                ),
            )

        matches = F.filter(
            find_match_spans(text, rule.pattern),
            lambda match: rule.valid(match["value"]),
        )
        return F.when(
            text.rlike(rule.hint), F.transform(matches, build_span)
        ).otherwise(F.array())

    return F.sort_array(
        F.concat(*(find_rule_spans(*ranked_rule) for ranked_rule in enumerate(rules)))
    )
