"""Protected entity types and mention detection using only JVM expressions."""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat,
    forall,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from slotstar.llm.columns import locate_all


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(match: Column) -> Column:
    """Check that the match has 16 to 19 digits and a valid Luhn checksum."""

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = aggregate(
        transform(split(reverse(_extract_digits(match)), ""), apply_luhn_weight),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(match)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(8, 15)


@dataclass(frozen=True)
class EntityKind:
    """A type of protected entity, detected by a regex and a validator.

    Mentions are the leftmost non-overlapping matches of `pattern` that pass `is_valid`. Invalid matches
    are not retried. `entity` normalizes different spellings of an entity to one canonical form. If
    `triggers` is set, texts that contain none of those characters are skipped.
    """

    name: str
    pattern: str
    triggers: str = ""
    is_valid: Callable[[Column], Column] = isnotnull
    entity: Callable[[Column], Column] = lower

    def _if_triggered(self, text: Column, matches: Column) -> Column:
        has_trigger = greatest(
            lit(False), *(text.contains(trigger) for trigger in self.triggers or [""])
        )
        return when(has_trigger, matches).otherwise(array())

    def spans(self, text: Column) -> Column:
        """Return the mentions as (start, end, match) structs with character offsets."""
        valid_spans = F.filter(
            locate_all(text, lit(self.pattern)),
            lambda span: self.is_valid(span["match"]),
        )
        return self._if_triggered(text, valid_spans)

    def entities(self, text: Column) -> Column:
        """Return the distinct normalized entities in `text`, each prefixed with the entity type name."""
        valid_matches = F.filter(
            regexp_extract_all(text, lit(self.pattern), 0),
            lambda match: self.is_valid(match),
        )
        entity_keys = transform(
            valid_matches,
            lambda match: concat(lit(f"{self.name}:"), self.entity(match)),
        )
        return self._if_triggered(text, array_distinct(entity_keys))


def protected_words(name: str, words: Iterable[str]) -> EntityKind:
    """Build an `EntityKind` that matches the given words or phrases, such as diagnoses or names, case-insensitively."""
    alternation = (
        "|".join(map(re.escape, sorted(filter(None, words), key=len, reverse=True)))
        or "(?!)"
    )
    return EntityKind(name, rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})")


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# runtime and stack overflows in Java's regex engine on long runs of letters or digits.
EMAIL = EntityKind(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "@",
)
IP_ADDRESS = EntityKind(
    "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_ip_address
)
CARD_NUMBER = EntityKind(
    "card", r"[0-9](?:[ -]?+[0-9])++", "", _is_card_number, _extract_digits
)
PHONE_NUMBER = EntityKind(
    "phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone_number, _extract_digits
)

IDENTIFIERS = (EMAIL, IP_ADDRESS, CARD_NUMBER, PHONE_NUMBER)

# Matches a long value assigned to a common credential name, such as `token` or `api_key`.
SECRET = EntityKind(
    "secret",
    r"""(?i)(?:token|secret|password|(?:api|access)[_-]?key)["']?[ \t]*+[=:][ \t]*+["']?[A-Z0-9/+_=-]{16,}+["']?""",
    "=:",
)
