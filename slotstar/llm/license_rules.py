"""Licence detection rules, loaded from `license_rules.txt` in priority order."""

from dataclasses import dataclass
from importlib import resources

# Macros available in rule patterns.
_PATTERN_MACROS = {
    "<license>": "licen[cs]e",
    "<v>": "(?:version |ver |v ?)?",
    "<later>": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "<fsf>": "as published by the free software foundation(?: either)? version",
    "<cc>": "creative commons attribution",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<sa>": "share ?alike",
    "<gap>": "(?: [^ ]++){0,12}?",
    "<clause>": "(?: [^ ]++){0,80}?",
}


@dataclass(frozen=True)
class LicenseRule:
    """A licence detection rule.

    `pattern` is a Java regex over lowercase words joined by single spaces. Every match contains the word `keyword`.
    """

    label: str
    keyword: str
    pattern: str
    score: float


def parse_rules(text: str) -> tuple[LicenseRule, ...]:
    """Parse "label keyword pattern" lines. A "score 0.9" line applies to subsequent rules; "#" starts a comment."""
    rules, score = [], 1.0
    for line in text.splitlines():
        for macro, expansion in _PATTERN_MACROS.items():
            line = line.replace(macro, expansion)
        match line.partition("#")[0].strip().split(maxsplit=2):
            case ["score", value]:
                score = float(value)
            case [label, keyword, pattern]:
                rules.append(LicenseRule(label, keyword, pattern, score))
            case [_, *_]:
                raise ValueError(f"This is neither a rule nor a score: {line}")
    return tuple(rules)


RULES = parse_rules(
    resources.files(__package__).joinpath("license_rules.txt").read_text("utf-8")
)
