"""Regex rules that detect secrets and generate candidates for a model to classify."""

import re

from costloom.llm.spans import Span

RULE_KINDS = ("assign", "access", "hex")

_CUES = "pwd|pass(?:word|wd|phrase)?|secret|token|key|auth|credentials?"
_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")

_CUED_VALUE = re.compile(
    rf"""(?:(?:{_CUES})["']?(?: *[:=] *| is )|bearer )["']?([^\s"']{{5,}}[^\s"'.,;)])"""
    r"|://[^\s:/@]+:([^\s/@]{6,})@",
    re.IGNORECASE | re.ASCII,
)
_LONG_RUN = re.compile("[A-Za-z0-9+/_.-]{15,}[A-Za-z0-9+/_-]=*")
_NON_WORD_PATTERN = re.compile("[0-9]|[a-z][A-Z]")

# Matches every text in which the rules above could find a secret or a candidate.
PREFILTER_PATTERN = f"[0-9:=]|[a-z][A-Z]|AKIA|[a-f]{{32}}|(?i:bearer|{_CUES})"


def rule_spans(text: str) -> list[Span]:
    """Find secret assignments (values of 8+ characters), access key ids and long hex strings.

    Matches are leftmost and non-overlapping within each kind. Assignment spans include the name.
    """
    matches = (
        [match for match in _ASSIGNMENT.finditer(text) if len(match[1]) >= 8],
        _ACCESS_KEY.finditer(text),
        _HEX.finditer(text),
    )
    matches_by_kind = zip(RULE_KINDS, matches, strict=True)
    return [
        Span(kind, *match.span())
        for kind, kind_matches in matches_by_kind
        for match in kind_matches
    ]


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Find values after a credential keyword, passwords in URLs, and long non-word strings."""
    cued_spans = {match.span(match.lastindex) for match in _CUED_VALUE.finditer(text)}
    non_word_spans = {
        match.span()
        for match in _LONG_RUN.finditer(text)
        if _NON_WORD_PATTERN.search(match[0])
    }
    return sorted(cued_spans | non_word_spans)
