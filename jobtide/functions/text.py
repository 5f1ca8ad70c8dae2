"""Text rules for titles, employers and locations as native Column expressions.

Everything here compiles to JVM regular expressions, so the rules run inside
whole-stage code generation with no Python workers.

Java's ``\\b`` and ``\\s`` differ from Python's outside ASCII, so word edges
and white space are spelled out:

* ``W``: a word character, a Unicode letter, digit or underscore;
* ``L`` / ``R``: no word character before / after;
* ``S``: Unicode white space plus the separators U+001C..U+001F.

Patterns start with ``(?U)`` for Unicode-aware classes and ``(?d)`` so that
only ``\\n`` ends a line. Matching is case-sensitive on the lower-cased
text except for urgency tails and legal forms, which ignore case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide import rules

W = r"[\p{L}\p{N}_]"
L = rf"(?<!{W})"
R = rf"(?!{W})"
S = r"[\s\x1c-\x1f]"
# Unicode classes, '\n'-only line ends; the case-insensitive variant is used
# only where the rules ignore case (urgency tails and legal forms).
FLAGS = "(?Ud)"
CI_FLAGS = "(?Udiu)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_c(col))


def strip_whitespace(col) -> Column:
    """Remove leading and trailing white space in the wide Unicode sense."""
    return F.regexp_replace(_c(col), rf"{FLAGS}^{S}+|{S}+\z", "")


def _blank_to_null(trimmed: Column, value: Column) -> Column:
    return F.when(trimmed.isNull() | (trimmed == F.lit("")), F.lit(None).cast("string")).otherwise(value)


def escape_literal(text: str) -> str:
    """Escape a literal for a Java regex: backslash every non-alphanumeric character."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)


def _is_word_char(ch: str) -> bool:
    return ch.isalnum() or ch == "_"


def normalize_title(col, compat: bool = False,
                    dotted=rules.DOTTED_ABBREVIATIONS, plain=rules.PLAIN_ABBREVIATIONS,
                    urgency=rules.URGENCY_WORDS) -> Column:
    """Normalize a posting title.

    Lower case, strip, cut an urgency tail ("- URGENT", "– Immediate"),
    expand the abbreviations as whole words, strip. Inner white space is
    kept. ``compat=True`` reproduces the legacy word-edge behaviour, where a
    dot followed by a space survives ("Sr. Dev" gives "senior. developer").
    """
    trimmed = trim_spaces(col)
    value = strip_whitespace(F.lower(trimmed))
    tail = rf"{CI_FLAGS}{S}*[-–]{S}*(?:{'|'.join(escape_literal(w) for w in urgency)}).*$"
    value = F.regexp_replace(value, tail, "")
    for abbr, word in dotted:
        a = escape_literal(abbr)
        if compat:
            value = F.regexp_replace(value, rf"{FLAGS}{L}{a}(?:\.(?={W})|{R})", word)
        else:
            value = F.regexp_replace(value, rf"{FLAGS}{L}{a}\.(?={W})", word + " ")
            value = F.regexp_replace(value, rf"{FLAGS}{L}{a}{R}\.?", word)
    for abbr, word in plain:
        value = F.regexp_replace(value, rf"{FLAGS}{L}{escape_literal(abbr)}{R}", word)
    return _blank_to_null(trimmed, strip_whitespace(value))


def normalize_company(col, compat: bool = False, patterns=rules.COMPANY_LEGAL_FORMS) -> Column:
    """Normalize an employer name: lower case, legal forms removed, stripped.

    Legal forms are removed as whole words in the listed order; the result
    may be ''. ``compat=True`` matches them anywhere, even inside words.
    """
    trimmed = trim_spaces(col)
    value = strip_whitespace(F.lower(trimmed))
    for pattern in patterns:
        regex = pattern.format(S=S, L="" if compat else L, R="" if compat else R)
        value = F.regexp_replace(value, CI_FLAGS + regex, "")
    return _blank_to_null(trimmed, strip_whitespace(value))


def extract_district(col, keywords=rules.DISTRICT_KEYWORDS,
                     unknown: str = rules.UNKNOWN_DISTRICT) -> Column:
    """Map a free-text location to a district.

    The first keyword in list order that occurs anywhere in the lower-cased
    location decides; no keyword gives ``unknown``; NULL or '' gives NULL.
    """
    trimmed = trim_spaces(col)
    lowered = F.lower(trimmed)
    expr = None
    for keyword, district in keywords:
        cond = lowered.contains(keyword)
        expr = F.when(cond, F.lit(district)) if expr is None else expr.when(cond, F.lit(district))
    expr = expr.otherwise(F.lit(unknown))
    return _blank_to_null(trimmed, expr)


def skill_pattern(aliases, compat: bool = False) -> str:
    """One regex that finds any alias of a skill as a whole word.

    Edges are guarded only where the alias itself has a word character, so
    'c#' and '.net' match before and after punctuation. ``compat=True``
    requires a word character beside a punctuation edge instead.
    """
    parts = []
    for alias in aliases:
        left = L if _is_word_char(alias[0]) else ("" if not compat else rf"(?<={W})")
        right = R if _is_word_char(alias[-1]) else ("" if not compat else rf"(?={W})")
        parts.append(left + escape_literal(alias) + right)
    return FLAGS + "(?:" + "|".join(parts) + ")"


def _names_skill(lowered: Column, aliases, compat: bool) -> Column:
    # A plain substring test on each alias runs first: most titles name few
    # skills, so the word-edge regex only runs where an alias occurs at all.
    present = None
    for alias in aliases:
        cond = lowered.contains(alias)
        present = cond if present is None else present | cond
    return present & lowered.rlike(skill_pattern(aliases, compat))


def skill_matches(col, skill: str, taxonomy=rules.SKILL_TAXONOMY, compat: bool = False) -> Column:
    """True when the title names ``skill``; NULL titles give NULL."""
    lowered = F.lower(trim_spaces(col))
    aliases = taxonomy.get(skill)
    if not aliases:
        return F.lit(False)
    return _names_skill(lowered, aliases, compat)


def extract_skills(col, taxonomy=rules.SKILL_TAXONOMY, compat: bool = False) -> Column:
    """Ascending, distinct skills named in a title; NULL or '' gives [].

    Each skill is tested on its own, so overlapping aliases all count:
    'node.js' names both nodejs and javascript.
    """
    lowered = F.lower(trim_spaces(col))
    found = [F.when(_names_skill(lowered, taxonomy[name], compat), F.lit(name))
             for name in sorted(taxonomy)]
    return F.array_compact(F.array(*found))
