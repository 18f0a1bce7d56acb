"""Spans that might be personal data, and the features by which they are judged. Built-in functions only.

The patterns use possessive quantifiers and look behind their start, so that a very long run of digits
or letters takes linear time and no stack.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallyshelf.llm.expressions import let, exclusive_scan

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban")
FEATURE_VALUES = 48
CONTEXT_CHARS = 48
WORD_BUCKETS = 1 << 15


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def weigh(digit: Column, place: Column) -> Column:
        return when(place % 2 == 0, digit).otherwise(
            2 * digit % 10 + (digit > 4).cast("int")
        )

    from_the_right = regexp_extract_all(reverse(value), lit("[0-9]"), 0).cast(
        "array<int>"
    )
    return (
        aggregate(
            transform(from_the_right, weigh), lit(0), lambda total, digit: total + digit
        )
        % 10
        == 0
    )


def _passes_mod_97(value: Column) -> Column:
    def append(rest: Column, character: Column) -> Column:
        return concat(rest.cast("string"), conv(character, 36, 10)).cast("int") % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), append) == 1
    )


class CandidateGenerator(NamedTuple):
    """Proposes the leftmost, non-overlapping matches of a pattern. Those that pass `proof` need no model.

    Every match contains a match of `hint`, which is quicker to look for.
    """

    kind: str
    hint: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


_AT_PATTERN = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_WORD_BOUNDARY_TEMPLATE = r"(?<![\p{L}\p{N}])%s(?![\p{L}\p{N}])"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: forall(
            split(value, r"\.").cast("array<double>"), lambda part: part <= 255
        ),
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: length(_extract_digits(value)).between(14, 19)
        & _passes_luhn(value),
    ),
    CandidateGenerator(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
    CandidateGenerator(
        "email",
        r"@|at[\])]| at [\p{L}0-9-]++" + _DOT_PATTERN,
        rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]++{_AT_PATTERN}[\p{{L}}0-9-]++(?:{_DOT_PATTERN}[\p{{L}}0-9-]++)++",
    ),
    CandidateGenerator(
        "ip",
        ":",
        _WORD_BOUNDARY_TEMPLATE % r"(?<!:)(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}",
    ),
    CandidateGenerator(
        "ip",
        r"\[",
        _WORD_BOUNDARY_TEMPLATE % r"[0-9]{1,3}(?:(?:\[\.\]|\.)[0-9]{1,3}){3}",
    ),
    CandidateGenerator("card", "[0-9]{13}", _WORD_BOUNDARY_TEMPLATE % "[0-9]{13,19}"),
    CandidateGenerator(
        "card",
        "[0-9]{4}[ .-][0-9]",
        _WORD_BOUNDARY_TEMPLATE
        % r"[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}|[0-9]{6})\1[0-9]{4,5}",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]{4}",
        _WORD_BOUNDARY_TEMPLATE
        % r"(?:\+1 ?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]{2}",
        _WORD_BOUNDARY_TEMPLATE
        % r"(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]){5,11}",
    ),
    CandidateGenerator(
        "national_id",
        "[0-9]{4}",
        _WORD_BOUNDARY_TEMPLATE % r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}",
    ),
    CandidateGenerator(
        "iban",
        "[A-Z]{2}[0-9]",
        _WORD_BOUNDARY_TEMPLATE
        % r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    ),
)


def generate_candidates(text: Column) -> Column:
    """What all generators propose, overlaps included.

    Each is `(start, end, kind, generator, certain, value, before, after)`. Positions count code points
    from 0 with the end excluded, and `kind` is a position in KINDS.
    """
    found = array_compact(
        array(
            *(
                _find_matches(text, number)
                for number in range(len(CANDIDATE_GENERATORS))
            )
        )
    )
    return flatten(transform(found, _matches_to_candidates))


def features(candidate: Column) -> Column:
    """A candidate's format and what touches it, as whole numbers below FEATURE_VALUES."""
    value, before, after, kind = (
        candidate[name] for name in ("value", "before", "after", "kind")
    )
    measures = [
        kind,
        candidate["generator"],
        length(value),
        length(_extract_digits(value)),
        regexp_count(value, lit(r"[\p{L}0-9]+")),
        length(regexp_extract(value, "[0-9]+", 0)),
        length(regexp_extract(reverse(value), "[0-9]+", 0)),
        F.ascii(regexp_extract(value, "[0-9]", 0)) % 47,
        *(
            regexp_count(value, lit(mark))
            for mark in (" ", r"\.", "-", "/", ":", "@", r"[\[(]", r"\bdot\b")
        ),
        when(kind == PII_KINDS.index("iban"), _passes_mod_97(value)).otherwise(
            (kind == PII_KINDS.index("card"))
            & length(_extract_digits(value)).between(13, 19)
            & _passes_luhn(value)
        ),
        value.rlike(r"^(?:19|20)[0-9]{2}[ ./-]|[./][0-9]{2}[./](?:19|20)[0-9]{2}$"),
        before.rlike(r"[\p{L}0-9]\z|[0-9)][ ./:-]\z"),
        after.rlike(r"^[\p{L}0-9]|^[ ./:-][0-9]"),
    ]
    return array(
        *(least(measure.cast("int"), lit(FEATURE_VALUES - 1)) for measure in measures)
    )


def hash_candidate_words(candidate: Column) -> Column:
    """The buckets of the words around a candidate, and of those within it. They differ by side and by kind."""

    def buckets(text: Column, side: Column) -> Column:
        words = array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}{2,}+"), 0))
        return transform(
            words,
            lambda word: pmod(F.hash(candidate["kind"], side, word), lit(WORD_BUCKETS)),
        )

    sides = transform(
        array(candidate["before"], candidate["after"], candidate["value"]), buckets
    )
    return let(sides, lambda found: array(concat(found[0], found[1]), found[2]))


def _find_matches(text: Column, number: int) -> Column:
    """One generator's matches and the gaps around them; null if there are none."""
    kind, hint, pattern, proof = CANDIDATE_GENERATORS[number]

    def with_gaps(values: Column) -> Column:
        record = struct(
            lit(PII_KINDS.index(kind)).alias("kind"),
            lit(number).alias("generator"),
            values.alias("values"),
            transform(values, proof or (lambda value: lit(False))).alias("proven"),
            split(text, pattern).alias("gaps"),
        )
        return when(size(values) > 0, record)

    return when(
        text.rlike(hint), let(regexp_extract_all(text, lit(pattern), 0), with_gaps)
    )


def _matches_to_candidates(found: Column) -> Column:
    """The matches as candidates. Contexts are pieced together, as cutting one out reads the text up to it."""
    values = found["values"]
    gaps = found["gaps"]
    width = lit(CONTEXT_CHARS)
    # No match is shorter than two characters.
    reach = CONTEXT_CHARS // 2

    def candidate(value: Column, at: Column, around: Column) -> Column:
        start = around["passed"][at] + length(gaps[at])
        earlier = F.slice(
            around["ends"], greatest(at - reach, lit(0)) + 1, least(at, lit(reach))
        )
        later = F.slice(around["beginnings"], at + 2, reach)
        return struct(
            start.alias("start"),
            (start + length(value)).alias("end"),
            found["kind"].alias("kind"),
            found["generator"].alias("generator"),
            found["proven"][at].alias("certain"),
            value.alias("value"),
            right(concat_ws("", earlier, right(gaps[at], width)), width).alias(
                "before"
            ),
            left(concat_ws("", left(gaps[at + 1], width), later), width).alias("after"),
        )

    strides = transform(values, lambda value, at: length(gaps[at]) + length(value))
    around = struct(
        exclusive_scan(strides, lambda total, stride: total + stride).alias("passed"),
        transform(
            values, lambda value, at: right(concat(gaps[at], value), width)
        ).alias("ends"),
        transform(
            values, lambda value, at: left(concat(value, gaps[at + 1]), width)
        ).alias("beginnings"),
    )
    return let(
        around,
        lambda known: transform(values, lambda value, at: candidate(value, at, known)),
    )
