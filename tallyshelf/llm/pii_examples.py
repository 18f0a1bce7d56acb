"""Synthetic annotated sentences for bootstrapping a span model when no labeled data is available.

All values are randomly generated from format templates. None are taken from real people.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_replace,
    substring,
    xxhash64,
)

from tallyshelf.llm.expressions import nested_literal, text_or_empty

NUM_EXAMPLES = 10_000
_EXCERPT_CHARS = 160

# Template placeholders: # is a digit, ~ a hexadecimal digit and * a word. Cards and IBANs get valid check digits.
_UNAMBIGUOUS_FORMATS = {
    "email": [
        "* at * dot org",
        "*.* [at] * [dot] com",
        "*(at)*.de",
        "* @ *.com",
        "é*@*.fr",
        "*ü*.##@*#.*.de",
    ],
    "ip": [
        "2~~~:~~~:~~~~::~~~~:~",
        "2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        "fe80::~~~~:~~~",
        "1##[.]##[.]#[.]##",
    ],
    "card": [
        "4############",
        "4###.####.####.####",
        "5### #### #### ####",
        "################",
        "37##.######.#####",
    ],
    "phone": [
        "(###) ###-####",
        "+1 (###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "(0##) #######",
    ],
    "national_id": ["###-##-####"],
    "iban": [
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "GB00 BANK #### #### #### ##",
    ],
}
# Formats that only count as PII when the context identifies them as such.
_AMBIGUOUS_FORMATS = {
    "email": ["* at *.com", "*.* at *.org"],
    "phone": [
        "##########",
        "0### #######",
        "### ### ###",
        "###-####",
        "0###/######",
        "0#### ######",
    ],
    "national_id": ["#########", "### ## ####"],
}
_CONTEXT_PREFIXES = {
    "email": ["Email:", "contact", "write to", "Mail me:", "courriel", "correo"],
    "ip": ["IP", "from host", "client address", "login from"],
    "card": ["card", "Visa", "card number:", "Karte", "carte", "tarjeta"],
    "phone": [
        "Phone:",
        "call",
        "Tel.",
        "call us on",
        "mobile",
        "Telefon",
        "téléphone",
        "Text me on",
        "fax",
    ],
    "national_id": ["SSN", "social security number", "SSN:", "taxpayer id"],
    "iban": ["IBAN", "to account", "Konto:", "compte", "cuenta"],
}
_CONTEXT_SUFFIXES = {
    "email": ["is my email", "(mail)"],
    "phone": ["is my phone", "(mobile)", "is the number to call"],
    "national_id": ["is my SSN", "(social security)"],
}
# Hard negatives that resemble PII: dates and times, versions, amounts, and codes.
_NON_PII_FORMATS = [
    *(
        "20##-0#-1#",
        "1#.0#.20##",
        "0#/2#/19##",
        "19##-20##",
        "1#:##:##",
        "20##-0#-1# 1#:##",
    ),
    *("#.##.###", "1#.#.####.###"),
    *("## ### ###", "###.###.###", "##.######", "####", "#######", "############"),
    *(
        "978-#-###-#####-#",
        "## ## ##",
        "###-###",
        "~~~~~~~~-~~~~-~~~~-~~~~",
        "~~~~~~~~~~~~~~~~~~~~~~~~",
        "a~::b~",
    ),
]
_NON_PII_PREFIXES = [
    "order",
    "Invoice no.",
    "ISBN",
    "version",
    "serial number",
    "part",
    "ticket",
    "tracking code",
]
_WEBSITE_FORMATS = ["us at *.com", "me at *.org", "look at *.com"]


def generate_synthetic_annotations(
    spark: SparkSession,
    count: int = NUM_EXAMPLES,
    seed: int = 0,
    excerpts: Sequence[str] = (),
) -> DataFrame:
    """Generate `(document, text, spans)` rows, about half with PII and the rest with hard negatives.

    Examples are embedded in `excerpts`, indexed by `document`, or in random filler text if no excerpts are given.
    """
    rng, examples = Random(seed), []
    for i in range(count):
        document_id = i % len(excerpts) if excerpts else i
        before, after = _sample_context(
            excerpts[document_id] if excerpts else _fill_template("* *, * *. * *", rng),
            rng,
        )
        kind, (prefix, *values, suffix) = (
            _generate_pii_example(rng)
            if rng.random() < 0.5
            else _generate_non_pii_example(rng)
        )
        text, spans = before + prefix, []
        for separator, value in zip(
            ["", rng.choice([", ", " or ", " and ", " "])], values
        ):
            text += separator + value
            spans += [
                {"start": len(text) - len(value), "end": len(text), "kind": kind}
            ] * bool(kind)
        examples.append(
            {"document": document_id, "text": text + suffix + after, "spans": spans}
        )
    row_schema = "struct<document: int, text: string, spans: array<struct<start: int, end: int, kind: string>>>"
    return spark.range(count).select(
        inline(array(nested_literal(examples, f"array<{row_schema}>")[col("id")]))
    )


def inject_synthetic_annotations(
    documents: DataFrame, count: int = NUM_EXAMPLES
) -> DataFrame:
    """Run `generate_synthetic_annotations` on one excerpt from each of at most `count` documents, sampled by hash.

    Words containing a digit or an @ are removed from the excerpts, so real PII in the corpus is not labeled as negative.
    """
    text = text_or_empty()
    sample_hash = pmod(xxhash64("doc_id", octet_length("text")), lit(1 << 40))
    start = sample_hash % greatest(length(text) - _EXCERPT_CHARS, lit(1)) + 1
    excerpt = substring(text, start.cast("int"), _EXCERPT_CHARS)
    sampled_rows = (
        documents.where(
            sample_hash < (1 << 40) * min(2 * count / max(documents.count(), 1), 1)
        )
        .select(
            sample_hash.alias("draw"),
            regexp_replace(make_valid_utf8(excerpt), r"\S*[0-9@]\S*", "").alias(
                "excerpt"
            ),
        )
        .orderBy("draw", "excerpt")
        .take(count)
    )
    excerpts = [row.excerpt for row in sampled_rows]
    # With too few excerpts, a training/calibration split is not viable and their words would be learned as spurious cues.
    return generate_synthetic_annotations(
        documents.sparkSession,
        count,
        excerpts=excerpts if len(set(excerpts)) >= 30 else (),
    )


def _generate_pii_example(rng: Random) -> tuple[str, list[str]]:
    """Return a PII kind and the parts of an example: a prefix, one or two values, and a suffix."""
    kind = rng.choice([*_UNAMBIGUOUS_FORMATS, *_AMBIGUOUS_FORMATS, "phone"])
    has_cue = rng.random() < 0.6
    # Cues are learned from the ambiguous formats, so oversample those when the example includes a cue.
    formats = (
        _UNAMBIGUOUS_FORMATS[kind] + _AMBIGUOUS_FORMATS.get(kind, []) * 3 * has_cue
    )
    values = [
        _generate_valid_value(kind, formats, rng) for _ in range(rng.choice([1, 1, 2]))
    ]
    if has_cue and kind in _CONTEXT_SUFFIXES and rng.random() < 0.25:
        return kind, ["", values[0], f" {rng.choice(_CONTEXT_SUFFIXES[kind])}"]
    return kind, [f"{rng.choice(_CONTEXT_PREFIXES[kind])} " * has_cue, *values, ""]


def _generate_non_pii_example(rng: Random) -> tuple[None, list[str]]:
    if rng.random() < 0.02:
        prefix = rng.choice(["", "", f"{rng.choice(_CONTEXT_PREFIXES['email'])} "])
        return None, [prefix, _fill_template(rng.choice(_WEBSITE_FORMATS), rng), ""]
    formats = _NON_PII_FORMATS + [
        template for templates in _AMBIGUOUS_FORMATS.values() for template in templates
    ]
    prefix = ""
    if rng.random() < 0.3:
        prefix = f"{rng.choice(_NON_PII_PREFIXES)} "
        formats += ["###-###-####", "###-##-####"] * 3
    values = [
        _fill_template(rng.choice(formats), rng) for _ in range(rng.choice([1, 1, 2]))
    ]
    if rng.random() < 0.25:
        kind = rng.choice(["card", "iban"])
        valid_value = _generate_valid_value(kind, _UNAMBIGUOUS_FORMATS[kind], rng)
        values[0] = valid_value[:-1] + rng.choice(
            string.digits.replace(valid_value[-1], "")
        )
    return None, [prefix, *values, ""]


def _generate_valid_value(kind: str, formats: list[str], rng: Random) -> str:
    return {"card": _with_luhn_digit, "iban": _with_iban_digits}.get(kind, str)(
        _fill_template(rng.choice(formats), rng)
    )


def _sample_context(excerpt: str, rng: Random) -> tuple[str, str]:
    words = excerpt.split(" ")
    split_index = rng.randint(0, len(words))
    before = " ".join(words[:split_index])
    after = " ".join(words[split_index:])
    left_delimiter = rng.choice([" ", " ", ". ", ", ", "\n", ' "'])
    right_delimiter = rng.choice([" ", ". ", ", ", "\n", '" ', "! "])
    return before and before + left_delimiter, after and right_delimiter + after


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: rng.choice("0123456789abcdef"),
        "*": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))),
    }
    return re.sub("[#~*]", lambda match: generators[match[0]](), template)


def _with_luhn_digit(number: str) -> str:
    digits = [int(digit) for digit in reversed(number[:-1]) if digit.isdigit()]
    total = sum(digits[1::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[0::2]
    )
    return f"{number[:-1]}{-total % 10}"


def _with_iban_digits(iban: str) -> str:
    rotated = (iban[4:] + iban[:4]).replace(" ", "")
    return f"{iban[:2]}{98 - int(''.join(str(int(char, 36)) for char in rotated)) % 97:02}{iban[4:]}"
