"""All addresses and numbers in these tests are synthetic."""

import hashlib
import re
import tracemalloc
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, inline, lit

from tallyshelf.llm import pii_examples
from tallyshelf.llm.boosting import BoostedTrees
from tallyshelf.llm.pii import SpanModel, detect_pii, redact
from tallyshelf.llm.pii_candidates import CONTEXT_CHARS, generate_candidates
from tallyshelf.llm.pii_examples import generate_synthetic_annotations
from tallyshelf.llm.queries import personal_data_spans
from tallyshelf.llm.tables import read_table
from tests.building import rows_of, make_df
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    get_executed_plan,
    read_sample_rows,
    with_edge_case_rows,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit << position % 2, 10))
        for position, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_rule_based_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return SpanModel.from_planted_examples(read_table(spark, sample_dir, "documents"))


def redact_texts(spark, model, texts):
    return [
        text
        for _, text in rows_of(
            redact(make_documents_df(spark, enumerate(texts)), model), "doc_id", "text"
        )
    ]


def test_rule_based_spans_match_reference_regexes_on_random_text(spark, model):
    rng = Random(5)
    fragments = [
        "a",
        "b.c",
        "@",
        "x@y.z",
        "_",
        ".",
        " ",
        "-",
        "+",
        "+1",
        "(",
        ")",
        "0",
        "25",
        "256",
        "1.2.3",
        "🍮",
        "\n",
    ]
    fragments += [
        "4111111111111111",
        "4111 1111-1111 1111",
        "555 0100 123",
        "0000000001.2.3.4",
    ]
    rows = with_edge_case_rows(
        ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    )
    results = detect_pii(make_documents_df(spark, rows), model).collect()
    actual = [
        (
            row.doc_id,
            [(span.kind, span.start, span.end) for span in row.spans if span.certain],
        )
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_rule_based_spans(text)) for doc_id, text in rows
    )


def test_query_hashes_rule_based_spans_and_flags_no_clean_documents(spark, sample_dir):
    result_df = personal_data_spans(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    false_positives = 0
    for document in read_sample_rows(sample_dir):
        spans, row = (
            find_rule_based_spans(document["text"]),
            rows_by_id[document["doc_id"]],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PII_RULES] == [
            sum(span[0] == kind for span in spans) for kind in PII_RULES
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        false_positives += bool(row.spans and not spans)
    assert false_positives == 0


def test_ambiguous_candidates_are_classified_by_format_and_context(spark, model):
    cases = {
        "Please call 5550100123 today": "Please call [PHONE] today",
        "Please call 5550100123 or 5550100124": "Please call [PHONE] or [PHONE]",
        "SSN: 000123456, 000123457": "SSN: [NATIONAL_ID], [NATIONAL_ID]",
        "5550100123 is my phone": "[PHONE] is my phone",
        "Text me on 07700 900123": "Text me on [PHONE]",
        "Contact us at example.com": None,
        "Your order 5550100123 has left": None,
        "reach me on (555) 010-0123.": "reach me on [PHONE].",
        "ann.other [at] example [dot] org wrote": "[EMAIL] wrote",
        "from émile@example.fr, again": "from [EMAIL], again",
        "have a look at example.com later": None,
        "SSN 000-12-3456": "SSN [NATIONAL_ID]",
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "pay GB83 WEST 1234 5698 7654 32 now": None,
        "seen 2001:db8:85a3::8a2e:7334 twice": "seen [IP] twice",
        "both 4111111111111112 4111111111111111 here": "both 4111111111111112 [CARD] here",
        "on 2024-03-15 at 12:30:45, in 1990-2005, for 12 345 678": None,
    }
    assert redact_texts(spark, model, cases) == [
        redacted or original for original, redacted in cases.items()
    ]


def test_model_is_accurate_on_unseen_examples(spark, model):
    test_rows = (
        generate_synthetic_annotations(spark, count=600, seed=1)
        .withColumn("found", model.spans(col("text")))
        .collect()
    )
    positives = [row for row in test_rows if row.spans]
    negatives = [row for row in test_rows if not row.spans]

    def is_covered(row):
        return any(
            span.start <= row.spans[0].start and span.end >= row.spans[0].end
            for span in row.found
        )

    assert np.mean([is_covered(row) for row in positives]) > 0.95
    assert (
        np.mean([any(not span.certain for span in row.found) for row in negatives])
        < 0.02
    )


def test_model_generalizes_to_unseen_formats_and_context_words(spark, model):
    unseen = {
        "email": (
            ["*_* [at] * [dot] co [dot] uk", "* (at) * (dot) net", "*## @ *.io"],
            ["reach", "inbox:"],
        ),
        "ip": (
            ["2a~~:~~~~::~~~~:~~:~~~~", "fd~~:~~~~:~~~~:~::~", "##[.]1#[.]1##[.]#"],
            ["server", "gateway"],
        ),
        "card": (
            ["6###.####.####.####", "30##.######.####", "5############"],
            ["charged to", "paid with"],
        ),
        "phone": (
            ["(###)###-####", "(###) ###.####", "0#.##.##.##.##", "(0###) ######"],
            ["ring", "dial"],
        ),
        "iban": (
            [
                "ES00 #### #### #### #### ####",
                "NL00BANK##########",
                "AT00 #### #### #### ####",
            ],
            ["wire"],
        ),
    }
    rng, cases = Random(7), []
    for kind, (formats, context_words) in list(unseen.items()) * 100:
        value = pii_examples._generate_valid_value(kind, formats, rng)
        cases.append((f"so {rng.choice(context_words)} ", value))
    redacted = redact_texts(
        spark, model, [f"{prefix}{value} today" for prefix, value in cases]
    )
    recall = np.mean(
        [
            bool(re.fullmatch(rf"{prefix}\[\w+\] today", text))
            for (prefix, _), text in zip(cases, redacted)
        ]
    )
    assert recall >= 0.9


def test_every_pii_type_is_calibrated_on_held_out_documents(spark, model):
    assert all(
        precision >= 0.98 and recall >= 0.9
        for precision, recall in model.held_out.values()
    ), model.held_out
    with pytest.raises(ValueError, match="too few"):
        SpanModel.fit(generate_synthetic_annotations(spark, count=0))


def test_context_windows_match_source_text_despite_nearby_candidates(spark):
    rng = Random(6)
    texts = [
        "".join(rng.choices(["12", "5550100123", ",", "é", " or ", "🍮" * 30], k=60))
        for _ in range(40)
    ]
    candidates_df = make_documents_df(spark, enumerate([*texts, "12," * 60])).select(
        "text", inline(generate_candidates(col("text")))
    )
    for row in candidates_df.collect():
        before = row.text[: row.start][-CONTEXT_CHARS:]
        after = row.text[row.end :][:CONTEXT_CHARS]
        assert (row.before, row.value, row.after) == (
            before,
            row.text[row.start : row.end],
            after,
        )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, model):
    texts = [
        "🍮 a@b.cd﻿ 10.0.0.1@host.example é 1.2.3.4",
        "x@y.zz",
        "nothing",
        "",
        None,
    ]
    documents_df = make_documents_df(
        spark, [*enumerate(texts), (1, texts[1])]
    ).withColumn("n_chars", lit(99))
    result_df = redact(documents_df, model, "n_chars")
    assert result_df.dtypes == documents_df.dtypes
    assert rows_of(result_df, "doc_id", "text", "n_chars") == [
        (0, "🍮 [EMAIL]﻿ [EMAIL] é [IP]", 25),
        (1, "[EMAIL]", 7),
        (1, "[EMAIL]", 7),
        (2, "nothing", 99),
        (3, "", 99),
        (4, None, 99),
    ]


def test_long_repetitions_and_many_spans_do_not_cause_stack_overflow(spark, model):
    repetitive_texts = [
        "7" * 300_000,
        "7 " * 100_000,
        "a" * 300_000 + "@",
        "+1" + "(" * 200_000,
        "1." * 100_000,
    ]
    results = redact_texts(
        spark, model, [*repetitive_texts, "a@b" + ".c" * 100_000, "é a@b.cd " * 10_000]
    )
    assert results[:4] == repetitive_texts[:4]
    assert results[4:] == ["[IP]." * 25_000, "[EMAIL]", "é [EMAIL] " * 10_000]


def test_boosted_trees_learn_xor_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 8, (400, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 4)
    trees = BoostedTrees.fit(features, labels, trees=20, depth=3)
    assert ((trees.margins(features) > 0) == labels).all()
    features_df = make_df(
        spark, "features array<int>", [(row,) for row in features.tolist()]
    )
    margins = [
        margin
        for (margin,) in features_df.select(trees.margin(col("features"))).collect()
    ]
    assert margins == pytest.approx(trees.margins(features))


def test_fit_peak_memory_per_candidate_is_bounded(spark):
    annotated_df = generate_synthetic_annotations(
        spark,
        count=2500,
        excerpts=["some plain words stand around each value " * 4] * 99,
    )
    candidate_count = annotated_df.select(
        explode(generate_candidates(col("text")))
    ).count()
    tracemalloc.start()
    try:
        SpanModel.fit(annotated_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes / candidate_count < 1400
