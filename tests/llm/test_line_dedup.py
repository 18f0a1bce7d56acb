import shutil
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from tallyshelf.llm import line_dedup
from tallyshelf.llm.line_dedup import LineIndex, drop_duplicate_lines
from tallyshelf.llm.queries import deduplicated_lines
from tallyshelf.sinks.files import Folder
from tests.building import Stopped, rows_of, fail_on_call
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    sort_rows,
    run_reference_sql,
    with_edge_case_rows,
)


def key_of(line):
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def index_documents_by_line(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for key in map(key_of, (text or "").split("\n")):
            if len(key) >= 10 and doc_id is not None:
                doc_ids_by_line[key].add(doc_id)
    return doc_ids_by_line


def brute_force_line_dedup(rows, min_documents=2):
    owners = {
        key: min(doc_ids)
        for key, doc_ids in index_documents_by_line(rows).items()
        if len(doc_ids) >= min_documents
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None or owners.get(key_of(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(results)


def page(seed):
    rng = Random(seed)
    return "\n".join(f"line number {int(200 ** rng.random())}" for _ in range(6))


@pytest.mark.parametrize("hot_keys, min_documents", [(100_000, 2), (30, 3)])
def test_drop_duplicate_lines_matches_brute_force(
    spark, monkeypatch, hot_keys, min_documents
):
    monkeypatch.setattr(line_dedup, "HOT_KEYS", hot_keys)
    edge_case_texts = [
        "ten chars.\nnine char\nééééééééé\néééééééééé\n🍮🍮🍮🍮🍮🍮🍮🍮🍮\n\n",
        " \tTEN CHARS.\r\nnine char\nÉÉÉÉÉÉÉÉÉÉ\n\xa0ten chars.\nten chars.\x1c\nten  chars.",
    ]
    repeated_line_text = "twice in one document\ntwice in one document"
    long_text = "\n".join(f"line number {i % 30_000}" for i in range(hot_keys))
    rows = with_edge_case_rows(
        [
            *map(page, range(60)),
            *edge_case_texts * 3,
            repeated_line_text,
            long_text,
            long_text,
        ]
    )
    result_df = drop_duplicate_lines(
        make_documents_df(spark, rows), min_documents=min_documents
    )
    assert rows_of(result_df) == brute_force_line_dedup(rows, min_documents)


def test_incremental_updates_match_full_recompute(spark, output_dir):
    folder, corpus = Folder(spark, output_dir), {}
    steps = [
        {doc_id: page(doc_id) for doc_id in range(20, 24)},
        {doc_id: page(doc_id) for doc_id in range(60)},
        [*range(0, 30), 999],
        {5: page(5), 31: page("rewritten"), 32: None},
    ]
    for step in steps:
        index = LineIndex(folder)
        if isinstance(step, dict):
            corpus |= step
            index.insert(make_documents_df(spark, step.items()))
        else:
            corpus = {
                doc_id: text for doc_id, text in corpus.items() if doc_id not in step
            }
            index.delete(make_documents_df(spark, [(doc_id, None) for doc_id in step]))
        assert rows_of(
            index.deduplicate(make_documents_df(spark, corpus.items()))
        ) == brute_force_line_dedup(corpus.items())

        counts = sorted(
            (len(doc_ids), min(doc_ids))
            for doc_ids in index_documents_by_line(corpus.items()).values()
        )
        assert rows_of(index.reference_counts(), "holders", "owner") == counts
        shards = index._filters().collect()
        occupied_slots = [
            sum(np.count_nonzero(np.frombuffer(row[column], "<u2")) for row in shards)
            for column in (1, 2)
        ]
        assert occupied_slots == [
            len(counts),
            sum(doc_count > 1 for doc_count, _ in counts),
        ]


def test_compacted_index_supports_deletes_without_superseded_steps(
    spark, output_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 2)
    index = LineIndex(Folder(spark, output_dir))
    rows = [(doc_id, page(doc_id)) for doc_id in range(60)]
    index.insert(make_documents_df(spark, rows[:2]))
    index.insert(make_documents_df(spark, rows))
    index.delete(make_documents_df(spark, rows[:20]))
    initial_shard_count = index._layout()["shards"]
    index.compact()
    doc_ids_by_line = index_documents_by_line(rows[20:])
    assert index._read("references").count() == sum(map(len, doc_ids_by_line.values()))
    assert index._read("counts").count() == len(doc_ids_by_line)
    assert (
        initial_shard_count < index._layout()["shards"] == len(doc_ids_by_line) // 2 + 1
    )

    def ignore_superseded(parent, names):
        return [name for name in names if f"{parent}/{name}" in superseded_paths]

    superseded_paths = index.superseded_steps()
    assert len(superseded_paths) == 9
    index_copy = LineIndex(
        Folder(
            spark,
            str(
                shutil.copytree(output_dir, tmp_path / "copy", ignore=ignore_superseded)
            ),
        )
    )
    index_copy.delete(make_documents_df(spark, rows[20:40]))
    assert rows_of(
        index_copy.deduplicate(make_documents_df(spark, rows[40:]))
    ) == brute_force_line_dedup(rows[40:])


def test_interrupted_update_leaves_index_unchanged(spark, output_dir):
    index = LineIndex(Folder(spark, output_dir))
    rows = [(1, "a line of both"), (2, "a line of both")]
    index.insert(make_documents_df(spark, rows))
    with fail_on_call(LineIndex, "_updated_filters", 1), pytest.raises(Stopped):
        index.delete(make_documents_df(spark, rows[:1]))
    with fail_on_call(LineIndex, "_updated_filters", 1), pytest.raises(Stopped):
        index.compact()
    assert rows_of(index.deduplicate(make_documents_df(spark, rows)), "n_dropped") == [
        (0,),
        (1,),
    ]
    with pytest.raises(ValueError, match="other settings"):
        LineIndex(index.folder, min_chars=3).insert(make_documents_df(spark, rows))


def test_empty_index_drops_no_lines(spark, output_dir):
    index = LineIndex(Folder(spark, output_dir))
    documents_df = make_documents_df(spark, [(1, page(1)), (2, page(1))])
    index.delete(documents_df)
    index.compact()
    assert rows_of(index.deduplicate(documents_df), "n_dropped") == [(0,), (0,)]


def test_query_matches_reference_sql(spark, sample_dir):
    actual = rows_of(deduplicated_lines(spark, sample_dir))
    assert actual == run_reference_sql("deduplicated_lines", sample_dir)
    assert any(n_dropped for _, _, n_dropped, _ in actual)
