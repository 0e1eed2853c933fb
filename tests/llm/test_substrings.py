"""Tests for substring deduplication against a brute-force reference."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spinledger.llm import substrings
from spinledger.llm.frames import select_texts
from spinledger.llm.substrings import remove_repeated_passages
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)


def brute_force_deduplicate(texts: dict, window: int) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        duplicate_positions = {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        retained_words[doc_id] = [
            word for n, word in enumerate(words) if n not in duplicate_positions
        ]
        seen.update(ngrams)
    return retained_words


@pytest.mark.parametrize("window, shard_bytes", [(1, 1 << 20), (6, 20_000)])
def test_retained_words_match_brute_force(spark, monkeypatch, window, shard_bytes):
    monkeypatch.setattr(substrings, "MAX_TASKS", 4)
    rng = Random(window)
    passage = generate_text(rng, 40)
    long_text = generate_text(rng, 20_000)
    texts = [
        *(
            "".join(rng.choices(["a ", "b\n", "B  "], k=rng.randrange(40)))
            for _ in range(90)
        ),
        *(
            f"{generate_text(rng, 30)} {passage} {generate_text(rng, n % 3)} {passage}"
            for n in range(60)
        ),
        *(long_text, long_text[5000:90_000], "again " * 500, "again " * 20),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    first_id = min(texts)
    docs = create_documents_df(
        spark, texts, (first_id, texts[first_id]), (None, passage)
    )
    result_df = remove_repeated_passages(docs, window, "report", shard_bytes)
    assert result_df.columns == [*docs.columns, "report"]

    expected = brute_force_deduplicate(texts, window)
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted([first_id, *texts])
    for row in rows:
        words = split_words(texts[row.doc_id])
        assert split_words(row.text) == expected[row.doc_id]
        assert row.report[:2] == (len(words), len(words) - len(expected[row.doc_id]))
        assert (row.row, row.positions) == ("row", "positions")


def test_removed_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    texts = {
        1: "a b c x d e f",
        2: " Top\n\na b c d e f\tMiddle  line\nd e f\n",
        3: "q r s q r s",
    }
    result_df = remove_repeated_passages(
        create_documents_df(spark, texts), 3, "report"
    ).orderBy("doc_id")
    first, second, third = result_df.collect()
    assert (first.text, third.text) == (texts[1], texts[3])
    assert second.text == " Top\n\nMiddle  line\n"
    assert list(map(tuple, second.report.spans)) == [(1, 6), (9, 3)]


def test_repeated_windows_are_reported_once_for_duplicate_rows(spark):
    text = generate_text(Random(0), 100)
    texts_df = select_texts(create_documents_df(spark, {1: text}, *[(2, text)] * 2000))
    repeats_df = substrings._find_repeated_windows(
        texts_df, window=13, shard_bytes=100_000
    )
    assert collect_sorted_rows(repeats_df) == [(2, list(range(88)))]


@pytest.mark.parametrize("count, shards", [(0, 1), (1, 1), (5000, 7), (5000, 10**7)])
def test_shuffle_blocks_round_trip_by_shard(count, shards):
    rng = np.random.default_rng(count)
    shard_ids = rng.integers(shards, size=count)
    hashes = rng.integers(0, 2**64, count, np.uint64)
    doc_ids = rng.integers(-(2**63), 2**63, count)
    starts = np.arange(count, dtype=np.int32)
    blocks = pa.table(
        substrings._pack_shuffle_blocks(shard_ids, hashes, doc_ids, starts)
    )
    for received_blocks in (blocks, pa.concat_tables([blocks[1:3], blocks[5:]])):
        order = np.argsort(shard_ids, kind="stable")
        order = order[np.isin(shard_ids[order], received_blocks["shard"])]
        for name, values in {
            "hashes": hashes,
            "doc_ids": doc_ids,
            "starts": starts,
        }.items():
            assert np.array_equal(
                substrings._unpack(received_blocks, name), values[order]
            )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(remove_repeated_passages(create_documents_df(spark, {})))
        == []
    )
