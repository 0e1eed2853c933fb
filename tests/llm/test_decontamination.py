"""Tests for detecting verbatim and re-parameterised benchmark items. All questions are synthetic."""

import re
from random import Random

import pytest

from spinledger.llm.decontamination import (
    benchmark_matches,
    build_benchmark_windows,
    contamination_report,
    find_matching_excerpts,
)
from spinledger.llm.frames import checkpoint_and_clean_shuffle
from spinledger.llm.templates import with_template
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    create_df,
    add_conflicting_columns,
)
from tests.test_plan_shapes import get_query_plan

QUESTION_TEMPLATE = "{0} walks {2} {4} and {1} walks {3} {4} more than {0}. How far does {5} walk in all?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Ines", "Tomo", "12", "3.5", "miles", "she")
TEMPLATE_VARIANT = QUESTION_TEMPLATE.format("Ravi", "Zoé", "1,200", "7", "km", "he")
NUMERIC_ITEM = "Add 11 12 13 14 15 16 17 18 19 20 21 22 23 24"
SHORT_ITEM = "which of these rivers is the longest in the world"

PADDING = generate_text(Random(0), 30_000)
CASES = {
    "verbatim": (f"{PADDING} {BENCHMARK_ITEM} {PADDING}", True),
    "lower case": (BENCHMARK_ITEM.lower(), True),
    "upper case, respaced": (BENCHMARK_ITEM.upper().replace(" ", " |\n"), True),
    "refilled": (TEMPLATE_VARIANT, True),
    "two names made one": (
        QUESTION_TEMPLATE.format("Ravi", "Ravi", "1", "7", "km", "he"),
        False,
    ),
    "one name made two": (TEMPLATE_VARIANT.replace("than Ravi", "than Noor"), False),
    "one unit made two": (TEMPLATE_VARIANT.replace("km more", "hours more"), False),
    "verbatim but for one unit": (
        BENCHMARK_ITEM.replace("miles more", "hours more"),
        True,
    ),
    "a fragment": (BENCHMARK_ITEM[:45], False),
    "other words": (BENCHMARK_ITEM.replace("walk", "swim"), False),
    "same numbers": (NUMERIC_ITEM, True),
    "any other numbers": (NUMERIC_ITEM.replace("1", "7").replace("2", "8"), False),
    "a whole short item": (f"so {SHORT_ITEM} then", True),
    **{f"odd text {n}": (text, False) for n, text in enumerate(EDGE_CASE_TEXTS)},
}


def create_benchmark_df(spark, rows):
    return add_conflicting_columns(create_df(spark, "item_id long, text string", rows))


@pytest.fixture(scope="module")
def docs(spark):
    texts = {n: text for n, (text, _) in enumerate(CASES.values())}
    return create_documents_df(spark, texts, (1, texts[1]), (None, BENCHMARK_ITEM))


@pytest.fixture(scope="module")
def matches(spark, docs):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, NUMERIC_ITEM),
        (None, SHORT_ITEM),
        (4, None),
        (5, ""),
        (6, "one"),
    ]
    return benchmark_matches(docs, create_benchmark_df(spark, items))


def test_numbers_names_and_units_become_typed_placeholders(spark):
    df = create_df(
        spark, "text string", [("Then Ines paid $1,250.50 for her 3kg BAG.",)]
    )
    expected = "then <name> paid <unit> <number> for <pronoun> <number> <unit> bag"
    assert with_template(df).first()["template"] == expected.split()


def test_flags_only_copies_and_consistent_template_variants(docs, matches):
    actual = collect_sorted_rows(
        contamination_report(docs, matches), "doc_id", "contaminated"
    )
    assert len(actual) == len(CASES) + 1
    assert dict(zip(CASES, dict(actual).values())) == {
        name: case[1] for name, case in CASES.items()
    }


def test_match_reports_position_and_changed_slots(matches):
    matches_by_doc = {row.doc_id: row for row in matches.collect()}
    assert matches_by_doc[0][1:] == (1, 30_000, 19, 1.0, [])
    substitutions = {
        slot.item_value: slot.doc_value for slot in matches_by_doc[3].changed_slots
    }
    assert substitutions == {
        "ines": "ravi",
        "tomo": "zoé",
        "12": "1,200",
        "3.5": "7",
        "miles": "km",
    }


def test_plan_uses_only_builtin_functions_and_avoids_copying_long_texts(
    spark, docs, matches
):
    # Window generation, filtering and extraction must share a codegen stage, or long texts are copied.
    windows_df = checkpoint_and_clean_shuffle(
        build_benchmark_windows(
            create_benchmark_df(spark, [(1, BENCHMARK_ITEM)]), window=8
        )
    )
    excerpts_df = find_matching_excerpts(docs, windows_df, window=8)
    assert excerpts_df.collect()
    plan = get_query_plan(excerpts_df)
    assert re.search(
        r"\*\((\d+)\) BroadcastHashJoin \[cell.*(\n.*\(\1\).*)+ Generate", plan
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", plan + get_query_plan(matches)
    )


def test_passage_shared_by_many_documents_and_items_is_aligned_once(spark):
    rng = Random(1)
    preamble = generate_text(rng, 15)
    benchmark_df = create_benchmark_df(
        spark, [(n, f"{preamble} {'q' * n} ask") for n in range(1, 41)]
    )
    texts = {
        n: f"{generate_text(rng, n)} {preamble} {generate_text(rng, 20)}"
        for n in range(60)
    }
    docs = create_documents_df(
        spark, texts | {60: f"{generate_text(rng, 60)} {preamble} qqqqqqq ask"}
    )

    excerpts_df = find_matching_excerpts(
        docs,
        checkpoint_and_clean_shuffle(build_benchmark_windows(benchmark_df, window=8)),
        window=8,
    )
    assert collect_sorted_rows(excerpts_df.groupBy("excerpt").count(), "count") == [
        (1,),
        (60,),
    ]

    columns = "doc_id", "item_id", "first_token", "matched_tokens"
    doc_item_pairs = [(n, item_id) for n in range(61) for item_id in range(1, 41)]
    expected_all = [
        (n, item_id, n, 17 if (n, item_id) == (60, 7) else 15)
        for n, item_id in doc_item_pairs
    ]
    assert (
        collect_sorted_rows(benchmark_matches(docs, benchmark_df), *columns)
        == expected_all
    )
    expected_longest = [(n, 1, n, 15) for n in range(60)] + [(60, 7, 60, 17)]
    assert (
        collect_sorted_rows(
            benchmark_matches(docs, benchmark_df, longest_only=True), *columns
        )
        == expected_longest
    )


def test_empty_benchmark_returns_no_matches(spark, docs):
    assert (
        collect_sorted_rows(benchmark_matches(docs, create_benchmark_df(spark, [])))
        == []
    )
