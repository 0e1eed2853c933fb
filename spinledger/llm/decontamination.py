"""Finding benchmark items in a corpus, also with other numbers, names or units filled in.

Documents and items become templates, whose windows are joined by their hashes. Windows that match
at the same offset form an alignment, which counts if its slots are filled consistently.

A Bloom filter of the benchmark, of fixed size, is applied as the documents are scanned, so only
windows that are likely to match reach the join. Those of a document that do match are its
*excerpt*, and equal excerpts are aligned only once. A passage that many documents and many items
share, such as an instruction, thus costs their sum and not their product. Only built-in functions
run.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    desc,
    explode,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from spinledger.llm import templates
from spinledger.llm.bloom import bloom_filter_rows
from spinledger.llm.frames import (
    checkpoint_and_clean_shuffle,
    select_texts,
    exclude_doc_ids,
)
from spinledger.operators.joins import skew_join
from spinledger.operators.picking import top_n_per_key

# A window with a greater share of placeholders would fit any table of numbers or list of names.
MAX_PLACEHOLDER_RATIO = 2 / 3


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    units: Sequence[str] = templates.UNITS,
    longest_only: bool = False,
) -> DataFrame:
    """One row for each place at which a document holds an item (``item_id``, ``text``).

    Matching runs of ``window`` template tokens must cover ``min_tokens`` of the item, or all of a
    shorter one. Unless that much is there word for word, the slots must be consistent: a value that
    the item repeats is replaced alike throughout, and different names or units stay different.

    The columns are ``doc_id``, ``item_id``, the document's ``first_token`` from 0,
    ``matched_tokens``, their ``coverage`` of the item, and the ``changed_slots`` with their
    ``kind``, ``item_value`` and ``doc_value``, of which a verbatim copy has none. With
    ``longest_only`` a document gets just its longest match, ties going to the smaller item.

    Case, spacing and punctuation do not hide a copy. Null texts and texts of fewer than ``window``
    tokens match nothing. Repeated rows count once, and items without an id are reported as null.
    """
    item_windows = checkpoint_and_clean_shuffle(
        build_benchmark_windows(benchmark, window, units)
    )
    excerpts = checkpoint_and_clean_shuffle(
        find_matching_excerpts(docs, item_windows, window, units)
    )

    doc_windows = excerpts.dropDuplicates(["excerpt"]).select(
        "excerpt", inline("windows")
    )
    matched = skew_join(doc_windows, item_windows, ["key"], "inner")
    matches = _filter_valid_alignments(_group_alignments(matched, window), min_tokens)
    if longest_only:
        ties = [
            "item_id",
            "coverage",
            size("changed_slots"),
            "first_token",
            "changed_slots",
        ]
        matches = top_n_per_key(
            matches, ["excerpt"], [desc("matched_tokens"), *ties], 1
        )

    return skew_join(excerpts.drop("windows"), matches, ["excerpt"], "inner").select(
        "doc_id",
        "item_id",
        (col("origin") + col("first_token")).alias("first_token"),
        "matched_tokens",
        "coverage",
        "changed_slots",
    )


def build_benchmark_windows(
    benchmark: DataFrame, window: int, units: Sequence[str] = templates.UNITS
) -> DataFrame:
    """The distinct template windows of all items, each with the ``key`` that it is joined by."""
    # In lower case an item has no names, like a copy of it in which all case is lost.
    spellings = explode(array_distinct(array("text", lower("text")))).alias("text")
    items = _explode_windows(
        templates.with_template(benchmark.select("item_id", spellings), units), window
    )
    item_tokens = size("words").alias("item_tokens")
    return _with_join_key(items, window, "item", "item_id", item_tokens).distinct()


def find_matching_excerpts(
    docs: DataFrame,
    item_windows: DataFrame,
    window: int,
    units: Sequence[str] = templates.UNITS,
) -> DataFrame:
    """One row for each ``doc_id`` that has ``windows`` among the ``benchmark_windows``.

    Their positions count from the first one, the ``origin``, so their digest ``excerpt`` is the
    same wherever a passage stands in its document.
    """
    windows = _explode_windows(
        templates.with_template(select_texts(docs), units), window
    )
    likely = _with_join_key(
        bloom_filter_rows(windows, item_windows, "shape"), window, "doc", "doc_id"
    )
    found = skew_join(likely, item_windows.select("key").distinct(), ["key"], "inner")
    in_order = sort_array(collect_set(struct("doc_position", "key", "doc_value")))

    def from_origin(entry: Column) -> Column:
        return entry.withField("doc_position", entry["doc_position"] - col("origin"))

    return (
        found.groupBy("doc_id")
        .agg(F.min("doc_position").alias("origin"), in_order.alias("windows"))
        .withColumn("windows", transform("windows", from_origin))
        .withColumn("excerpt", unhex(sha2(to_json("windows"), 256)))
    )


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """For every row of ``docs``: whether it is ``contaminated``, and by which item most of all.

    ``item_id``, ``matched_tokens``, ``coverage`` and ``reparameterised`` describe the longest of
    its ``matches``, ties going to the smaller item. A clean document has null, 0, 0 and false.
    """
    is_variant = (size("changed_slots") > 0).alias("reparameterised")
    match = struct(
        -col("matched_tokens"), "item_id", "matched_tokens", "coverage", is_variant
    )
    longest = matches.groupBy("doc_id").agg(F.min(match).alias("match"))
    return (
        select_texts(docs)
        .join(longest, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("match").alias("contaminated"),
            "match.item_id",
            zeroifnull("match.matched_tokens").alias("matched_tokens"),
            zeroifnull("match.coverage").alias("coverage"),
            col("match.reparameterised").eqNullSafe(True).alias("reparameterised"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have no ``benchmark_matches``."""
    leaks = partial(benchmark_matches, docs, benchmark, longest_only=True, **options)
    return exclude_doc_ids(docs, leaks)


def _explode_windows(rows: DataFrame, window: int) -> DataFrame:
    """One row per window, with its ``position`` and the hash of its template, the ``shape``.

    The arrays of the whole text stay on these rows. Generated code passes them on by reference, so
    everything from here to ``_cut_out`` must be free of lambdas, which would copy them.
    """
    last = size("template") - window
    placed = rows.withColumn(
        "position", explode(when(last >= 0, sequence(lit(0), last)))
    )
    return placed.withColumn("shape", xxhash64(*_template_tokens(window)))


def _template_tokens(window: int) -> list[Column]:
    return [col("template")[col("position") + offset] for offset in range(window)]


def _with_join_key(
    windows: DataFrame, window: int, side: str, *kept: Column | str
) -> DataFrame:
    """Each window with its join ``key``, the ``kind`` of each token, its words and its position.

    A window with too many placeholders is keyed by its words, and so only matches verbatim.
    """
    slots = sum(
        templates.is_placeholder(token).cast("int")
        for token in _template_tokens(window)
    )
    words = F.slice("words", col("position") + 1, window)
    key = when(slots <= MAX_PLACEHOLDER_RATIO * window, col("shape")).otherwise(
        xxhash64(words)
    )
    return windows.select(
        *kept,
        "shape",
        key.alias("key"),
        F.slice("template", col("position") + 1, window).alias("kind"),
        words.alias(f"{side}_value"),
        col("position").alias(f"{side}_position"),
    )


def _group_alignments(matched: DataFrame, window: int) -> DataFrame:
    """Matched windows gathered by their offset, so that a group is never larger than its item."""
    covered = sequence("item_position", col("item_position") + window - 1)
    verbatim = when(col("item_value") == col("doc_value"), covered)
    bound = templates.NUMBER, templates.NAME, templates.UNIT
    aligned = arrays_zip("kind", "item_value", "doc_value")
    slots = F.filter(aligned, lambda token: token["kind"].isin(*bound))

    def united(arrays: Column) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    offset = col("doc_position") - col("item_position")
    return matched.groupBy("excerpt", "item_id", "item_tokens", offset).agg(
        F.min("doc_position").alias("first_token"),
        size(united(covered)).alias("matched_tokens"),
        size(united(verbatim)).alias("verbatim_tokens"),
        united(slots).alias("slots"),
    )


def _filter_valid_alignments(alignments: DataFrame, min_tokens: int) -> DataFrame:
    """The alignments that are copies or consistent refills, with what was changed in them."""
    needed = least(lit(min_tokens), "item_tokens")
    is_copy = col("verbatim_tokens") >= needed
    is_variant = (col("matched_tokens") >= needed) & _is_consistent(col("slots"))
    changed = F.filter("slots", lambda slot: slot["item_value"] != slot["doc_value"])
    return alignments.filter(is_copy | is_variant).withColumns(
        {
            "coverage": col("matched_tokens") / col("item_tokens"),
            "changed_slots": sort_array(changed),
        }
    )


def _is_consistent(slots: Column) -> Column:
    def never_twice(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    not_numbers = F.filter(slots, lambda slot: slot["kind"] != templates.NUMBER)
    return never_twice(slots["item_value"]) & never_twice(not_numbers["doc_value"])
