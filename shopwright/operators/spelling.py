"""A fuzzy join that matches strings by edit distance without a cross join.

Two strings within ``k`` edits become equal when at most ``k`` characters are deleted from each
(Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Both sides are joined on the
hashes of those deletion variants, and the candidate pairs are then verified. A variant retains
almost the whole string, so a common substring, such as an email domain, does not create a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shopwright.functions.sql import aliased_columns
from shopwright.operators.frames import union_all
from shopwright.operators.pruning import apply_bloom_filter
from shopwright.runtime import materialize, run_concurrently, get_shuffle_partitions

_PREFIX_LENGTH = 10


def find_nearest_texts(
    query_df: DataFrame, reference_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each query text with all of its ``nearest`` reference texts and their ``distance``.

    Both DataFrames must have ``field`` and ``text`` columns. Texts are matched only within the same
    field, which should have low cardinality. An edit inserts, deletes or replaces one code point.
    Inputs are deduplicated, and texts that are null or have no match within ``max_distance`` are
    omitted.

    The distance is increased one step at a time for the texts that are still unmatched. For
    sequential codes, this avoids enumerating the many second-nearest matches.
    """
    query_df, reference_df = run_concurrently(
        query_df.sparkSession,
        lambda: _deduplicate_texts(query_df),
        lambda: _deduplicate_texts(reference_df),
    )
    exact_df = query_df.join(reference_df, ["field", "text"], "semi")
    matches = [
        materialize(
            exact_df.selectExpr("*", "text AS nearest", "0 AS distance"), "matches"
        )
    ]
    for distance in range(1, max_distance + 1):
        query_df = materialize(
            query_df.join(matches[-1], ["field", "text"], "anti"), "unmatched"
        )
        matches.append(
            materialize(
                _find_pairs_at_distance(query_df, reference_df, distance), "matches"
            )
        )
    return union_all(matches)


def _deduplicate_texts(df: DataFrame) -> DataFrame:
    return materialize(df.select("field", "text").dropna().distinct(), "texts")


def _find_pairs_at_distance(
    query_df: DataFrame, reference_df: DataFrame, distance: int
) -> DataFrame:
    """Return the pairs of query and reference texts that are exactly ``distance`` edits apart.

    The reference side is the large one, so its variants are Bloom-filtered before being shuffled.
    Prefixes of similar texts also share a variant, and have far fewer, so they are filtered first.
    """
    query_df, reference_df = _filter_by_length(
        query_df, reference_df, distance
    ), _filter_by_length(reference_df, query_df, distance)

    def filter_variants(df: DataFrame, text_expr: str) -> DataFrame:
        keys_df = _hash_deletion_variants(query_df, text_expr, distance).select(
            "field", "variant"
        )
        return apply_bloom_filter(
            _hash_deletion_variants(df, text_expr, distance), keys_df
        )

    candidates_df = (
        filter_variants(reference_df, f"left(text, {_PREFIX_LENGTH})")
        .select("field", "text")
        .distinct()
    )
    query_variants_df = _hash_deletion_variants(query_df, "text", distance)
    reference_variants_df = filter_variants(candidates_df, "text").withColumnRenamed(
        "text", "nearest"
    )
    return (
        query_variants_df.join(
            reference_variants_df.hint("merge"), ["field", "variant"]
        )
        .filter(f"levenshtein(text, nearest) = {distance}")
        .selectExpr("field", "text", "nearest", f"{distance} AS distance")
        .distinct()
    )


def _filter_by_length(df: DataFrame, other_df: DataFrame, distance: int) -> DataFrame:
    length_bounds = aliased_columns(
        shortest="min(char_length(text))", longest="max(char_length(text))"
    )
    with_bounds_df = df.join(
        broadcast(other_df.groupBy("field").agg(*length_bounds)), "field"
    )
    within_bounds = (
        f"char_length(text) BETWEEN shortest - {distance} AND longest + {distance}"
    )
    return with_bounds_df.filter(within_bounds).select("field", "text")


def _hash_deletion_variants(
    df: DataFrame, text_expr: str, max_deletions: int
) -> DataFrame:
    """Hash every variant of ``text_expr`` with up to ``max_deletions`` characters deleted.

    Deletions are applied left to right, and a position past the end is a no-op. Only the first
    character in a run of identical ones is deleted, so padding doesn't multiply the variants.
    """
    variants_df = df.repartition(get_shuffle_partitions(df.sparkSession), "text")
    variants_df = variants_df.selectExpr(
        "field", "text", "'' AS head", f"{text_expr} AS tail"
    )
    deletion_exprs = aliased_columns(
        head="head || left(tail, kept)", tail="substr(tail, kept + 2)"
    )
    for _ in range(max_deletions):
        variants_df = (
            variants_df.selectExpr(
                "*", "explode(sequence(0, char_length(tail))) AS kept"
            )
            .filter("kept = 0 OR substr(tail, kept, 1) != substr(tail, kept + 1, 1)")
            .select("field", "text", *deletion_exprs)
        )
    return variants_df.selectExpr("field", "text", "xxhash64(head || tail) AS variant")
