"""Corpus-wide exact and near-duplicate line removal using a deletion-neighbourhood join.

Two lines are one edit apart if deleting the same position from both makes them equal, or if deleting one position
from the longer gives the shorter (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Each line
therefore emits hashes of itself and all its single-deletion variants as join keys. Only the earliest line per hash
is needed, so boilerplate that fills a third of the corpus costs one aggregation rather than a pairwise comparison.

Uses only built-in DataFrame functions; no Python runs on the executors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stablemate.joins import skew_aware_join
from stablemate.llm.frames import (
    with_joined_columns,
    with_derived_columns,
    row_key,
    checkpoint_step,
    unique_column_name,
)
from stablemate.llm.words import has_words, split_words
from stablemate.sources.scratch import release

# Sentinel deletion positions: nothing deleted, and a wildcard for any deleted position.
_NO_GAP, _ANY_GAP = -1, -2

# Scripts without spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, the Tai scripts, Balinese, Javanese, Yi,
# and Chinese and Japanese with their punctuation.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\u0E00-\u109F\u1780-\u17FF\u1950-\u19FF\u1A20-\u1AAF\u1B00-\u1B7F\uA980-\uA9FF\uAA60-\uAADF"
    r"\u2E80-\u312F\u3190-\uA4CF\uF900-\uFAFF\uFF00-\uFF9F\x{20000}-\x{3FFFF}]"
)


def _split_word_units(line: Column) -> Column:
    """Tokenize a line into words, with one token per unspaced-script character. Most lines only need a split on spaces."""
    is_plain = line.rlike(r"\A[\x20-\u0DFF]*+\z")
    script_aware_tokens = split_words(
        regexp_replace(line, _UNSPACED_SCRIPT_PATTERN, " $0 ")
    )
    return when(is_plain, array_remove(split(line, " "), "")).otherwise(
        script_aware_tokens
    )


_UNIT_SPLITTERS: dict[str, Callable[[Column], Column]] = {
    "word": _split_word_units,
    "character": lambda line: regexp_extract_all(
        array_join(split_words(line), " "), lit("(?s)."), 0
    ),
}


def drop_repeated_lines(
    docs: DataFrame, unit: str = "word", min_length: int = 5
) -> DataFrame:
    """Remove each line of ``text`` that is within edit distance 1 of an earlier line anywhere in the corpus.

    An edit inserts, deletes or replaces one ``unit``, either ``"word"`` or ``"character"``. Lines shorter than
    ``min_length`` units must match exactly, since one edit would change their meaning. Text is split on line feeds,
    and matching is case-sensitive with whitespace normalized. Lines are ordered by ``doc_id``, then line number, and
    an earlier line counts as a match even if it is itself removed. In scripts without spaces, such as Chinese or
    Thai, each character is treated as a word for edits and counts as half a word towards ``min_length``.

    Returns every row with the rewritten ``text``, the original line count ``n_lines``, and ``n_removed``. Blank lines
    are kept. Null or empty text is unchanged and has zero lines; text with all lines removed becomes empty. Cost is
    linear in line length. Null ids sort first, and different texts with the same id are ordered by hash. Duplicate
    rows count once and all get the same result. Empty input returns an empty DataFrame.
    """
    if unit not in _UNIT_SPLITTERS or min_length < 2:
        raise ValueError(
            f"unit must be one of {list(_UNIT_SPLITTERS)} and min_length at least 2"
        )
    texts = docs.select(row_key().alias("doc"), "text")
    first_occurrences = checkpoint_step(
        _find_first_occurrences(texts, unit, min_length)
    )
    candidates = checkpoint_step(
        _fetch_lines(
            texts, _filter_by_shared_half(first_occurrences), _UNIT_SPLITTERS[unit]
        )
    )
    near_duplicates = checkpoint_step(
        _verify_pairs(
            _find_candidate_pairs(_hash_deletion_variants(candidates)), candidates
        )
    )
    retained_lines = checkpoint_step(
        skew_aware_join(first_occurrences, near_duplicates, ["place"], "left_anti")
        .groupBy(col("place.doc").alias("key"))
        .agg(collect_list("place.number").alias("numbers"))
    )
    release(first_occurrences, candidates, near_duplicates)
    return _rewrite_documents(docs, retained_lines)


def _lines() -> Column:
    return split(nullif("text", lit("")), "\n")


def _find_first_occurrences(texts: DataFrame, unit: str, min_length: int) -> DataFrame:
    """Return each distinct line's first position (``place``) and, if eligible for fuzzy matching, its ``halves`` hashes.

    Halves are hashed at two sizes: one to match lines of equal or greater length, and one for lines one unit shorter.
    """
    lines = (
        texts.select("doc", posexplode(_lines()).alias("number", "line"))
        .filter(has_words(col("line")))
        .select(
            struct("doc", "number").alias("place"),
            _UNIT_SPLITTERS[unit](col("line")).alias("units"),
        )
    )
    length = F.size("units")
    num_unspaced = (
        regexp_count(concat_ws("", "units"), lit(_UNSPACED_SCRIPT_PATTERN))
        if unit == "word"
        else lit(0)
    )
    meets_min_length = (length >= 2 * min_length) | (
        (length >= min_length) & (length - num_unspaced / 2 >= min_length)
    )

    def hash_halves(size: Column) -> Column:
        return array(
            xxhash64(F.slice("units", 1, size)),
            xxhash64(size, F.slice("units", -size, size)),
        )

    shorter_halves = when(
        length % 2 == 0, hash_halves(shiftright(length - 1, 1))
    ).otherwise(array())
    hashed = lines.select(
        "place",
        xxhash64("units").alias("digest"),
        F.hash("units").alias("second_digest"),
        when(
            meets_min_length, concat(hash_halves(shiftright(length, 1)), shorter_halves)
        ).alias("halves"),
    )
    first_occurrences = hashed.groupBy("digest", "second_digest").agg(
        F.min(struct("place", "halves")).alias("first")
    )
    return first_occurrences.select("first.*")


def _filter_by_shared_half(first_occurrences: DataFrame) -> DataFrame:
    """Prefilter to lines with a shared half hash, since a single edit leaves the first or last half unchanged."""
    half_hashes = first_occurrences.select("place", explode("halves").alias("half"))
    shared_hashes = half_hashes.groupBy("half").count().filter("count > 1")
    return skew_aware_join(half_hashes, shared_hashes, ["half"], "left_semi").select(
        "place"
    )


def _fetch_lines(
    texts: DataFrame, positions: DataFrame, tokenize: Callable[[Column], Column]
) -> DataFrame:
    line_numbers = positions.groupBy("place.doc").agg(
        collect_set("place.number").alias("numbers")
    )
    return (
        skew_aware_join(texts, line_numbers, ["doc"])
        .select("doc", "numbers", _lines().alias("lines"))
        .selectExpr(
            "doc",
            "inline(transform(numbers, number -> struct(number, lines[number]))) AS (number, line)",
        )
        .select(
            struct("doc", "number").alias("place"), tokenize(col("line")).alias("units")
        )
    )


def _hash_deletion_variants(candidates: DataFrame) -> DataFrame:
    """Compute a ``variant`` hash for each unmodified line and for each of its deletion positions (``gap``).

    A sequence's hash is the XOR of its (unit, position) hashes. Units after the deletion shift left by one, so a
    cumulative XOR yields every variant's hash without materializing the variants.
    """
    shifted_hashes = transform(
        "units", lambda unit, position: xxhash64(unit, position - 1)
    )
    units = (
        candidates.withColumn("line", xxhash64("place"))
        .repartition("line")
        .withColumn(
            "all_moved",
            aggregate(
                shifted_hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
            ),
        )
        .withColumn("length", F.size("units"))
        .selectExpr(
            "line", "place", "all_moved", "length", "posexplode(units) AS (gap, unit)"
        )
        .withColumns(
            {
                "in_place": expr("xxhash64(unit, gap)"),
                "moved": expr("xxhash64(unit, gap - 1)"),
            }
        )
    )
    cumulative_window = (
        Window.partitionBy("line", "place")
        .orderBy("gap")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_prefix_xor = units.withColumn(
        "restored", expr("bit_xor(in_place ^ moved)").over(cumulative_window)
    )
    return with_prefix_xor.selectExpr(
        "place",
        "all_moved ^ restored AS rest",
        "in_place",
        f"explode(if(gap = length - 1, array(gap, {_NO_GAP}), array(gap))) AS gap",
    ).selectExpr(
        "place", "gap", f"if(gap = {_NO_GAP}, rest, rest ^ in_place) AS variant"
    )


def _find_candidate_pairs(variants: DataFrame) -> DataFrame:
    """Pair each line with the earliest lines that share one of its variant hashes."""
    shared_hashes = variants.groupBy("variant").count().filter("count > 1")
    matched_variants = skew_aware_join(
        variants, shared_hashes, ["variant"], "left_semi"
    )

    def explode_slots(unmodified_slot: int, deletion_slot: int) -> DataFrame:
        slots_expr = f"if(gap = {_NO_GAP}, array({unmodified_slot}), array(gap, {deletion_slot}))"
        return matched_variants.selectExpr(
            "place", "variant", f"explode({slots_expr}) AS slot"
        )

    earliest_per_key = (
        explode_slots(_NO_GAP, _ANY_GAP)
        .groupBy("variant", "slot")
        .agg(F.min("place").alias("earlier"))
    )
    pairs = skew_aware_join(
        explode_slots(_ANY_GAP, _NO_GAP), earliest_per_key, ["variant", "slot"]
    )
    return pairs.filter("earlier < place").select("place", "earlier").distinct()


def _verify_pairs(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the later line's position for each pair that is one edit apart, i.e. equal after the first mismatch."""
    joined = skew_aware_join(
        skew_aware_join(pairs, candidates, ["place"]),
        candidates.toDF("earlier", "earlier_units"),
        ["earlier"],
    )
    later_units = col("units")
    earlier_units = col("earlier_units")
    first_mismatch = array_position(
        zip_with(later_units, earlier_units, lambda a, b: a.eqNullSafe(b)), False
    ).cast("int")

    def get_suffix(units: Column, other: Column) -> Column:
        return F.slice(
            units,
            first_mismatch + (F.size(units) >= F.size(other)).cast("int"),
            F.size(units),
        )

    return joined.filter(
        get_suffix(later_units, earlier_units) == get_suffix(earlier_units, later_units)
    ).select("place")


def _rewrite_documents(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    retained_col = unique_column_name(docs, "_kept")
    joined = with_joined_columns(
        docs,
        row_key(),
        retained_lines,
        lambda row: {retained_col: coalesce(row["numbers"], array())},
    )

    def build_output_columns(lines: Column) -> dict[str, Column]:
        blank_indices = array_compact(
            transform(lines, lambda line, i: when(~has_words(line), i))
        )
        output_indices = sort_array(concat(retained_col, blank_indices))
        return {
            "text": coalesce(
                array_join(transform(output_indices, lambda i: lines[i]), "\n"), "text"
            ),
            "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
            "n_removed": coalesce(
                array_size(lines) - array_size(output_indices), lit(0)
            ).cast("long"),
        }

    # Explode a single-element array to block predicate pushdown, which would re-evaluate the split for every line.
    return with_derived_columns(
        joined, explode(array(_lines())), build_output_columns
    ).drop(retained_col)
