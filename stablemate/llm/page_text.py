"""Extract the main text of web pages by diffing each page against the page with the nearest URL.

Adjacent pages on a site use the same template, so the lines they share are boilerplate. Pages are sorted by path
within each host, in ranges so that a large host is spread over many tasks. The first non-duplicate page is found in
each direction, skipping any number of duplicates, and the page is paired with the nearer of the two. Their lines
are aligned by longest common subsequence (LCS), and aligned lines are removed. Pairing uses only line hashes, so
the HTML itself is shuffled at most once.

Markup resolves two cases that a diff cannot. Rotating ads and user comments vary between pages, so lines marked up
as such are removed even when not shared. Two articles may quote the same paragraph, so lines marked up as article
prose are kept even when shared.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_position,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    max_by,
    split,
    struct,
    xxhash64,
    zip_with,
)

from stablemate.joins import skew_aware_join
from stablemate.llm.frames import (
    with_joined_columns,
    limit_arrow_batch_size,
    with_derived_columns,
    row_key,
    checkpoint_step,
    unique_column_name,
)
from stablemate.llm.html_lines import FURNITURE, PROSE, parse_page
from stablemate.llm.urls import extract_host, extract_path
from stablemate.operators.relational import add_row_number
from stablemate.sources.scratch import release

_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_lines": pa.int64(),
        "n_shared": pa.int64(),
        "n_marked": pa.int64(),
    }
)
_FINGERPRINT_TYPE = pa.struct(
    {
        "lines": pa.list_(pa.int64()),
        "content": pa.list_(pa.int64()),
        "story": pa.int64(),
    }
)

# Duplicate runs are joined in blocks of this many positions, so a line on every page of a host is not a hot key.
_POSITIONS_PER_BLOCK = 64


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page: its non-boilerplate lines in order, joined by single spaces.

    Also adds ``partner_id`` (the page it was compared with), ``n_lines``, ``n_shared`` (lines removed because the
    partner shares them) and ``n_marked`` (additional lines removed based on markup). Duplicates are never chosen as
    partners: these are pages with the same title and longest line, or that contain all of the page's content. A page
    with no URL, or with only duplicates on its host, has no partner and is cleaned using markup alone.

    Null or empty HTML yields empty text, and malformed HTML is parsed on a best-effort basis. Pages with the same
    path are ordered by ``page_id``, nulls first, and ties between neighbours go to the earlier one. Duplicate rows
    get the same result. Empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size()
    key = row_key("page_id", "html").withField("url", xxhash64("url"))
    partners = _find_nearest_pages(pages.select(key.alias("key"), "url", "html"))

    @arrow_udf("text string, n_lines long, n_shared long, n_marked long")
    def remove_boilerplate_udf(html: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_boilerplate, html.to_pylist(), template.to_pylist()),
            _RESULT_TYPE,
        )

    template_col = unique_column_name(pages, "_lines")
    paired = with_joined_columns(
        pages,
        key,
        partners,
        lambda row: {"partner_id": row["partner_id"], template_col: row["lines"]},
    )
    cleaned = with_derived_columns(
        paired,
        remove_boilerplate_udf("html", template_col),
        lambda result: {name: result[name] for name in _RESULT_TYPE.names},
    )
    return cleaned.drop(template_col)


def _find_nearest_pages(pages: DataFrame) -> DataFrame:
    """Return the ``key`` of each page that has a partner, with the partner's id and line hashes (``lines``)."""

    @arrow_udf("lines array<long>, content array<long>, story long")
    def fingerprint_udf(html: pa.Array) -> pa.Array:
        return pa.array(map(_fingerprint_page, html.to_pylist()), _FINGERPRINT_TYPE)

    pages_with_host = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    ).filter("host != ''")
    fingerprints = checkpoint_step(
        pages_with_host.withColumn("page", fingerprint_udf("html"))
        .select("key", "host", "path", "page.*")
        .distinct()
    )
    sorted_pages = add_row_number(
        fingerprints.filter("size(lines) > 0"),
        ["host"],
        [col("path"), col("key")],
        "place",
        "bigint",
    )
    searches = sorted_pages.filter("size(content) > 0").selectExpr(
        "host",
        "key",
        "path",
        "content",
        "story",
        "place",
        "explode(array(-1, 1)) AS step",
    )
    iterations = [checkpoint_step(_advance_searches(searches, sorted_pages, 1))]
    duplicate_runs = None
    while not (unresolved := iterations[-1].filter("is_copy")).isEmpty():
        duplicate_runs = duplicate_runs or _find_duplicate_runs(
            sorted_pages, unresolved
        )
        # Grow the lookahead exponentially to limit iterations when the two kinds of duplicate alternate.
        iterations.append(
            checkpoint_step(
                _advance_searches(
                    _skip_duplicates(unresolved, duplicate_runs),
                    sorted_pages,
                    4 ** (len(iterations) - 1),
                )
            )
        )

    path_similarity = struct(
        _common_prefix_length(col("path"), col("other_path")), -col("place")
    )
    candidates = reduce(DataFrame.unionByName, iterations).filter("NOT is_copy")
    nearest = candidates.groupBy("host", "key").agg(
        max_by("place", path_similarity).alias("place")
    )
    templates = sorted_pages.selectExpr(
        "host", "place", "key.id AS partner_id", "lines"
    )
    partners = checkpoint_step(
        skew_aware_join(nearest, templates, ["host", "place"]).select(
            "key", "partner_id", "lines"
        )
    )
    release(
        fingerprints,
        sorted_pages,
        *iterations,
        *([duplicate_runs] if duplicate_runs else []),
    )
    return partners


def _advance_searches(
    searches: DataFrame, sorted_pages: DataFrame, lookahead: int
) -> DataFrame:
    """Advance each search's ``place`` to the first non-duplicate among the next ``lookahead`` pages.

    If all are duplicates, advance to the last of them. A search moves in the direction of its ``step`` and is dropped
    when no pages remain.
    """
    probes = searches.withColumn(
        "place", expr(f"explode(sequence(place + step, place + step * {lookahead}L))")
    )
    neighbours = sorted_pages.selectExpr(
        "host", "place", "path AS other_path", "story AS other_story", "lines"
    )
    is_duplicate = (
        "coalesce(story = other_story, false) OR size(array_except(content, lines)) = 0"
    )
    joined = skew_aware_join(probes, neighbours, ["host", "place"]).withColumn(
        "is_copy", expr(is_duplicate)
    )
    state_expr = "struct(place, path, other_path, is_copy, story, if(is_copy, content, NULL) AS content)"
    if lookahead > 1:
        next_state_expr = (
            f"min_by({state_expr}, struct(is_copy, if(is_copy, -step, step) * place))"
        )
        joined = joined.groupBy("host", "key", "step").agg(
            expr(next_state_expr).alias("state")
        )
        state_expr = "state"
    return joined.selectExpr("host", "key", "step", f"{state_expr} AS state").select(
        "host", "key", "step", "state.*"
    )


def _explode_duplicate_keys(hashes_col: str) -> Column:
    """Explode the line hashes and ``story`` hash into one row per duplicate-detection key (``mark``)."""
    return explode(
        array_distinct(array_compact(array_append(hashes_col, col("story"))))
    ).alias("mark")


def _find_duplicate_runs(sorted_pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Find runs of consecutive pages, from ``low`` to ``high``, that share a duplicate-detection key from ``searches``."""
    keys = ["host", "mark"]
    search_hashes = searches.select(
        "host", _explode_duplicate_keys("content")
    ).distinct()
    matched_hashes = checkpoint_step(
        skew_aware_join(
            sorted_pages.select("host", "place", _explode_duplicate_keys("lines")),
            search_hashes,
            keys,
            "left_semi",
        )
    )
    numbered = add_row_number(matched_hashes, keys, [col("place")], "number", "bigint")
    duplicate_runs = checkpoint_step(
        numbered.groupBy(*keys, expr("place - number"))
        .agg(F.min("place").alias("low"), F.max("place").alias("high"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(low DIV {_POSITIONS_PER_BLOCK}, high DIV {_POSITIONS_PER_BLOCK}))"
            ),
        )
        .groupBy(*keys, "block")
        .agg(collect_list(struct("low", "high")).alias("runs"))
    )
    release(matched_hashes, numbered)
    return duplicate_runs


def _skip_duplicates(searches: DataFrame, duplicate_runs: DataFrame) -> DataFrame:
    """Advance each search from a duplicate to the end of the run that shares its ``story`` hash or all its content."""
    keys = ["host", "key", "step"]
    block = expr(f"place DIV {_POSITIONS_PER_BLOCK}").alias("block")
    search_hashes = searches.select(
        *keys, "story", "place", block, _explode_duplicate_keys("content")
    )
    skip_distances = (
        skew_aware_join(
            search_hashes, duplicate_runs, ["host", "mark", "block"], "left"
        )
        .withColumn(
            "run",
            expr("get(filter(runs, run -> place BETWEEN run.low AND run.high), 0)"),
        )
        .withColumn(
            "reach",
            expr("coalesce(if(step > 0, run.high - place, place - run.low), 0)"),
        )
        .groupBy(*keys)
        .agg(
            expr("min(if(mark <=> story, reach, NULL)) AS by_story"),
            expr("min(if(mark <=> story, NULL, reach)) AS by_content"),
        )
    )
    return searches.join(skip_distances, keys).selectExpr(
        *keys,
        "path",
        "content",
        "story",
        "place + step * greatest(by_story, by_content) AS place",
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    char_matches = zip_with(
        split(left, ""), split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    return array_position(array_append(char_matches, False), False) - 1


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _fingerprint_page(html: str | None) -> dict:
    """Hash all lines, the candidate content lines, and the title plus longest content line (to detect duplicates)."""
    title, lines = parse_page(html)
    content = [line.text for line in lines if line.kind != FURNITURE]
    return {
        "lines": [_hash(line.text) for line in lines],
        "content": [_hash(text) for text in content],
        "story": (
            _hash(f"{title}\n{max(content, key=len)}") if title and content else None
        ),
    }


def _remove_boilerplate(html: str | None, template: list[int] | None) -> dict:
    _, lines = parse_page(html)
    shared_indices = set(
        lcs_indices([_hash(line.text) for line in lines], template or [])
    )
    non_template_lines = [
        line
        for i, line in enumerate(lines)
        if i not in shared_indices or line.kind == PROSE
    ]
    content_lines = [line.text for line in non_template_lines if line.kind != FURNITURE]
    return {
        "text": " ".join(content_lines),
        "n_lines": len(lines),
        "n_shared": len(lines) - len(non_template_lines),
        "n_marked": len(non_template_lines) - len(content_lines),
    }


def lcs_indices(sequence: Sequence[int], reference: Sequence[int]) -> list[int]:
    """Return the indices in ``sequence`` of an LCS with ``reference``, using Hirschberg's linear-space algorithm."""
    common = set(sequence) & set(reference)
    original_indices = [i for i, item in enumerate(sequence) if item in common]
    left = [sequence[i] for i in original_indices]
    right = [item for item in reference if item in common]

    aligned = []
    stack = [(0, len(left), 0, len(right))]
    while stack:
        left_start, left_end, right_start, right_end = stack.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            aligned.append(left_start)
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            aligned.append(left_end)
        if (
            left_end - left_start == 1
            and left[left_start] in right[right_start:right_end]
        ):
            aligned.append(left_start)
        elif left_end - left_start > 1 and right_start < right_end:
            left_mid = (left_start + left_end) // 2
            right_slice = np.array(right[right_start:right_end])
            prefix_lengths = _lcs_lengths(left[left_start:left_mid], right_slice)
            suffix_lengths = _lcs_lengths(
                left[left_mid:left_end][::-1], right_slice[::-1]
            )[::-1]
            right_split = right_start + int((prefix_lengths + suffix_lengths).argmax())
            stack += [
                (left_start, left_mid, right_start, right_split),
                (left_mid, left_end, right_split, right_end),
            ]
    return sorted(original_indices[i] for i in aligned)


def _lcs_lengths(sequence: Sequence[int], reference: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``sequence`` and each prefix of ``reference``."""
    lengths = np.zeros(len(reference) + 1, np.int32)
    for item in sequence:
        lengths[1:] = np.maximum.accumulate(
            np.where(reference == item, lengths[:-1] + 1, lengths[1:])
        )
    return lengths
