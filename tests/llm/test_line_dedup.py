import random

import pytest

from stablemate.llm.line_dedup import drop_repeated_lines
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    prose,
    table,
    add_conflicting_columns,
    words,
)
from tests.support.compare import rows
from tests.support.plans import plan


def edit_distance(left, right):
    previous_row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        current_row = [i]
        for j, right_token in enumerate(right):
            current_row.append(
                min(
                    previous_row[j] + (left_token != right_token),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def brute_force_dedup(texts, tokenise, min_length):
    seen_lines, results = [], []
    for doc_id, text in enumerate(texts):
        unique_lines = []
        for line in text.split("\n"):
            tokens = tokenise(line)
            if not any(
                edit_distance(tokens, seen)
                <= (min(len(tokens), len(seen)) >= min_length)
                for seen in seen_lines
            ):
                unique_lines.append(line)
            seen_lines += [tokens] if tokens else []
        results.append((doc_id, "\n".join(unique_lines)))
    return results


def test_removes_lines_within_one_edit_but_not_two(spark):
    original = "the quick brown fox jumps over the lazy dog"
    texts = [
        f"{original}\nshort one",
        "the quick red fox jumps over the lazy dog\n\nshort two\n  short\tone ",
        "quick brown fox jumps over the lazy dog\nthe quick brown fox jumps over the lazy dog today",
        "a quick brown fox jumps over the lazy cat\nShort one",
    ]
    result = drop_repeated_lines(documents(spark, texts))
    assert rows(result) == [
        (0, texts[0], 2, 0),
        (1, "\nshort two", 4, 2),
        (2, "", 2, 2),
        (3, texts[3], 2, 0),
    ]
    assert "Python" not in plan(result)
    assert plan(result.filter("text != ''")).count("split(") == 1


def test_short_lines_and_unspaced_scripts_are_matched_by_default(spark):
    # The sentences and their edits are synthetic test data.
    cases = [
        ("posted by Ann last Monday", 0),
        ("posted by Bob last Monday", 1),
        ("posted by Ann late last Monday", 1),
        ("the ferry leaves the harbour at noon", 0),
        ("the ferry leaves the island at noon", 1),
        ("only four words here", 0),
        ("only four words there", 0),
        ("本文由编辑部于星期一发布。", 0),
        ("本文由编辑部于星期五发布。", 1),
        ("本文由编辑部星期一发布。", 1),
        ("本文由读者们于星期一发布。", 0),
        ("この記事は 12 人がよみました", 0),
        ("この記事は345人がよみました", 1),
        ("บทความนี้เผยแพร่วันที่๑", 0),
        ("บทความนี้เผยแพร่วันที่๒", 1),
        ("今天天气好", 0),
        ("今天天气差", 0),
    ]
    result = drop_repeated_lines(documents(spark, (line for line, _ in cases)))
    assert rows(result, "doc_id", "n_removed") == [
        (doc_id, n_removed) for doc_id, (_, n_removed) in enumerate(cases)
    ]


@pytest.mark.parametrize(
    ("unit", "glue", "units_of"),
    [("word", " ", words), ("character", "", lambda line: " ".join(words(line)))],
)
def test_matches_brute_force_with_many_near_duplicates(spark, unit, glue, units_of):
    rng = random.Random(4)
    originals = [rng.choices("aé🙂", k=rng.randint(1, 12)) for _ in range(60)]
    lines = [
        glue.join(
            apply_random_edits(rng, rng.choice(originals), rng.randint(0, 3), "aé🙂")
        )
        for _ in range(360)
    ]
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    result = drop_repeated_lines(
        documents(spark, texts).repartition(5), unit, min_length=4
    )
    assert rows(result, "doc_id", "text") == brute_force_dedup(texts, units_of, 4)


def test_keeps_only_first_occurrence_of_boilerplate_line(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "concat('own ', id, '\\nposted by visitor ', id, ' in the news section today') AS text",
    )
    summary_df = (
        drop_repeated_lines(docs_df).groupBy("n_removed").agg({"doc_id": "max"})
    )
    assert rows(summary_df) == [(0, 0), (1, 19_999)]


def test_handles_edge_case_rows(spark):
    long_line = prose(random.Random(5), 60_000)
    many_lines = "\n".join(f"line {n}" for n in range(30_000))
    cases = [
        (None, "first", "first", 1, 0),
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        (3, " \n\n", " \n\n", 3, 0),
        (4, "first\nagain\nagain", "again", 3, 2),
        (4, "first\nagain\nagain", "again", 3, 2),
        (5, "one text", "one text", 1, 0),
        (5, "other text\nagain", "other text", 2, 1),
        (6, " ".join(long_line), " ".join(long_line), 1, 0),
        (7, " ".join(long_line[:40_000] + long_line[40_001:]), "", 1, 1),
        (8, f"{many_lines}\nagain", many_lines, 30_001, 1),
    ]
    docs_df = table(spark, "doc_id long, text string", (case[:2] for case in cases))
    result = drop_repeated_lines(add_conflicting_columns(docs_df, "n_lines")).toArrow()
    expected = [(doc_id, *outputs) for doc_id, _, *outputs in cases[1:] + cases[:1]]
    assert rows(result, "doc_id", "text", "n_lines", "n_removed") == expected
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
