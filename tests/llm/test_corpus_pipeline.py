import random

import pytest
import sentencepiece

import corpus_pipeline
from stablemate.llm.frames import checkpoint_step
from stablemate.llm.tokenizer_files import PIECE_MODEL, resolve_tokenizer_path
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    prose,
    table,
    add_conflicting_columns,
    words,
)
from tests.support.compare import rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, SPAM = range(100), range(100, 140)
EXACT_COPY, NEAR_COPY, WITH_NOTICE = 200, 201, 202
BOILERPLATE_TEXT = "this notice stands under more than one of these documents"


def make_documents_df(spark, texts):
    return table(
        spark,
        DOCUMENT_SCHEMA,
        (
            (doc_id, text, "en", f"s{(doc_id or 0) % 3}", len(text))
            for doc_id, text in texts
        ),
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a synthetic corpus with spam, duplicates and a boilerplate line. Return its folder and texts by ID."""
    rng = random.Random(1)
    folder = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: " ".join(prose(rng, rng.randint(150, 300)))
        for doc_id in (*CLEAN, WITH_NOTICE)
    }
    texts |= {doc_id: "$$$ ".join(prose(rng, 200)).upper() for doc_id in SPAM}
    texts |= {EXACT_COPY: texts[1], NEAR_COPY: f"new start {texts[2]} new end"}
    texts |= {
        doc_id: f"{texts[doc_id]}\n{BOILERPLATE_TEXT}" for doc_id in (3, WITH_NOTICE)
    }
    make_documents_df(spark, texts.items()).write.parquet(f"{folder}/documents.parquet")
    labels_df = table(
        spark,
        "doc_id long, quality int",
        ((doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN, *SPAM)),
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder), texts


def test_each_stage_processes_previous_stage_output(spark, corpus):
    folder, texts = corpus
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(checkpoint_step(stage(spark, stage_dfs[-1], folder)))
    input_df, filtered_df, line_deduped_df, doc_deduped_df, mixed_df, encoded_df = (
        stage_dfs
    )

    for df in (filtered_df, line_deduped_df, doc_deduped_df, mixed_df):
        assert (
            df.dtypes == input_df.dtypes
            and df.filter("n_chars != length(text)").isEmpty()
        )
    expected = {doc_id: text for doc_id, text in texts.items() if doc_id not in SPAM}
    assert dict(rows(filtered_df, "doc_id", "text")) == expected
    del expected[EXACT_COPY]
    expected[WITH_NOTICE] = texts[WITH_NOTICE].removesuffix(f"\n{BOILERPLATE_TEXT}")
    assert dict(rows(line_deduped_df, "doc_id", "text")) == expected
    del expected[NEAR_COPY]
    assert dict(rows(doc_deduped_df, "doc_id", "text")) == expected

    mixed_rows = rows(mixed_df, "doc_id", "text")
    word_count = sum(len(words(text)) for text in expected.values())
    assert sum(len(words(text)) for _, text in mixed_rows) == pytest.approx(
        1.5 * word_count, abs=128
    )
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )
    assert rows(encoded_df, "doc_id", "piece_ids") == sorted(
        (doc_id, tokenizer.encode(text)) for doc_id, text in mixed_rows
    )
    assert rows(corpus_pipeline.run(spark, folder)) == rows(encoded_df)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_good_documents, [1, 2, 3, 3, 4, None]),
        (corpus_pipeline.remove_repeated_lines, [1, 2, 3, 3, 4, None]),
        (corpus_pipeline.keep_one_per_group, [1, 2, 3, 4, None]),
        (corpus_pipeline.mix_sources, [3, 3, 3, 3, 4, 4, None, None]),
        (corpus_pipeline.encode_documents, [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, stage, kept
):
    table(spark, "doc_id long, quality int", [(None, 1), (3, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    long_text = " ".join(prose(random.Random(2), 50_000))
    edge_cases = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        *[(3, "twice over", "en", None, None)] * 2,
    ]
    edge_cases += [
        (4, long_text, None, "b", len(long_text)),
        (None, "no id", "en", "a", 5),
    ]
    docs_df = add_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, edge_cases),
        "score",
        "n_removed",
        "component_id",
        "size",
        "copy",
    )

    result = stage(spark, docs_df, str(tmp_path)).toArrow()
    assert [doc_id for (doc_id,) in rows(result, "doc_id")] == kept
    if stage is not corpus_pipeline.encode_documents:
        assert result.column_names == docs_df.columns and set(
            result["score"].to_pylist()
        ) == {"own score"}
        assert_conflicting_columns_preserved(result)
    assert (
        stage(spark, table(spark, DOCUMENT_SCHEMA, []), str(tmp_path)).collect() == []
    )
