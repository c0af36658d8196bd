import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as model_format

from stablemate.llm import queries, word_memo
from stablemate.llm.arrays import iter_slices
from stablemate.llm.piece_transducer import compile_model
from stablemate.llm.sentence_pieces import decode_pieces, encode_pieces
from stablemate.llm.tokenizer_files import PIECE_MODEL, resolve_tokenizer_path
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.plans import configured, plan

TEXTS = st.lists(
    st.text(max_size=40) | st.text("abet ▁\n\r.-=é梦🙂", max_size=60), max_size=5
)
# Characters that normalisation composes, expands, deletes or maps to spaces, plus some out-of-vocabulary ones.
NORMALISATION_SENSITIVE_CHARS = (
    "aeAE ▁\t\0\x01\u0301\u0308\u0323\u00a8\u3000\u200b\u1100\u1161\u11a8ｶﾞﬁ㍿ﷺΩ𝔘𓀀"
)
UNNORMALISED_TEXTS = st.lists(
    st.text(max_size=30) | st.text(NORMALISATION_SENSITIVE_CHARS, max_size=30),
    max_size=5,
)


@pytest.fixture(scope="module")
def transducer():
    return compile_model(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )


def write_modified_model(output_dir, modify_model):
    model = model_format.ModelProto.FromString(
        resolve_tokenizer_path(PIECE_MODEL).read_bytes()
    )
    modify_model(model)
    (output_dir / "altered.model").write_bytes(model.SerializeToString())
    return output_dir / "altered.model"


def make_unigram(model):
    """Convert the model in place to a unigram model that keeps the same pieces and collapses extra whitespace.

    Scores are synthetic multiples of 1/64, so they sum without floating-point rounding.
    """
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.normalizer_spec.remove_extra_whitespaces = True
    rng = random.Random(1)
    for piece in model.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -rng.randint(64, 1024) / 64


def add_character_map(model, rule_name):
    serialized_proto = sentencepiece.SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_model_proto()
    character_map = model_format.ModelProto.FromString(
        serialized_proto
    ).normalizer_spec.precompiled_charsmap
    model.normalizer_spec.precompiled_charsmap = character_map


def drop_byte_pieces(model):
    model.trainer_spec.byte_fallback = False
    byte_piece_ids = [
        piece_id
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == piece.BYTE
    ]
    del model.pieces[byte_piece_ids[0] : byte_piece_ids[-1] + 1]


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    path = write_modified_model(tmp_path_factory.mktemp("model"), make_unigram)
    return compile_model(path), sentencepiece.SentencePieceProcessor(
        model_file=str(path)
    )


@pytest.fixture(
    scope="module",
    params=[
        "nmt_nfkc unigram unknown",
        "nfkc unigram bytes",
        "nmt_nfkc_cf bpe bytes",
        "nfkc bpe unknown",
    ],
)
def normalising(request, tmp_path_factory):
    """Models with one of the standard character maps, of either type, with or without byte fallback."""
    rule_name, model_type, fallback = request.param.split()

    def modify_model(model):
        add_character_map(model, rule_name)
        if model_type == "unigram":
            make_unigram(model)
        if fallback == "unknown":
            drop_byte_pieces(model)

    path = write_modified_model(tmp_path_factory.mktemp("model"), modify_model)
    return compile_model(path), sentencepiece.SentencePieceProcessor(
        model_file=str(path)
    )


def encode(transducer, texts):
    words, word_counts = transducer.normalise(pa.array(texts, pa.string()))
    paths = transducer.shortest_paths(words)
    return [
        paths[text_slice].flatten().to_pylist()
        for text_slice in iter_slices(word_counts)
    ]


@given(TEXTS)
@settings(deadline=None, max_examples=400)
def test_bpe_encoding_matches_sentencepiece(transducer, library, texts):
    assert encode(transducer, texts) == [library.encode(text) for text in texts]


@given(TEXTS)
@settings(deadline=None, max_examples=400)
def test_unigram_encoding_matches_sentencepiece(unigram, texts):
    transducer, library = unigram
    assert encode(transducer, texts) == [library.encode(text) for text in texts]


@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from([0, 1, 35, 259, 28_705]),
        max_size=8,
    )
)
@settings(deadline=None, max_examples=600)
def test_decoding_arbitrary_ids_matches_sentencepiece(
    transducer, library, unigram, ids
):
    for decoder, reference in ((transducer, library), unigram):
        assert decoder.invert(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
            reference.decode(ids)
        ]


@given(UNNORMALISED_TEXTS)
@settings(deadline=None, max_examples=400)
def test_character_maps_and_unknown_pieces_match_sentencepiece(normalising, texts):
    transducer, library = normalising
    expected_ids = [library.encode(text) for text in texts]
    assert encode(transducer, texts) == expected_ids
    assert transducer.invert(
        pa.array(expected_ids, pa.list_(pa.int32()))
    ).to_pylist() == [*map(library.decode, expected_ids)]


def test_character_map_handles_edge_case_rows(spark, normalising):
    transducer, library = normalising
    texts = [
        None,
        "",
        "\x01",
        "cafe",
        "\u0301",
        "ﬁｶﾞ e\u0323\u0302 " * 5_000,
        "𓀀" * 3_000,
        None,
    ]
    docs_df = table(spark, "doc_id long, text string", enumerate(texts)).coalesce(1)
    expected = [None if text is None else library.encode(text) for text in texts]
    assert rows(encode_pieces(docs_df, transducer), "doc_id", "piece_ids") == list(
        enumerate(expected)
    )


def test_edge_case_rows_round_trip(spark, transducer, library):
    long_text = " ".join(prose(random.Random(2), 60_000))
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "no id"),
        (5, "twice"),
        (5, "twice"),
        (6, long_text),
        (7, "a" * 9_000),
    ]
    edge_cases += [(8, "<s> \0 𝔘 \r\n" + " " * 40)]
    docs_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", edge_cases), "piece_ids", "decoded"
    )
    result = decode_pieces(encode_pieces(docs_df, transducer), transducer).toArrow()

    assert result.num_rows == len(edge_cases)
    assert_conflicting_columns_preserved(result)
    for row in result.to_pylist():
        assert row["piece_ids"] == (
            None if row["text"] is None else library.encode(row["text"])
        )
        assert row["n_pieces"] == len(row["piece_ids"] or [])
        assert row["decoded"] == row["text"]


def test_invalid_ids_decode_to_null(spark, transducer):
    piece_ids_df = table(
        spark,
        "n int, piece_ids array<int>",
        enumerate([None, [], [272, None], [32_000], [-1], [272]]),
    )
    decoded = rows(decode_pieces(piece_ids_df, transducer), "n", "decoded")
    assert [text for _, text in decoded] == [None, "", None, None, None, "the"]


def test_word_cache_eviction_does_not_change_encoding(
    spark, transducer, library, monkeypatch
):
    monkeypatch.setattr(word_memo, "REMEMBERED_BYTES", 600)
    rng = random.Random(3)
    vocabulary = prose(rng, 300)
    docs_df = documents(
        spark, (" ".join(rng.choices(vocabulary, k=20)) for _ in range(100))
    ).coalesce(1)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        for text, ids in rows(encode_pieces(docs_df, transducer), "text", "piece_ids"):
            assert ids == library.encode(text)


def test_empty_input_returns_no_rows(spark, transducer):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), transducer), transducer
        ).collect()
        == []
    )


def test_rejects_model_with_denormalisation_map(tmp_path):
    path = write_modified_model(
        tmp_path,
        lambda model: setattr(model.denormalizer_spec, "precompiled_charsmap", b"map"),
    )
    with pytest.raises(ValueError, match="character map"):
        compile_model(path)


def test_encodes_sample_corpus_in_single_pass(spark, sample_dir, library):
    result = queries.piece_encodings(spark, sample_dir)
    assert "Exchange" not in plan(result) and plan(result).count("encode(text") == 1
    texts = rows(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert rows(result, "doc_id", "piece_ids", "round_trip") == [
        (doc_id, library.encode(text), True) for doc_id, text in texts
    ]
