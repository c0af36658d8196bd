import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from stablemate.llm.arrays import iter_slices
from stablemate.llm.frames import ARROW_BATCH_BYTES, limit_arrow_batch_size
from stablemate.llm.words import count_words, shingle_sets
from tests.llm.support import documents, shingles, words

TEXTS = st.lists(
    st.none()
    | st.text("aAbéÉ\0\u00a0 \t\n\x0b\x1f", max_size=60)
    | st.text(max_size=30),
    max_size=6,
)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, max_examples=300)
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    hashes, sizes = shingle_sets(pa.array(["skipped", *texts], pa.string())[1:], width)
    hashed_sets = [
        set(hashes[text_slice].tolist()) for text_slice in iter_slices(sizes)
    ]
    exact_sets = [shingles(text, width) for text in texts]
    assert [[len(a & b) for a in hashed_sets] for b in hashed_sets] == [
        [len(a & b) for a in exact_sets] for b in exact_sets
    ]


def test_count_words_splits_on_ascii_whitespace_only(spark):
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "a\u00a0b\x1fc\u2003d\x85e",
        " a\x0bb\x0cc\rd ",
    ]
    counts = (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(count_words(col("text")))
        .collect()
    )
    assert (
        [count for (count,) in counts]
        == [len(words(text)) for text in texts]
        == [0, 0, 0, 1, 4]
    )


def test_arrow_udf_batch_size_is_bounded(spark):
    limit_arrow_batch_size()

    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    texts_df = spark.range(0, 300, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    assert (
        texts_df.select(F.max(batch_bytes("text"))).first()[0] < 1.1 * ARROW_BATCH_BYTES
    )
