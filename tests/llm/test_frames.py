import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pedalcast.llm import queries
from pedalcast.llm.exact_dedup import mark_exact_copies
from pedalcast.llm.frames import repartition_if_small
from pedalcast.llm.line_dedup import delete_repeated_lines
from pedalcast.llm.near_dedup import group_near_copies
from pedalcast.llm.substring_dedup import remove_repeated_substrings
from pedalcast.session import ARROW_BATCH_BYTES, ARROW_BATCH_BYTES_KEY


def test_read_table_limits_arrow_batch_size_unless_already_configured(
    spark, tiny_tables
):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    default_session = spark.newSession()
    configured_session = spark.newSession()
    default_session.conf.unset(ARROW_BATCH_BYTES_KEY)
    texts_df = repartition_if_small(
        default_session.range(100, 300).select(
            F.repeat(F.col("id").cast("string"), 200_000)
        )
    )
    assert default_session.conf.get(ARROW_BATCH_BYTES_KEY, None) is None
    queries.read_table(default_session, tiny_tables.folder)
    assert (
        max(texts_df.mapInArrow(get_batch_sizes, "size long").collect()).size
        < 2 * ARROW_BATCH_BYTES
    )
    configured_session.conf.set(ARROW_BATCH_BYTES_KEY, "64m")
    assert (
        queries.read_table(
            configured_session, tiny_tables.folder
        ).sparkSession.conf.get(ARROW_BATCH_BYTES_KEY)
        == "64m"
    )


def test_repartitions_only_small_inputs_without_triggering_a_job(spark):
    failing_df = (
        spark.range(9)
        .select(F.raise_error("ran early").cast("string").alias("text"))
        .distinct()
    )
    large_df = spark.range(10**12)
    assert (
        repartition_if_small(failing_df) is not failing_df
        and repartition_if_small(large_df) is large_df
    )


@pytest.mark.parametrize(
    "operator",
    [
        mark_exact_copies,
        delete_repeated_lines,
        group_near_copies,
        queries.encode_documents,
        lambda df: remove_repeated_substrings(df, 5),
    ],
)
def test_non_integer_doc_id_fails_fast(spark, operator):
    with pytest.raises(TypeError, match="doc_id must be an integer"):
        operator(spark.sql("SELECT 'urn:a' AS doc_id, 'Some text.' AS text"))
