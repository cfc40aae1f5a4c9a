import pyarrow as pa

from kerbside.llm.batches import BATCH_BYTES, BATCH_BYTES_SETTING, map_batches

TEXT_BYTES, TEXTS = 100_000, 100


def collect_batch_lengths(session):
    texts = session.range(TEXTS, numPartitions=1).selectExpr(
        f"rpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )
    lengths = map_batches(
        texts,
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n bigint",
    )
    return [row.n for row in lengths.collect()]


def test_limits_arrow_batch_size_for_long_texts(spark):
    lengths = collect_batch_lengths(spark.newSession())
    assert sum(lengths) == TEXTS
    assert max(lengths) * TEXT_BYTES <= BATCH_BYTES + TEXT_BYTES


def test_respects_session_batch_size_setting(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    assert collect_batch_lengths(session) == [TEXTS]
