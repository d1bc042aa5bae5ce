import corpus_pipeline
from supplymart.llm.byte_pairs import decoded_bytes, default_ranks


def test_the_last_stage_keeps_the_token_ids(spark, documents):
    texts = ["", "Some words, and 22 more.", "日本語 é", "a" * 500]
    found = corpus_pipeline.encoded(spark, documents(*texts), "")
    rows = found.withColumn("bytes", decoded_bytes(default_ranks())("token_ids")).collect()
    assert {r.doc_id: bytes(r.bytes).decode() for r in rows} == dict(enumerate(texts))
    assert all(len(r.token_ids) == 4 * r.n_tokens for r in rows)
