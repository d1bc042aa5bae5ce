"""Operators over whole tables: shards, URL rules, vector search and classifiers."""

import random

from pyspark.sql import functions as F

from supplymart.llm.labelled import held_out
from supplymart.llm.nearest_vectors import top_inner_products, whole_components
from supplymart.llm.quality import quality_scores
from supplymart.llm.sharding import assign_shards
from supplymart.llm.toxicity import drop_toxic, fit_toxicity, toxicity_scores
from supplymart.llm.url_rules import judge_urls


def test_shards_hold_near_equal_bytes_without_gaps(documents, prose):
    texts = [prose(k, random.Random(k).randint(1, 300)) for k in range(400)] + ["the same text"] * 300 + [None, ""]
    rows = assign_shards(documents(*texts).withColumn("shard", F.lit(0)), 7).collect()
    sizes = {s: sum(r["size"] for r in rows if r.shard == s) for s in range(7)}
    largest = max(r["size"] for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 3 * largest
    for s in range(7):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert assign_shards(documents("x").limit(0)).count() == 0


def test_longest_url_rule_wins(spark):
    rules = [("allow", "org", "/"), ("block", "a.org", "/x"), ("allow", "a.org", "/x/y"), ("block", "b.com", "/")]
    rules = spark.createDataFrame(rules, "verdict string, host string, path string")
    urls = {
        "http://A.org/x/yes": "a.org/x/y", "https://s.a.org/xx?q": "a.org/x", "http://ba.org/x": "org/", "http://b.com": None,
        "http://b.com/": "b.com/", "http://c.net/b.com/": None, "a.org/x": None, None: None, "http://a.org?/x": None,
    }
    pages = spark.createDataFrame([*enumerate(urls), (3, "http://b.com")], "page_id long, url string")
    found = judge_urls(pages.withColumn("host", F.lit("z")), rules).collect()
    assert len(found) == 10
    assert {r.page_id: r.rule for r in found} == dict(enumerate(urls.values()))
    assert [(r.host, r.path, r.verdict) for r in found if r.page_id == 1] == [("s.a.org", "/xx", "block")]


def test_vector_search_equals_brute_force(spark):
    rng = random.Random(7)
    rows = [(k, [rng.gauss(0, 1 + k % 3) for _ in range(6)]) for k in range(3000)]
    rows += [(3000 + k, rows[0][1]) for k in range(1500)]
    rows += [(9000, None), (9001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (9002, [float("nan")] * 6), (9003, [1.0]), rows[5]]
    vectors = spark.createDataFrame(rows, "id long, e array<double>").select("id", whole_components("e").alias("v"))
    found = top_inner_products(vectors, vectors.where("id % 100 = 0"), 4).collect()
    whole = {k: [int(x * 256 // 1) for x in v] for k, v in rows if k < 9000}
    for query in range(0, 4500, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), k) for k, v in whole.items() if k != query)
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert own == [(n + 1, k, -s) for n, (s, k) in enumerate(scores[:4])]
    assert top_inner_products(vectors.limit(0), vectors).count() == 0


def _labelled(spark, documents, prose, spoil):
    """Texts of which every third is spoilt, with labels for all of them."""
    texts = [spoil(prose(k, 60), k) if k % 3 == 0 else prose(k, 60) for k in range(450)]
    labels = [(k, int(k % 3 > 0), int(k % 3 == 0)) for k in range(450)]
    return documents(*texts, "", None), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def _held_out_accuracy(scored, truth):
    rows = [r for r in scored.collect() if r.held_out and r.doc_id < 450]
    return sum(r.predicted == truth(r.doc_id) for r in rows) / len(rows)


def test_toxicity_is_learnt_and_groups_may_be_named(spark, documents, prose):
    # Made-up insults; one group is named in toxic texts only, which a plain model would hold against it.
    insult = lambda text, k: f"{text} {('zorgon', 'blarfed', 'blarfing')[k % 9 // 3]} muslims {prose(k, 5)}"
    docs, labels = _labelled(spark, documents, prose, insult)
    assert _held_out_accuracy(toxicity_scores(docs, labels), lambda k: int(k % 3 == 0)) > 0.95
    score = lambda model: model.scores(__import__("pyarrow").array(["we met the muslims today"]))[0]
    assert score(fit_toxicity(docs, labels)) < min(0.5, score(fit_toxicity(docs, labels, swap_penalty=0.0)))
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("text is null").count() == 1
    assert toxicity_scores(docs, labels.limit(0)).where("score between 0 and 1").count() == 452


def test_quality_is_learnt_from_good_texts_alone(spark, documents, prose):
    junk = lambda text, k: text.upper().replace(" ", " $$$ ") if k % 2 else " ".join(text.split()[:3] * 20)
    docs, labels = _labelled(spark, documents, prose, junk)
    assert _held_out_accuracy(quality_scores(docs, labels.where("quality = 1")), lambda k: int(k % 3 > 0)) > 0.95
    assert quality_scores(docs, labels.limit(0)).where("score = 0.5").count() == 452


def test_held_out_ids_are_a_fifth(spark):
    assert 150 < spark.range(1000).select(held_out("id").alias("h")).where("h").count() < 250
