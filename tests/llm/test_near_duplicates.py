import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from supplymart.llm.components import connected_components
from supplymart.llm.near_duplicates import (
    aligned_similarity,
    drop_near_duplicates,
    labelled_shingles,
    near_duplicates,
)
from supplymart.llm.words import word_hashes


def _edited(text: str, *places: int) -> str:
    words = text.split()
    for k in places:
        words[k] = f"changed{k}"
    return " ".join(words)


def test_groups_follow_brute_force_similarity(documents, prose):
    texts = [prose(k, 120) for k in range(12)]
    texts += [_edited(texts[k], 10 * k) for k in range(6)]
    texts += [_edited(texts[0], 5, 40, 70, 100), texts[3], texts[3].upper()]
    found = {r.doc_id: r.group_id for r in near_duplicates(documents(*texts)).collect()}

    def shingles(text):
        w = text.lower().split()
        return {tuple(w[k : k + 5]) for k in range(len(w) - 4)}

    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            x, y = shingles(texts[a]), shingles(texts[b])
            if len(x & y) >= 0.8 * len(x | y):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert found == dict(enumerate(group))


def test_a_chain_of_links_is_one_group_and_order_matters(documents, prose):
    steps = [prose(1, 200)]
    for k in range(8):
        steps.append(_edited(steps[-1], 20 * k + 3, 20 * k + 13))
    first, second = steps[0].split()[:100], steps[0].split()[100:]
    found = near_duplicates(documents(*steps, " ".join(second + first))).collect()
    assert {r.group_id for r in found if r.doc_id <= 8} == {0}
    assert [r.group_id for r in found if r.doc_id == 9] == [9]


def _brute_force_groups(texts):
    """Smallest member of each text's group, over all pairs of texts with five or more words."""
    shingles = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (t.lower().split() for t in texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(shingles[a] & shingles[b])
            if group[a] != group[b] and shared >= 0.8 * (len(shingles[a]) + len(shingles[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_large_groups_of_edited_and_drifting_copies_stay_whole(documents, prose):
    rng, base = random.Random(2), prose(7, 110)
    copies = [_edited(base, *rng.sample(range(5, 105), rng.randint(1, 4))) for _ in range(300)]
    drifting = [prose(8, 150)]
    while len(drifting) < 300:  # each text is an edit of an earlier one, ever further from the first
        words = rng.choice(drifting[-40:]).split()
        for _ in range(3):
            words[rng.randrange(150)] = f"new{rng.random()}"
        drifting.append(" ".join(words))
    texts = list(dict.fromkeys([base, *copies, *drifting]))
    expected = _brute_force_groups(texts)
    found = {r.doc_id: r.group_id for r in near_duplicates(documents(*texts)).collect()}
    joined = len(texts) - len(set(expected))
    assert joined > 400 and len(texts) - len(set(found.values())) >= 0.98 * joined
    assert all(expected[g] == expected[k] for k, g in found.items())  # and no two groups are mixed up


def test_short_texts_with_one_word_more_are_found(documents):
    words = "a b c d e f g h i j k".split()
    texts = [" ".join(words[:n]) for n in (8, 9, 10)] + [" ".join(words[-8:]), " ".join(words[-9:])]
    found = {r.doc_id: r.group_id for r in near_duplicates(documents(*texts)).collect()}
    assert found == dict(enumerate(_brute_force_groups(texts)))


def test_odd_rows(spark, documents):
    docs = documents((4, None), (3, None), (2, ""), (1, ""), (None, "one two"), (7, "one two"), (7, "one two"))
    docs = docs.withColumn("node", F.lit("x")).withColumn("group_id", F.lit(5)).withColumn("key", F.lit(None))
    found = sorted(((r.doc_id, r.group_id) for r in near_duplicates(docs).collect()), key=str)
    assert found == sorted([(4, 4), (3, 3), (2, 1), (1, 1), (None, 7), (7, 7), (7, 7)], key=str)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 7]
    assert drop_near_duplicates(docs.limit(0)).count() == near_duplicates(docs.limit(0)).count() == 0


def test_alignment_equals_longest_common_subsequence(prose):
    def lcs(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0] + [max(row[j + 1], 0) if x != y else row[j] + 1 for j, y in enumerate(b)]
            for j in range(len(b)):
                row[j + 1] = max(row[j + 1], row[j])
        return row[-1]

    base = prose(5, 90)
    for text in (base, _edited(base, 40), base + " " + prose(6, 9), prose(6, 7) + " " + base):
        words, bounds = word_hashes(pa.array([base, text]))
        a, b = (labelled_shingles(words[bounds[k] : bounds[k + 1]]) for k in (0, 1))
        exact = lcs(a.tolist(), b.tolist())
        assert np.isclose(aligned_similarity(a, b), exact / (len(a) + len(b) - exact))


def test_components_of_paths_stars_and_rings(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(200, 201), (201, 202), (202, 200)]
    edges += [(5, 5), (None, 3), (200, 201)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)} | {k: 200 for k in (200, 201, 202)}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)
