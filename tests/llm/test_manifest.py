"""The manifest against a plain version that holds the whole tree."""

import zlib
from hashlib import sha256

import pytest

from supplymart.llm import manifest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, tree string, leaf string, block int"


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, source, lang, n_chars, text):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def _tree(nodes):
    """Root, and for each leaf the runs on its way up with its place in each."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at, strict=True):
            path.append((nodes[k - k % 16 : k - k % 16 + 16], k % 16))
        at = [k // 16 for k in at]
        nodes = [_h(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def _plain_version(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r[0], _leaf(r[0], r[3], r[2], r[4], r[1]), r) for r in rows if r[3] == s) for s in sources}
    trees = {s: _tree([leaf for _, leaf, _ in own[s]]) for s in sources}
    root, tops = _tree([trees[s][0] for s in sources])
    out = []
    for s, top in zip(sources, tops, strict=True):
        for (doc_id, leaf, r), path in zip(own[s], trees[s][1], strict=True):
            text = r[1]
            if text is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node, proof = _leaf(doc_id, s, r[2], r[4], text), ""
            for run, k in path + top:
                proof += "".join(run[:k] + run[k + 1 :])
                node = _h(*run[:k], node, *run[k + 1 :])
            out.append((doc_id, leaf, trees[s][0], root, _h(proof), node, node == root))
    return out


@pytest.mark.parametrize("sizes", [[1], [1, 16], [17, 300, 2], [5000, 1, 40, *[1] * 20]])
def test_equals_the_plain_version(spark, tmp_path, sizes):
    rows, n = [], 0
    for k, size in enumerate(sizes):
        source = None if k == 1 else f"{'é' if k == 2 else 's'}{k}"
        for _ in range(size):
            n += 1
            rows.append((n * 7 % 100_003, None if n % 11 == 0 else f"Text É {n}" * (n % 4), "en" if n % 3 else None, source, n))
    rows.append(rows[0])  # a repeated row is a leaf of its own
    docs = spark.createDataFrame([(*r, "t", "l", 1) for r in rows], DOCUMENT)
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    found = manifest.check_documents(spark, str(tmp_path))
    columns = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.select(columns).collect())) == sorted(_plain_version(rows))


def test_unchanged_documents_fit_and_an_empty_table_has_none(documents):
    docs = documents("A", None, "", "b")
    assert all(r.verified for r in manifest.document_proofs(docs).collect())
    assert manifest.document_proofs(docs.limit(0)).count() == 0
