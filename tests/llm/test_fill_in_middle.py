"""Fill-in-the-middle texts against a plain version that works on whole texts."""

import hashlib
import re

from supplymart.llm.fill_in_middle import PIECE_UNITS, fill_in_middle, output_pieces


def _plain_version(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, n)))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_equals_the_plain_version(spark, documents, prose):
    texts = [prose(k, 5 * k + 1) for k in range(60)]
    texts += ["", None, "a", "é日本 x", "has <S> in it", "<P", "<<S", "ends <", "1" * (3 * PIECE_UNITS), prose(1, 4 * PIECE_UNITS)]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3]), (3, texts[3]), (3, "other text, same id")]
    docs = documents(*rows).selectExpr("*", "1 as text_key", "'x' as form", "2 as place")
    found = fill_in_middle(docs).collect()
    expected = []
    for doc_id, text in rows:
        n, form, prefix, middle, output = _plain_version(doc_id, text)
        expected.append((doc_id, form, n, prefix, middle, _sha(output), _sha(text or "")))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_pieces_stand_in_output_order(documents, prose):
    text = prose(2, 3 * PIECE_UNITS)
    rows = output_pieces(documents(*[text] * 12)).collect()
    outputs = {}
    for r in rows:
        outputs[r.doc_id] = outputs.get(r.doc_id, "") + r.piece.decode()
    assert outputs == {k: _plain_version(k, text)[4] for k in range(12)}


def test_an_empty_table(documents):
    assert fill_in_middle(documents("x").limit(0)).count() == 0
