"""Fill-in-the-middle forms against a plain cut of the whole text."""

import re

from tests.llm.rows import ODD_TEXTS, documents
from tillroll.llm.fill_in_middle import FramedText, _draws, fill_in_middle, read_frames, restored, with_digests

UNITS = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def expected(doc_id, text):
    units = UNITS.findall(text)
    one, two, cut, order = _draws(doc_id, 1)
    if not text or re.search("<[PSM]>", text) or cut % 100 >= 90:
        return "plain", None, None, text
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if order % 100 < 20:
        return "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms(spark):
    texts = [*ODD_TEXTS, "has <P> inside", "<M>", "<S", "letters" * 30_000, "é🙂 x" * 40_000,
             *(f"Text number {i}: naïve café, 3 × 4\r\n" * (i % 7) for i in range(60))]
    rows = {r.doc_id: r for r in fill_in_middle(documents(spark, texts)).collect()}
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        row, text = rows[i], text or ""
        assert row.n_units == len(UNITS.findall(text))
        assert (row.form, row.prefix_chars, row.middle_chars, b"".join(read_frames(row.output)).decode()) == expected(i, text)
        assert restored(row.output, row.form).decode() == text


def test_digests_and_rows_without_id(spark):
    rows = documents(spark, ["some text to cut"] * 2).selectExpr("if(doc_id = 0, null, doc_id) doc_id", "text", "1 AS output")
    found = with_digests(fill_in_middle(rows)).collect()
    assert len(found) == 2 and len({r.restored_sha256 for r in found}) == 1
    assert with_digests(fill_in_middle(documents(spark, []))).count() == 0


def test_cuts_in_small_frames():
    text = "One word, zwei Wörter; 三つの言葉 and averyverylongword🙂!" * 3
    units = UNITS.findall(text)
    framed = FramedText.of(text.encode(), size=5)
    assert (framed.n_units, framed.n_chars) == (len(units), len(text))
    for unit in range(len(units) + 1):
        place = framed.cut(unit)
        assert place[2] == len("".join(units[:unit]))
        assert b"".join(read_frames(b"".join(framed.between((0, 0, 0), place)))).decode() == "".join(units[:unit])
