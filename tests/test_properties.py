"""Property tests: item totals equal a plain-Python reading of the same bytes."""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.lines import HEADER, line_table
from tillroll.plans import item_totals as it
from tillroll.sources.landing import data_lines

CODES = ["85123A", "71053", "84406B", "84029G"]
AMOUNTS = ["2.5", " 3 ", "-1e1", "0", "1.25e1", "nan", ".5", "7."]

# Made-up field values, including bytes outside ASCII, quotes and near-miss codes.
_filler = st.binary(min_size=0, max_size=6).map(lambda b: bytes(x for x in b if x not in (10, 13, 44)))
_code = st.sampled_from(CODES + ["85123a", "071053", " 71053", "X1"])


@st.composite
def landing_line(draw):
    code = draw(_code)
    amount = draw(st.sampled_from(AMOUNTS))
    fields = [draw(_filler), code.encode(), draw(_filler), b"1", b"d", amount.encode()]
    fields += [draw(_filler) for _ in range(draw(st.integers(0, 3)))]
    if code not in CODES and draw(st.booleans()):
        fields[5] = b"n/a"          # bad amounts are harmless on lines that are not kept
    line = b",".join(fields)
    return line + (b"\r" if draw(st.booleans()) else b"")


def expected_totals(files):
    totals = defaultdict(float)
    for lines in files.values():
        for raw in lines[1:]:
            raw = raw[:-1] if raw.endswith(b"\r") else raw
            if not raw:
                continue
            f = raw.decode("latin-1").split(",")
            if f[1] in CODES:
                totals[f[1]] += float(f[5])
    return dict(totals)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(landing_line(), min_size=0, max_size=8), min_size=1, max_size=3),
       st.integers(1, 5))
def test_totals_match_plain_reading(spark, files_lines, partitions):
    files = {f"f{i}.csv": [HEADER.encode()] + lines for i, lines in enumerate(files_lines)}
    lines = data_lines(line_table(spark, files)).repartition(partitions)
    got = {r.item_code: r.total_amount for r in it.item_totals_frame(lines).collect()}
    want = expected_totals(files)
    assert set(got) == set(want)
    for k, v in want.items():
        assert (math.isnan(v) and math.isnan(got[k])) or math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9)


# Made-up text fields: letters, spaces, commas, quotes and Latin-1 letters.
_text = st.text(alphabet=st.sampled_from(list("ab Z,\"'é£0")), min_size=0, max_size=8)
