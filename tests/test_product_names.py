"""Misspelt names against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from tillroll.plans.product_names import misspelt_names


def one_error(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) < len(b):
        return a[i:] == b[i + 1:]
    return a[i + 1:] == b[i + 1:] or (a[i:i + 2] == b[i:i + 2][::-1] and a[i + 2:] == b[i + 2:])


def test_matches_all_pairs(spark):
    draw = random.Random(4)
    names = ["", "a", "b", "ab", "ba", "SET OF 3", "SET OF 4", "SET  OF 3", "CAFÉ", "CAFE", "É🙂", "🙂É", "aaaa", "aaa"]
    for length in (3, 20, 63, 64, 65, 66, 130):
        for _ in range(6):
            base = "".join(draw.choice("abcé 1") for _ in range(length))
            names.append(base)
            for _ in range(8):
                i, kind = draw.randrange(length), draw.randrange(4)
                names.append([base[:i] + base[i + 1:], base[:i] + "z" + base[i:], base[:i] + "z" + base[i + 1:],
                              base[:i] + base[i:i + 2][::-1] + base[i + 2:]][kind])
    rows = names + draw.choices(names, k=200) + [None, None]
    counts = Counter(n for n in rows if n is not None)
    digits = {n: "".join(c for c in n if c.isascii() and c.isdigit()) for n in counts}
    expected = set()
    for a, b in combinations(counts, 2):
        if digits[a] == digits[b] and one_error(a, b):
            common, rare = sorted(sorted((a, b)), key=lambda n: -counts[n])
            expected.add((rare, common, counts[rare], counts[common]))
    got = misspelt_names(spark.createDataFrame([(n,) for n in rows], "name string")).collect()
    assert len(got) == len(expected) > 100 and {tuple(r) for r in got} == expected
