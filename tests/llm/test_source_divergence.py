"""Divergence of sources against a plain Python version."""

import random
import re
from collections import Counter, defaultdict

import pytest

from txwatch.llm import source_divergence as module
from txwatch.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "lang string, source string, text string, term long"


def expected(rows, min_docs, ranks):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    out = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        everything = sum((c for (other, _), c in counts.items() if other == lang), Counter())

        def share(counter, term, kept=kept):
            return 1 + 10**9 * (counter[term] + 1) // (sum(counter[t] for t in kept) + len(kept))

        def gap(p, q):
            return (p - q) ** 2 // q

        pairs = [
            (-sum(gap(share(own, t), share(counts[lang, other], t)) for t in kept), other)
            for peer_lang, other in counts
            if peer_lang == lang and other != source
        ]
        terms = [
            (-gap(share(own, t), share(everything, t)), t)
            for t in kept
            if own[t] and share(own, t) > share(everything, t)
        ]
        for part, values, most in (("pair", pairs, len(pairs)), ("term", terms, ranks)):
            out |= {(lang, source, part, item, -v, i) for i, (v, item) in enumerate(sorted(values)[:most], 1)}
    return out


@pytest.mark.parametrize("slab", [1_000_000, 50])
def test_matches_plain_version(spark, monkeypatch, slab):
    monkeypatch.setattr(module, "SLAB_POSTINGS", slab)
    draw = random.Random(5)
    words = [*"abcdefghijklm", "Éa", "éa", "ZZ", "zz", "straße", "𝄞", "naïve"]
    rows = [
        (draw.choice(["en", "en", "en", "de", None]), f"s{draw.randrange(6)}", " ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randrange(30))))
        for _ in range(150)
    ]
    rows += [("en", "silent", None), ("en", None, "a1b2,c"), ("en", "", "a"), ("xx", "p", "rare"), ("xx", "q", "..."), ("yy", "alone", "")]
    rows += [("en", "hot", "a b " * 5000)] * 3
    for min_docs, ranks in ((3, 200), (1, 4)):
        got = source_divergence(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA), min_docs, ranks).collect()
        assert len(got) == len(set(got))
        assert set(map(tuple, got)) == expected(rows, min_docs, ranks)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
