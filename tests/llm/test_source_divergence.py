import random
import re
from collections import Counter, defaultdict

from farelake.llm.source_divergence import divergence


def by_counters(rows, min_docs, top):
    held, uses, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        lang, source = lang or "", source or ""
        held[lang].update(set(words))
        uses[lang, source].update(words)
        groups[lang].add(source)
    found = set()
    for lang, sources in groups.items():
        kept = [w for w, n in held[lang].items() if n >= min_docs]

        def shares(count, kept=kept):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept}

        own = {s: shares(uses[lang, s]) for s in sources}
        usual = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(own[s][w] - own[o][w]) for w in kept), o.encode()) for o in sources if o != s]
            terms = [(usual[w] - own[s][w], w.encode()) for w in kept if uses[lang, s][w] and own[s][w] > usual[w]]
            for part, items in (("pair", pairs), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item.decode(), -value, n) for n, (value, item) in enumerate(sorted(items), 1)}
    return found


def test_equals_counting_with_dictionaries(spark, words, odd_texts):
    rng = random.Random(8)
    vocabulary = [*words[:60], "Éa", "éa", "abcdefgh", "abcdefghi", "abcdefghijklmnopq", "abcdefghijklmnopz", "ABCDEFGH", "日本語"]
    rows = [(t, "en", "s1") for t in odd_texts]
    for _ in range(500):
        source = rng.choice(["s1", "s2", "s2", "s2", None, "Ä"])
        pool = vocabulary if source != "s2" else vocabulary[:40]
        rows.append((rng.choice([" ", "\x00", "-1"]).join(rng.choices(pool, k=rng.randint(0, 40))), rng.choice(["en", "fr", None]), source))
    rows += [("only", "xx", "a"), ("one", "xx", "b"), ("alone", "yy", "a")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as n", "2 as term").repartition(5)
    found = divergence(docs, min_docs=20, top=9).collect()
    assert {tuple(r) for r in found} == by_counters(rows, 20, 9)
    assert len(found) == len(set(found))
    assert divergence(docs.limit(0)).collect() == []
