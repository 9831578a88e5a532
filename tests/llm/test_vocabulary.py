"""Operators on word numbers: the filter audit and phrases, each against a plain version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from prudentia.llm import audit, collocations


def audited_plainly(docs: list[tuple], labels: dict) -> set[tuple]:
    """Apply the filters one after the other in all orders."""
    seen: dict = defaultdict(list)
    for i, text, _ in docs:
        seen[text or ""].append(i)
    fails = []
    for i, text, part in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        smaller = [j for j in seen[text] if j is not None and i is not None and j < i]
        failed = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": bool(smaller)}
        fails.append((i, part or "", {f for f, bad in failed.items() if bad}))
    out, shapley = [], Counter()
    for part in {p for _, p, _ in fails}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in fails if p == part]
            for step, name in enumerate(order, 1):
                hit = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                failing = [f for _, p, f in fails if p == part and name in f]
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for i, _ in hit) for k in (0, 1))
                shapley[part, name] += len(hit)
                out.append((part, "".join(order), step, len(left), len(hit), len(failing) - len(hit), sum(f == {name} for f in failing), good, toxic))
    return {(*row, shapley[row[0], row[1][row[2] - 1]]) for row in out}


def test_filter_audit_equals_plain_filters(spark, texts):
    rng = random.Random(4)
    made_up = [" ".join(rng.choices(["Ab", "c", "de", "f&", "é", "GH", *map(str, range(300))], k=rng.randint(60, 160))) for _ in range(40)]
    rows = [(i, t, rng.choice(["en", None, "", "fr"])) for i, t in enumerate([*texts, *made_up, *made_up[:9]])]
    rows += [rows[5], (None, made_up[0], "en")]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)}
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, lang string, part int")
    got = audit.interactions(audit.failures(docs), spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")).collect()
    expected = audited_plainly(rows, labels)
    assert len(got) == len(expected) == 3 * 600
    assert {tuple(r) for r in got} == expected
    assert audit.interactions(audit.failures(docs.limit(0)), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def ranked_plainly(docs: list[tuple], top: int, least: int) -> list[tuple]:
    """Count all phrases of up to four words in a table."""
    counts: dict = defaultdict(Counter)
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in frequent.items():
            inside = (b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if all(100 * b < 80 * a for b in inside):
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((" ".join(p), a, l, r, sum(n for q, n in f.items() if len(q) == 1), score))
        rows.sort(key=lambda x: (-x[5], -x[1], x[0].encode()))
        out += [(lang, i, *row) for i, row in enumerate(rows[:top], 1)]
    return sorted(out)


def test_phrases_equal_plain_counts(spark, texts):
    rng = random.Random(5)
    words = ["The", "the", "of", "a", "river", "é", "漢字", "x\x1c", "New", "York", "city", "Hall", "\x01"]
    made_up = [" ".join(rng.choices(words, range(13, 0, -1), k=200)).replace(" a ", rng.choice([". ", "\n", "\t", ", "])) + " new york city hall" * 3 for _ in range(60)]
    rows = [(t, rng.choice(["en", None, "fr"])) for t in [*texts, *made_up, made_up[0]]]
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, text string, lang string, words int").repartition(5)
    expected = ranked_plainly(rows, 150, 10)
    for group in (100, collocations.GROUP_SUFFIXES):  # many small subtrees, then one
        got = collocations.collocations(docs, 150, least=10, group_suffixes=group).collect()
        assert sorted(map(tuple, got)) == expected
    assert collocations.collocations(docs.limit(0), 10).count() == 0
