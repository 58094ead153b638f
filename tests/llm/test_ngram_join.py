"""The shingle similarity join against a comparison of all pairs."""

import re
from itertools import combinations

from turnout.llm.ngram_join import join_similar
from turnout.llm.queries import similar_documents

from .made import components, documents, odd_texts, words


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4)))


def expected(rows, percent=80):
    sets = {i: shingles(t) for i, t in rows}
    links = [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    found = components(list(sets), links)
    return {i: (len(sets[i]), found[i]) for i in sets}


def actual(df):
    rows = df.select("doc_id", "n_shingles", "component_id").collect()
    found = {r[0]: (r[1], r[2]) for r in rows}
    assert len(found) == len(rows)
    return found


def edited(base, seed, share):
    """``base`` with words of its end replaced, up to the given share."""
    n = int(len(base) * share)
    return base[: len(base) - n] + words(1000 + seed, n, 10**6)


def test_near_copies_at_and_below_the_threshold(spark):
    rows, i = [], 0
    for group in range(8):
        base = words(group, 100 + 37 * group, 10**6)
        for k in range(12):  # from equal texts to some that share about two thirds
            rows.append((i := i + 1, " ".join(edited(base, i, 0.02 * k))))
    # A chain: each text links with the next only.
    chain = words(99, 300, 10**6)
    for k in range(10):
        rows.append((i := i + 1, " ".join(chain[12 * k : 12 * k + 150])))
    assert actual(join_similar(documents(spark, rows))) == expected(rows)


def test_exactly_the_threshold_links(spark):
    # 13 words have 9 shingles; 8 shared of a union of 10 are exactly 80 percent.
    base = words(5, 14, 10**6)
    rows = [(1, " ".join(base[:13])), (2, " ".join(base[1:])), (3, " ".join(base[2:13])), (4, " ".join(base[:12]).upper())]
    assert expected(rows)[2][1] == 1
    assert actual(join_similar(documents(spark, rows))) == expected(rows)


def test_many_copies_with_common_passages(spark):
    """One group of copies holds a third of all rows, and a passage occurs in every text."""
    passage, base = words(7, 60, 10**6), words(8, 200, 10**6)
    rows = [(i, " ".join(base)) for i in range(300)]
    rows += [(300 + i, " ".join(edited(base, i, 0.001 * (i % 40)))) for i in range(300)]
    rows += [(600 + i, " ".join(passage + words(5000 + i, 20 + i % 90, 10**6))) for i in range(300)]
    assert actual(join_similar(documents(spark, rows))) == expected(rows)


def test_odd_rows_and_empty_table(spark):
    rows = list(enumerate(odd_texts() + ["ONE", "two  WORDS", "", None]))
    assert actual(join_similar(documents(spark, rows))) == expected(rows)
    # A repeated row is one document; a row without an id is none.
    assert actual(join_similar(documents(spark, [(1, "a b"), (1, "a b"), (None, "a b"), (2, "a b")]))) == {1: (1, 1), 2: (1, 1)}
    assert join_similar(documents(spark, [])).collect() == []


def test_landed_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert actual(similar_documents(spark, small_dir)) == expected(rows)
