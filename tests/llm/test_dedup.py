"""Copies, near copies, repeated passages, strings and lines against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kcentric.llm import exact_dedup, jaccard_join, line_dedup, sentence_spans, suffix_dedup
from kcentric.llm.components import connected_components
from tests import oracle

SCHEMA = "doc_id long, text string"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_exact_duplicates_match_sql(spark, sf01, monkeypatch):
    monkeypatch.setattr(oracle, "TABLES", ["documents"])
    oracle.assert_same(exact_dedup.exact_duplicates_job(spark, sf01), sf01, exact_dedup.EXACT_DUPLICATES_SQL)


def test_exact_duplicates_of_odd_rows(spark):
    rows = [(5, "a b"), (3, "a \n\t b"), (3, "a b"), (None, "a b"), (7, None), (8, ""), (9, " "), (None, "x")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], SCHEMA + ", row_position int")
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    by_text = collections.defaultdict(list)
    for r in found:
        by_text[r.text_sha256].append(r)
    assert sorted(len(g) for g in by_text.values()) == [1, 1, 2, 4]
    assert all(sum(r.kept for r in g) == 1 and {r.group_size for r in g} == {len(g)} for g in by_text.values())
    assert {r.keep_id for r in by_text[hashlib.sha256(b"a b").hexdigest()]} == {3}
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == [3, 7, 9, None]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_exact_copies_go_when_files_are_split_anew(spark, scratch_dir):
    path = f"{scratch_dir}/docs"
    text = F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string"))
    spark.range(0, 1200, 1, 12).select(F.col("id").alias("doc_id"), text.alias("text")).write.parquet(path)
    cores = "spark.sql.leafNodeDefaultParallelism"
    try:
        spark.conf.set(cores, 6)
        left = exact_dedup.drop_exact_duplicates(spark.read.parquet(path))
        spark.conf.set(cores, 4)
        assert sorted(r.doc_id for r in left.collect()) == [0] + [i for i in range(1200) if i % 3]
    finally:
        spark.conf.unset(cores)


def test_components(spark):
    random.seed(4)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(500, 700)] + [(3, 3), (160, 7)]
    random.shuffle(edges)
    found = dict(rows_of(connected_components(spark.createDataFrame(edges, "a long, b long"))))
    assert set(found.values()) == {7} and len(found) == 61 + 201
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def linked_by_brute_force(rows, width, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets, parent, links = [shingles(t) for _, t in rows], list(range(len(rows))), [0] * len(rows)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return sorted(((rows[i][0], len(sets[i]), rows[root(i)][0], links[i]) for i in range(len(rows))), key=str)


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_jaccard_links(spark, monkeypatch, width, percent):
    random.seed(3)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n", "one", "One", "one two", "é " * 30]
    for _ in range(40):
        base = [random.choice(words) for _ in range(random.choice([1, 3, 9, 10, 11, 12, 15, 20, 30, 60, 250]))]
        for _ in range(random.choice([1, 2, 6, 20])):
            copy = list(base)
            for _ in range(random.choice([0, 0, 1, 1, 2, 3, 5])):
                at = random.randrange(len(copy))
                copy[at : at + 1] = random.choice([[], [random.choice(words)], [copy[at], random.choice(words)]])
                copy = copy or ["a"]
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", 7)  # families spread over several blocks
    found = jaccard_join.jaccard_links(spark.createDataFrame(rows, SCHEMA), width, percent)
    assert rows_of(found) == linked_by_brute_force(rows, width, percent)


def test_jaccard_links_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (2, "a b c d"), (2, "a b c d")], SCHEMA)
    assert rows_of(jaccard_join.jaccard_links(docs, 3, 90)) == [(2, 2, 2, 1), (2, 2, 2, 1), (None, 2, None, 0)]
    assert jaccard_join.jaccard_links(docs.limit(0)).count() == 0


def cut_by_brute_force(rows, length=50):
    first = {}
    for doc, text in rows:
        raw, doc = (text or "").encode(), -1 if doc is None else doc
        for i in range(len(raw) - length + 1):
            first[raw[i : i + length]] = min(doc, first.get(raw[i : i + length], doc))
    out = []
    for doc, text in rows:
        raw, own = (text or "").encode(), -1 if doc is None else doc
        gone = np.zeros(len(raw) + 2, dtype=int)
        for i in range(len(raw) - length + 1):
            if first[raw[i : i + length]] < own:
                gone[i + 1 : i + length + 1] = 1
        left = bytes(b for b, g in zip(raw, gone[1:]) if not g)
        out.append((doc, len(raw), int(gone.sum()), int((np.diff(gone) == 1).sum()), hashlib.sha256(left).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("hot", [1000, 3])
def test_repeated_strings(spark, monkeypatch, hot):
    random.seed(1)
    words = ["alpha", "be", "gamma ray", "dé", "\0", "x" * 60, "the", "of", "line\n"]
    passages = [" ".join(random.choice(words) for _ in range(random.randrange(5, 30))) for _ in range(20)]
    rows = []
    for i in range(150):
        parts = [
            random.choice([random.choice(passages), str(random.random()), random.choice(passages)[: random.randrange(80)]])
            for _ in range(random.randrange(6))
        ]
        rows.append((random.choice([i, i, i, i, 3, None]), " ".join(parts)))
    rows += [(500, None), (501, ""), (503, rows[5][1]), (504, "ab" * 500), (505, "ab" * 300), (506, "a" * 49), (507, "a" * 50)]
    monkeypatch.setattr(suffix_dedup, "HOT_SEGMENTS", hot)
    found = suffix_dedup.drop_repeated_strings(spark.createDataFrame(rows, SCHEMA)).drop("kept")
    assert rows_of(found) == cut_by_brute_force(rows)


def test_suffix_classes():
    random.seed(1)
    for _ in range(100):
        length = random.choice([3, 5, 8, 20])
        texts = [bytes(random.choice(b"ab") for _ in range(random.randrange(1, 30))) for _ in range(6)]
        joined = np.concatenate([np.append(np.frombuffer(t, np.uint8).astype(int) + 1, 0) for t in texts + texts[:1]])
        classes, strings = {}, {}
        for at, group in zip(*(x.tolist() for x in suffix_dedup.equal_prefix_classes(joined, length))):
            string = tuple(joined[at : at + length].tolist())
            if len(string) == length and 0 not in string:
                assert classes.setdefault(string, group) == group and strings.setdefault(group, string) == string


def test_repeated_passages(spark):
    passage = (
        "The quick report was read by the whole board in March. Nobody found a single fault in its long tables! "
        "Later that year two readers wrote a reply, and it was printed in full. So it goes on for some more words."
    )
    clean = "A clean text about other things. It has sentences of its own. As. The end."
    rows = [
        (1, "Intro here. " + passage + " Tail one."),
        (2, clean),
        (3, "Other start of the day.\n" + passage.upper().replace(" ", "  ") + "\nOther tail."),
        (4, None),
        (5, ""),
        (6, "é ß. " + passage + "\nLast. " + passage),
    ]
    found = {r.doc_id: r.text for r in sentence_spans.drop_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {**dict(rows), 3: "Other start of the day.\nOther tail.", 6: "é ß. Last. "}


def test_repeated_passages_without_stops(spark):
    random.seed(5)
    some = lambda n: " ".join(f"w{random.randrange(10**6)}" for _ in range(n))
    passages = [some(51) for _ in range(60)]
    ending = some(24) + ". Short last one."
    rows = [(i, f"{some(i % 17 + 1)} {p} {some(9)}") for i, p in enumerate(passages)]
    rows += [(100 + i, f"{some(i % 13 + 3)} {p} {some(5)}") for i, p in enumerate(passages)]
    rows += [(200, f"{some(4)}. {ending} {some(30)}"), (201, f"{some(7)}. {ending} {some(30)}")]
    found = {r.doc_id: r.text for r in sentence_spans.drop_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i] == text for i, text in rows if i < 100 or i == 200)
    for i, passage in enumerate(passages):
        assert len(set(found[100 + i].split()) & set(passage.split())) <= 2 * (sentence_spans.WINDOW_WORDS - 1)
    assert "Short last one." not in found[201]


def test_similar_lines(spark):
    random.seed(2)
    words = [f"w{i}" for i in range(400)]
    pool = [[random.choice(words) for _ in range(random.choice([1, 2, 3, 4, 5, 6, 8, 12, 20, 40]))] for _ in range(40)]

    def line():
        out = list(random.choice(pool))
        for _ in range(random.choice([0, 0, 1, 2, 4])):
            out[random.randrange(len(out))] = random.choice(words)
        return " ".join(out)

    rows = [(i, "\n".join(line() for _ in range(random.randrange(6)))) for i in range(100)]
    rows += [(900, None), (901, "\n\n"), (902, "A b C d E f\r\na b c d e f")]
    rows += [(903, "All rights reserved.\nk l m n"), (904, "all rights  reserved.\nk l m n o\n没有空格的一行"), (905, "没有空格的一行")]
    seen, want = [], []
    for doc, text in rows:
        left = []
        for row in (text or "").split("\n"):
            own = set(row.lower().split())
            if not own or all(100 * len(own & s) < 80 * len(own | s) for s in seen):
                left.append(row)
            if own:
                seen.append(own)
        removed = (text or "").count("\n") + 1 - len(left)
        want.append((doc, None if text is None else "\n".join(left), removed))
    assert rows_of(line_dedup.drop_similar_lines(spark.createDataFrame(rows, SCHEMA))) == sorted(want, key=str)


def test_similar_lines_of_odd_rows(spark):
    line = "one two three four five six"
    rows = [(None, f"{line}\nkeep this"), (3, f"x\n{line} seven"), (3, f"x\n{line} seven"), (3, line.upper()), (4, "x")]
    found = rows_of(line_dedup.drop_similar_lines(spark.createDataFrame(rows, SCHEMA)))
    assert found == sorted([(None, rows[0][1], 0), (3, "x", 1), (3, "x", 1), (3, "", 1), (4, "", 1)], key=str)
    assert line_dedup.drop_similar_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_odd_tables_run(spark, odd_dir):
    n = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    for job in (
        exact_dedup.exact_duplicates_job,
        jaccard_join.jaccard_links_job,
        suffix_dedup.drop_repeated_strings_job,
        sentence_spans.drop_repeated_spans_job,
    ):
        assert job(spark, odd_dir).agg(F.count("*")).first()[0] == n


def test_repeated_spans_match_a_plain_search(spark):
    """Made-up texts of short sentences, with rows that share an id, a text or both."""
    rng = random.Random(8)
    sentences = [" ".join(rng.choices("red blue old new fox hen ran sat".split(), k=rng.randint(3, 7))) + "." for _ in range(60)]
    rows = [(rng.randint(0, 40) or None, " ".join(rng.choices(sentences, k=rng.randint(0, 9)))) for _ in range(150)]
    rows += [(70, "So it is. Yes."), (71, "So it  is. yes."), (72, "Alone."), (73, "Alone."), (74, None), (75, "")] + rows[:5]
    docs = spark.createDataFrame(rows, SCHEMA)
    runs, parts = collections.defaultdict(list), {}
    key = {(r.doc_id, r.text): r.k for r in docs.withColumn("k", F.xxhash64("text")).collect()}
    for doc_id, text in set(rows):
        own = parts[doc_id, text] = re.findall(r"[^.]+\.\s*", text or "")
        size = [len(s.split()) for s in own]
        for i in range(len(own)):
            for found in (
                next((range(i, j) for j in range(i + 2, len(own) + 1) if sum(size[i:j]) >= 20), None),
                next((range(j, i + 1) for j in range(i - 1, -1, -1) if sum(size[j : i + 1]) >= 20), None),
                range(len(own)) if i == 0 and len(own) > 1 and sum(size) < 20 else None,
            ):
                if found:
                    words = " ".join("".join(own[s] for s in found).lower().split())
                    runs[words].append(((doc_id is not None, doc_id or 0, key[doc_id, text], found[0]), (doc_id, text), found))
    gone = collections.defaultdict(set)
    for places in runs.values():
        for place, doc, found in places:
            if place != min(p for p, *_ in places):
                gone[doc].update(found)
    expected = [(i, t if t is None else "".join(s for n, s in enumerate(parts[i, t]) if n not in gone[i, t])) for i, t in rows]
    for partitions in (1, 6):
        found = sentence_spans.drop_repeated_spans(docs.repartition(partitions)).select("doc_id", "text").collect()
        assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_signatures_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    def sign(frames):
        for frame in frames:
            made.add(len(frame))
            yield frame.assign(signature=frame["doc_id"] // 3)

    signatures = spark.range(9).toDF("doc_id").mapInPandas(sign, "doc_id long, signature long")
    families = {(r.doc_id, r.family) for r in jaccard_join._families(signatures).collect()}
    assert families == {(i, i - i % 3) for i in range(9)}
    assert made.value == 9
