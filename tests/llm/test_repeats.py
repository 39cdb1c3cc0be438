"""Runs, repeated bytes and the conversation trie against brute-force versions. All texts are made up."""

import collections
import hashlib
import random
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pentaplex.llm import batches, prefix_trie, queries, repeated_bytes, word_runs
from pentaplex.llm.batches import words_of

ODD = [None, "", "  \n\t", "a", "é ́x  日本", "x" * 500, "word " * 400, "one two\r\n" * 30, "one two\r\n" * 30]


def runs_by_hand(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i + period - start >= max(shortest, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((a, b, p) for (a, b), p in found.items())


def test_runs_equal_those_of_a_direct_search():
    rng = random.Random(4)
    for shortest in (2, 5, 12, 23):
        texts = ["", "a", "a " * 40, "a b " * 30]
        for _ in range(150):
            words = []
            for _ in range(rng.randrange(5)):
                part = rng.choices("abcd"[:rng.randrange(1, 5)], k=rng.randrange(1, 12))
                words += (part * rng.randrange(1, 8))[:rng.randrange(60)]
            texts.append(" ".join(words))
        bounds, codes, _ = words_of(pa.array(texts))
        want = [(a + at, b + at, p) for at, text in zip(bounds.tolist(), texts) for a, b, p in runs_by_hand(text.split(), shortest)]
        assert list(map(tuple, word_runs.runs_of(bounds, codes, shortest).tolist())) == want


def test_runs_collapse_to_one_period(spark):
    texts = [*ODD, "so " + "la di da " * 5 + "end", "a b " * 6 + "c d " * 6, "a b " * 5]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id int, text string, runs string, id int")
    found = {r.doc_id: r for r in word_runs.find_runs(docs).collect()}
    assert len(found) == len(texts) and found[0].runs == [] and found[0].collapsed == ""
    assert found[9].collapsed == "so la di da end" and [tuple(r) for r in found[9].runs] == [(1, 15, 3)]
    assert found[10].collapsed == "a b c d" and found[11].collapsed == " ".join("a b".split() * 5)
    assert found[6].collapsed == "word" and found[7].collapsed == found[8].collapsed == "one two"
    rows = {r.doc_id: r for r in queries.summarize_runs(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[10][1:7] == (2, 0, 12, 2, 6000, digest("0,12,2\n12,12,2\n")) and rows[10].collapsed_sha256 == digest("a b c d")
    assert rows[0][1:] == (0, None, None, None, None, digest(""), digest(""))
    assert word_runs.find_runs(docs.limit(0)).count() == 0


def bytes_by_hand(docs, length):
    seen, left = set(), {}
    for key, text in sorted(docs, key=lambda r: (r[0] is not None, r[0] or 0)):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - length + 1):
            gone.update(range(k, k + length) if data[k:k + length] in seen else ())
            seen.add(data[k:k + length])
        left[key] = (bytes(c for k, c in enumerate(data) if k not in gone), len(gone), sum(k - 1 not in gone for k in gone))
    return left


def test_repeated_bytes_equal_those_of_a_direct_search(spark, monkeypatch):
    rng = random.Random(2)
    base = ["".join(rng.choices("abé ", k=rng.randrange(200))) for _ in range(30)]
    docs = [(None, "a" * 50), (0, None), (1, ""), (2, "b" * 100)]
    for i in range(3, 120):
        parts = [t[a:a + rng.randrange(60)] for t in rng.choices(base, k=3) for a in [rng.randrange(len(t) + 1)]]
        docs.append((i, "".join(["".join(rng.choices("abcdefgh", k=100)) if rng.random() < 0.3 else "", *parts])))
    rng.shuffle(docs)
    table = spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id int, text string, doc string, at int").repartition(5)
    for length, most in ((12, 2000), (12, 1), (5, 3)):
        monkeypatch.setattr(repeated_bytes, "MAX_GROUPS", most)
        got = repeated_bytes.remove_repeats(table, length).collect()
        assert {r.row.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in got} == bytes_by_hand(docs, length)
    assert repeated_bytes.remove_repeats(table.limit(0)).count() == 0


def test_long_texts_named_in_pieces_form_the_same_windows(monkeypatch):
    monkeypatch.setattr(repeated_bytes, "PIECE", 64)
    data = np.random.default_rng(1).integers(97, 100, 3000).astype(np.uint8)
    bounds = np.array([0, 0, 5, 700, 700, 712, 2000, 3000])
    covered = np.concatenate([start + i for at, n, _, _ in repeated_bytes.window_groups(data, bounds, 12)
                              for start, k in zip(at, n) for i in [np.arange(k)]])
    want = [s for a, b in zip(bounds, bounds[1:]) for s in range(a, b - 11)]
    assert sorted(covered.tolist()) == want


def test_rows_with_one_id_and_text_lose_the_same_bytes(spark):
    text = "some passage that is long enough"
    docs = spark.createDataFrame([(1, text), (1, text), (2, "so: " + text), (1, "other")], "doc_id int, text string")
    got = sorted((r.row.doc_id, bytes(r.kept).decode(), r.n_removed) for r in repeated_bytes.remove_repeats(docs, 10).collect())
    assert got == [(1, "other", 0), (1, text, 0), (1, text, 0), (2, "so: ", len(text))]


def test_texts_are_shuffled_once_for_the_removal_of_repeats(spark, capsys):
    text = "some passage that is long enough"
    docs = spark.createDataFrame([(1, text, 5), (2, "so: " + text, 6)], "doc_id int, text string, other int")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        repeated_bytes.remove_repeats(docs, 10).explain()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    reused = [line for line in capsys.readouterr().out.splitlines() if "ReusedExchange" in line]
    assert len([line for line in reused if "text" in line and "row" in line]) == 1


def test_shuffle_files_of_an_intermediate_table_go_when_it_is_written(spark):
    def shuffle_files():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}

    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, setting = shuffle_files(), spark.conf.get(name)
    table = batches.written(spark, spark.range(1000).repartition(7, "id"), "numbers")
    for _ in range(100):
        left = shuffle_files() - before
        if not left:
            break
        time.sleep(0.1)
    assert not left and table.count() == 1000 and spark.conf.get(name) == setting


def trie_by_hand(conversations):
    members = collections.defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, convs in members.items()}


def test_trie_equals_one_built_by_hand_however_small_the_parts(spark):
    rng = random.Random(3)
    rows = [(c, rng.choice([t, t, None]), rng.choice(["u", None]), rng.choice(["a", "bé", None]), "x")
            for c in range(60) for t in range(40 if c == 7 else rng.randrange(9))]
    turns = spark.createDataFrame([*rows, (None, 1, "u", "lost", "")], "conv_id int, turn int, role string, text string, depth string")
    conversations = {100: []}
    for conv, _, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    ids = spark.createDataFrame([(100,), (7,), (None,)], "conv_id int")
    for most in (1 << 14, 20, 1):
        got = prefix_trie.build_trie(turns.repartition(3), ids, most).collect()
        assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == trie_by_hand(conversations)
    assert prefix_trie.build_trie(turns.limit(0)).count() == 0


def test_ids_of_a_large_group_are_digested_in_order(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ID_SPAN", 7)
    ends = spark.range(300).select((F.col("id") % 2).alias("conv_id"), F.lit(3).cast("bigint").alias("depth"), F.col("id").alias("member"))
    want = {k: hashlib.sha256(",".join(map(str, range(k, 300, 2))).encode()).hexdigest() for k in (0, 1)}
    assert {r.conv_id: r.ends_sha256 for r in prefix_trie.digest_ids(ends.repartition(5)).collect()} == want
