"""The text operators against brute-force versions, exact round trips and held-out labels.

All texts, secrets included, are made up for the tests.
"""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pentaplex.llm import (byte_bpe, huffman_ids, kernel_quality, line_windows, merkle, packing, parity_join,
                           repetition, secret_scan, token_counts)

COLUMNS = "doc_id bigint, text string, id string, made string, n_tokens int"
ODD = [None, "", "  \n\t", "a", "Don't stop,now!! 12ab", "é ́x  日本 İΣΣ", "a<|endoftext|>b", "one two three",
       "one two three", "x" * 5000, "word " * 3000, "   y\r\nz"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, repeated rows and ids, a null id, and columns named like the operators' own."""
    rows = [(i, text, "x", "y", 1) for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[4], (4, "other text", "", "", 0), (None, "no id", None, None, None)],
                                 COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def prose(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01/documents.parquet"))


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def ids_of(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def test_every_operator_takes_empty_tables_and_keeps_odd_rows(spark, odd):
    labels = spark.createDataFrame([(0, 1), (0, 1), (3, 0), (None, 1), (5, None)], "doc_id bigint, label int")
    operators = {
        "encode": byte_bpe.encode_documents, "count": token_counts.count_tokens, "secrets": secret_scan.scan_documents,
        "mask": secret_scan.mask_documents, "rate": repetition.rate_documents, "merkle": merkle.compare_with_edits,
        "lines": line_windows.remove_repeated_lines, "near": parity_join.near_duplicates,
        "score": lambda docs: kernel_quality.score_documents(docs, labels, F.lit(True)),
        "pack": packing.pack_documents,
    }
    for name, operator in operators.items():
        assert operator(odd.limit(0)).count() == 0, name
        made = operator(odd)
        assert made.select("doc_id").distinct().count() == len(ODD) + 1, name
        assert name == "pack" or made.count() == odd.count(), name


def test_bpe_ids_decode_to_the_same_bytes_however_long_the_text(odd, prose):
    long = odd.sparkSession.createDataFrame([(1, " " * 300_000 + "a b"), (2, "ab, c\n" * 60_000)],
                                            "doc_id bigint, text string")
    for docs in (odd, prose, long):
        decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs)).select(F.md5("data").alias("h"))
        texts = docs.select(F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("h"))
        assert decoded.exceptAll(texts).count() == texts.exceptAll(decoded).count() == 0


def test_long_texts_get_the_ids_of_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        bpe = byte_bpe.ByteBpe(file.read())
    pieces = ["ab", " ", "  ", "\n", "é", "'s", "12", "!?", "\t\n ", "日本"]
    text = "".join(random.Random(1).choices(pieces, k=150_000))
    assert bpe.encode(text) == bpe.encoding.encode_ordinary(text)
    blank = " " * 120_000 + "x"
    assert [i for p in bpe.pieces.findall(blank) for i in bpe.one_piece.encode_ordinary(p)] \
        == bpe.encoding.encode_ordinary(blank)


def test_token_counts_are_the_library_s(odd):
    got = token_counts.count_tokens(odd, limit=5).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    want = [(r.doc_id, len((r.text or "").encode()), len(ids_of(r.text)), len(ids_of(r.text)) > 5)
            for r in odd.collect()]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_packing_holds_each_id_once_with_little_padding(prose):
    rows = packing.pack_documents(prose).toPandas()
    texts = {r.doc_id: r.text for r in prose.filter("doc_id < 40").collect()}
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        assert (pieces.start.to_numpy() == np.concatenate([[0], pieces.length.cumsum()[:-1]])).all()
        assert pieces.length.sum() == pieces.doc_tokens.iloc[0]
        if doc in texts:
            ids = np.array([*ids_of(texts[doc]), 1], "<u4")
            assert [zlib.crc32(ids[p.start:p.start + p.length].tobytes()) for p in pieces.itertuples()] \
                == pieces.ids_crc32.tolist()
    placed = rows.sort_values("offset").groupby("sequence_id")
    for _, pieces in placed:
        assert (pieces.offset.to_numpy() == np.concatenate([[0], pieces.length.cumsum()[:-1]])).all()
    used = placed.length.sum()
    assert used.max() <= 2048 and used.sum() > 0.97 * 2048 * len(used)


def test_secrets_keep_their_places_and_random_strings_are_found():
    text = 'api_key: "abcd1234" token=short AKIAABCDEFGHIJKL12 é ' + "0f" * 16 + " q8Zr2LmX0vTb7NcW4yKd9 internationalization"
    found = secret_scan.find_secrets(text)
    assert [(kind, text[a:b]) for a, kind, b in found] == [
        ("assign", 'api_key: "abcd1234'), ("access", "AKIAABCDEFGHIJKL12"), ("hex", "0f" * 16),
        ("entropy", "q8Zr2LmX0vTb7NcW4yKd9")]
    assert secret_scan.mask_text(text, found, "*") == 'api_key: "*" token=short * é * * internationalization'
    for harmless in ("123e4567-e89b-12d3-a456-426614174000", "example-q8Zr2LmX0vTb7NcW4y", "12345678901234567890123"):
        assert not secret_scan.find_secrets(harmless)


def test_random_keys_of_every_alphabet_and_length_are_found():
    rng = random.Random(4)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    for alphabet in ("abcdef" + digits, "ABCDEF" + digits, lower + digits, upper + digits, upper + "234567",
                     lower + upper + digits, lower + upper + digits + "+/", lower + upper + digits + "-_"):
        for length in (20, 24, 32, 40):
            keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(1000)]
            for before in ("", "some/Path/"):  # made-up keys, alone and in a path
                found = sum(any(kind == "entropy" for _, kind, _ in secret_scan.find_secrets(before + key))
                            for key in keys)
                assert found >= 940, (alphabet, length, before, found)
    for harmless in ("how-to-fix-windows-10-errors", "internationalization", "aaaaaaaaaa1111111111"):
        assert not secret_scan.find_secrets(harmless)


NAMES = """getUserProfileByEmailV2FromDatabase convertUtf8StringToByteArray /usr/local/lib/python3/site-packages/numpy
https://example.org/2019/05/quick-brown-fox-jumps-over-lazy-dog parseHttp2ResponseHeaders com/google/common/collect/ImmutableMap2
src/main/java/org/apache/hadoop/fs/s3a/S3AFileSystem test_module_loads_utf8_file_names_3 initializeOAuth2ClientRegistration
createIndexOnColumn1AndColumn2 node_modules/react-dom/cjs/react-dom.production.min.js assets/images/header-background-1920x1080
docs/v2/reference/configuration-options-list calculateMd5HashOfInputStream BaseModelSerializerV3Implementation
handleMouseDownEventOnLayer2 /var/log/nginx/access.log.2021-05-03 blog/2020/03/14/how-to-install-python3-on-ubuntu-20-04
/home/user42/projects/machine-learning/notebooks getElementByIdOrThrowException404 isValidBase64EncodedString
UnicodeEncodeErrorUtf16Surrogates /api/v1/customers/orders/shipping-address sha256_digest_of_uploaded_file
products/winter-jackets-women-size-40-black MigrationAddUserTable20210301 /opt/conda/envs/py39/lib/python3.9/site-packages
convertRgb888ToRgb565Format loadTexture2DFromMemoryBuffer enableIpv6ForwardingOnInterface computeLevenshteinDistance2
wp-content/uploads/2018/11/annual-report-2018 ThreadPoolExecutorWith4Workers kubernetes-deployment-manifest-v1beta1
articles/the-10-best-restaurants-in-paris-2022 vector3DotProductWithNormal setDefaultTimeoutTo30Seconds
images/thumbnails/product-photo-12-large com/fasterxml/jackson/databind/ObjectMapper2 windows10-update-assistant-download
mysql57-community-release-el7 renderLatexToSvg2Converter Int32ArrayFromSharedBuffer""".split()


def test_names_paths_and_links_are_no_secrets():
    assert [name for name in NAMES if secret_scan.find_secrets(name)] == []
    key = "q8Zr2LmX0vTb7NcW4yKd9"  # made up
    assert all(key in name[a:b] for name in (f"/usr/local/lib/{key}", f"how-to-install-{key}") for a, _, b in secret_scan.find_secrets(name))


def test_allowed_strings_hide_no_secret_beside_them():
    key, uuid = "q8Zr2LmX0vTb7NcW4yKd9", "123e4567-e89b-12d3-a456-426614174000"  # made up
    for text in (f"example-app/{key}", f"{key}/example", f"{uuid}/{key}", f"example-{key}-0123456789"):
        (found,) = secret_scan.find_secrets(text)
        assert key in text[found[0]:found[2]] and "example" not in text[found[0]:found[2]]
    for harmless in (f"id={uuid}", f"{uuid}/{uuid}", "my-example2withmanyletters", "abcdefghijklmnopqrstuvwxyz0123456789+/"):
        assert not secret_scan.find_secrets(harmless)
    assert not secret_scan.find_secrets(key, allowed=(key,)) and secret_scan.find_secrets(key, allowed=())


def test_sliding_entropy_equals_that_of_each_window():
    text = "".join(random.Random(3).choices("abcdef0123456789", k=300))
    for threshold in (3.0, 3.3, 3.5):
        covered = set()
        for i in range(len(text) - 19):
            share = np.unique(list(text[i:i + 20]), return_counts=True)[1] / 20
            if -(share * np.log2(share)).sum() >= threshold - 1e-9:
                covered.update(range(i, i + 20))
        assert {i for a, b in secret_scan.random_spans(text, threshold) for i in range(a, b)} == covered


def test_repeats_equal_those_of_a_direct_search():
    rng = random.Random(5)
    texts = ["", "a", "a " * 40, *[" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(60)]]
    rated = [column.to_pylist() for column in repetition.measure(pa.array(texts))]
    for k, text in enumerate(texts):
        words, covered, longest = text.split(), set(), 0
        for i in range(len(words)):
            for j in range(i):
                same = next((n for n in range(len(words) - i) if words[i + n] != words[j + n]), len(words) - i)
                if same >= repetition.MIN_REPEAT:
                    longest = max(longest, same)
                    covered |= {*range(i, i + same), *range(j, j + same)}
        assert (rated[0][k], rated[4][k], rated[5][k]) == (len(words), len(covered), longest)


@pytest.mark.parametrize("parts", [1, 4])
def test_near_duplicates_equal_all_pairs(spark, parts):
    rng = random.Random(9)
    base = [[f"w{rng.randrange(400)}" for _ in range(n)] for n in (6, 12, 40, 150, 150)]
    texts = [None, "", "a b", "A  b"]
    for words in base:
        for _ in range(40):  # more than share a sketch word at once
            changed = [w if rng.random() > 0.03 * (_ % 4) else f"x{rng.randrange(9)}" for w in words]
            texts.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(parts)
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))})
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    got = parity_join.near_duplicates(docs, 4, 85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), r) for s, r in zip(sets, root)]
    kept = parity_join.keep_one_of_each(docs, 4, 85)
    assert {r.doc_id for r in kept.collect()} == set(root) and kept.columns == docs.columns


def test_only_the_start_of_a_large_group_is_sent_under_its_key():
    few = parity_join.SMALL_GROUP + 1
    keys = np.array([7] * few + [5, 5] + [9] * (few - 1) + [7] * 4)
    settled, hot = parity_join.beyond_small(keys, np.empty(0, np.int64))
    assert settled.tolist() == [False] * (len(keys) - 4) + [True] * 4 and hot.tolist() == [7]
    settled, hot = parity_join.beyond_small(np.array([9, 7, 5]), hot)
    assert settled.tolist() == [False, True, False] and hot.tolist() == [7]


def test_near_copies_without_an_id_are_linked(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words, *more]) for more in ([], ["x"], ["y"], ["z", "z"])]
    for ids in ([None] * 4, [None, None, 7, 7]):
        docs = spark.createDataFrame([*zip(ids, texts), (None, "something else")], "doc_id int, text string")
        got = parity_join.near_duplicates(docs).filter("n_shingles > 1").collect()
        assert [r.component_id for r in got] == [ids[-1]] * 4
        assert parity_join.keep_one_of_each(docs).count() == 2


def test_parity_bits_never_differ_more_than_the_sets():
    rng = np.random.default_rng(2)
    common = rng.integers(2**63, size=900).astype(np.uint64)
    sets = [np.unique(rng.choice(common, n)) for n in (0, 1, 5, 80, 300, 1500, 1500)]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    for words in (8, 32):
        bits = parity_join.parity_bits(np.concatenate(sets), bounds, np.full(len(sets), words)).to_pylist()
        for one, row in zip(sets, bits):
            for other, column in zip(sets, bits):
                assert sum((x ^ y).bit_count() if x ^ y >= 0 else 64 - (~(x ^ y)).bit_count()
                           for x, y in zip(row, column)) <= len(np.setxor1d(one, other))
    assert parity_join.fine_words(np.array([0, 1000, 1001, 4000, 4001])).tolist() == [8, 8, 32, 32, 128]


def test_repeated_windows_go_where_they_come_later(spark):
    a, b, c, d = "first line", "second", "third", "fourth"
    texts = {1: [a, b, c, "own"], 2: ["x", a, "", b, c, "y"], 3: [b, c, d], 4: ["z", b, c, d], 5: [a, b], None: [c, d, a]}
    docs = spark.createDataFrame([(k, "\n".join(v)) for k, v in [*texts.items(), (3, texts[3])]], "doc_id int, text string")
    docs = docs.union(spark.createDataFrame([(6, None), (7, "")], docs.schema))
    got = {(r.doc_id, r.text, r.n_removed) for r in line_windows.remove_repeated_lines(docs).collect()}
    assert got == {(1, "\n".join(texts[1]), 0), (2, "x\n\ny", 3), (3, "\n".join(texts[3]), 0), (4, "z", 3),
                   (5, "\n".join(texts[5]), 0), (None, "\n".join(texts[None]), 0), (6, None, 0), (7, "", 0)}


def test_copies_of_one_or_two_lines_go_too(spark):
    texts = ["only line", "one\ntwo", " only line ", "one\n\ntwo", "one\ntwo\nthree", "one", "two\none", "only line"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    got = line_windows.remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r.n_removed for r in got] == [0, 0, 1, 2, 0, 0, 0, 1]
    assert [r.text for r in got] == [*texts[:2], "", "", *texts[4:7], ""]


def lines_by_hand(docs):
    """The texts left when each window of three lines stays only where it comes first."""
    first, drop = {}, {}
    for key, text in docs:
        filled = [(i, line.strip()) for i, line in enumerate(text.split("\n")) if line.strip()]
        for k in range(max(1, len(filled) - 2)) if filled else ():
            window = filled[k:k + 3]
            own = {i for i, _ in window}
            place, lines = first.setdefault(tuple(line for _, line in window), (key, own))
            if (place, lines) != (key, own):
                drop.setdefault(key, set()).update(own - (lines if place == key else set()))
    return {key: "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop.get(key, ())) for key, text in docs}


def test_repeated_lines_equal_those_found_by_hand(spark):
    rng = random.Random(6)
    docs = [(k, "\n".join(rng.choices(["a", "b", "c ", "", "\tb", "c\r", "d"], k=rng.randrange(12)))) for k in range(200)]
    docs += [(900, "same\n" * 5), (901, "one\r\ntwo\r\nthree"), (902, "one\ntwo\nthree"), (903, "x\ny\nz\nx\ny\nz")]
    table = spark.createDataFrame(docs, "doc_id int, text string").repartition(4)
    got = {r.doc_id: r.text for r in line_windows.remove_repeated_lines(table).collect()}
    assert got == lines_by_hand(docs)
    assert (got[900], got[902], got[903]) == ("same\nsame\nsame\n", "", "x\ny\nz")


def test_the_pipeline_takes_columns_of_any_name(spark):
    words = " ".join(f"w{i}" for i in range(40))
    rows = [(k, f"{words}\n{k} {k * 7}\nend of {k}", 5, (1, "x"), None) for k in range(6)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_removed int, row struct<`a-b`: int, `c d`: string>, `lines removed.x` int")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, "")
        assert left.columns == docs.columns and left.schema["row"].dataType == docs.schema["row"].dataType
        assert {r.n_removed for r in left.collect()} == {5}
        docs = left
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0


def test_copies_with_blank_lines_are_dropped_as_a_whole(spark):
    text = "first\n\nsecond\n \t\nthird\n\n"
    docs = spark.createDataFrame([(1, text), (2, text), (3, "\n\n"), (4, None)], "doc_id int, text string")
    left = corpus_pipeline.remove_repeated_lines(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in left] == [(1, text), (3, "\n\n"), (4, None)]


def test_fingerprints_tell_edits_apart(spark, prose):
    rows = merkle.compare_with_edits(prose).orderBy("doc_id").collect()
    texts = [r.text for r in prose.orderBy("doc_id").collect()]
    for k, (row, text) in enumerate(zip(rows, texts)):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + texts[(k + 1) % len(texts)][:quarter]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and row.n_chars == len(text)
    assert len({r.fingerprint for r in rows}) == len(set(texts))
    assert np.median([r.near_edited for r in rows]) > 0.6 and np.median([r.near_next for r in rows]) < 0.05
    pair = spark.createDataFrame([("a\nb\n\nc\nd", "a\nb\n\nc\nD\ne")], "one string, other string")
    prints = pair.select(*[merkle.fingerprint(merkle.tree(F.col(c))).alias(c) for c in pair.columns])
    (found,) = prints.select(merkle.edited_paragraphs(F.col("one"), F.col("other"))).first()
    assert [tuple(x) for x in found] == [(1, 1), (1, 2)]


def test_deleted_paragraphs_and_sections_are_edits(spark):
    whole = "a\nb\n\nc\nd"
    cases = {"a\nb\n\nc": [(1, 1)], "a\nb": [(1, 0), (1, 1)], "a": [(0, 1), (1, 0), (1, 1)], whole: []}
    pairs = spark.createDataFrame([(whole, text) for text in cases], "one string, other string")
    prints = [merkle.fingerprint(merkle.tree(F.col(c))) for c in pairs.columns]
    for one, other in (prints, prints[::-1]):
        found = {r.other: [tuple(x) for x in r.edits] for r in pairs.select(
            "other", merkle.edited_paragraphs(one, other).alias("edits")).collect()}
        assert found == cases


def test_huffman_table_reads_back_in_order(spark, odd, tmp_path):
    tokens = huffman_ids.encode_texts(odd)
    tokens.write.parquet(str(tmp_path / "tokens"))
    huffman_ids.write_ids(spark.read.parquet(str(tmp_path / "tokens")), str(tmp_path / "table"))
    back = huffman_ids.read_ids(spark, str(tmp_path / "table")).orderBy("start").collect()
    assert sorted((str(r.doc_id), r.ids) for r in back) == sorted(
        (str(r.doc_id), [*ids_of(r.text), 1]) for r in odd.collect())
    assert [r.doc_id for r in back] == sorted((r.doc_id for r in back), key=lambda i: -1 if i is None else i)
    assert [r.start for r in back] == np.concatenate([[0], np.cumsum([r.n_tokens for r in back])])[:-1].tolist()
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in back)


def test_code_lengths_are_short_and_decodable():
    counts = np.array([2 ** min(k, 40) for k in range(60)])
    lengths = huffman_ids.code_lengths(counts, 8)
    assert lengths.max() == 8 and (0.5 ** lengths).sum() == 1 and (np.diff(lengths) <= 0).all()
    free = huffman_ids.code_lengths(np.array([5, 9, 12, 13, 16, 45]), 16)
    assert free.tolist() == [4, 4, 3, 3, 3, 1]


def test_quality_scores_hold_on_unseen_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1/documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1/labels.parquet")).select("doc_id", F.col("quality").alias("label"))
    scored = kernel_quality.score_documents(docs, labels, F.col("doc_id") % 5 != 0).filter("doc_id % 5 = 0").join(labels, "doc_id")
    rows = scored.toPandas()
    good, bad = (rows.score[rows.label == k].to_numpy() for k in (1, 0))
    above = (good[:, None] > bad).mean() + 0.5 * (good[:, None] == bad).mean()
    assert above > 0.95 and (rows.predicted == rows.label).mean() > 0.95


def test_isotonic_levels_never_fall():
    x, y = kernel_quality.isotonic(np.arange(6.0), np.array([0, 1, 0, 1, 0, 1.0]), np.ones(6))
    assert np.allclose(x, [0, 2.5, 5]) and np.allclose(y, [0, 0.5, 1])
