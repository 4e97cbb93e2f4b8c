"""The corpus operators against brute force, exact round trips and held-out
accuracy, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from taxaflow.llm import (archives, byte_bpe, decontamination, language_model, line_templates, near_dedup,
                          quality_model, quality_rules, token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, drop_id long"
WORDS = "river stone walks under green light seven birds open window quiet road music letter garden winter".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts with nulls, empties, repeats, odd characters and a very
    long one."""
    rng = random.Random(4)
    plain = [prose(rng, rng.randint(1, 90)) for _ in range(30)]
    loop = "one two three four five six seven eight nine ten\n" * 6
    return [None, "", " \n\t", "word", plain[0], plain[0], plain[1] + " changed", plain[1], loop, "aaaa" * 50,
            "a\x0bb\x0cc\r\nd\x85e f", "日本語 テキスト 🎉🎉", "don't  stop   it's ###$$$", prose(rng, 30_000), *plain]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names operators might use themselves."""
    rows = [(i, text, "en", "host" if i % 3 else None, len(text or ""), "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_rules_match_brute_force(docs, texts, none):
    found = by_id(quality_rules.judge(docs))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        runs = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        often = {run for run in runs if runs.count(run) > 1} if len(runs) < 2000 else {
            run for run, n in __import__("collections").Counter(runs).items() if n > 1}
        covered = {j + k for j, run in enumerate(runs) if run in often for k in range(8)}
        expected = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                    len(lines) - len(set(lines)), len(covered))
        assert tuple(found[i][name] for name in quality_rules.MEASURES) == expected
        assert found[i].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert quality_rules.judge(none).count() == 0
    assert quality_rules.keep_good(none).count() == 0


def test_bad_hosts_lose_all_documents_and_small_ones_do_not(spark):
    good, rng = prose(random.Random(1), 60), random.Random(2)
    rows = [(i, "too short", "en", "bad") for i in range(95)] + [(i, prose(rng, 60), "en", "bad") for i in range(95, 100)]
    rows += [(i, prose(rng, 60), "en", "fine") for i in range(100, 200)] + [(200, "short", "en", "new"), (201, good, "en", "new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {row.doc_id for row in quality_rules.judge(docs).filter("kept").collect()}
    assert kept == {*range(100, 200), 201}
    assert {row.doc_id for row in quality_rules.keep_good(docs).collect()} == kept
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_near_duplicates_match_brute_force(docs, texts, none):
    found = by_id(near_dedup.near_duplicates(docs))
    bits = {i: near_dedup.simhash(text) & (1 << 64) - 1 for i, text in enumerate(texts)}
    group = {i: i for i in bits}
    for _ in bits:
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 4:
                    group[a] = min(group[a], group[b])
    assert {i: row.component_id for i, row in found.items()} == group
    assert all(row.fingerprint == f"{bits[i]:016x}" for i, row in found.items())
    assert {row.doc_id for row in near_dedup.keep_one_each(docs).collect()} == set(group.values())
    assert near_dedup.near_duplicates(none).count() == 0


def test_rows_with_null_and_repeated_ids_are_kept_by_their_texts(spark):
    one, two, three, four = (prose(random.Random(i), 80) for i in range(20, 24))
    rows = [(None, one), (None, two), (7, two), (5, three), (5, four), (6, four), (None, one)]
    kept = near_dedup.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, one), (7, two), (5, three), (5, four)], key=str)


def test_every_pair_within_the_radius_shares_a_bucket():
    rng = random.Random(3)
    masks = near_dedup.covering_masks(4)
    for _ in range(3000):
        flipped = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped & mask for mask in masks)


def test_blocks_of_a_large_bucket_still_connect(spark):
    rows = [(i, i) for i in range(32)]  # any two differ in at most five bits
    found = near_dedup.near_links(spark.createDataFrame(rows, "id long, bits long"), block=4).collect()
    joined = {i: {i} for i in range(32)}
    for a, b in found:
        assert (a ^ b).bit_count() <= 4
        both = joined[a] | joined[b]
        for member in both:
            joined[member] = both
    assert len(joined[0]) == 32


def test_token_counts_match_the_library(docs, texts, none):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = by_id(token_counts.count_tokens(docs, token_counts.read_pieces()))
    for i, text in enumerate(texts):
        assert (found[i].n_bytes, found[i].n_tokens) == (len((text or "").encode()), len(library.encode(text or "")))
    assert token_counts.count_tokens(none, token_counts.read_pieces()).count() == 0


def test_byte_bpe_matches_the_library_and_decodes(docs, texts, none):
    import tiktoken

    ranks = byte_bpe.read_ranks()
    by_token = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=by_token, special_tokens={})
    encoded = byte_bpe.encode(docs, ranks, block_bytes=500)
    ids, content = by_id(encoded), by_id(byte_bpe.decode(encoded, ranks))
    found = by_id(byte_bpe.digests(docs, ranks))
    for i, text in enumerate(texts):
        expected = library.encode_ordinary(text or "")
        assert ids[i].ids == expected and bytes(content[i].content) == (text or "").encode()
        assert found[i].n_tokens == len(expected)
        assert found[i].ids_sha256 == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.encode(none, ranks).count() == 0


def test_the_pipeline_fails_on_ids_that_do_not_decode(spark, monkeypatch):
    # A made-up rank file in which "z" wrongly has the id of "q".
    tokens = {bytes([b]): b for b in range(256)} | {b"th": 256, b"z": ord("q")}
    ranks = b"\n".join(base64.b64encode(token) + b" %d" % rank for token, rank in tokens.items())
    monkeypatch.setattr(byte_bpe, "read_ranks", lambda: ranks)
    docs = spark.createDataFrame([(1, "the path"), (2, None), (3, "quiz")], "doc_id long, text string")
    found = corpus_pipeline.encode_texts(spark, docs.filter("doc_id < 3"), "").collect()
    assert {row.doc_id: row.n_tokens for row in found} == {1: 6, 2: 0}
    with pytest.raises(Exception, match="document 3 do not decode"):
        corpus_pipeline.encode_texts(spark, docs, "").collect()


def test_recurring_lines_stay_in_one_document_only(spark, docs, none):
    long = "The shop opens at {} and closes late on every day of the week but Sunday"
    own = ["Rain fell", "The gate was shut", "Nobody had seen her since", "Why not"]
    rows = [(i, f"{own[i]}\nSome words of text {'abcd'[i]} here\n{long.format(t)}\n\nPage {i} of 9")
            for i, t in enumerate(["nine", "ten", "eleven", "noon"])] + [(None, long), (9, None), (10, "")]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {row.doc_id: row.text for row in found.collect()}
    assert texts[0] == rows[0][1] and texts[9] is None and texts[10] == "" and texts[None] == long
    assert all(texts[i] == f"{own[i]}\n" for i in (1, 2, 3))
    changed = line_templates.drop_recurring_lines(docs)
    assert changed.columns == docs.columns and changed.count() == docs.count()
    assert line_templates.drop_recurring_lines(none).count() == 0


def test_lines_that_differ_in_white_space_only_are_the_same(spark):
    lines = ["Read more here", "  Read  more here ", "Read\tmore\x0b\x0chere\r", "Read more  here\t", "Read\u00a0more here"]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(
        [(i, f"{line}\n \n\t") for i, line in enumerate(lines)], "doc_id long, text string"))
    assert [row.text for row in found.orderBy("doc_id").collect()] == [
        f"{line}\n \n\t" if i in (0, 4) else " \n\t" for i, line in enumerate(lines)]


def test_each_text_is_shuffled_once_to_lose_its_lines(spark):
    docs = spark.createDataFrame([(1, "a", "web")], "doc_id long, text string, source string")
    changed = line_templates.drop_recurring_lines(docs)
    joined = changed._jdf.queryExecution().analyzed().toString()
    # The text stands beside the other columns, which are packed into one.
    packed = [line for line in joined.splitlines() if "struct(" in line and " AS doc#" in line]
    assert len(packed) == 1 and "source, source#" in packed[0] and "text, text#" not in packed[0]


def test_short_template_lines_are_found_by_their_fixed_words(spark):
    names, places = ["Alice", "Bob", "Carol", "Dan", "Eve", "Finn"], ["Sports", "News", "Arts"]
    ordinary = ["The cat sat on a mat", "The cat ran to her door", "The cat hid under my bed", "The cat woke up very late",
                "There was silence", "Posted by the old harbour wall"]
    rows = [(i, f"Posted by {name} in {places[i % 3]}\n{ordinary[i]}") for i, name in enumerate(names)]
    rows += [(i, f"At the end of {month}\nThere was {month}") for i, month in enumerate(["May", "June", "July"], 20)]
    rows += [(10, "Posted by Gus at noon"), (None, "Posted by Hal in News")]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.doc_id: row.text for row in found.collect()} == {
        doc_id: ordinary[doc_id] if doc_id in range(1, 6) else text for doc_id, text in rows}


def test_short_templates_equal_a_plain_version(spark):
    rng = random.Random(3)
    def token(at: int) -> str:
        return rng.choice("ab" if at < 2 else ["inside"] * (5 if at % 2 else 1) + [f"w{k}" for k in range(4)])

    lines = sorted({tuple(token(at) for at in range(rng.randrange(3, 8))) for _ in range(400)})
    expected = {}
    for line in lines:
        peers = [x for x in lines if len(x) == len(line) and x[:2] == line[:2]]
        shape = tuple(2 * sum(x[at] == token for x in peers) > len(peers) for at, token in enumerate(line))
        if 2 * sum(shape) > len(line) and any(shape[2:]) and "inside" in [x for x, fixed in zip(line, shape) if fixed]:
            expected.setdefault((len(line), line[:2], shape), set()).add(lines.index(line))
    df = spark.createDataFrame([(i, list(line)) for i, line in enumerate(lines)], "leaf long, tokens array<string>")
    found = {}
    for row in line_templates.short_line_templates(df).collect():
        found.setdefault(row.template, set()).add(row.leaf)
    assert len(expected) > 5 and sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_benchmark_items_are_found_when_edited(spark, docs, none):
    rng = random.Random(8)
    items = [(i, " ".join(f"w{rng.randrange(500)}" for _ in range(40))) for i in range(20)]
    edited = items[3][1].split()
    edited[7], edited[20:22] = "other", []
    rows = [(1, "before " + items[0][1] + " after"), (2, "x " * 50 + " ".join(edited)), (3, items[5][1][:60]),
            (4, None), (5, ""), (None, items[1][1]), (6, " ".join(f"w{rng.randrange(500)}" for _ in range(3000)))]
    benchmark = spark.createDataFrame([*items, (50, None), (None, "a b c d e"), items[0]], "item_id long, text string")
    leaks = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {(row.doc_id, row.item_id) for row in leaks.collect()} == {(1, 0), (2, 3)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count()
    assert decontamination.contaminated(none, benchmark).count() == 0


def test_long_benchmark_items_are_found_whole(spark):
    rng = random.Random(9)
    item = [f"w{rng.randrange(5000)}" for _ in range(3000)]
    edited = [word for i, word in enumerate(item) if i % 9]
    rows = [(1, " ".join(["before"] * 700 + item)), (2, " ".join(edited)), (3, " ".join(item[:1000]))]
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(item[40:70]))], "item_id long, text string")
    leaks = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    scores = {(row.doc_id, row.item_id): row.score for row in leaks}
    assert set(scores) == {(1, 0), (2, 0), (1, 1), (2, 1), (3, 1)}
    assert scores[1, 0] == scores[1, 1] == scores[3, 1] == 1


def test_items_with_words_added_throughout_are_found(spark):
    item = [f"w{i}" for i in range(60)]
    added = " ".join(word + " more" * (i % 3 == 2) for i, word in enumerate(item))
    leaks = decontamination.contaminated(spark.createDataFrame([(1, added)], "doc_id long, text string"),
                                         spark.createDataFrame([(0, " ".join(item))], "item_id long, text string"))
    assert [(row.doc_id, round(row.score, 2)) for row in leaks.collect()] == [(1, 0.68)]


def test_one_decisive_passage_of_a_long_document_is_learned(spark):
    rng = random.Random(12)
    rows = []
    for i in range(240):
        parts = [prose(rng, 170) for _ in range(30)]
        if i % 2:
            parts[rng.randrange(30)] = "### " * 256
        rows.append((i, " ".join(parts)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality_model.train(table, spark.createDataFrame([(i, 1 - i % 2) for i in range(160)], "doc_id long, quality int"))
    scores = by_id(quality_model.score(table, model))
    assert np.mean([(scores[i].score < 0.5) == (i % 2 == 1) for i in range(160, 240)]) > 0.9


def test_many_copies_of_a_leaking_document_are_all_found(spark):
    item = [f"w{i}" for i in range(40)]
    edited = " ".join("other" if i % 6 == 5 else word for i, word in enumerate(item))
    rows = [(0, " ".join(item)), *((i, f"copy {edited}") for i in range(1, 101))]
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    leaks = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {row.doc_id for row in leaks.collect()} == set(range(101))


def test_alignment_matches_the_plain_recurrence():
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 4, rng.integers(1, 20)) for _ in range(40)]
    items = [rng.integers(0, 4, rng.integers(1, 12)) for _ in range(40)]
    for a, b, score in zip(texts, items, decontamination.alignment_scores(texts, items), strict=True):
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                best[i + 1, j + 1] = max(0, best[i, j] + (1 if a[i] == b[j] else -1), best[i, j + 1] - 1, best[i + 1, j] - 1)
        assert best.max() == score


ARC = (b"filedesc://old.arc 0.0.0.0 20010203040506 text/plain 80\n1 0 Example\n"
       b"URL IP-address Archive-date Content-type Archive-length\n\n\n\n\n\n\n\n\n\n\n\n\n")


def test_arc_records_become_warc_records_that_read_back(spark, tmp_path):
    page = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n<p>\r\n\r\nWARC/1.1 \xc3\xa9</p>"
    other = b"no head at all"
    content = ARC[:58 + 80]
    for url, body in (("http://a/x y", page), ("http://b/", other), ("http://c/", page)):
        content += f"{url} 192.0.2.1 20010203040506 text/html {len(body)}\n".encode() + body + b"\n"
    source = spark.createDataFrame([("old.arc", bytearray(content)), ("empty.arc", bytearray(b""))], "path string, content binary")
    records = archives.mark_revisits(archives.convert(source), ["uri"])
    archives.write_warc(records, str(tmp_path / "warc"))
    found = by_id(archives.read_warc(spark, str(tmp_path / "warc")), "uri")
    payload = page.partition(b"\r\n\r\n")[2]
    assert found["http://a/x y"].payload_digest == archives.digest(payload) == found["http://c/"].payload_digest
    assert found["http://a/x y"].record_type == found["http://b/"].record_type == "response"
    assert found["http://c/"].record_type == "revisit" and found["http://c/"].payload_bytes == len(payload)
    assert found["http://c/"].refers_to == found["http://a/x y"].record_id


def test_an_archive_without_records_reads_as_none(spark, tmp_path):
    archives.write_warc(archives.mark_revisits(archives.convert(
        spark.createDataFrame([("empty.arc", bytearray(b""))], "path string, content binary")), ["uri"]), str(tmp_path / "warc"))
    assert archives.read_warc(spark, str(tmp_path / "warc")).collect() == []


def test_language_model_scores(spark, docs, texts, none):
    from pyspark.sql import functions as F

    found = by_id(language_model.score_texts(docs, F.col("doc_id") % 5 != 1))
    learned = __import__("collections").Counter(
        word for i, text in enumerate(texts) if i % 5 != 1 for word in language_model.words_of(text))
    total, distinct = sum(learned.values()), len(learned)
    for i, text in enumerate(texts):
        words = language_model.words_of(text)
        base = sum(np.log10((learned[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(learned[w] > 0 for w in words))
    assert language_model.score_texts(none, F.lit(True)).count() == 0


@pytest.mark.parametrize("module, label, bad", [
    (toxicity, "toxic", lambda text: text.replace("stone", "zorgling").replace("birds", "zorgful")),
    (quality_model, "quality", lambda text: text.replace(" ", "### "))])
def test_classifiers_are_right_on_held_out_documents(spark, docs, none, module, label, bad):
    rng = random.Random(5)
    rows = [(i, bad(prose(rng, 80)) if i % 2 else prose(rng, 80)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if label == "toxic" else 1 - i % 2) for i in range(300)],
                                   f"doc_id long, {label} int")
    model = module.train(table, labels)
    scores = by_id(module.score(table, model))
    right = [(scores[i].score >= 0.5) == ((i % 2 == 1) == (label == "toxic")) for i in range(300, 400)]
    assert np.mean(right) > 0.95
    assert all(0 <= row.score <= 1 for row in by_id(module.score(docs, model)).values())
    assert module.train(table, labels.limit(0)) is None and module.score(none, None).count() == 0
