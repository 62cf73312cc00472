"""Text operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeledger.llm import (
    components,
    decontamination,
    language,
    pieces,
    quality,
    sharding,
    simhash,
    warc,
    weighted_fingerprints,
)

SCHEMA = "doc_id long, text string, fp string, score string"
ODD = [(1, None), (2, ""), (3, " \n "), (4, "###"), (5, "word"), (5, "word"), (6, "x" * 30_000), (None, "no id here")]


def _docs(spark, rows):
    """Documents with extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "own", "own") for i, t in rows], SCHEMA)


def _random_texts(n, words=60, seed=1):
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(5000)}" for _ in range(words)) for _ in range(n)]


def _closure(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                low = min(group[a], group[b])
                if linked(a, b) and (group[a], group[b]) != (low, low):
                    group[a] = group[b] = low
                    changed = True
    return group


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


@pytest.mark.parametrize("paired", [64, 2])
def test_fingerprint_links_connect_all_within_two_bits(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", paired)
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for base in list(prints)[:20]:
        for _ in range(4):
            prints.add(base ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"))
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    expected = _closure(signed, lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2)
    assert {p: found.get(p, p) for p in signed} == expected


def test_near_duplicates_with_odd_rows(spark):
    text = _random_texts(1, 400)[0]
    rows = [*ODD, (10, text), (11, text.upper()), (12, text)]
    found = [(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(_docs(spark, rows)).collect()]
    assert len(found) == len(rows)
    group = {i: c for i, _, c in found}
    assert group[10] == group[11] == group[12] == 10
    assert {i for i, p, _ in found if p == "0" * 16} == {1, 2, 3} and group[3] == 1
    assert simhash.near_duplicate_groups(_docs(spark, [])).count() == 0


def test_quality_model_separates_held_out_rows(spark):
    good, bad = _random_texts(300), [t.replace(" ", "%%% ") for t in _random_texts(300, seed=2)]
    docs = _docs(spark, [*enumerate(good), *enumerate(bad, 1000), *((5000 + (i or 0), t) for i, t in ODD)])
    labels = spark.createDataFrame([(i, 1) for i in range(200)] + [(1000 + i, 0) for i in range(200)], "doc_id long, quality int")
    scored = quality.fit_quality_model(docs, labels).scored(docs, name="found").collect()
    assert all((r.found >= 0.7) == (r.doc_id < 1000) for r in scored if r.doc_id < 2000)
    assert all(0 <= r.found <= 1 for r in scored)
    assert quality.fit_quality_model(docs, labels.limit(0)).scored(docs, name="found").filter("found < 0.99").count() == 0


def test_commonest_words_fill_the_last_places_from_ties(spark):
    often = [("en", f"often{i}", 1000 + i) for i in range(50)]
    once = [("en", f"once{i}", 1) for i in range(4000)]
    rows = [*often, *once, *(("fr", f"rare{i}", 1) for i in range(30))]
    counts = spark.createDataFrame(rows, "lang string, word string, n long")
    kept = {(r["lang"], r["word"]) for r in language._commonest_words(counts, limit=1050).collect()}
    assert {("en", word) for _, word, _ in often} <= kept  # the common ones all stay
    assert sum(lang == "fr" for lang, _ in kept) == 30  # so do all words of a small vocabulary
    assert 850 < sum(word.startswith("once") for _, word in kept) < 1150
    assert language._commonest_words(counts, limit=50).filter("word like 'once%'").count() == 0


def test_letter_groups_are_counted_over_all_words(spark):
    words = [("en", "as", 2), ("en", "é", 1), ("de", "as", 5)]
    found = {(r.lang, r.word): r.n for r in language._gram_counts(spark.createDataFrame(words, "lang string, word string, n long")).collect()}
    expected = Counter()
    for lang, word, n in words:
        for size in (1, 2, 3, 4):
            for i in range(len(word) + 3 - size):
                expected[lang, f"^{word}$"[i : i + size]] += n
    assert found == expected


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "der Hund", "de"), (2, "the dog", "en")], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    assert [model.predict(t)[0] for t in ("½", "², 3", "", None, "½dog²")] == ["und"] * 4 + ["en"]
    for nothing in (docs.limit(0), docs.withColumn("lang", F.lit(None).cast("string"))):
        empty = language.fit_language_model(nothing)
        assert empty.predict("the dog") == ("und", 0.0)
        assert docs.select(empty.column(F.col("text")).alias("of")).filter("of.lang_pred = 'und'").count() == 2


def test_language_of_known_and_unseen_words(spark):
    rows = [(i, "the cat and the dog with thing", "en") for i in range(30)] + [(i, "der hund und die katze mit ding", "de") for i in range(30, 60)]
    model = language.fit_language_model(spark.createDataFrame([*rows, (99, None, "en"), (98, "x", None)], "doc_id long, text string, lang string"))
    assert model.predict("The dog and the cat")[0] == "en" and model.predict("hunde und katzen")[0] == "de"
    assert model.predict("thingwith")[0] == "en"
    assert [model.predict(t) for t in (None, "", "123 !?")] == [("und", 0.0)] * 3


def test_pieces_equal_the_library_and_round_trip():
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = pieces.load_vocabulary(model)
    texts = [*_random_texts(20), "", " ", "  a  b ", "aaaaaaaaaaaa aaa", "日本語\n\n\tx", "<s> <0x0A>", "é ﬁ ①", "=" * 70, "a" * 3000]
    ids = [i.tolist() for i in vocabulary.encode(texts)]
    assert ids == SentencePieceProcessor(model_file=model).encode(texts)
    assert [vocabulary.decode(i) for i in ids] == texts
    assert [i.tolist() for i in vocabulary.encode([None])] == [[]]


def test_shards_are_even_whole_and_gapless(spark):
    rows = [*enumerate(_random_texts(600)), *((1000 + i, "copied text " * 9) for i in range(20)), *ODD]
    packed = sharding.pack_documents(_docs(spark, rows), shards=4).toPandas()
    assert len(packed) == len(rows)
    assert packed[packed.doc_id.between(1000, 1019)].shard.nunique() == 1
    for _, shard in packed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert sharding.pack_documents(_docs(spark, [])).count() == 0


def test_fingerprint_likeness_estimates_generalised_jaccard(spark):
    draw = random.Random(5)
    pairs, exact = [], []
    for i in range(60):
        # Words of its own for each pair, so that the errors are independent.
        a = [f"t{i}-{draw.randrange(60)}" for _ in range(120)]
        b = a[: 2 * i] + [f"t{i}-{draw.randrange(60)}" for _ in range(120 - 2 * i)]
        x, y = Counter(a), Counter(b)
        exact.append(sum((x & y).values()) / sum((x | y).values()))
        pairs.append((i, " ".join(a), " ".join(b)))
    prints = weighted_fingerprints.weighted_signatures(spark.createDataFrame(pairs, "i int, a string, b string"), ["i"], ["a", "b"])
    near = prints.select("i", weighted_fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).orderBy("i").toPandas().near
    error = near.to_numpy() - np.array(exact)
    assert abs(error.mean()) < 0.03 and np.abs(error).max() < 0.3


def test_samples_of_one_repeated_word_are_independent(spark):
    rows = [(i, " ".join([f"only{i}"] * 20), " ".join([f"only{i}"] * 40)) for i in range(200)]
    prints = weighted_fingerprints.weighted_signatures(spark.createDataFrame(rows, "i int, a string, b string"), ["i"], ["a", "b"])
    near = prints.select(weighted_fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).toPandas().near
    # 64 independent samples of probability a half have a standard error of 1/16.
    assert abs(near.mean() - 0.5) < 0.02 and near.std() < 0.08


def test_fingerprints_of_odd_rows(spark):
    found = weighted_fingerprints.weighted_signatures(_docs(spark, ODD), ["doc_id"], ["text"]).collect()
    prints = {r.doc_id: r.text for r in found}
    assert prints.keys() == {i for i, _ in ODD} and prints[1] == prints[2] == prints[3] != prints[5]
    assert weighted_fingerprints.weighted_signatures(_docs(spark, []), ["doc_id"], ["text"]).count() == 0


def test_archives_round_trip_through_small_ranges(spark, tmp_path):
    pages = [(i, f"http://a.example/{i} x", f"<p>{'é' * (i * 37 % 500)}</p>" * 9) for i in range(60)]
    pages += [(100, None, None), (101, "u", ""), (102, "u", pages[3][2])]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/pages")
    found = {r.page_id: r for r in warc.read_archives(archives, range_bytes=700).collect()}
    last = {}
    for i, _, html in pages:
        last[html or ""] = max(i, last.get(html or "", i))
    for i, _, html in pages:
        payload, original = (html or "").encode(), last[html or ""]
        expected = ("response", None) if original == i else ("revisit", original)
        assert (found[i].record_type, found[i].refers_to) == expected
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), warc.sha1_base32(payload))
    assert len(found) == len(pages)


def test_archives_are_read_without_a_partition_setting(spark, no_partition_setting, tmp_path):
    archives = warc.write_archives(spark.createDataFrame([(1, "u", "<p>a</p>")], "page_id long, url string, html string"), f"{tmp_path}/pages")
    assert [r.page_id for r in warc.read_archives(archives).collect()] == [1]


def test_reworded_benchmark_questions_are_found(spark):
    item = "If a farmer called Anna sells 12 apples and then Anna buys 30 kg of pears, how many fruits does the farmer own after that long day?"
    items = spark.createDataFrame([(1, item), (1, item), (2, "too short"), (3, None)], "item_id long, text string")
    changed = item.replace("Anna", "Peter").replace("12", "45").replace("30", "7")
    mixed = item.replace("called Anna", "called Peter").replace("then Anna", "then Maria").replace("12", "45").replace("30", "7")
    rows = [*ODD, (20, f"Before it. {item} After."), (21, changed), (22, mixed), (23, _random_texts(1)[0])]
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(_docs(spark, rows), items).collect()}
    assert found == {(20, 1), (21, 1)}


def test_benchmark_question_is_found_beside_another_version_of_it(spark):
    item = "If a farmer called Anna sells 12 apples and then Anna buys 30 kg of pears, how many fruits does the farmer own after that long day?"
    other = item.replace("Anna", "Peter").replace("12", "45").replace("30", "7")
    mixed = item.replace("called Anna", "called Peter").replace("then Anna", "then Maria")
    rows = [(1, f"{item} {other}"), (2, f"{mixed} {_random_texts(1)[0]} {item}"), (3, mixed)]
    found = decontamination.benchmark_matches(_docs(spark, rows), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {1, 2}


def test_names_at_the_start_of_sentences_may_change(spark):
    item = "Tom has 3 apples. Tom buys 4 more apples at the market. How many apples does Tom have now?"
    mixed = item.replace("Tom has", "Anna has").replace("Tom buys", "Maria buys")
    rows = [(1, item), (2, item.replace("Tom", "Anna")), (3, mixed), (4, item.lower().replace("tom", "Tom")), (5, f"Question: {item}")]
    found = decontamination.benchmark_matches(_docs(spark, rows), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {1, 2, 4, 5}


def test_short_and_numeric_benchmark_questions_are_found_exactly(spark):
    texts = ["Who wrote Hamlet?", "Compute 15 * 3 + 8.", "What is 12 + 30 - 7 * 4?", "1 2 3 4 5 6 7 8", " ? "]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    rows = [*ODD, (10, f"So: {texts[0]} {texts[1]}"), (11, f"{texts[2]} Yes, {texts[3]} 9"), (12, "Who wrote Faust? Compute 15 * 3 + 9. 1 2 3 4 5 6 7 9"), (13, texts[0])]
    found = {(r.doc_id, r.item_id, r.share) for r in decontamination.benchmark_matches(_docs(spark, rows), items).collect()}
    assert found == {(10, 0, 1.0), (10, 1, 1.0), (11, 2, 1.0), (11, 3, 1.0), (13, 0, 1.0)}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    one, two, three = _random_texts(3, seed=5)
    rows = [(4, one), (2, one), (2, two), (None, three), (None, three), (9, None), (8, " "), (2, one)]
    kept = simhash.without_near_duplicates(_docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "fp", "score"]
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(2, one), (2, two), (None, three), (8, " ")}
    assert kept.count() == 4
    assert simhash.without_near_duplicates(_docs(spark, [])).count() == 0
