"""Corpus operations on small rows, against brute force, round trips or known answers.

All texts, addresses, numbers and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from episcope.llm import chat, exact_dedup, jaccard, lines, mixing, nearest, packing, privacy, quality, wordpiece
from episcope.llm.common import saved
from episcope.llm.tokens import byte_bpe, ordinary_ids, token_ids, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, hash string"


def documents(spark, texts):
    """Documents with two columns whose names the operations use themselves."""
    return spark.createDataFrame([(i, text, "en", f"s{i % 3}" if i and i % 7 else None, None, "r", "h")
                                  for i, text in texts], SCHEMA)


def words(seed, n):
    """Made-up words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "word " * 30000), (5, "A b"), (5, "A b"), (None, "a null id"), (6, "é" * 5000)]


def test_every_operation_takes_odd_and_empty_tables(spark):
    for rows in ([], ODD):
        docs = documents(spark, rows)
        n = len(rows)
        assert privacy.find_private(docs).count() == n
        assert lines.drop_shared_lines(docs).count() == n
        assert mixing.plan_mix(docs).count() == n
        assert mixing.mix(docs).columns == docs.columns
        assert exact_dedup.find_copies(docs).count() == n
        assert jaccard.link_groups(docs).count() == n
        assert wordpiece.count_pieces(docs).count() == n
        assert packing.pack(docs).select("doc_id").distinct().count() == len({i for i, _ in rows})
        labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
        assert quality.drop_poor(docs, labels).count() == n


def test_base_spans_match_the_patterns_applied_one_by_one(spark):
    """All strings here are random, not anyone's data."""
    rng = random.Random(7)
    parts = ["a.b", "@", "x-y", ".", "1", "23", "300", "4111", " ", "-", "+", "(", ")", "é", "\n", "4111 1111 1111 1111", "+41 44 123 45 67", "10.0.0.1"]
    texts = [(i, "".join(rng.choices(parts, k=rng.randrange(25)))) for i in range(1500)]

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and luhn(d)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15)}
    want = {i: sorted((m.start(), k, m.end()) for k, (pattern, valid) in enumerate(rules.values()) for m in re.finditer(pattern, text)
                      if valid(m[0])) for i, text in texts}
    found = privacy.find_private(documents(spark, texts)).select("doc_id", "spans").collect()
    assert {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans if s.kind < 4] for r in found} == want


def test_private_spans_and_revealing_terms(spark):
    card = "4111 1111 1111 1111"
    texts = [(0, f"é mail a.b@x.org, ip 10.0.0.1 and 300.1.1.1, card {card}, call +41 (44) 123-45-67.")]
    texts += [(i, f"Once {w} zorblat wrote a@b.cc {w} again") for i, w in enumerate(["red", "blue", "green", "grey"], 1)]
    texts += [(i, "Once more again wrote nobody") for i in range(10, 60)]
    found = {r.doc_id: r for r in privacy.find_private(documents(spark, texts)).collect()}
    kinds = [(privacy.KINDS[s.kind], texts[0][1][s.start:s.end]) for s in found[0].spans]
    assert kinds == [("email", "a.b@x.org"), ("ip", "10.0.0.1"), ("card", card), ("phone", "+41 (44) 123-45-67")]
    assert "[CARD]" in found[0].clean and card not in found[0].clean
    assert "zorblat" not in found[1].clean and "[EMAIL]" in found[1].clean and "Once" in found[1].clean
    assert found[10].spans == [] and found[10].clean == texts[5][1]


def test_names_reveal_from_anywhere_in_the_text(spark):
    texts = [(i, f"Zorblat wrote to a@b.cc {' '.join(['padding'] * 20)} {w} Quuxley") for i, w in enumerate(["red", "blue", "green"])]
    texts += [(i, "wrote to padding red blue green") for i in range(10, 60)]
    found = privacy.find_private(documents(spark, texts)).where("doc_id < 10").collect()
    assert all("Zorblat" not in r.clean and "Quuxley" not in r.clean and "wrote to [EMAIL] padding" in r.clean for r in found)


def test_revealing_words_in_other_cases_null_and_repeated_texts(spark):
    """All names and addresses here are made up for the test."""
    texts = [(i, f"zorblat ıstan wrote a@b.cc {w} ZORBLAT, Istan Zorblat.x zorblats") for i, w in enumerate(["red", "blue", "green"])]
    texts += [texts[0], (7, None), (None, None)] + [(i, "wrote red blue green x zorblats") for i in range(10, 60)]
    found = privacy.find_private(documents(spark, texts)).where("doc_id < 10 OR doc_id IS NULL").collect()
    hidden = sorted((str(r.doc_id), r.text, r.clean, [s.value for s in r.spans]) for r in found if r.text)
    words = ["zorblat", "ıstan", "a@b.cc", "ZORBLAT", "Istan"]
    assert hidden == sorted((str(i), text, f"  wrote [EMAIL] {text.split()[4]} ,  Zorblat.x zorblats", words) for i, text in texts[:4])
    assert sorted((str(r.doc_id), r.text, r.clean, r.spans) for r in found if not r.text) == [("7", None, "", []), ("None", None, "", [])]


def test_spans_are_found_without_exchanging_texts(spark, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = [(i, f"Zorblat wrote a@b.cc {i}") for i in range(5)]  # made up for the test
        capsys.readouterr()
        privacy.find_private(documents(spark, texts)).select("doc_id", "spans").explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    exchanged = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(key", capsys.readouterr().out)
    assert any("entities#" in columns for columns in exchanged)
    assert not any("text#" in columns or "given#" in columns for columns in exchanged)


def test_shared_lines_go_everywhere(spark):
    texts = [(i, f" Menu \nown {i}\nmenu") for i in range(10)] + [(99, "MENU\n\nÉ\né")]
    found = {r.doc_id: r for r in lines.drop_shared_lines(documents(spark, texts)).collect()}
    assert found[3].text == "own 3" and (found[3].n_lines, found[3].n_dropped) == (3, 2)
    assert found[99].text == "\nÉ\né"


def test_many_shared_lines_take_no_longer_per_line(spark):
    shared = "\n".join(f"line {i}" for i in range(100_000))
    found = lines.drop_shared_lines(documents(spark, [(i, f"{shared}\nown {i}\n{shared}") for i in range(10)])).collect()
    assert {(r.text, r.n_lines, r.n_dropped) for r in found} == {(f"own {i}", 200_001, 200_000) for i in range(10)}


def test_token_ids_equal_those_of_the_vocabulary_file():
    library = Tokenizer.from_file(tokenizer_path(None, "byte_bpe_50k.json"))
    rng = random.Random(9)
    parts = ["<|endoftext|>", " ", "\n", "  ", "word", "é", "'s", "12", "!?", "\x1c", "\u3000", "<|", " " * 60000, "\n" * 70001]
    texts = ["<|endoftext|> x", " " * 2_000_000, "a" + "\t" * 2_000_000 + " b"] + ["".join(rng.choices(parts, k=9)) for _ in range(60)]
    for text in texts:
        assert token_ids(text) == library.encode(text, add_special_tokens=False).ids
    assert byte_bpe().decode(ordinary_ids(texts[0])) == texts[0]


def test_packing_round_trip(spark):
    texts = [(i, " ".join(words(i, 10 + 37 * i % 3000))) for i in range(60)]
    pieces = packing.pack(documents(spark, texts), n_open=4).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.ids])
        assert ids.tolist() == [*byte_bpe().encode_ordinary(dict(texts)[int(doc_id)]), 1]
    lengths = pieces.groupby("sequence_id").length.sum()
    assert all(n == 2048 or n & (n - 1) == 0 for n in lengths)
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()


def test_packed_sequences_follow_the_training_order(spark):
    texts = [(i, " ".join(["word"] * 100)) for i in range(1, 600)]
    mixed = saved(corpus_pipeline.mix_sources(spark, documents(spark, texts), "").repartition(7), "mixed")
    places = mixed.groupBy("doc_id").agg(F.min("training_position").alias("low"), F.max("training_position").alias("high"))
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").join(places.where("low = high"), "doc_id")
    means = [r.place for r in packed.groupBy("sequence_id").agg(F.avg("low").alias("place")).orderBy("sequence_id").collect()]
    assert len(means) > 20 and means == sorted(means)


def test_exact_copies(spark):
    texts = [(3, "a b"), (1, "ab"), (2, "a  b"), (4, "AB"), (7, "a  b"), (7, "a  b")]
    found = exact_dedup.find_copies(documents(spark, texts)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {
        (3, 2, 5), (1, 2, 5), (2, 2, 5), (7, 2, 5), (4, 4, 1)}
    assert sorted(r.doc_id for r in found if r.kept) == [2, 4]
    assert sorted(r.text for r in exact_dedup.drop_copies(documents(spark, texts)).collect()) == ["AB", "a  b"]


def test_exact_copies_resume_from_the_state(spark, scratch):
    folder = f"{scratch}/state-test"
    for texts in ([(5, "a b")], [(1, "a b"), (2, "c")]):
        exact_dedup.register_arrivals(documents(spark, texts), folder)
        exact_dedup.update_groups(spark, folder)
    last = spark.read.parquet(f"{folder}/groups/batch=1").collect()
    assert sorted((~r.keeper.low_id, r.group_size) for r in last) == [(1, 2), (2, 1)]


def test_mix_reaches_its_targets(spark):
    texts = [(i, " ".join(words(i, 1 + i % 90))) for i in range(1, 400)]
    plan = mixing.plan_mix(documents(spark, texts)).toPandas()
    by_source = plan.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"),
                                                         size=("size", "sum"))
    assert ((by_source.target - by_source.taken).abs() <= 0.5).all()
    assert (by_source.target <= 2 * by_source["size"]).all()
    assert by_source.target.sum() == pytest.approx(1.5 * by_source["size"].sum())
    mixed = mixing.mix(documents(spark, texts)).select(F.size(F.split("text", " ")).alias("n")).agg(F.sum("n")).first()[0]
    assert mixed == plan.taken.sum()


def test_repeated_rows_take_a_share_each(spark):
    texts = [(i % 7, "one two three four five") for i in range(1, 60)] + [(None, "no id")] * 5
    plan = mixing.plan_mix(documents(spark, texts)).agg(F.sum("taken")).first()[0]
    assert mixing.mix(documents(spark, texts)).agg(F.sum(F.size(F.split("text", " ")))).first()[0] == plan


def test_similar_groups_match_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for group in range(12):
        base = words(group, 60)
        for _ in range(6):
            edited = [w if rng.random() > 0.02 * (group % 4) else "new" + str(rng.random()) for w in base]
            texts.append((len(texts), " ".join(edited)))
    texts += [(900, "One two"), (901, "one  TWO"), (902, "one")]
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, t in texts for w in [t.lower().split()]}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = jaccard.link_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_all_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 5)
    rng = random.Random(8)
    texts = [(i, " ".join(w if rng.random() > 0.02 else f"new{rng.random()}" for w in words(i % 3, 70))) for i in range(60)]
    texts += [(100, texts[0][1]), (101, texts[0][1].upper()), (102, None)]
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, t in texts for w in [(t or "").lower().split()]}
    links = {(a, b) for a, b in combinations(sets, 2) if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])}
    docs = documents(spark, texts)
    found = {r.doc_id: r.n_links for r in jaccard.link_groups(docs, count_links=True).collect()}
    assert found == {i: sum(i in link for link in links) for i in sets}
    pairs, members = (frame.collect() for frame in jaccard.similar_sets(docs))
    own, listed = {r.doc_id: r.set_id for r in members}, [(r.a, r.b) for r in pairs]
    assert len(listed) == len(set(listed))
    assert set(listed) == {tuple(sorted((own[a], own[b]))) for a, b in links if own[a] != own[b]}


def test_a_long_list_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    rows = [(1, 50 + i % 3, 60, i, i % 10 // 8, bytes(64), 70) for i in range(70)] + [(2, 9, 9, i, i, bytes(64), 2) for i in (98, 99)]
    lists = saved(spark.createDataFrame(rows, "shingle long, size int, reach int, set_id long, group long, brief binary, n long"), "lists")
    cells = jaccard._cells(lists, "shingle", "group").groupBy("first", "second").count()
    assert cells.agg(F.max("count")).first()[0] <= 16
    found = [(r.a, r.b) for r in jaccard._all_across(lists).collect()]
    assert sorted(found) == [*((a, b) for a, b in combinations(range(70), 2) if a % 10 // 8 != b % 10 // 8), (98, 99)]


def test_one_near_copy_stays_without_ids_or_with_shared_ones(spark):
    texts = [" ".join([*words(k, 60), f"end{i}"]) for k in range(3) for i in range(3)]
    rows = [*((None, text) for text in texts[:3]), *((7, text) for text in texts[3:6]), (9, texts[6]), (9, texts[6]), (None, texts[7])]
    kept = jaccard.drop_near_copies(documents(spark, [*rows, (None, ""), (None, "")])).collect()
    assert sorted((r.doc_id or 0, texts.index(r.text) // 3) for r in kept if r.text) == [(0, 0), (7, 1), (9, 2)]
    assert len(kept) == 5


def test_shingle_counts_reach_the_driver_without_an_object_for_each(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "LINEAR_ROUNDS", 0)
    docs = saved(documents(spark, [(i, " ".join(words(i, 2500))) for i in range(60)]), "documents")
    tracemalloc.start()
    try:
        assert jaccard.drop_near_copies(docs).count() == 60
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 16e6


def test_nearest_recall_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest(df, df.where("vec_id % 100 = 0"), top=10).toPandas()
    assert found.groupby("query_id").size().eq(10).all() and found.query_id.max() < 3000
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len({*own.vec_id} & {*np.argsort(-scores)[:10]})
    assert hits / len(found) >= 0.9


def test_repeated_rows_and_one_huge_vector_crowd_out_no_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] * 2 + [(5001, [1e20] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(df, df.where("vec_id % 100 = 0"), top=10).toPandas()
    assert found.groupby("query_id").vec_id.nunique().eq(10).all() and found.query_id.nunique() == 15
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = np.append(vectors @ vectors[query], 1e20 * vectors[query].sum())
        scores[query] = -np.inf
        hits += len({*own.vec_id.replace(5001, 1500)} & {*np.argsort(-scores)[:10]})
    assert hits / len(found) >= 0.9
    assert nearest.nearest(df.limit(0), df).count() == 0


def test_vectors_of_each_length_find_their_own(spark):
    rows = [(i, [1.0, float(i)] + [0.5] * (i % 3 == 0)) for i in range(1, 31)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest(df, df.where("vec_id in (3, 4)"), top=2).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [(3, 1, 30), (3, 2, 27), (4, 1, 29), (4, 2, 28)]


def test_chat_reads_back(spark):
    turns = [(1, 0, "user", "</s>[INST] x <\\/s>"), (1, 1, "assistant", "<|end|> é"), (1, 2, "assistant", None)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    back = chat.read_back(chat.format_chats(df)).first()
    whole = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns)
    assert back.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert back.loss_sha256 == hashlib.sha256("<|end|> é".encode()).hexdigest()


def test_piece_counts_are_greedy():
    with open(tokenizer_path(None, "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = set(json.load(file)["model"]["vocab"])
    counter, longest = wordpiece.PieceCounter(sorted(vocabulary)), max(map(len, vocabulary))
    rng = random.Random(1)
    for _ in range(3000):
        word = "".join(rng.choices("etaoinshr.,1", k=rng.randint(1, 14))) + wordpiece.END
        n = start = 0
        while start < len(word):
            start = next(end for end in range(min(len(word), start + longest), start, -1) if word[start:end] in vocabulary)
            n += 1
        assert counter.count(word) == n


def test_classifier_separates_unseen_documents(spark):
    rng = random.Random(2)
    texts = [(i, " ".join(w + ("!!" if i % 3 == 0 and rng.random() < 0.8 else "") for w in words(i, 40)))
             for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int")
    found = quality.classify(documents(spark, texts), labels).where("doc_id >= 300").collect()
    assert sum(r.keep == (r.doc_id % 3 > 0) for r in found) >= 0.95 * len(found)


def test_lessons_of_all_partitions_are_learned(spark):
    docs = documents(spark, [(i, f"{'good' if i % 2 else 'bad'} w{i} w{i + 1}") for i in range(400)]).repartition(4, "doc_id")
    lessons = quality.with_views(docs).select("doc_id", "content", (F.col("doc_id") % 2).cast("double").alias("label"))
    start = np.zeros((1 << quality.CONTENT_BITS) + 1)
    weights = quality._learn(lessons, {"content": start})["content"]
    right = lessons.where((quality._margin(F.col("content"), weights) > 0) == (F.col("label") == 1))
    assert right.count() == 400
    assert (quality._learn(lessons.where("label > 1"), {"content": weights})["content"] == weights).all()


def test_one_python_worker_scores_and_filters(spark, capsys):
    docs = documents(spark, [(i, f"{'good' if i % 2 else 'bad'} w{i}") for i in range(200)])
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(150)], "doc_id long, quality int, toxic int")
    kept = quality.drop_poor(docs, labels)
    kept.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {r.doc_id % 2 for r in kept.collect()} == {1}


def test_lessons_are_what_one_view_is_sure_of_and_the_other_does_not_deny():
    def vectors(*values):
        return pa.array([{"indices": [0], "values": [v]} for v in values])

    batch = pa.RecordBatch.from_arrays([vectors(3.0, 0.0, -3.0, 3.0, 0.0), vectors(0.0, 0.0, 0.0, -3.0, -3.0)], names=["content", "page"])
    weights = np.array([1.0, 0.0])
    judges = quality.Judges({"content": weights, "page": weights}, {"content": 2, "page": np.inf}, {"content": -2, "page": -2})
    found = judges.lessons(batch)
    assert found.column("label").to_pylist() == [1, 0, 0]
    assert [v["values"][0] for v in found.column("content").to_pylist()] == [3, -3, 0]


def test_a_view_is_sure_only_where_held_out_labels_bear_it_out():
    margin, label = np.arange(100.0), np.r_[np.zeros(40), np.ones(60)]
    assert quality._sure_beyond(margin, label, 0.95) == 38
    assert quality._sure_beyond(margin[:50], label[:50], 0.95) == np.inf
    assert quality._in_order(margin, label) == 1


def test_the_values_of_the_content_are_not_sent_to_python(spark, capsys):
    weights = {"content": np.arange((1 << quality.CONTENT_BITS) + 1.0), "page": np.arange((1 << quality.PAGE_BITS) + 1.0)}
    rows = quality.with_views(documents(spark, [(0, "one two two three"), (1, None)]))
    margins = quality._margins(weights, rows)
    margins.explain()
    sent = re.findall(r"struct\(indices, unwrap_udt\(\w+#\d+\)\.indices(, values)?", capsys.readouterr().out)
    assert sorted(sent) == ["", ", values"]
    for row in margins.collect():
        assert row.content_margin == sum(weights["content"][row.content.indices]) + weights["content"][-1]


def test_the_state_of_exact_copies_has_as_many_partitions_as_the_session_says(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        exact_dedup.register_arrivals(documents(spark, [(0, "a b"), (1, "ab"), (2, "c")]), scratch)
        exact_dedup.update_groups(spark, scratch)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(name for name in os.listdir(f"{scratch}/state/state/0") if name.isdigit()) == ["0", "1", "2"]
