"""Text operators against their libraries and brute force, on small rows made up for the tests."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from marquee.llm import (anchors, document_likelihood, packing, piece_coding, quality_rules, quotations, recurrent_lm, simhash_dedup,
                         text_fingerprints, token_counts, toxicity, url_rules)
from marquee.llm.components import connected_components
from marquee.llm.texts import vocabulary_file

#: Made-up texts: null, empty, blank, special strings, unusual signs, a very long word, repeats.
ODD = [None, "", " \n\t ", "a", "the  the\n\n the", "<|endoftext|> x", "▁a <s>", "漢字 😀\x00 é", "x" * 3000,
       "one two three " * 400, "one two three " * 400]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "en", "score", "word") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, key string")


def test_token_counts_equal_the_library(spark, odd_docs):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = token_counts.count_tokens(odd_docs, vocabulary_file(spark, "byte_bpe_50k.json")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == {
        i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD)}


def test_pieces_equal_the_library_and_cover_the_source(spark, odd_docs):
    library = sentencepiece.SentencePieceProcessor(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = vocabulary_file(spark, "piece_bpe_32k.model")
    coded = piece_coding.encode_documents(odd_docs, model)
    for row in coded.withColumn("text", piece_coding.decode_ids(coded.ids, model)).collect():
        text = ODD[row.doc_id] or ""
        assert row.ids == library.encode(text) and row.text == library.decode(row.ids)
        assert b"".join(text.encode()[a:b] for a, b in zip(row.begins, row.ends)) == text.encode()


def test_anchors_and_components_equal_all_pairs(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64)]
    for _ in range(500):
        start = rng.choice(prints) if rng.random() < 0.7 else rng.getrandbits(64)
        prints.append(start ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    values = np.unique(np.array(prints, np.uint64).view(np.int64))
    group = {int(v): int(v) for v in values}
    for v in values:
        near = {group[int(x)] for x in values[anchors.bits_apart(values, v) <= 4]}
        group = {k: min(near) if g in near else g for k, g in group.items()}
    links = anchors.near_links(spark.createDataFrame([(int(v),) for v in values], "bits long"), 4, "bits")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {k: found.get(k, k) for k in group} == group


def test_near_duplicates_of_odd_texts(spark, odd_docs):
    found = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(odd_docs).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[9] == found[10] == 9
    kept = simhash_dedup.first_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(set(found.values()))


def test_unrelated_documents_with_one_id_both_stay(spark):
    # Made up for the test: a shared id, repeated rows, and copies without an id.
    one, two = " ".join(f"a{i}" for i in range(50)), " ".join(f"b{i}" for i in range(50))
    rows = [(1, one), (1, two), (1, two), (2, one), (None, two), (None, "c d e f g"), (None, "c d e f g")]
    kept = simhash_dedup.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({(1, one), (1, two), (None, "c d e f g")}, key=str)


def test_quality_filter_keeps_columns_of_any_name(spark, tmp_path):
    # Made up for the test: input columns named like the operator's own.
    text = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, "s", 5, True), (2, "short", "t", 6, False)],
                                 "doc_id long, text string, _stats string, _rule int, _failed boolean")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = quality_rules.good_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, text, "s", 5, True)]


def test_packing_places_every_id_once(spark, odd_docs):
    vocabulary = vocabulary_file(spark, "byte_bpe_50k.json")
    rows = packing.pack_documents(odd_docs, vocabulary, window=64).toPandas()
    for keys, start in ((["doc_id"], "start"), (["sequence_id"], "offset")):
        for _, part in rows.sort_values(start).groupby(keys):
            assert part[start].tolist() == [0, *part.length.cumsum()[:-1]]
    assert rows.groupby("sequence_id").length.sum().max() <= 64
    assert (rows.groupby("doc_id").length.sum() == rows.groupby("doc_id").doc_tokens.max()).all()
    histogram = {30: 7, 34: 5, 64: 2, 1: 9}
    used = Counter()
    for pattern, times in packing.plan(histogram, 64):
        used.update({length: n * times for length, n in Counter(pattern).items()})
        assert sum(pattern) <= 64
    assert used == histogram


def test_fingerprints_follow_shared_text(spark):
    words = [f"w{i}" for i in range(900)]
    texts = [" ".join(words[a:a + 300]) for a in (0, 300, 600)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in text_fingerprints.compare_with_next(docs).collect()}
    assert len(rows) == 5 and all(rows[i].near_edited > 0.3 > rows[i].near_next for i in (1, 2))
    assert rows[3].fingerprint == rows[4].fingerprint
    marks = spark.createDataFrame([("0" * 32,), ("0" * 31 + "7",), ("f" * 32,)], "fingerprint string")
    assert text_fingerprints.near_fingerprints(marks, marks).count() == 5


def test_fingerprints_of_near_equal_texts_are_near_at_every_length():
    # Made up for the test: words, and a script without spaces, cut at many lengths.
    rng = random.Random(5)
    spaced = " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(400))
    for text in (spaced, "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(1000))):
        for size in (100, 200, 399, 400, 800):
            marks = [text_fingerprints.fingerprint(text[:n]) for n in (size - 2, size + 2)]
            assert text_fingerprints.likeness(*marks) > 0.85


def test_near_fingerprints_find_edited_copies_like_all_pairs(spark):
    # Made up for the test: every text has a copy in which one word in fifty is replaced.
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
    texts = [rng.choices(words, k=300) for _ in range(200)]
    copies = [list(text) for text in texts]
    for copy in copies:
        for place in rng.sample(range(300), 6):
            copy[place] = rng.choice(words)
    first, second = ([text_fingerprints.fingerprint(" ".join(t)).hex() for t in side] for side in (texts, copies))
    frames = [spark.createDataFrame([(x,) for x in side], "fingerprint string") for side in (first, second)]
    found = {(r["query"], r.found): r.bits for r in text_fingerprints.near_fingerprints(*frames).collect()}
    pairs = {(a, b): (int(a, 16) ^ int(b, 16)).bit_count() for a in first for b in second}
    assert found == {pair: bits for pair, bits in pairs.items() if bits <= text_fingerprints.NEAR_BITS}
    assert sum(pair in found for pair in zip(first, second)) >= 180


def test_quality_rules_reject_what_labels_reject(spark):
    clean, junk = "plain words of many kinds follow here ", "bad### stuff$$$ all%%% over&&& "
    rows = [(i, " ".join(f"{w}{i}{j}" for j in range(12) for w in (junk if i % 3 == 0 else clean).split())) for i in range(90)]
    docs = spark.createDataFrame([*rows, (100, None), (101, "short")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows], "doc_id long, quality int")
    judged = quality_rules.judge_quality(docs, quality_rules.learn_rules(docs, labels)).collect()
    assert {r.doc_id for r in judged if not r._failed and r._rule == 0} == {i for i, _ in rows if i % 3}


def test_toxicity_learns_marked_words():
    texts = [f"some words here {'vile' if i % 2 else 'mild'} and {i} more".encode() for i in range(200)]
    scores = toxicity.train(texts, [i % 2 for i in range(200)]).scores([b"", b"a vile thing", b"a mild thing"])
    assert scores[1] > 0.5 > scores[2] and 0 <= scores[0] <= 1


def test_toxicity_reads_words_to_their_ends():
    # Made up for the test: words that differ in their last letters only, alone and inside a text without spaces.
    for text in (b"counterrevolution", "漢字".encode() * 40):
        words = toxicity.words_of(text + b"ary")
        assert (toxicity.buckets(text + b"ary") != toxicity.buckets(text + b"ist")).any()
        assert b"".join(w if i == 0 else w[toxicity.LONGEST_WORD // 4:] for i, w in enumerate(words)) == text + b"ary"


def test_toxicity_scores_equal_a_plain_convolution():
    # Made up for the test: an untrained model, and texts shorter than the widest filter.
    model = toxicity.train([], [])
    texts = [b"", b"one", "zwei drei \u00e4ndern".encode(), b"a b c d e f g " * 50]
    for text, score in zip(texts, model.scores(texts)):
        vectors, best = model.embedding[toxicity.buckets(text)].sum(0), []
        for bank in model.filters:
            places = range(len(vectors) - bank.shape[1] + 1)
            best += [max((vectors[p:p + bank.shape[1]] * one).sum() for p in places) for one in bank]
        assert score == pytest.approx(model.probability(np.array(best)), abs=1e-5)


def test_likelihood_of_odd_texts(spark, odd_docs):
    rows = document_likelihood.score_documents(odd_docs, odd_docs).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len((t or "").encode().split()) + 1 for i, t in enumerate(ODD)}
    assert all(r.n_known == r.n_tokens and r.score < 0 and r.base_score < 0 for r in rows)


def test_likelihood_equals_plain_sums(spark, monkeypatch):
    # Made up for the test: few words of their own, so that most fall into buckets; held-out texts with unknown words.
    monkeypatch.setattr(document_likelihood, "KNOWN_WORDS", 60)
    monkeypatch.setattr(document_likelihood, "OWN_WORDS", 20)
    rng = random.Random(9)
    words = [f"W{i}" for i in range(400)]
    texts = [" ".join(words[int(rng.expovariate(0.02)) % 400] for _ in range(rng.randint(0, 60))) for _ in range(300)]
    other = [None, "", "w1 unknown W2\u00a0w3 unknown", "never seen", texts[0] + " " + "w7 " * 200_000]
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    counts = Counter(w for t in texts for w in [*t.lower().split(" "), "\n"] if w)
    total = math.log10(counts.total() + len(counts) + 1)
    for row in document_likelihood.score_documents(frame(other), frame(texts)).collect():
        own = [*(other[row.doc_id] or "").lower().replace("\u00a0", "_").split(), "\n"]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), counts.total())
        assert row.base_score == pytest.approx(sum(math.log10(counts[w] + 1) - total for w in own))
        assert row.score < 0


def test_probabilities_of_all_next_words_add_up(spark):
    # Made up for the test: after training on these texts, the chances of every first word, an unknown one and the end.
    docs = spark.createDataFrame([("a b c",), ("b c d",), ("e",)] * 40, "text string")
    alone = spark.createDataFrame([(0, "")], "doc_id int, text string")
    counts = document_likelihood.count_words(docs)
    vocabulary = document_likelihood.vocabulary_of(counts)
    model = document_likelihood.train_network(docs, vocabulary, 120)
    symbols = np.arange(vocabulary.end + 1)
    state, _ = model.steps(np.zeros((1, 16), np.float32), np.array([[vocabulary.end]]))
    found, _ = model.log_likelihood(np.repeat(state[0], len(symbols), 0), symbols)
    assert np.exp(found).sum() == pytest.approx(1, abs=1e-3)
    assert document_likelihood.score_documents(alone, docs).first().score == pytest.approx(found[-1] / np.log(10), abs=0.3)


def test_training_reads_every_symbol():
    # Made up for the test: one lane more than fits evenly.
    seen = []
    model = recurrent_lm.RecurrentModel(np.zeros(3000, int), np.ones(3000))
    model.log_likelihood = lambda states, symbols, slopes: (seen.extend(symbols.tolist()), np.zeros_like(states))
    model.train(np.arange(2999), 2999, [np.zeros_like(w) for w in model.weights], 0.01)
    assert set(seen) == set(range(2999))


def test_aliases_share_a_block_unless_one_is_allowed(spark):
    pages = spark.createDataFrame([(1, "http://x.com/de/1"), (2, "http://y.net/a"), (3, "http://z.net/b"), (4, None),
                                   (5, "http://x.com/fr/2"), (6, "http://www.z.net/b.html?q")], "page_id long, url string")
    links = spark.createDataFrame([("x.com/de/1", "y.net/a"), ("x.com/de/1", "z.net/b")], "a string, b string")
    verdicts = {r.page_id: r.verdict for r in url_rules.judge_addresses(pages, links, url_rules.RULES).collect()}
    assert verdicts == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "block"}
    more = links.union(spark.createDataFrame([("z.net/b", "x.com/fr/2")], "a string, b string"))
    verdicts = {r.page_id: r.verdict for r in url_rules.judge_addresses(pages, more, url_rules.RULES).collect()}
    assert verdicts[1] == "block" and verdicts[2] == verdicts[3] == "allow"


def test_declared_links_of_every_form(spark):
    # Made up for the test.
    forms = {"http://y.net/a": "y.net/a", "//y.net/b": "y.net/b", "/c": "x.com/c", "d.html": "x.com/de/d", "../e": "x.com/e",
             "./f?q=/../g": "x.com/de/f", "../../../h": "x.com/h", "?q": None, "": None, "mailto:a": None}
    for tag in ('<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'):
        pages = spark.createDataFrame([("https://x.com/de/1", tag.format(f)) for f in forms], "url string, html string")
        links = url_rules.declared_links(pages).collect()
        assert {(r.a, r.b) for r in links} == {("x.com/de/1", b) for b in forms.values() if b}


def test_replies_follow_what_they_quote(spark):
    rows = [(1, 0, "user", "First thing."), (1, 1, "user", "Another topic."), (1, 2, "bot", "> first THING\nAnswer one."),
            (1, 3, "bot", "On Monday Ann wrote:\n>> First thing.\n> Answer one.\nThanks."), (1, 4, "bot", None),
            (1, 4, "bot", None), (None, 1, "bot", "lost")]  # made up for the test
    found = quotations.reply_ordered(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert [(r.thread, r.turn, r.depth, r.reply_to, r.text) for r in found.collect()] == [
        (0, 0, 0, None, "First thing."), (0, 2, 1, 0, "Answer one."), (0, 3, 2, 2, "Thanks."),
        (1, 1, 0, None, "Another topic."), (4, 4, 0, None, "")]


def test_unquoted_text_stays_as_it_is(spark):
    # Made up for the test: code, and a line that only looks like the start of a quotation.
    own = ["  def f():\n      return 1\n", "The author wrote:\nStay calm.", "> Stay calm.\n\n    code()\nAnn wrote:"]
    rows = [(1, i, "user", t) for i, t in enumerate(own)]
    found = quotations.reply_ordered(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.turn: r.text for r in found} == {0: own[0], 1: own[1], 2: "    code()\nAnn wrote:"}


def test_replies_find_messages_they_quote_in_part(spark):
    # Made up for the test: two of three paragraphs, two of four lines, and a line that an earlier message has too.
    rows = [(1, 0, "user", "One.\n\nTwo.\n\nThree."), (1, 1, "user", "Alpha\nBeta\nGamma\nDelta"),
            (1, 2, "bot", "> Two.\n>\n> Three.\nYes."), (1, 3, "bot", "> Beta\n> Gamma\nNo."),
            (1, 4, "user", "Two.\nFour.\nFive."), (1, 5, "bot", "> Two.\n> Four.\nWell."), (1, 6, "bot", "> Six.\n> Seven.\nNew.")]
    found = quotations.reply_ordered(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {r.turn: r.reply_to for r in found.collect()} == {0: None, 1: None, 2: 0, 3: 1, 4: None, 5: 4, 6: None}


def test_long_chains_of_replies_reach_their_first_message(spark):
    # Made up for the test: every message quotes the one before.
    rows = [(1, i, "user", (f"> Message {i - 1}.\n" if i else "") + f"Message {i}.") for i in range(21)]
    found = quotations.reply_ordered(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert [(r.thread, r.turn, r.depth, r.text) for r in found.collect()] == [(0, i, i, f"Message {i}.") for i in range(21)]
