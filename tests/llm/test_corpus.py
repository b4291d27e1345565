"""Corpus operators on small documents made up for the tests, against brute force,
other libraries, or held-out labels."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import (decontaminate, jobs, mixing, near_duplicates, private_data, quality, repeats,
                        secret_scan, tokens, tool_chats, toxicity)
from tarmac.llm.documents import flat, read_documents
from tarmac.llm.fm_index import FMIndex
from tarmac.session import materialize

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, row_key int, spans int"


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def documents(spark, texts, sources=("a", "b", None)):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, t, None, sources[i % len(sources)], None if t is None else len(t), "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words=120, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def odd_texts():
    base = prose(1)
    near = [" ".join(w if i not in range(5 * k, 5 * k + 3) else f"new{k}" for i, w in enumerate(base.split()))
            for k in range(8)]
    return [None, "", " \n\t", "one", "one", "two words", base, base, base + " tail", *near, base.upper(),
            "é" * 300, "é" * 301, "ab" * 400, prose(2) + "\n" + base[:260], prose(3) + base[30:260] + prose(4),
            prose(5, 20_000), *(prose(6 + i) for i in range(10))]


# --- near duplicates and repeats ------------------------------------------------

def components(texts, words, percent):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, words, percent):
    texts = odd_texts()
    got = near_duplicates.near_duplicates(documents(spark, texts), words, percent).drop("row_key", "component_key")
    assert sorted(map(tuple, got.collect())) == components(texts, words, percent)


def test_large_family_is_compared_in_blocks(spark):
    base = prose(1, 100, 10_000).split()
    texts = [" ".join([*base[:i % 90], f"edit{i}", *base[i % 90:]]) for i in range(600)]
    got = near_duplicates.near_duplicates(documents(spark, texts), 3, 85)
    assert {r["component_id"] for r in got.collect()} == {0}


def test_blocks_of_a_large_family_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 4)
    chain = prose(1, 400, 10_000).split()
    texts = [" ".join(chain[6 * i:6 * i + 100]) for i in range(40)] + [prose(2, 100) + f" {i}" for i in range(20)]
    texts += [" ".join(chain[6 * i:6 * i + 50] + prose(3, 50).split()) for i in range(20)]
    random.Random(0).shuffle(texts)
    got = near_duplicates.near_duplicates(documents(spark, texts), 3, 85).drop("row_key", "component_key")
    assert sorted(map(tuple, got.collect())) == components(texts, 3, 85)


def phrase_in_many_places():
    """A phrase too short to be a repeat, which goes on alike in some places only."""
    phrase, after = prose(40)[:190], [prose(50 + i)[:100] for i in range(5)]
    return [prose(100 + i) + phrase + after[i % 5][:i] + prose(200 + i) for i in range(100)]


@pytest.mark.parametrize("core_bytes", [repeats.CORE_BYTES, 1000, 0])
def test_repeats_match_brute_force(spark, monkeypatch, core_bytes):
    monkeypatch.setattr(repeats, "CORE_BYTES", core_bytes)
    texts = odd_texts() + phrase_in_many_places()
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    expected = []
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for s in range(len(d) - 199):
            if times[d[s:s + 200]] > 1:
                gone[s:s + 200] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        expected.append((i, len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                         hashlib.sha256(kept).hexdigest()))
    assert sum(e[2] > 0 for e in expected) > 5
    assert sorted(map(tuple, repeats.remove_repeats(documents(spark, texts)).collect())) == expected


def test_no_task_gathers_all_places_of_a_phrase(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CORE_BYTES", 1000)
    monkeypatch.setattr(repeats, "TASK_BYTES", 1000)

    def bounded(data, whole, find=repeats.repeated_starts):
        assert len(data) < 10_000
        return find(data, whole)

    monkeypatch.setattr(repeats, "repeated_starts", bounded)
    texts = phrase_in_many_places()
    assert sum(r.n_removed > 0 for r in repeats.remove_repeats(documents(spark, texts)).collect()) > 10


# --- benchmark passages ---------------------------------------------------------

def test_index_finds_every_phrase():
    draw = np.random.default_rng(0)
    text = draw.integers(1, 5, 3000)
    phrases = draw.integers(1, 6, (40, 4))
    which, position = FMIndex(text).find(phrases)
    expected = {(k, i) for k, p in enumerate(phrases) for i in range(len(text) - 3) if (text[i:i + 4] == p).all()}
    assert len(which) == len(expected) and set(zip(which.tolist(), position.tolist())) == expected


@pytest.mark.parametrize("block_bytes", [10 ** 7, 300])
def test_benchmark_passages_match_brute_force(spark, block_bytes):
    texts = odd_texts()
    items = [("a", texts[6][:200]), ("b", "W1, two WORDS!"), ("b2", "one"), ("c", ""), ("d", None),
             ("e", prose(8)[50:300]), ("f", "nowhere to be found"), ("a", texts[6][:200])]
    split = lambda t: re.findall(rb"[0-9a-z\x80-\xff]+", (t or "").encode().lower())
    expected = []
    for i, t in enumerate(texts):
        words, hit, found = split(t), set(), set()
        for item, passage in items:
            p = split(passage)
            for window in {tuple(p[k:k + 10]) for k in range(max(len(p) - 9, 1))} if p else ():
                for s in range(len(words) - len(window) + 1):
                    if tuple(words[s:s + len(window)]) == window:
                        hit |= set(range(s, s + len(window)))
                        found.add(item)
        expected.append((i, len(words), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = decontaminate.find_passages(documents(spark, texts), benchmark, block_bytes=block_bytes).collect()
    assert sorted((r.row.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in got) == expected


def test_cutting_words_keeps_the_rest():
    assert decontaminate.cut_words("Ab, çd; ef gh.", [{"start": 1, "end": 3}]) == "Ab,  gh."
    assert decontaminate.cut_words(None, []) is None


# --- tokens ---------------------------------------------------------------------

def test_token_counts_equal_the_library(spark, sf001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [t for t, in read_documents(spark, sf001).select("text").limit(200).collect()] + [
        None, "", "<|endoftext|> a<|endoftext|>", "  \n\n x 　 y ", "日本語 😀👨‍👩‍👧", "I'LL don't", "\x00\x85 \x1c", "a" * 3000]
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts])]
    got = flat(tokens.count_tokens(documents(spark, texts), keep=["doc_id"])).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in got] == expected
    assert [r["over_limit"] for r in got] == [n > 1024 for n in expected]


# --- personal data and credentials (all made up for the test) --------------------

def test_clear_cases_of_personal_data():
    text = ("a.b+c@mail.example.com x@y @z.com 10.0.0.255 10.0.0.256 1.2.3.4.5 4111 1111 1111 1111 "
            "4111 1111 1111 1112 +1 (415) 555-0100 +123 " + "0" * 5000 + ".1.1.1")
    found = [(k, text[a:b]) for k, a, b in private_data.clear_cases(text)]
    assert found[:1] == [("email", "a.b+c@mail.example.com")]
    assert ("ip", "10.0.0.255") in found and ("ip", "1.2.3.4") in found and ("ip", "10.0.0.256") not in found
    assert [f for f in found if f[0] == "phone"] == [("phone", "+1 (415) 555-0100")]


def test_trees_add_spans_that_look_alike(spark):
    draw = random.Random(0)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    texts = [f"{prose(i, 10)} call +1 ({number(3)}) 555-{number(4)} now, order {number(9)} of {number(12)}" for i in range(400)]
    docs = documents(spark, [*texts, "call 1 (415) 555-0100 now", None, ""])
    trees = private_data.train(docs)
    got = {r.row.doc_id: r for r in private_data.find_private_data(docs, trees).collect()}
    assert all(got[i].n_phone == 1 and got[i].spans.startswith("phone") for i in range(400))
    assert got[400].n_phone == 0 and got[400].spans == "phone:5:21"
    assert all(got[i].spans.count("phone") == 1 for i in range(400))
    assert got[401].spans == got[402].spans == "" and got[402].base_sha256 == hashlib.sha256(b"").hexdigest()
    everything = private_data.find_private_data(docs, trees, threshold=0.0).collect()
    assert sum(len(r.spans) for r in everything) > sum(len(r.spans) for r in got.values())


def test_trees_find_disguised_data_however_common(spark):
    draw = random.Random(1)
    number = lambda n: "".join(draw.choice("123456789") for _ in range(n))
    clear = [f"{prose(i, 9)} +1 ({number(3)}) 555-{number(4)} or jo{number(2)}@mail{number(1)}.example.com, no {number(16)}" for i in range(200)]
    hidden = [f"{prose(i, 9)} ({number(3)}) 555-{number(4)} or jo{number(2)} (at) mail{number(1)}.example.com, no {number(16)}" for i in range(600)]
    docs = documents(spark, clear + hidden)
    rows = private_data.find_private_data(docs, private_data.train(docs)).collect()
    found = [re.findall("email|phone", r.spans) for r in rows if r.row.doc_id >= 200]
    assert all(sorted(f) == ["email", "phone"] for f in found)


def test_secrets_and_redaction(spark):
    key = "AKIA" + "Z9" * 8
    texts = [f'x password: "abc123def456" {key} {"0a" * 10}', "the key is q7Zt0PxW3mVb9LrKs2Yd, keep it private",
             "see q7Zt0PxW3mVb9LrKs2Yd", "token=short", None]
    got = sorted(secret_scan.find_secrets(documents(spark, texts)).collect(), key=lambda r: r.row.doc_id)
    assert [(r.n_assign, r.n_access, r.n_hex) for r in got] == [(1, 1, 1), *[(0, 0, 0)] * 4]
    assert got[1].spans == "novel:11:31" and got[2].spans == got[3].spans == got[4].spans == ""
    assert secret_scan.redact(texts[1], got[1].spans, "*") == "the key is *, keep it private"


# --- models ---------------------------------------------------------------------

def test_toxicity_on_held_out_documents(spark, sf01):
    scored = jobs.toxic_documents(spark, sf01).join(read_documents(spark, sf01, "labels"), "doc_id").where("held_out")
    n = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] >= 0.75 * (n[1, 1] + n.get((1, 0), 0))
    assert n.get((0, 1), 0) <= 0.02 * n[0, 0]


def test_toxicity_learns_a_pair_that_is_harmless_apart():
    rows = [{1}, {2}, {1, 2}, {3}] * 100
    model = toxicity.fit([np.array(sorted(r), np.int32) for r in rows], np.array([len(r) == 2 for r in rows], float))
    terms = sorted(model.terms)
    assert {1, 2} <= set(terms)
    assert np.dot(model.factors[model.terms[1]], model.factors[model.terms[2]]) > 0


def test_toxicity_learns_words_that_are_equally_common_in_both():
    texts = [b"group insult", b"other praise", b"group praise", b"other insult"]
    toxic = np.array([1.0, 1.0, 0.0, 0.0] * 100)
    noise = [prose(i, 20).encode() for i in range(400)]
    model = toxicity.fit([np.array(sorted(toxicity.hashed_terms(texts[i % 4] + b" " + noise[i])), np.int32)
                          for i in range(400)], toxic)
    assert [model.score(t) > 0.5 for t in texts] == [True, True, False, False]


def test_quality_agrees_with_labels(spark, sf01):
    judged = jobs.document_quality(spark, sf01).where("not base_failed").join(read_documents(spark, sf01, "labels"), "doc_id")
    wrong = judged.where("kept != (quality = 1)").count()
    assert wrong <= 0.02 * judged.count()


def test_quality_measures_by_hand():
    n, chars, symbols, again, repeated, failed, _ = next(quality.measure(["a b c é#\na b c x\n\n\na b c é#".encode()]))
    assert (n, chars, symbols, again, repeated, failed) == (12, 14, 2, 1, 11, True)


# --- mixing ---------------------------------------------------------------------

def test_targets_stop_at_two_passes_and_reshare_the_rest(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 900)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 200 and got["b"] == pytest.approx(2800 * 2 / 3) and got[None] == pytest.approx(2800 / 3)


def test_highest_quotients_get_the_seats(spark):
    shares = spark.createDataFrame([(0, "a", 5.3), (0, "b", 3.1), (0, "c", 0.6), (0, "d", 0.0)], "g int, source string, share double")
    got = {r.source: r.quota for r in mixing.apportion(shares, "g", "share").collect()}
    seats = sorted(((s / (2 * k + 1), n) for n, s in (("a", 5.3), ("b", 3.1), ("c", 0.6)) for k in range(9)), reverse=True)[:9]
    assert got == {"d": 0, **Counter(n for _, n in seats)}


def test_mix_meets_targets_and_repeats(spark):
    docs = documents(spark, [*odd_texts(), *(prose(i, 300) for i in range(100))])
    got = flat(mixing.mix_sources(docs, shard_words=10_000)).collect()
    assert sorted(got) == sorted(flat(mixing.mix_sources(docs.repartition(5), shard_words=10_000)).collect())
    assert all(0 <= r.taken <= 2 * r["size"] for r in got)
    assert sum(r.taken for r in got) == pytest.approx(1.5 * sum(r["size"] for r in got), rel=0.02)


def test_rare_sources_of_short_texts_get_their_share(spark):
    texts = [prose(i, 300) for i in range(300)] + ["one two"] * 400 + ["", None] * 50
    rows = [(i, t, None, "big" if i < 300 else "rare", 0, "x", i, 2) for i, t in enumerate(texts)]
    got = flat(mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), shard_words=1000)).collect()
    for ids in (range(300), range(300, 800)):
        own = [r for r in got if r.doc_id in ids]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.03)
    assert all(r.taken <= 2 * r["size"] for r in got)


def test_mixed_texts_are_as_long_as_the_mix_says(spark):
    docs = documents(spark, odd_texts())
    mixed = materialize(mixing.mix_sources(docs, keep=docs.columns))
    words = Counter()
    for r in mixing.mixed_texts(mixed).select("row.doc_id", "row.text", "taken").collect():
        assert len(r.text.encode().split()) == r.taken > 0 and (odd_texts()[r.doc_id]).startswith(r.text)
        words[r.doc_id] += r.taken
    assert words == Counter({r.doc_id: r.taken for r in flat(mixed).collect() if r.taken})


# --- chats ----------------------------------------------------------------------

def test_tool_calls_are_linked_ordered_and_checked(spark):
    tools = {"add": {"properties": {"x": {"type": "integer"}}, "required": ["x"]}}
    messages = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, None, None)], "conv_id int, turn int, role string, text string")
    calls = spark.createDataFrame([
        (1, 1, "b", "add", '{"x": {"$result": "a"}}'), (1, 1, "a", "add", '{"x": 1}'), (1, 1, "c", "add", '{"x": "1"}'),
        (1, 1, "d", "add", '{"x": {"$result": "d"}}'), (1, 1, "e", "sub", None), (1, 1, "f", "add", "{")],
        "conv_id int, turn int, call_id string, tool string, arguments string")
    results = spark.createDataFrame([(1, "a", "2"), (1, "b", "3"), (1, "z", "4")], "conv_id int, call_id string, output string")
    rows = tool_chats.link_tool_calls(messages, calls, results, tools).collect()
    status = {(r.call_id, r.part): (r.status, r.level) for r in rows if r.part}
    assert status["a", 1] == status["a", 2] == ("ok", 1) and status["b", 1] == status["b", 2] == ("ok", 2)
    assert status["c", 1][0] == "x is no integer" and status["d", 1] == ("cyclic", None)
    assert status["e", 1][0] == "unknown tool" and status["f", 1][0] == "arguments are no JSON"
    assert status["z", 2][0] == "unmatched"
    line = next(r.line for r in rows if (r.call_id, r.part) == ("a", 1))
    assert line == '{"arguments":{"x":1},"call_id":"a","role":"call","tool":"add"}' == tool_chats.canonical(json.loads(line))


def test_no_call_or_result_is_lost(spark):
    # Made up for the test: repeated and missing identifiers.
    messages = spark.createDataFrame([(1, 0, "user", "hi")], "conv_id int, turn int, role string, text string")
    calls = spark.createDataFrame([
        (1, 1, "a", "add", "{}"), (1, 1, "a", "add", "{}"), (1, 2, "a", "add", '{"x": 1}'), (1, 3, None, "add", "{"),
        (1, 3, None, "add", "{}"), (None, 1, "a", "add", "{}"), (None, 1, "a", "add", "{}")],
        "conv_id int, turn int, call_id string, tool string, arguments string")
    results = spark.createDataFrame([(1, "a", "2"), (1, "a", "2"), (1, "a", None), (1, None, "3"), (None, "a", "4"),
                                     (None, "a", "4")], "conv_id int, call_id string, output string")
    rows = tool_chats.link_tool_calls(messages, calls, results, {"add": {}}).collect()
    assert Counter((r.part, r.status) for r in rows) == {
        (0, "ok"): 1, (1, "ok"): 1, (1, "duplicate"): 2, (1, "unidentified"): 4,
        (2, "ok"): 1, (2, "duplicate"): 2, (2, "unidentified"): 3}
    assert [json.loads(r.line)["content"] for r in rows if (r.part, r.status) == (2, "ok")] == ["2"]


def test_calls_that_cannot_have_their_results(spark):
    # Made up for the test: results that come too late, never or from faulty calls, and odd arguments.
    use = lambda name: '{"x": {"$result": "%s"}}' % name
    calls = [(1, 3, "late", "add", '{"x": 1}'), (1, 1, "early", "add", use("late")), (1, 4, "after", "add", use("early")),
             (1, 1, "silent", "add", '{"x": null}'), (1, 2, "hopes", "add", use("silent")),
             (1, 1, "wrong", "add", '{"x": "1"}'), (1, 2, "trusts", "add", use("wrong")), (1, 2, "lost", "add", use("nowhere")),
             (1, 4, "fine", "add", use("late")), (1, 1, "half", "say", '{"t": "\\ud83d", "n": "\\ud83d\\ude00"}'),
             (1, 1, "deep", "say", "[" * 100_000), (1, 1, "nan", "say", '{"t": NaN}'), (1, 1, "true", "add", '{"x": true}')]
    tools = {"add": {"properties": {"x": {"type": ["integer", "null"]}}}, "say": {}}
    answers = [(1, c[2], "r") for c in calls if c[2] != "silent"]
    calls = spark.createDataFrame(calls, "conv_id int, turn int, call_id string, tool string, arguments string")
    answers = spark.createDataFrame(answers, "conv_id int, call_id string, output string")
    messages = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    rows = {r.call_id: r for r in tool_chats.link_tool_calls(messages, calls, answers, tools).where("part = 1").collect()}
    assert {k: r.status for k, r in rows.items()} == {
        "late": "ok", "early": "premature", "after": "unfounded", "silent": "unanswered", "hopes": "unfounded",
        "wrong": "x is no integer or null", "trusts": "unfounded", "lost": "unfounded", "fine": "ok", "half": "ok",
        "deep": "arguments are nested too deeply", "nan": "arguments are no JSON", "true": "x is no integer or null"}
    assert json.loads(rows["half"].line)["arguments"] == {"t": "\ufffd", "n": "\U0001f600"}
    nothing = tool_chats.link_tool_calls(messages, calls.limit(0), answers.limit(0), tools)
    assert nothing.isEmpty()


# --- pipeline and empty tables ----------------------------------------------------

@pytest.mark.parametrize("texts", [[], odd_texts()])
def test_stages_keep_the_columns(spark, sf0001, texts):
    docs = documents(spark, texts)
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, sf0001)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.count() <= len(texts), name
            assert kept.columns == docs.columns, name
        else:   # the mix reads some documents twice and some in part
            rows = kept.collect()
            assert all(len(r.text.encode().split()) == r.taken and r.n_chars == len(r.text) for r in rows)
            assert len(rows) <= 2 * len(texts) and set(docs.columns) <= set(kept.columns)


def test_operators_take_an_empty_table(spark):
    docs = documents(spark, [])
    assert repeats.remove_repeats(docs).isEmpty()
    assert tokens.count_tokens(docs).isEmpty()
    assert private_data.train(docs) is None and private_data.find_private_data(docs, None).isEmpty()
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.score_toxicity(documents(spark, ["a", None]), toxicity.train(docs, labels)).count() == 2


def test_one_of_each_group_stays(spark, sf0001):
    docs = documents(spark, odd_texts())
    kept = {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, sf0001).collect()}
    assert kept == {i for i, _, component in components(odd_texts(), 5, 80) if i == component}
    same_id = documents(spark, [odd_texts()[6] + end for end in ("", " a", " b")]).withColumn("doc_id", F.lit(1))
    assert corpus_pipeline.keep_one_of_each(spark, same_id, sf0001).count() == 1
    twice = corpus_pipeline.keep_one_of_each(spark, docs.union(docs), sf0001)
    assert twice.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty()
