"""Training-data operators against brute force, round trips and odd rows.

All texts, conversations and pages here are made up for the tests.
"""

import gzip
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import chat, decontaminate, lines, mixing, neighbours, passages, quality, simhash, toxicity, warc
from ledgerlake.llm.sampling import smallest_by_hash
from ledgerlake.llm.texts import held_out

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ne", "ru") for b in ("ta", "so", "vi", "", "pe") for c in ("n", "r", "la", "")]
DOCS = "doc_id bigint, text string, dropped_id int"


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def odd_docs(spark):
    """Null, empty, blank and repeated rows, a row without id, and a column named like an internal one."""
    rows = [(1, None, 1), (2, "", 1), (3, " \n ", 1), (4, "same text", 1), (4, "same text", 1), (None, "no id", 1)]
    return spark.createDataFrame(rows, DOCS)


def empty_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_fingerprint_links_equal_brute_force(spark):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(60)]
    for v in values[:40]:
        for _ in range(3):
            values.append(v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    signed = [v - (1 << 64) if v >> 63 else v for v in set(values)]
    found = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp bigint"), 3).collect()
    mask = (1 << 64) - 1
    wanted = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 3}
    assert wanted and {tuple(r) for r in found} == wanted


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(5)
    text = words(rng, 400)
    rows = [(7, text, 0), (3, text.upper(), 0), (9, words(rng, 400), 0), (11, "", 0), (12, None, 0)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert sorted(r.doc_id for r in kept.collect()) == [3, 9, 11]
    assert simhash.drop_near_duplicates(empty_docs(spark)).count() == 0
    assert sorted(str(r.doc_id) for r in simhash.drop_near_duplicates(odd_docs(spark)).collect()) == ["1", "4", "None"]


def test_common_lines_go_from_every_document(spark):
    rows = [(i, f"own {i}\n SHARED line\t\nown {i}\n", 0) for i in range(10)] + [(50, "É shared\nshared Line", 0)]
    cleaned = lines.drop_common_lines(spark.createDataFrame(rows, DOCS), min_docs=11, counts=("n", "gone"))
    found = {r.doc_id: (r.text, r.n, r.gone) for r in cleaned.collect()}
    assert found[3] == ("own 3\nown 3\n", 4, 1)
    assert found[50] == ("É shared", 2, 1)
    odd = lines.drop_common_lines(odd_docs(spark), min_docs=2).collect()
    assert sorted(map(str, odd)) == sorted(map(str, odd_docs(spark).collect()))
    assert lines.drop_common_lines(empty_docs(spark)).count() == 0


def test_line_runs_are_merged_by_level(spark):
    runs = lines.LineRuns(spark, fanout=2)
    for i in range(5):
        docs = spark.createDataFrame([(i, f"all\nonly {i}", 0)], DOCS)
        runs.add(lines.line_hashes(docs, "doc_id", "text", 1))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert runs.common(5).count() == 1 and runs.common(1).count() == 6


def test_benchmark_spans_point_into_the_original(spark):
    item = "one Two three four five six seven eight nine ten eleven"
    text = f"Ünrelated – words; {item.upper().replace(' ', ', ')}!! and more"
    docs = spark.createDataFrame([(1, text, 0), (2, "short ITEM here", 0), (3, "one two three", 0)], DOCS)
    items = spark.createDataFrame([(5, item), (6, "short item"), (7, None), (8, "..")], "item_id bigint, text string")
    for block_chars in (1_000_000, 20):  # one pass, and several
        found = {r.doc_id: r.f for r in decontaminate.find_benchmark_passages(docs, items, "f", block_chars=block_chars).collect()}
        assert (found[1].n_hit, found[1]["items"], found[2].n_hit, found[3].n_hit) == (11, [5], 2, 0)
        span = found[1].spans[0]
        assert text[span.start : span.stop] == item.upper().replace(" ", ", ")
    assert decontaminate.drop_contaminated(odd_docs(spark), items).count() == 6
    assert decontaminate.drop_contaminated(docs, items).count() == 1


def test_prior_and_classifier_from_unlabelled_text(spark):
    rng = random.Random(6)
    good = [words(rng, rng.randint(30, 200)).capitalize() + "." for _ in range(900)]
    bad = [" ".join(f"{w}&&&" for w in words(rng, 80).split()) for _ in range(150)]
    shapes = {k: np.array([quality.text_shape(t.encode()) for t in v]) for k, v in (("good", good), ("bad", bad))}
    model = quality.fit_shapes(shapes["good"][:300], np.concatenate([shapes["good"][300:750], shapes["bad"]]))
    assert model.prior == pytest.approx(0.75, abs=0.08)
    assert (model.score(shapes["good"][750:]) >= 0.3).mean() > 0.97 and (model.score(shapes["bad"]) < 0.3).mean() > 0.97
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.keep_good_documents(odd_docs(spark), labels).count() == 6


def test_share_of_good_texts_is_that_of_all_documents(spark):
    """The documents sampled for learning are all bad, most others are good."""
    rng = random.Random(18)
    ids = spark.range(1500).filter(~held_out(F.col("id")))
    sampled = {r.id for r in smallest_by_hash(ids, 200).collect()}
    texts = [(i, " ".join(f"{w}&&&" for w in words(rng, 80).split()) if i in sampled else f"{words(rng, rng.randint(30, 200)).capitalize()}.") for i in range(1500)]
    labels = spark.createDataFrame([(i, 1) for i in range(1500) if i not in sampled], "doc_id bigint, quality int")
    model = quality.fit_quality(spark.createDataFrame(texts, "doc_id bigint, text string"), labels, max_sample=200)
    assert model.prior > 0.8


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(7)
    insults = ["grumplo", "grumpla", "zorkel"]
    made = []
    for i in range(700):
        text = words(rng, rng.randint(5, 80)).split()
        if i % 3 == 0:
            text[rng.randrange(len(text))] = rng.choice(insults)
        made.append((" ".join(text).encode(), int(i % 3 == 0)))
    labels = np.array([y for _, y in made])
    model = toxicity.fit_texts([t for t, _ in made[:500]], labels[:500])
    pooler = toxicity.Pooler(model)
    scores = model.score(np.array([pooler.pool(t) for t, _ in made[500:]]))
    toxicity.calibrate(model, scores[:100], labels[500:600], np.array(["xx"] * 100, dtype=object))
    after = model.score(np.array([pooler.pool(t) for t, _ in made[600:]]))
    assert ((after >= 0.5) == labels[600:]).mean() > 0.95 and "xx" in model.by_language
    assert pooler.pool(None).tolist() == [0.0] * len(model.out)


def test_toxicity_is_learnt_from_all_labelled_texts(spark):
    """One insult stands only in texts that a sample of 3,000 for each label would leave out."""
    rng = random.Random(9)
    open_ids = [r.id for r in spark.range(9000).filter(~held_out(F.col("id"))).collect()]
    toxic = open_ids[::2]
    usual = {r.id for r in smallest_by_hash(spark.createDataFrame([(i,) for i in toxic], "id bigint"), 3000).collect()}
    assert 300 < len(toxic) - len(usual)
    insults = {i: "grumplo" if i in usual else "zorkel" for i in toxic}
    docs = spark.createDataFrame([(i, f"{words(rng, 8)} {insults.get(i, '')}", "xx") for i in open_ids], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, int(i in insults)) for i in open_ids], "doc_id bigint, toxic int")
    pooler = toxicity.Pooler(toxicity.fit_toxicity(docs, labels))
    tried = [f"{words(rng, 8)} {w}".encode() for w in ("grumplo", "zorkel", "") for _ in range(20)]
    found = pooler.model.score(np.array([pooler.pool(t) for t in tried])) >= 0.5
    assert found.tolist() == [True] * 40 + [False] * 20


def test_toxicity_needs_both_labels(spark):
    docs = spark.createDataFrame([(i, "fine words" if i % 2 else "zorkel", None) for i in range(6)], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(6)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    assert toxicity.fit_toxicity(docs, labels) is not None
    assert toxicity.fit_toxicity(docs, labels.filter("toxic = 1")) is None


def test_long_texts_pool_the_same_in_pieces(monkeypatch):
    rng = random.Random(8)
    model = toxicity.fit_texts([b"good words here", b"awful words here"], np.array([0, 1]), epochs=1)
    text = words(rng, 500).encode()
    whole = toxicity.Pooler(model).pool(text)
    monkeypatch.setattr(toxicity, "BLOCK", 64)
    np.testing.assert_allclose(toxicity.Pooler(model).pool(text), whole, rtol=1e-5)


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000)], "level_0 string, level_1 string, supply bigint"
    )
    budgets = mixing.leaf_budgets(leaves, ["level_0", "level_1"], F.lit(400), {("b",): 3.0}, 1)
    assert {(r.level_0, r.level_1): r.budget for r in budgets.collect()} == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 300}


def test_mix_reads_whole_epochs_and_a_prefix(spark):
    rows = [(i, words(random.Random(i), 10), 0) for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS)
    levels = {"half": F.when(F.col("doc_id") < 10, "few").otherwise("many")}
    mixed = mixing.mix_to_weights(docs, levels, {}, target_share=1.0).collect()
    few = [r for r in mixed if r.doc_id < 10]
    assert len(few) == 20 and len({(r.doc_id, r.epoch) for r in few}) == 20 and len(mixed) == 40
    assert mixing.mix_to_weights(empty_docs(spark), levels, {}).count() == 0
    assert mixing.mix_to_weights(odd_docs(spark), levels, {}).count() >= 1


def test_chat_with_attachments_reads_back(spark):
    tricky = ["\\", "<|end|>", "<", "|turn|>x", "a\\|b", "", "\n<|text|>\\\\"]
    parts = [("text", t, None, None, None, None, None) for t in tricky]
    picture = ("image", None, "cat.png", 28, 15, None, None)
    rows = [
        (1, 2, "assistant", [*parts, picture, parts[0]]),
        (1, 1, "user", [picture, ("smell", None, "x", None, None, None, None)]),
        (2, None, None, None),
        (2, None, None, None),
    ]
    turns = spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts {chat.PARTS}")
    out = chat.format_conversations(turns).select(
        "*", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learnt(F.col("formatted"), F.col("loss_spans")).alias("learnt")
    )
    found = {r.conv_id: r for r in out.collect()}
    assert found[1].learnt == [*tricky, "\\"]
    assert [tuple(t) for t in found[1].turns] == [
        ("user", "<|image|><|attachment|>"),
        ("assistant", "".join(tricky) + "<|image|>\\"),
    ]
    assert [tuple(a) for a in found[1].attachments] == [("image", "cat.png", 4), ("smell", "x", 0), ("image", "cat.png", 4)]
    assert found[1].attachment_tokens == 8 and [tuple(t) for t in found[2].turns] == [("", "")] * 2


def test_neighbours_reach_nine_tenths_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 700)
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(12, 16))[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 16)) * 0.4
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found: dict[int, list[int]] = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q, ids in found.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & set(ids))
    assert len(found) == 75 and hits / 750 >= 0.9


def test_web_archive_records_refer_to_their_response(spark):
    page = "<title>t</title><p>One &amp; two<br>three</p><script>var x='</p>'</script><!-- gone -->"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Kept: yes\r\n\r\n{page}".encode()
    rows = [(1, {"WARC-Type": "response", "WARC-Record-ID": "<urn:x:1>"}, block, "mine"), (2, {"WARC-Type": "request"}, block, ""), (3, None, None, "")]
    responses = spark.createDataFrame(rows, "page int, headers map<string,string>, block binary, derived string")
    found = {(r.page, r.type): r for r in warc.derive_records(responses).collect()}
    assert set(found) == {(p, t) for p in (1, 3) for t in ("metadata", "conversion")}
    text = found[1, "conversion"]
    assert text.content == "One & two\nthree" and text.refers_to == "<urn:x:1>" and text.derived == "mine"
    assert text.headers["WARC-Block-Digest"] == warc.digest(text.content.encode())
    assert "http-x-kept: yes\r\n" in found[1, "metadata"].content and warc.digest(page.encode()) in found[1, "metadata"].content


def test_web_archive_records_keep_source_fields_and_cut_off_bodies():
    """The response and its digests are made up, and its body is cut off on purpose."""
    body = gzip.compress(words(random.Random(17), 5000).encode())
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\nContent-Encoding: gzip\r\n\r\n" + body[: len(body) // 2]
    source = {"WARC-Record-ID": "<urn:x:1>", "WARC-Block-Digest": "sha1:BLOCK", "WARC-Payload-Digest": "sha1:PAYLOAD", "WARC-Truncated": "length"}
    metadata, conversion = warc.derive(source, block)
    assert all(f"source-{k.lower()}: {v}\r\n" in metadata["content"] for k, v in source.items())
    assert len(conversion["content"]) > 1000 and gzip.decompress(body).decode().startswith(conversion["content"])
    whole = block.partition(b"\r\n\r\n")[0] + b"\r\n\r\n" + gzip.compress(b"one ") + gzip.compress(b"two")
    assert warc.derive(source, whole)[1]["content"] == "one two"


def test_repeated_passages_with_small_changes(spark):
    rng = random.Random(10)
    shared = words(rng, 80).split()
    changed = [*shared[:30], "other", *shared[31:60], *shared[61:]]
    rows = [(1, f"{words(rng, 100)} {' '.join(shared)} {words(rng, 60)}", 0), (2, f"{words(rng, 40)} {' '.join(changed)}", 0)]
    copy = words(rng, 70)
    rows += [(3, words(rng, 300), 0), (4, copy, 0), (5, copy, 0), (6, None, 0), (7, "", 0), (None, copy, 0)]
    found = {r.doc_id: r for r in passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert set(found) == {1, 2, 4, 5}
    assert found[1].start_word <= 100 and found[1].stop_word >= 180 and found[1].other_id == 2
    assert (found[4].other_id, found[5].other_id, found[4].n_words) == (5, 4, 70)
    assert passages.repeated_passages(empty_docs(spark)).count() == 0


def test_every_run_of_fifty_equal_words_is_reported(spark):
    """Runs whose seeds' next texts share less of them, and runs of one or two repeated words."""
    rng = random.Random(11)
    shared = words(rng, 50)
    part = " ".join(shared.split()[8:40])
    rows = [(i, f"{words(rng, 30)} {part} {words(rng, 30)}", 0) for i in range(40)]
    rows += [(100 + i, f"{words(rng, 20)} {shared} {words(rng, 20)}", 0) for i in range(2)]
    rows += [(200 + i, f"{words(rng, 20)} {'ha ' * 55} {words(rng, 20)}", 0) for i in range(2)]
    rows += [(300 + i, f"{words(rng, 20)} {'ho hum ' * 26} {words(rng, 20)}", 0) for i in range(2)]
    rows += [(400, f"{'hey ' * 300}", 0)]
    found = {r.doc_id: r for r in passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert set(found) == {100, 101, 200, 201, 300, 301}
    assert (found[100].start_word, found[100].stop_word) == (20, 70)


def test_a_run_is_found_where_longer_passages_cover_its_other_texts(spark):
    """Two texts share a long passage and a third only fifty words of it, most of them common elsewhere."""
    rng, rows, ends = random.Random(12), [], {}
    for n in range(0, 800, 100):
        long = words(rng, 150).split()
        run, common = " ".join(long[50:100]), " ".join(long[54:96])
        rows += [(n + i, f"{words(rng, 30)} {' '.join(long)} {words(rng, 30)}", 0) for i in range(2)]
        rows += [(n + 2, f"{words(rng, 30)} {run} {words(rng, 30)}", 0)]
        rows += [(n + 3 + i, f"{words(rng, 30)} {common} {words(rng, 30)}", 0) for i in range(40)]
        ends |= {n: (30, 180), n + 1: (30, 180), n + 2: (30, 80)}
    found = {r.doc_id: r for r in passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(i in found and found[i].start_word <= a and found[i].stop_word >= b for i, (a, b) in ends.items())


def test_short_stretches_of_different_texts_make_no_passage(spark):
    rng = random.Random(13)
    one, two = words(rng, 25), words(rng, 25)
    rows = [(1, f"{words(rng, 30)} {one} {two} {words(rng, 30)}", 0)]
    rows += [(2, f"{words(rng, 30)} {one} {words(rng, 30)}", 0), (3, f"{words(rng, 30)} {two} {words(rng, 30)}", 0)]
    assert passages.repeated_passages(spark.createDataFrame(rows, DOCS)).count() == 0


def test_later_copies_of_a_passage_are_found_too(spark):
    rng = random.Random(14)
    shared = words(rng, 75).split()
    changed = " ".join([*shared[:25], "other", *shared[26:50], "words", *shared[51:]])
    rows = [(1, f"{words(rng, 30)} {changed} {words(rng, 100)} {changed} {words(rng, 30)}", 0), (2, " ".join(shared), 0)]
    found = [r for r in passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect() if r.doc_id == 1]
    assert len(found) == 2 and all(any(r.start_word <= at and r.stop_word >= at + 75 for r in found) for at in (30, 205))


def test_changed_passages_made_of_common_phrases(spark):
    """Many texts use the phrases of ten words that a passage consists of, but only two have the passage."""
    rng, rows = random.Random(15), []
    for n in range(0, 800, 100):
        shared = words(rng, 60).split()
        changed = [*shared[:20], "other", *shared[21:40], "words", *shared[41:]]
        rows += [(n + i, f"{words(rng, 30)} {' '.join(x)} {words(rng, 30)}", 0) for i, x in enumerate((shared, changed))]
        for i in range(2, 60):
            phrases = [" ".join(shared[at : at + 10]) for at in range(0, 51, 5)]
            rng.shuffle(phrases)
            rows.append((n + i, " ".join(f"{words(rng, 12)} {x}" for x in phrases), 0))
    found = {r.doc_id for r in passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {n + i for n in range(0, 800, 100) for i in range(2)}


def test_changed_passages_made_of_long_common_phrases(spark):
    """Every equal run of two texts' changed passage also stands in sixty other texts, each time among other words."""
    rng, rows = random.Random(19), []
    for n in range(0, 800, 100):
        runs = [words(rng, 22) for _ in range(3)]
        rows += [(n + i, f"{words(rng, 30)} {f' {x} '.join(runs)} {words(rng, 30)}", 0) for i, x in enumerate(("one", "other"))]
        rows += [(n + i, " ".join(f"{words(rng, 70)} {x}" for x in rng.sample(runs, 3)), 0) for i in range(2, 62)]
    found = {r.doc_id for r in passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {n + i for n in range(0, 800, 100) for i in range(2)}


def test_changes_near_the_ends_of_short_passages(spark):
    rng, rows = random.Random(16), []
    for n in range(0, 80, 2):
        shared = words(rng, 55).split()
        changed = list(shared)
        for at in rng.sample(range(2, 53), 3):
            changed[at] = "other"
        rows += [(n + i, f"{words(rng, 30)} {' '.join(x)} {words(rng, 30)}", 0) for i, x in enumerate((shared, changed))]
    found = {r.doc_id for r in passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == set(range(80))


def test_text_digest_example():
    assert simhash.text_fingerprint(b"", 3) == 0
    assert warc.digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and hashlib.sha1(b"").hexdigest().startswith("da39")
