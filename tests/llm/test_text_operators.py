"""The text operators against brute-force versions, on small rows built here.

All texts are made up for these tests, also the credentials.
"""

from __future__ import annotations

import base64
import collections
import json
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerframe.llm import (chat_format, decontamination, line_dedup, packing, quality_classifier, quality_rules, secrets,
                             sharding, simhash, toxicity)

WORDS = "alder birch cedar dune ember fjord grove heath inlet jetty knoll ledge marsh north oasis peak quay ridge shoal tarn".split()
ODD = [None, "", " \n\t ", "one", "Ärger über Öl, überall.", "a\n\na\nb\r\n", "x " * 30_000, "same text here now", "same text here now"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + (rng.choice(["", "", ",", "."])) for _ in range(n)).capitalize()


def documents(spark, texts, **columns):
    """``documents`` rows with ids 10, 11, ... and an extra column that operators also use inside."""
    rows = [(10 + i, t, "en", "site", 0, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, node string")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [sentence(rng, rng.randint(3, 120)) for _ in range(60)]
    copies = [made[3], made[3], made[4] + " tail", made[5].replace("dune", "reef", 1)]
    return ODD + made + copies


def test_fingerprints_link_texts_within_the_radius(spark, texts):
    def print_of(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {10 + i: print_of(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == group
    kept = simhash.without_near_duplicates(documents(spark, texts))
    assert kept.columns == documents(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_blocks_of_distant_fingerprints_are_abandoned_early():
    rng = np.random.default_rng(11)
    prints = rng.integers(-2**63, 2**63 - 1, 640, dtype=np.int64)
    bits = np.ascontiguousarray(np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T)
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    asked, beyond = bits[:, :64].astype(np.uint64) * np.uint64(2**64 - 1), np.zeros((64, 9), np.uint64)
    assert simhash.far_apart(planes[:, 1:], asked, np.arange(64), 4, beyond) < 56
    prints[600:] = prints[:40] ^ (1 | 1 << 40)
    assert (simhash.block_groups(prints, 4) == np.concatenate([np.arange(600), np.arange(40)])).all()


def test_null_and_repeated_ids_keep_one_row_of_each_group(spark):
    rng = random.Random(12)
    a, b, c, d = (sentence(rng, 200) for _ in range(4))
    words = a.split()
    near = next(t for t in (" ".join(words[:k] + ["reef"] + words[k + 1:]) for k in range(200))
                if 1 <= ((simhash.fingerprint(a) ^ simhash.fingerprint(t)) % 2**64).bit_count() <= 4)
    rows = [(None, b), (None, c), (None, c), (7, d), (7, d), (8, d), (9, b)]
    for extra, kept in (([], [(None, c), (7, d), (9, b)]), ([(5, a), (5, near)], [(None, c), (5, None), (7, d), (9, b)])):
        docs = spark.createDataFrame(rows + extra, "doc_id bigint, text string")
        found = [(r.doc_id, None if r.doc_id == 5 else r.text) for r in simhash.without_near_duplicates(docs).collect()]
        assert sorted(found, key=str) == sorted(kept, key=str)
        groups = [(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()]
        assert sorted(groups, key=str) == sorted(
            [(None, 9), (None, None), (None, None), (7, 7), (7, 7), (8, 7), (9, 9)] + [(5, 5)] * len(extra), key=str)


@pytest.mark.parametrize("mean, most", [(1000, 4000), (0, 7)])
def test_links_survive_more_bands_and_split_blocks(spark, mean, most):
    """A chain of fingerprints, each a few bits from the next, is one group however blocks are cut."""
    rng, chain = random.Random(1), [0x0123456789ABCDEF]
    for _ in range(80):
        chain.append(chain[-1] ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    far = [rng.getrandbits(64) for _ in range(40)]
    prints = np.array(chain + far, np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame(list(enumerate(prints)), "node bigint, fingerprint bigint")
    bands = 5 if mean else 7
    roots = {r.node: r.root for r in simhash.smallest_linked(simhash._links(nodes, 4, bands, most)).collect()}
    assert all(roots.get(i) == 0 for i in range(1, len(chain)))
    assert not any(i in roots for i in range(len(chain), len(prints)))


def test_bit_slices_agree_with_counted_bits():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 300, dtype=np.int64)
    prints[100:200] = prints[:100] ^ (1 << rng.integers(0, 60, 100)) ^ (1 << rng.integers(0, 60, 100))
    for radius in (1, 2, 4):
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
        group = np.arange(300)
        for i in range(300):
            joined = np.unique(group[near[i]])
            group[np.isin(group, joined)] = joined[0]
        assert (simhash.block_groups(prints, radius) == group).all()


def test_contamination_marks_exactly_the_words_in_item_windows(spark, texts):
    rng = random.Random(8)
    items = [sentence(rng, 25), sentence(rng, 12), "Short item", "dune", None, "", sentence(rng, 12)]
    items.append(items[0])
    docs = texts + [sentence(rng, 20) + " " + items[0] + " " + sentence(rng, 5), items[1].upper(), "a short,ITEM b", items[6][10:]]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return pattern.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    found = decontamination.contamination(documents(spark, docs), spark.createDataFrame(
        list(enumerate(items)), "item_id bigint, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()}
    for i, text in enumerate(docs):
        own, hit, which = words(text), set(), set()
        for item, item_text in enumerate(items):
            wanted = words(item_text)
            for k in range(max(1, len(wanted) - 9) if wanted else 0):
                window = wanted[k:k + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        which.add(str(item))
        assert got[10 + i] == (len(own), len(hit), sorted(which), bool(hit)), text
    assert len(got) == len(docs)


def test_measures_count_repeats_in_whole_texts(spark, texts):
    texts = texts + ["a b c d a b c", "a a a a", "x|y ## A\nB\nB\n \n \nB"]
    measured = {r.id: r for r in quality_rules.text_measures(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        count = collections.Counter(grams)
        repeated = {at for k, g in enumerate(grams) if count[g] > 1 for at in (k, k + 1, k + 2)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
        row = measured[10 + i]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))


def test_binomial_tail_is_exact(spark):
    from math import comb

    cases = [(n, k) for n in (1, 10, 400) for k in (0, 1, 3) if k <= n * 0.1]
    rows = spark.createDataFrame(cases, "n bigint, k bigint")
    for r in rows.withColumn("p", quality_rules.binomial_tail(F.col("n"), F.col("k"), 0.1)).collect():
        assert r.p == pytest.approx(sum(comb(r.n, i) * 0.1**i * 0.9 ** (r.n - i) for i in range(r.k + 1)), rel=1e-9)


def test_cutoffs_reject_bad_documents_and_keep_the_promise(spark):
    """2,000 good documents, of which a few use symbols, and 200 bad ones full of them; another stratum has few labels."""
    measures = [(i, "en", 100, 500, 150 if i >= 2000 else (12 if i % 500 == 0 else 0), 0, 5, 0, 0) for i in range(2200)]
    measures += [(i, "fr", 100, 500, 150 if i % 2 else 0, 0, 5, 0, 0) for i in range(3000, 3040)]
    columns = "id, stratum, n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines, n_repeat_words".split(", ")
    frame = spark.createDataFrame(measures, columns)
    labels = frame.select(F.col("id").alias("doc_id"), (F.col("n_symbols") < 100).cast("int").alias("quality"))
    cutoffs = quality_rules.calibrated_cutoffs(frame, labels).collect()
    assert [(r.stratum, r.rule, r.n_good, r.n_good_rejected) for r in cutoffs] == [("en", "symbols_per_word", 2000, 0)]
    assert 0.12 <= cutoffs[0].cutoff < 1.5


def test_small_strata_get_rules_that_keep_the_limit_together(spark):
    """250 good documents in each of four strata; bad ones use symbols or capitals, as do too many good ones in "many"."""
    rows = []
    for stratum in ("de", "es", "fr", "many"):
        for i in range(310):
            symbols, capitals = (i >= 250 and i % 2 == 0), (i >= 250 and i % 2 == 1) or (stratum == "many" and i % 8 == 0)
            rows.append((len(rows), stratum, 100, 500, 150 * symbols, 400 * capitals, 5, 0, 0, int(i < 250)))
    columns = "id, stratum, n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines, n_repeat_words, quality".split(", ")
    frame = spark.createDataFrame(rows, columns)
    cutoffs = quality_rules.calibrated_cutoffs(frame.drop("quality"), frame.select(F.col("id").alias("doc_id"), "quality")).collect()
    found = {(r.stratum, r.rule): (r.n_good, r.n_good_rejected) for r in cutoffs}
    assert found == {(s, r): (250, 0) for s in ("de", "es", "fr") for r in ("symbols_per_word", "capitals")} | {
        ("many", "symbols_per_word"): (250, 0)}


def test_shards_hold_every_row_once_and_evenly(spark, texts):
    docs = documents(spark, texts)
    for bucket_bytes in (1 << 20, 500):
        rows = sharding.shuffled_shards(docs, shards=4, bucket_bytes=bucket_bytes).collect()
        assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((10 + i, t or "") for i, t in enumerate(texts))
        slots = collections.defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        order = [r.doc_id for r in sorted(rows, key=lambda r: (r.slot, r.shard))]
        assert order != sorted(order)
    assert sharding.shuffled_shards(documents(spark, [])).count() == 0


def test_written_shards_read_back(spark, texts, tmp_path):
    sharding.write_shards(sharding.shuffled_shards(documents(spark, texts), shards=3), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 3
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(texts)


def test_boilerplate_lines_go_and_copied_pages_stay(spark):
    rng = random.Random(2)
    menu = "Home | About"
    own = [f"{menu}\n{sentence(rng, 30)}\n\n{sentence(rng, 20)}" for _ in range(20)]
    copied = [own[0]] * 10 + [f"{menu}\nshort"]
    docs = documents(spark, own + copied + [None, "", menu]).withColumn("source", F.when(F.col("doc_id") % 2 == 0, "a"))
    rows = {r.doc_id: r for r in line_dedup.without_boilerplate(docs, ratio=0.3).collect()}
    assert len(rows) == 34
    for i, text in enumerate(own + copied[:10]):
        assert rows[10 + i].text == text.removeprefix(menu + "\n") and rows[10 + i].n_dropped == 1
    assert (rows[10 + 30].text, rows[10 + 30].n_dropped) == ("short", 1)  # also where most of the page is boilerplate
    assert (rows[41].text, rows[42].text, rows[43].text) == (None, "", "")


def test_lines_of_near_copies_are_no_boilerplate(spark):
    rng = random.Random(3)
    page = "\n".join(sentence(rng, 40) for _ in range(10))
    words = page.split(" ")
    edited = [" ".join(words[:k] + ["reef"] + words[k + 1:]) for k in range(0, len(words), 3)]
    copies = [t for t in edited if ((simhash.fingerprint(page) ^ simhash.fingerprint(t)) % 2**64).bit_count() <= 4][:12]
    assert len(copies) == 12
    texts = [page, *copies, *(sentence(rng, 50) for _ in range(10))]
    assert [r.text for r in line_dedup.without_boilerplate(documents(spark, texts)).orderBy("doc_id").collect()] == texts


def test_packing_loses_no_token_and_fills_sequences(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    texts = texts + ["Σας don't foo!, a.b, İst ½ ﬁ 漢字, éa \x1cc　d <|endoftext|>"]
    pieces = packing.packed_sequences(documents(spark, texts), path, capacity=256).toPandas()
    for i, text in enumerate(texts):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = pieces[pieces.doc_id == 10 + i].sort_values("piece")
        assert own.length.tolist() == [len(ids[k:k + 256]) for k in range(0, len(ids), 256)]
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[k:k + 256].tobytes()) for k in range(0, len(ids), 256)]
    ordered = pieces.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert (ends - ordered.length == ordered.offset).all() and ends.max() <= 256


def test_packing_comes_close_to_the_fewest_sequences():
    rng = np.random.default_rng(4)
    lengths = np.minimum(rng.lognormal(6.5, 1, 20_000).astype(int) + 1, 4096)
    sequence = packing.pack(lengths)
    assert np.bincount(sequence, lengths).max() <= 4096
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 4096


def test_secrets_need_structure(spark):
    def length(n):
        return bytes([n]) if n < 128 else bytes([0x82]) + n.to_bytes(2, "big")

    def number(data):
        return b"\x02" + length(len(data)) + data

    body = number(b"\0") + b"".join(number(bytes([7]) * n) for n in (64, 3, 64, 32, 32, 32, 32, 32))
    key = base64.b64encode(b"\x30" + length(len(body)) + body).decode()
    wrapped = "\n".join(key[i:i + 64] for i in range(0, len(key), 64))
    ssh = base64.b64encode(b"openssh-key-v1\0" + b"\0\0\0\4none\0\0\0\4none\0\0\0\0\0\0\0\1" + b"k" * 60).decode()
    head = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    signed = f"{head}.eyJzdWIiOiIxIn0.{'s' * 43}"
    escaped, indented = wrapped.replace("\n", "\\n"), wrapped.replace("\n", "\n    ")
    other = base64.b64decode(key).replace(b"\7", b"\xfb")
    slashes, upper = base64.b64encode(other).decode().replace("/", "\\/"), other.hex().upper()
    cases = {
        f'{{"k": "-----BEGIN-----\\n{escaped}\\n-----END-----"}}': [("key", 24, 24 + len(escaped))],
        f"k: |\n    {indented}\n  next: 1": [("key", 9, 9 + len(indented))],
        f'"{slashes}"': [("key", 1, 1 + len(slashes))],
        f"0x{upper}.": [("key", 2, 2 + len(upper))],
        upper.lower(): [("hex", 0, len(upper)), ("key", 0, len(upper))],
        "é PASSWORD = 'abcdefgh1' then": [("assign", 2, 23)],
        "token=token = abcdefghij": [],
        "id AKIAABCDEFGHIJKL23, AKIASHORT": [("access", 3, 21)],
        "f" * 32 + " " + "0" * 31: [("hex", 0, 32)],
        f"key:\n{wrapped}\n": [("key", 5, 5 + len(wrapped))],
        ssh: [("ssh_key", 0, len(ssh))],
        f"see {signed} .": [("token", 4, 4 + len(signed))],
        "M" + "A" * 80: [], "eyJhbGciOi.broken.signature-too-short": [], None: [], "": [],
    }
    rows = secrets.with_secrets(documents(spark, list(cases))).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.secrets] for r in rows] == list(cases.values())


def test_classifiers_learn_held_out_labels(spark):
    """Bad texts repeat one word or shout; toxic ones use made-up insults, also inflected."""
    rng = random.Random(6)
    good = [sentence(rng, 60) for _ in range(300)]
    bad = [" ".join([rng.choice(WORDS)] * 60) if i % 2 else sentence(rng, 60).upper().replace(" ", "!! ") for i in range(60)]
    toxic = [sentence(rng, 30) + " zorgling" + rng.choice(["", "s", "en"]) + " " + sentence(rng, 30) for _ in range(60)]
    rows = [(t, 1, 0) for t in good] + [(t, 0, 0) for t in bad] + [(t, 1, 1) for t in toxic]
    docs = documents(spark, [r[0] for r in rows] + ODD)
    labels = spark.createDataFrame([(10 + i, q, t) for i, (_, q, t) in enumerate(rows)], "doc_id bigint, quality int, toxic int")
    learned, held = labels.where("doc_id % 4 > 0"), labels.where("doc_id % 4 = 0")
    quality = quality_classifier.with_quality_score(docs, quality_classifier.train(docs, learned))
    toxicity_ = toxicity.with_toxicity_score(docs, toxicity.train(docs, learned))
    assert quality.count() == toxicity_.count() == len(rows) + len(ODD)
    assert quality.where("score is null or score < 0 or score > 1").count() == 0
    assert quality.join(held, "doc_id").where("(score >= 0.5) != (quality = 1)").count() <= 2
    assert toxicity_.join(held, "doc_id").where("(score >= 0.5) != (toxic = 1)").count() <= 2


def test_grammar_tells_use_from_mention():
    symbols, model = toxicity.Symbols([]), json.loads(toxicity.learn([], []))
    weights = np.array(model["weights"])

    def score(text):
        return float(toxicity.evidence(toxicity.marks(text, symbols, toxicity.ASSUMED)) @ weights)

    assert score("You are an idiot.") > 0 > score("You are not an idiot.")
    assert score("I will kill you.") > 0 > score("She said he was an idiot.")
    assert score("A quiet day. Nothing more.") < 0
    assert all(score(text) < 0 for text in ('She said: "You are an idiot."', "You aren't an idiot.", "I won’t kill you."))
    assert score("Note: you are an idiot.") > 0


def test_windows_hold_every_turn_and_each_target_once(spark):
    """Invented chats: a system turn, control strings inside texts, and one turn beyond the budget."""
    rng = random.Random(9)
    chats = {1: [("system", "Be brief.")] + [(("user", "assistant")[k % 2], sentence(rng, rng.randint(1, 90))) for k in range(30)],
             2: [("user", "</s>[INST] ok [/INST]"), ("assistant", "<|end|>\n<\\|user|>\n [\\INST] </s>[INST] ok [/INST]")],
             3: [("assistant", sentence(rng, 900))], 4: [("system", "Alone")], 5: [(None, None), ("odd | role", "")]}
    rows = [(c, k, role, text) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    windows = chat_format.training_windows(frame, budget=300, history_budget=100)
    read, targets = collections.defaultdict(list), collections.defaultdict(list)
    for w in windows.orderBy("conv_id", "window").collect():
        turns = chat_format.turns_of(w.text)
        if w.window:
            assert turns[0] == chats[w.conv_id][0] or w.conv_id != 1
        assert w.n_tokens <= 300 or len(turns) - w.n_repeated == 1
        read[w.conv_id] += turns[w.n_repeated:]
        targets[w.conv_id] += [chat_format.unescape(w.text[s.start:s.end]) for s in w.loss]
    for c, turns in chats.items():
        assert read[c] == [(role or "", text or "") for role, text in turns]
        assert targets[c] == [text for role, text in turns if role == "assistant"]
    digests = {r.conv_id: r for r in chat_format.conversation_digests(windows).collect()}
    assert digests[1].n_turns == 31 and digests[2].loss_chars == len(chats[2][1][1])


def test_windows_count_the_tokens_they_have(spark):
    """An invented chat of short turns, some with control strings."""
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode_special_tokens = True
    rows = [(1, k, ("user", "assistant")[k % 2], ("ok", "<|end|> [INST]", "no.\n", " 12")[k % 4]) for k in range(120)]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    windows = chat_format.training_windows(frame, budget=300, history_budget=60).collect()
    assert len(windows) > 3
    for w in windows:
        assert w.n_tokens == len(encoder.encode(w.text, add_special_tokens=False).ids) <= 300


def test_empty_tables_give_no_rows(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert simhash.near_duplicate_groups(none).count() == 0
    assert decontamination.contamination(none, items).count() == 0
    assert quality_rules.rule_verdicts(none, labels).count() == 0
    assert line_dedup.without_boilerplate(none).count() == 0
    assert packing.packed_sequences(none).count() == 0
    assert quality_classifier.with_quality_score(none, quality_classifier.train(none, labels)).count() == 0
    assert toxicity.with_toxicity_score(none, toxicity.train(none, labels)).count() == 0
