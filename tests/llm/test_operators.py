"""Corpus operators on small made-up rows, against plain versions of them."""

import hashlib
import os
import random
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashlens.llm import chat, decontamination, fingerprints, jaccard, language, licences, packing, secrets
from crashlens.llm import token_counts, url_filters
from crashlens.llm.words import PUNCTUATION, hash_words, shingles, text_runs

WORDS = "river stone cloud amber quiet north maple signal winter copper harbor meadow lantern orbit velvet".split()


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


def documents(spark, texts):
    """Rows with extra columns whose names operators use inside."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, key int")


ODD = [None, "", " \n\t ", "word", "é è", "\x00 a", "same text twice here now", "same text twice here now", "x" * 30_000]


def plain_components(texts, words, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    comp = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                comp = [comp[j] if c == comp[i] else c for c in comp]
    low = defaultdict(lambda: len(texts))
    for i, c in enumerate(comp):
        low[c] = min(low[c], i)
    return {i: (len(s), low[c]) for i, (s, c) in enumerate(zip(sets, comp))}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_components_match_all_pairs(spark, words, percent):
    r = random.Random(words)
    texts = [*ODD, *(prose(i, r.randrange(1, 200)) for i in range(30))]
    for k in range(60):  # chains of edited copies
        w = (r.choice(texts[len(ODD) :])).split()
        w[r.randrange(len(w))] = f"edit{k}"
        texts.append(" ".join(w))
    got = jaccard.similar_components(documents(spark, texts), words=words, percent=percent).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got} == plain_components(texts, words, percent)
    assert jaccard.similar_components(documents(spark, texts).limit(0)).count() == 0


def test_large_neighbourhood_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 7)
    base = prose(1, 120).split()
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(40)]
    got = jaccard.similar_components(documents(spark, texts), words=3, percent=90).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got} == plain_components(texts, 3, 90)


def test_families_of_near_copies_take_linear_work(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 10)
    compared, compare = [], jaccard._compared
    monkeypatch.setattr(jaccard, "_compared", lambda tasks, *a: compared.append(tasks.count()) or compare(tasks, *a))
    base, work = prose(1, 200).split(), []
    for n in (150, 300):
        compared.clear()
        texts = [" ".join([*base[: i % 200], f"new{i}", *base[i % 200 + 1 :]]) for i in range(n)]
        got = jaccard.similar_components(documents(spark, texts), words=3, percent=90).collect()
        assert {x.component_id for x in got} == {0}
        work.append(sum(compared))
    assert work[1] <= 2.5 * work[0]


def test_documents_away_from_the_hubs_are_still_linked(spark, monkeypatch):
    """A chain of edits: neighbours are alike, the ends are not."""
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 5)
    monkeypatch.setattr(jaccard, "HUBS", 1)
    words, texts = prose(1, 150).split(), []
    for i in range(60):
        words[(i * 7) % 150] = f"new{i}"
        texts.append(" ".join(words))
    got = jaccard.similar_components(documents(spark, texts), words=3, percent=90).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got} == plain_components(texts, 3, 90)


def test_chats_read_back_exactly(spark):
    # Made-up turns that imitate the template's marks.
    hard = ["</turn>", "\\</turn>", "a\n<next>\nb", "<turn user>\n", "\\", "", None, "\n\n", "\\\\<next>\\"]
    rows = [(c, i, r, t) for c in range(3) for i, (r, t) in enumerate(zip(["user", "assistant", "assistant", None, "a>\n"] * 2, hard[c:] + hard[:c]))]
    rows.append((None, None, "user", "no id"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.chat_digests(turns).collect()}
    assert set(got) == {0, 1, 2, None}
    for c in range(3):
        own = [(r or "", t or "") for k, _, r, t in rows if k == c]
        learnt = "".join(t for r, t in own if r == "assistant")
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[c].n_turns, got[c].loss_chars) == (len(own), len(learnt))
        assert got[c].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_long_conversations_read_back_exactly(spark):
    n = 3 * chat.STRIDE
    rows = [(c, i, "assistant" if i % 3 else "user", f"é{i} </turn>") for c, size in enumerate((n, n + 1, 1)) for i in range(size)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat.chat_digests(turns).collect():
        own = [(role, text) for c, _, role, text in rows if c == r.conv_id]
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256("".join(b for a, b in own if a == "assistant").encode()).hexdigest()


def test_leaks_match_a_scan_of_all_windows(monkeypatch):
    monkeypatch.setattr(decontamination, "STEP", 64)
    r = random.Random(5)
    items = [prose(200 + i, r.choice((12, 40, 40, 90))) for i in range(12)]
    index = decontamination.ItemIndex(list(range(12)), items)
    grams = lambda text: [tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)]
    expected = found = 0
    for k in range(80):
        item = items[k % 12].split()
        for _ in range(r.randrange(3)):
            item[r.randrange(len(item))] = "edited"
        text = " ".join([prose(300 + k, r.randrange(60)), *item, prose(400 + k, r.randrange(60)), *item[: k % 20]]).strip()
        own = grams(text)
        best = {}
        for i, t in enumerate(items):
            weights, size = Counter(grams(t)), min(len(grams(t)), len(own))
            for start in range(len(own) - size + 1):
                window = Counter(own[start : start + size])
                shared = sum(n * weights[g] for g, n in window.items())
                score = shared / (sum(n * n for n in window.values()) * sum(n * n for n in weights.values())) ** 0.5
                if score >= 0.8 and score > best.get(i, (0, 0))[0] + 1e-12:
                    best[i] = score, start
        got = index.leaks(_hashes(text), 0.8)
        assert got.keys() <= best.keys()
        assert all(got[i][0] <= best[i][0] + 1e-9 for i in got)
        expected += len(best)
        found += sum(got.get(i, (0, 0))[1] == start and abs(got[i][0] - score) < 1e-9 for i, (score, start) in best.items())
    assert expected > 40 and found >= 0.9 * expected


def _hashes(text):
    """Shingle hashes of one text."""
    words, bounds = hash_words(*next(text_runs(pa.array([text])))[1:], PUNCTUATION)
    return shingles(words, bounds, decontamination.WORDS)[0]


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    items = [prose(100 + i, 30 + i) for i in range(5)]
    near = items[1].split()
    near[15] = "other"
    texts = [*ODD, prose(1, 80) + " " + items[0].upper() + ". " + prose(2, 80), prose(3, 50) + " " + " ".join(near), prose(4, 300)]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short")], "item_id long, text string")
    got = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    first = len(ODD)
    assert {(r.doc_id, r.item_id) for r in got} == {(first, 0), (first + 1, 1)}
    assert next(r.first_word for r in got if r.item_id == 0) == 80
    assert decontamination.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, root):
    found = language.document_languages_job(spark, f"{root}/sf0.01")
    known = spark.read.parquet(f"{root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = found.join(known, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_odd_texts_have_no_language(spark):
    texts = [*ODD[:3], "123 ...", *["the cat and the dog"] * 3, *["der Hund und die Katze"] * 3]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") > 6, "de").when(F.col("doc_id") > 3, "en"))
    model = language.fit_languages(docs)
    got = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, model, ["doc_id"]).collect()}
    assert got == dict(enumerate(["und"] * 4 + ["en"] * 3 + ["de"] * 3))
    empty = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.predict_languages(docs, empty, ["doc_id"]).collect()} == {"und"}


def test_ledger_scans_each_text_once(spark, scratch_dir):
    # Made-up credentials.
    texts = [*ODD, 'é password = "hunter2hunter2"', "secret: token: abcdefg", "AKIA" + "A1" * 8, "ab" * 12, "ab" * 11]
    ledger = f"{scratch_dir}/ledger"
    spans = lambda docs: {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.scan_documents(docs, ledger=ledger).collect()}
    got = spans(documents(spark, texts))
    n = len(ODD)
    assert [got[n + i] for i in range(5)] == [[("assign", 2, 28)], [], [("access", 0, 20)], [("hex", 0, 24)], []]
    rows = spark.read.parquet(ledger).count()
    assert rows == len({t or "" for t in texts})
    again = spans(documents(spark, [*texts, texts[n], "new text"]))
    assert again[len(texts)] == got[n] and spark.read.parquet(ledger).count() == rows + 1


def test_particular_secrets():
    # Made-up secrets in the forms that services publish.
    body = "\n".join(["Ab3+" * 16] * 3)
    key = f"-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\n{body}\n-----END RSA PRIVATE KEY-----"
    secret = {"private_key": key, "service": "ghp_" + "aB3d" * 9, "web_token": "eyJ" + "hbGc" * 5 + ".eyJ" + "zdWI" * 5 + ".c2ln" * 1 + "x" * 9}
    for kind, text in secret.items():
        assert (kind, 4, 4 + len(text)) in secrets.find_secrets(f"see {text} there")
    assert not secrets.find_secrets("-----BEGIN PRIVATE KEY----- is how it starts; ghp_short and eyJhbGc. are none")
    assert not secrets.find_secrets("-----BEGIN PRIVATE KEY-----\n" * 20_000 + "eyJ" * 100_000)


def test_second_run_scans_nothing_new(spark, root):
    runs = []
    for _ in range(2):
        runs.append(sorted(map(tuple, secrets.document_secrets_job(spark, f"{root}/sf0.001").collect()), key=str))
        runs.append(spark.read.parquet(secrets.shared_ledger(spark)).count())
    assert runs[:2] == runs[2:] and runs[1] > 0


def test_masked_text_keeps_the_rest(spark):
    span = "array<struct<kind:string,start:int,end:int>>"
    df = spark.createDataFrame([("ab12345cd", [("k", 2, 7), ("h", 3, 7)]), ("plain", [])], f"t string, s {span}")
    assert [r[0] for r in df.select(secrets.mask_secrets(F.col("t"), F.col("s"))).collect()] == ["ab[k]cd", "plain"]


def test_fingerprints(spark):
    a, b = prose(1, 400), prose(2, 400)
    texts = [*ODD, a, a, a[: len(a) // 2] + b[len(b) // 2 :], b]
    rows = fingerprints.add_fingerprints(documents(spark, texts).select("doc_id", "text"), {"text": "print"})
    got = {r.doc_id: r.print for r in rows.collect()}
    n = len(ODD)
    assert got[n] == got[n + 1] and got[0] == got[1]
    assert 0.3 < fingerprints.likeness(got[n], got[n + 2]) < 0.9 and fingerprints.likeness(got[n], got[n + 3]) < 0.1


@pytest.mark.parametrize("line", ["All quiet on the river.\n", "x", prose(7, 30) + "\n"])
def test_repetitive_texts_are_cut_evenly(line):
    text = (line * 14_000)[:14_000]
    texts = [t.encode() for t in (text, text[:7000] + prose(3, 2000)[:7000], prose(4, 3000)[:14_000])]
    offsets = np.cumsum([0, *map(len, texts)])
    same, half, other = fingerprints.fingerprints(np.frombuffer(b"".join(texts), np.uint8), offsets)
    assert 16 <= len(same.split(":")[1]) <= 96
    assert 0.3 < fingerprints.likeness(same, half) < 0.8 and fingerprints.likeness(same, other) < 0.1


def test_common_length_matches_plain_programming():
    r = random.Random(5)
    for _ in range(50):
        a, b = ("".join(r.choice("abc") for _ in range(r.randrange(12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        assert fingerprints.common_length(a, b) == row[-1]


def test_packing_places_every_token(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [*ODD, "a <|endoftext|>  b<|endoftext|>", "<|endoftext|", *(prose(i, 20 * i) for i in range(1, 60))]
    got = packing.pack_documents(documents(spark, texts), f"{folder}/{packing.VOCABULARY}", size=128, keep_ids=True).collect()
    tokens, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(tokens[r.doc_id])
        tokens[r.doc_id] += memoryview(r.ids).cast("I").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    own = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    assert dict(tokens) == {i: [*own.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    for places in sequences.values():
        ends = [o + n for o, n in sorted(places)]
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(sequences) <= 1.03 * sum(map(len, tokens.values())) / 128 + 1


def test_token_counts_match_plain_programming(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/{token_counts.VOCABULARY}"
    own = token_counts.load_vocabulary(path)
    texts = [*ODD, "Reading the newspapers", prose(3, 200)]
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(spark, texts), path).collect()}
    count = lambda t: sum(token_counts.count_word(token_counts.GAP + w.encode(), own) for w in (t or "").split())
    assert got == {i: count(t) for i, t in enumerate(texts)}


def test_licence_notices(spark):
    texts = [*ODD, *(prose(i, 40) + "\n" + prose(i + 50, 30) for i in range(40)), "Intro\nReleased under the MIT License.\nEnd", "He lost his driving licence in the rain"]
    got = licences.find_licences(documents(spark, texts)).collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in got] == [(len(texts) - 2, 1, "mit")]


def test_one_notice_of_every_family(spark):
    notices = {f: n[0] for f, n in licences.NOTICES.items()} | {"proprietary": "All rights reserved."}
    texts = [*(prose(i, 40) + "\n" + prose(i + 50, 30) for i in range(40)), *(f"{prose(i, 30)}\n{n}" for i, n in enumerate(notices.values()))]
    got = licences.find_licences(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in got) == [(40 + i, 1, f) for i, f in enumerate(notices)]


def test_notices_that_lack_some_words(spark):
    notices = [
        ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
        ("cc-by", "Released under CC BY 4.0."),
    ]
    texts = [*(prose(i, 40) + "\n" + prose(i + 50, 30) for i in range(40)), *(n for _, n in notices)]
    got = licences.find_licences(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.family) for r in got) == [(40 + i, f) for i, (f, _) in enumerate(notices)]


@pytest.mark.parametrize("sign", ["", "# ", " * "])
def test_wrapped_notices(spark, sign):
    notices = {
        "mit": licences.NOTICES["mit"][1] + " The above notice shall be included in all copies.",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "gpl": licences.NOTICES["gpl"][1],
    }
    wrap = lambda text, width: "\n".join(sign + line for line in textwrap.wrap(text, width))
    ordinary = [prose(i, 40) + "\n" + prose(i + 50, 30) for i in range(40)]
    texts = [f"{sign}{prose(w, 9)}\n{wrap(n, w)}\n{sign}{prose(w + 1, 9)}" for n in notices.values() for w in (30, 70)]
    apart = notices["gpl"].split(" under ")  # a blank line parts what would be a notice
    got = licences.find_licences(documents(spark, [*ordinary, *texts, f"{apart[0]}\n\nunder {apart[1]}"])).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in got) == [(40 + i, 1, f) for i, f in enumerate(f for f in notices for _ in range(2))]


def test_ordinary_language_is_learnt_from_every_document(spark, monkeypatch):
    """Each paragraph without signs of a notice is learnt from or calibrates the threshold."""
    kept = []
    find = licences.ordinary_paragraphs
    monkeypatch.setattr(licences, "ordinary_paragraphs", lambda *a: kept.append(find(*a)) or kept[-1])
    texts = [f"{prose(i, 5)}\n{prose(i + 1000, 5)} of the" for i in range(700)] + ["Released under the MIT License."]
    licences.fit_families(documents(spark, texts), "doc_id", "text")
    assert kept[0].agg(F.sum("n")).first()[0] == 1400


def test_lists_apply_as_of_the_fetch(spark):
    changes = spark.createDataFrame(
        [("Example.com", "spam", True, "2024-01-10"), ("example.com", "spam", False, "2024-02-10"),
         ("other.org/bad", "adult", True, "2024-01-01"), (None, "adult", True, "2024-01-01")],
        "entry string, category string, added boolean, day string",
    ).select("entry", "category", "added", F.to_timestamp("day").alias("changed_at"))
    pages = [("http://www.example.com:80/x", "2024-01-10"), ("http://www.example.com/x", "2024-01-09"), ("https://EXAMPLE.com", "2024-02-10"),
             ("http://notexample.com/", "2024-01-20"), ("http://other.org/bad/page?q", "2024-03-01"), ("http://other.org/badly", "2024-03-01"),
             (None, "2024-01-20"), ("no address", "2024-01-20"), ("http://example.com/", None)]
    captures = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, day string").select(
        "page_id", "url", F.to_timestamp("day").alias("fetched_at"))
    got = {r.page_id: r.entries for r in url_filters.filter_captures(captures, changes).collect()}
    assert {k: v for k, v in got.items() if v} == {0: ["spam:example.com"], 4: ["adult:other.org/bad"]} and len(got) == len(pages)


def test_captures_of_one_page_are_judged_at_their_own_time(spark):
    changes = spark.sql("SELECT 'bad.org' AS entry, 'spam' AS category, true AS added, timestamp'2024-01-10' AS changed_at")
    captures = spark.sql(
        "SELECT CAST(id AS long) AS page_id, 'http://bad.org/a' AS url, CAST(at AS timestamp) AS fetched_at, 'x' AS entries"
        " FROM VALUES (1, '2024-01-01'), (1, '2024-02-01'), (1, '2024-02-01'), (null, '2024-02-01') AS t(id, at)"
    )
    got = url_filters.filter_captures(captures, changes).collect()
    assert sorted((str(r.page_id), r.blocked) for r in got) == [("1", False), ("1", True), ("1", True), ("None", True)]
    assert url_filters.filter_captures(captures.limit(0), changes).count() == 0


@pytest.mark.parametrize("texts", [[], [None], ["one plain line", "two words", "Released under the MIT License."]])
def test_tables_of_few_rows(spark, texts):
    docs = documents(spark, texts)
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/{packing.VOCABULARY}"
    assert [r.family for r in licences.find_licences(docs).collect()] == ["mit"] * (len(texts) == 3)
    assert packing.pack_documents(docs, vocabulary).count() == len(texts)
    assert secrets.scan_documents(docs).count() == len(texts)
    assert fingerprints.add_fingerprints(docs, {"text": "mark"}).count() == len(texts)
    assert jaccard.similar_components(docs).count() == len(texts)
    assert language.predict_languages(docs, language.fit_languages(docs.withColumn("lang", F.lit("en"))), ["doc_id"]).count() == len(texts)
    assert decontamination.find_leaks(docs, spark.createDataFrame([(1, "a b")], "item_id long, text string"), "doc_id").count() == 0


@pytest.mark.parametrize("before", [0, 60, 600])
def test_notices_get_their_own_family_also_in_long_lines(spark, before):
    named = {
        "Released under the ISC License.": "isc", "Released under the MIT License.": "mit", "Released under the Foo License.": None,
        "This program is licensed under the GNU Affero General Public License, version 3.": "agpl",
        "Licensed under CC BY-ND 4.0.": "cc-by-nd", "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa", "Licensed under CC BY-NC-ND 4.0.": "cc-by-nc-nd",
        "Licensed under the Apache Software License, Version 1.1.": "apache-1.1", "All rights reserved.": "proprietary",
    }
    texts = [f"{prose(i, before)} {n} {prose(i + 50, before // 2)}" for i, n in enumerate(named)]
    got = licences.find_licences(documents(spark, [*texts, *(prose(i, 90) for i in range(60))])).collect()
    assert {(r.doc_id, r.family) for r in got} == {(i, f) for i, f in enumerate(named.values()) if f}


def test_copies_of_a_text_are_learnt_from_once(spark, monkeypatch):
    """A text that fills nine tenths of the table; the driver gets it once."""
    rows = [("river stone amber", "en")] * 900 + [(f"el {w} tranquilo", "es") for w in WORDS * 6] + [(f"the {w} is {i}", "en") for i, w in enumerate(WORDS)]
    learnt = []
    fit = language.fit_machine
    monkeypatch.setattr(language, "fit_machine", lambda x, y: learnt.append(len(x)) or fit(x, y))
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert max(learnt) <= 2 * len(WORDS) + 1 and len(model.families) == 2


def test_fitting_a_machine_keeps_one_copy_of_its_rows():
    import tracemalloc

    import numpy as np

    x = np.random.default_rng(1).random((400, language.FEATURES), np.float32)
    tracemalloc.start()
    try:
        language.fit_machine(x, np.where(np.arange(400) % 2, 1.0, -1.0), steps=3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2.5 * x.nbytes  # the same rows as doubles take twice the bytes
