"""Corpus operators against brute force, exact round trips and small made-up texts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from trendlens.llm import (
    decontamination,
    licenses,
    lines,
    packing,
    passages,
    privacy,
    quality,
    simhash,
    token_counts,
    toxicity,
)
from trendlens.llm.byte_tokens import ByteLevelTokens
from trendlens.llm.tokenizing import Transducer, tokenizer_text

SCHEMA = "doc_id long, text string, source string, window string, place string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def docs_of(spark, texts, first_id=0):
    """Made-up documents; the last two columns clash with names that operators use inside."""
    rows = [(first_id + i, text, "s", "w", "p") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def odd(spark):
    """Made-up rows: null id, null text, empty text, blanks only, and a row that repeats."""
    rows = [
        (None, "no id here", None, None, None),
        (1, None, "s", "w", "p"),
        (2, "", "s", "w", "p"),
        (3, " \n\t\n \n ", "s", "w", "p"),
        (4, "a b c", "s", "w", "p"),
        (4, "a b c", "s", "w", "p"),
        (5, "word " * 30_000, "s", "w", "p"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_transducer_cuts_and_counts_like_the_library():
    machine = Transducer(tokenizer_text(TOKENIZER), list)
    pick = random.Random(5)
    parts = ["'", "s", "re", "ll", "v", "e", " ", "  ", "\n", "1", "é", "!", "'ve", "語", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(3000)]
    got = [[token for piece in text for token in piece] for text in machine.read(texts)]
    want = machine.library.encode_batch(texts, add_special_tokens=False)
    assert got == [tokens.ids for tokens in want]


def test_token_counts_of_odd_rows(spark, odd):
    got = token_counts.with_token_counts(odd, TOKENIZER)
    assert got.columns == [*odd.columns, "n_tokens"]
    counts = {row.doc_id: row.n_tokens for row in got.collect()}
    assert counts[1] == counts[2] == 0
    assert counts[5] == 30_001


def test_best_two_fit_replaces_the_smallest_item():
    assert sorted(map(sorted, packing.best_two_fit([6, 3, 2, 2], 10))) == [[0, 2, 3], [1]]


def test_packed_sequences_give_the_documents_back(spark, odd):
    rows = packing.pack_documents(odd, TOKENIZER, capacity=64).toPandas()
    library = Transducer(tokenizer_text(TOKENIZER), list).library
    for doc_id, text in ((1, ""), (2, ""), (5, "word " * 30_000)):
        own = rows[rows.doc_id == doc_id].sort_values("piece")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*library.encode(text, add_special_tokens=False).ids, packing.SEPARATOR]
        assert own.length.tolist()[1:] == [64] * (len(own) - 1)
    for _, held in rows.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == [0, *held.length.cumsum().tolist()[:-1]]
        assert held.length.sum() <= 64


def test_whole_texts_are_encoded_like_the_library_and_each_word_once():
    # Made-up texts of odd white space, special strings and words that repeat.
    words, library = ByteLevelTokens(tokenizer_text(TOKENIZER)), Transducer(tokenizer_text(TOKENIZER), list).library

    def whole(text):
        return library.encode(text, add_special_tokens=False).ids

    pick = random.Random(6)
    parts = ["'s", "re", "word", " ", " ", "  ", "\n", "\xa0", "\u3000", "1", "é", "▁", "語", "<|endoftext|>"]
    texts = ["", *("".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(2000))]
    ids, counts = words.encode_texts(pa.array(texts), whole)
    assert [own.tolist() for own in np.split(ids, np.cumsum(counts)[:-1])] == list(map(whole, texts))

    read, encode = [], words.encode
    words.encode = lambda text: read.append(text) or encode(text)
    ids, counts = words.encode_texts(pa.array(["a few common words " * 1000 + "end"] * 20))
    assert counts.tolist() == [4001] * 20
    assert sum(map(len, read)) < 100


@pytest.mark.parametrize("shared_half", [simhash.SHARED_HALF, 1, 0])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, shared_half):
    monkeypatch.setattr(simhash, "SHARED_HALF", shared_half)
    pick = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        base = pick.choices(words, k=120)
        texts.append(" ".join(base))
        for _ in range(4):
            near = list(base)
            near[pick.randrange(120)] = "changed"
            texts.append(" ".join(near))
    prints = np.array([simhash.fingerprint(text) for text in texts]).view(np.uint64)
    parent = list(range(len(texts)))
    for _ in texts:  # least label of any neighbour, until nothing can change
        parent = [
            min(parent[j] for j in np.flatnonzero(np.bitwise_count(prints ^ own) <= 3))
            for own in prints
        ]
    got = simhash.near_duplicate_groups(docs_of(spark, texts)).collect()
    assert {row.doc_id: row.component_id for row in got} == dict(enumerate(parent))
    assert 25 <= len(set(parent)) < len(texts)


def test_one_document_of_each_group_stays(spark, odd):
    kept = simhash.keep_one_per_group(odd)
    assert kept.columns == odd.columns
    # Texts without words share one fingerprint; the repeated row stays once.
    assert sorted((row.doc_id is None, row.doc_id or 0) for row in kept.collect()) == [
        (False, 1), (False, 4), (False, 5), (True, 0),
    ]


def test_null_and_repeated_ids_lose_no_other_document(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch"
    texts = [item, "a text about rivers and stones", "some letters on music and travel"]
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    for doc_id in (None, 4):
        docs = spark.createDataFrame([(doc_id, text) for text in texts], "doc_id long, text string")
        kept = decontamination.remove_contaminated(docs, benchmark).collect()
        assert sorted(row.text for row in kept) == sorted(texts[1:])
        assert sorted(row.text for row in simhash.keep_one_per_group(docs).collect()) == sorted(texts)


def test_repeated_line_windows_go(spark):
    first, second = "a\nb\nc\nd\ne", "x\nb\nc\nd\ne\ny\nb\nc"
    got = lines.remove_repeated_lines(docs_of(spark, [first, second])).collect()
    assert {row.doc_id: row.text for row in got} == {0: first, 1: "x\ny\nb\nc"}


def test_line_dedup_matches_a_plain_scan(spark):
    pick = random.Random(3)
    texts = ["\n".join(pick.choices(["a", "b", "", "c d"], k=pick.randint(0, 9))) for _ in range(60)]
    seen, wanted = set(), {}
    for doc_id, text in enumerate(texts):
        parts = text.split("\n")
        covered = set()
        for at in range(len(parts) - 2):
            window = tuple(parts[at : at + 3])
            if any(window):
                if window in seen:
                    covered |= {at, at + 1, at + 2}
                seen.add(window)
        wanted[doc_id] = "\n".join(part for at, part in enumerate(parts) if at not in covered)
    got = {row.doc_id: row.text for row in lines.remove_repeated_lines(docs_of(spark, texts)).collect()}
    assert got == wanted
    assert sum(got[i] != texts[i] for i in got) > 20


def test_line_dedup_leaves_odd_rows_as_they_are(spark, odd):
    got = lines.remove_repeated_lines(odd)
    assert got.columns == odd.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, odd.collect()))


def test_repeated_passages_go(spark):
    shared = " ".join(f"s{i}" for i in range(13))
    got = passages.remove_repeated_passages(
        docs_of(spark, [f"one {shared} two", f"three {shared} four", shared[:-1]])
    ).collect()
    assert {row.doc_id: (row.text, row.n_removed) for row in got} == {
        0: (f"one {shared} two", 0),
        1: ("three four", 13),
        2: (shared[:-1], 0),
    }


def test_passages_match_all_windows_where_paths_branch(spark):
    pick = random.Random(6)
    parts = [pick.choices("abcdef", k=pick.randint(3, 30)) for _ in range(8)]
    texts = [sum(pick.choices(parts, k=pick.randint(0, 8)), []) for _ in range(60)]
    texts += [["a"] * 40, ["a"] * 20, texts[5], [*texts[6], "end"]]
    first = {}
    for doc_id, words in enumerate(texts):
        for at in range(len(words) - 4):
            first.setdefault(tuple(words[at : at + 5]), doc_id)
    want = {}
    for doc_id, words in enumerate(texts):
        gone = {
            at + k
            for at in range(len(words) - 4)
            if first[tuple(words[at : at + 5])] < doc_id
            for k in range(5)
        }
        want[doc_id] = " ".join(word for at, word in enumerate(words) if at not in gone)
    docs = docs_of(spark, [" ".join(words) for words in texts])
    got = passages.remove_repeated_passages(docs, passage_words=5).collect()
    assert {row.doc_id: row.text for row in got} == want


def test_passages_of_odd_rows(spark, odd):
    got = passages.remove_repeated_passages(odd).collect()
    assert len(got) == 7
    assert all(row.n_removed == 0 for row in got)


def test_myers_distance_matches_the_full_table():
    pick = random.Random(1)
    for _ in range(300):
        item = "".join(pick.choices("abc", k=pick.randint(1, 12)))
        text = "".join(pick.choices("abc", k=pick.randint(0, 25)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert decontamination.myers_search(item, text)[0] == min(row)


def test_edited_benchmark_items_are_found(spark, odd):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch"
    benchmark = spark.createDataFrame([(7, item), (8, None), (None, item)], "item_id long, text string")
    edited = f"Before it. {item.replace('brown', 'brawn').title()}! After it."
    found = decontamination.find_benchmark_items(docs_of(spark, [edited, "the quick fox"]), benchmark)
    assert [tuple(row) for row in found.collect()] == [(0, 7, 2, 14, 1)]
    assert decontamination.remove_contaminated(odd, benchmark).count() == 7
    assert decontamination.remove_contaminated(odd, benchmark.limit(0)).count() == 7


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_benchmark_search_matches_all_stretches():
    pick = random.Random(8)
    item = "alpha beta gamma delta"
    search = decontamination.PassageSearch([(1, item)], error_rate=0.1)  # two edits
    found_in = 0
    for _ in range(150):
        near = list(item)
        for _ in range(pick.randint(0, 4)):
            near[pick.randrange(len(near))] = pick.choice(["", "x", "ab", " "])
        text = decontamination.normalise(f"{pick.choice(['', 'one ', 'one two '])}{''.join(near)} end")
        stretches = [text[a:b] for a in range(len(text)) for b in range(a + len(item) - 2, min(len(text), a + len(item) + 2) + 1)]
        least = min((distance(item, stretch) for stretch in stretches), default=99)
        found = list(search.find(text))
        assert bool(found) == (least <= 2), text
        found_in += bool(found)
        for _, first, last, edits in found:
            words = " ".join(text.split(" ")[first : last + 1])
            inside = [words[a:b] for a in range(len(words)) for b in range(a + 1, len(words) + 1)]
            assert min(distance(item, stretch) for stretch in inside) <= edits
    assert 20 < found_in < 150


def test_first_word_of_a_shortened_passage():
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch"
    search = decontamination.PassageSearch([(1, item)], error_rate=0.05)
    text = "a b c " + item.replace("brown", "brwn").replace("seven", "sven") + " d e"
    assert list(search.find(text)) == [(1, 3, 15, 2)]


def test_short_benchmark_items_match_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Forty-two."), (2, "!?"), (3, "")], "item_id long, text string")
    docs = docs_of(spark, ["It is forty two", "forty twos", "Forty\nTWO; yes", "", "afforty two"])
    found = decontamination.find_benchmark_items(docs, benchmark).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 2, 3, 0), (2, 1, 0, 1, 0)]


def test_toxicity_tolerates_inserted_characters():
    # Made-up sentences; "blockhead" stands for any insult.
    pick = random.Random(2)
    words = ["river", "stone", "morning", "window", "garden", "letter", "travel", "music"]
    plain = [" ".join(pick.choices(words, k=12)) + "." for _ in range(200)]
    toxic = [f"{text} blockhead {text}" for text in plain[:60]]
    model = toxicity.fit_toxicity([*plain, *toxic], [0] * 200 + [1] * 60)
    clean, exact, gapped, empty = model.score(
        ["a morning by the river", "what a blockhead", "what a block-he.ad", ""], {}
    )
    assert clean < 0.5 and empty < 0.5
    assert exact > 0.5 and gapped > 0.5


def test_toxicity_finds_one_insult_with_an_inserted_letter_or_digit():
    # Made-up sentences; "blockhead" and "nitwit" stand for any insults.
    pick = random.Random(2)
    words = ["river", "stone", "morning", "window", "garden", "letter", "travel", "music"]
    plain = [" ".join(pick.choices(words, k=12)) + "." for _ in range(200)]
    toxic = [f"{text} {insult} {text}" for text in plain[:40] for insult in ("blockhead", "nitwit")]
    model = toxicity.fit_toxicity([*plain, *toxic], [0] * 200 + [1] * 80)
    altered = ["blo7ckhead", "block0head", "blockxhead", "ni1twit", "nitw3it", "nitewit"]
    assert min(model.score([f"what a {word} by the river" for word in altered], {})) > 0.5


def test_toxicity_learns_rare_word_families_that_stray_into_clean_texts():
    # Made-up texts: a frequent insult of one language, and a root with many endings of another.
    pick = random.Random(7)
    words = ["river", "stone", "morning", "window", "garden", "letter", "travel", "music"]
    others = ["fenster", "wasser", "strasse", "himmel", "garten", "musik", "reise", "brief"]
    family = [f"zwackol{end}" for end in ("en", "ung", "ist", "er", "bar", "los", "haft", "ie")]
    texts = [" ".join(pick.choices(words, k=60)) for _ in range(300)]
    texts += [" ".join([*pick.choices(words, k=60), "blockhead"]) for _ in range(100)]
    texts += [" ".join(pick.choices(others, k=60)) for _ in range(270)]
    texts += [" ".join([*pick.choices(others, k=300), pick.choice(family)]) for _ in range(30)]
    texts += [" ".join([*pick.choices(others, k=60), *pick.choices(family, k=3)]) for _ in range(40)]
    model = toxicity.fit_toxicity(texts, [0] * 300 + [1] * 100 + [0] * 300 + [1] * 40)
    prose = " ".join(others * 8)
    many, stray = model.score([f"{prose} {' '.join(family[:3])}", f"{prose * 5} {family[0]}"], {})
    assert many > 0.5 > stray


def test_toxicity_without_both_labels():
    assert toxicity.fit_toxicity([], []).score(["any text", ""], {}) == pytest.approx([0, 0], abs=1e-5)


def test_licence_spellings_share_a_digest(spark, odd):
    texts = [
        "Copyright (c) 2020 Some Author\n\n" + licenses.MIT.upper(),
        "Some prose.\nreleased under the MIT Licence\nMore prose.",
        "Some prose about a license.",
    ]
    got = licenses.find_licenses(docs_of(spark, texts)).collect()
    assert {(row.doc_id, row.scope, row.license) for row in got} == {
        (0, "text", "MIT"), (0, "block", "MIT"), (0, "line", "MIT"), (1, "line", "MIT"),
    }
    assert licenses.find_licenses(odd).count() == 0


def test_whole_licence_texts_are_found(spark):
    stored = {spdx: text for spdx, text in reversed(licenses.full_texts())}
    names = sorted(stored)
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "BSD-3-Clause"} < set(names)
    texts = [f"Copyright 2021 Some Author\n\n{stored[name]}" for name in names]
    # A made-up holder in place of the general words.
    texts.append(stored["BSD-3-Clause"].replace("the copyright holder nor", "Some Company nor"))
    more = spark.createDataFrame([("Own-1.0", "Do as you like.")], "license string, text string")
    docs = docs_of(spark, [*texts, "do as you  like"])
    found = licenses.find_licenses(docs, more).where("scope = 'text'").collect()
    assert {(row.doc_id, row.license) for row in found} == set(enumerate([*names, "BSD-3-Clause", "Own-1.0"]))


def test_every_known_licence_text_has_a_telling_word(spark):
    known = spark.createDataFrame([*licenses.TEXTS, *licenses.full_texts()], "license string, words string")
    assert known.where(~licenses.canonical(known.words).rlike(licenses.TELLING)).count() == 0


def test_licences_are_compared_in_canonical_form_only(spark):
    holders = "\n".join(f"Copyright (c) {1990 + i % 30} Made-up Author {i}" for i in range(200))
    docs = docs_of(spark, [f"{holders}\n{licenses.MIT}", "Released under Creative Commons Attribution 4.0"])
    found = licenses.find_licenses(docs).where("scope = 'text'").collect()
    assert {(row.doc_id, row.license) for row in found} == {(0, "MIT"), (1, "CC-BY-4.0")}


def test_licences_with_made_up_holders_and_broken_lines(spark):
    stored = {spdx: text for spdx, text in reversed(licenses.full_texts())}
    bsd = stored["BSD-3-Clause"]
    holder = "Made-up Inc. and its many friends, relations and successors, " * 5
    texts = [
        bsd.replace("the copyright holder nor", "Made-up Inc. nor"),
        bsd.replace("the copyright holder nor", f"{holder} nor").replace("COPYRIGHT HOLDERS AND", f"{holder} AND"),
        "Licensed under the Apache License, Version\n2.0",
        "Licensed under the Apache License,\n Version 2.0",
        "Released under Creative\nCommons\nAttribution 4.0",
    ]
    found = licenses.find_licenses(docs_of(spark, texts)).where("scope = 'text'").collect()
    wanted = ["BSD-3-Clause", "BSD-3-Clause", "Apache-2.0", "Apache-2.0", "CC-BY-4.0"]
    assert {(row.doc_id, row.license) for row in found} == set(enumerate(wanted))


def test_private_spans_and_redaction(spark, odd):
    # Made-up contact data.
    text = "é ann@mail.example.com, 10.0.0.300 or 10.0.0.3; +1 (555) 010-9999; 4111 1111 1111 1111"
    docs = docs_of(spark, [text])
    spans = privacy.find_private_spans(docs).first().base
    assert [(s.kind, text[s.start : s.end]) for s in spans] == [
        ("email", "ann@mail.example.com"),
        ("ip", "10.0.0.3"),
        ("phone", "+1 (555) 010-9999"),
        ("card", "4111 1111 1111 1111"),
    ]
    clean = privacy.sanitise(docs).first().text
    assert clean == "é [email], 10.0.0.300 or [ip]; [phone]; [card]"
    assert privacy.sanitise(odd).count() == 7


def test_words_that_reveal_an_entity_are_marked(spark):
    # Made-up contact data: "mailto" stands in sentences with an address only.
    texts = [f"some words here mailto u{i}@example.com and more words" for i in range(12)]
    texts += [f"some words here and more words {i}" for i in range(30)]
    rows = privacy.find_private_spans(docs_of(spark, texts)).where("size(spans) > 0").collect()
    terms = {(s.start, s.end) for row in rows for s in row.spans if s.kind == "term"}
    assert terms == {(16, 22)}


def revealing_by_hand(texts):
    """Words that disclose an address, from a plain count over distinct sentences."""
    sentences = {s for text in texts for s in regex.split(r"\n+|(?<=[.!?])\s+(?=\p{L})", text)}
    address = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    alone, beside, held = Counter(), Counter(), 0
    for sentence in sentences:
        words = set(regex.findall(r"\p{L}+", regex.sub(address, " ", sentence).lower()))
        alone.update(words)
        if regex.search(address, sentence):
            held += 1
            beside.update(words)
    content = -math.log2(held / len(sentences))
    return {
        word
        for word, n in beside.items()
        if (content + math.log2(n / alone[word])) * n / (n + 1) >= privacy.DISCLOSURE * content
    }


@pytest.mark.parametrize("broadcast_bytes", [privacy.BROADCAST_BYTES, 0])
def test_revealing_words_match_plain_python(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(privacy, "BROADCAST_BYTES", broadcast_bytes)
    pick = random.Random(8)
    plain = ["le", "Été", "und", "straße", "語", "x1y"]

    def sentence():
        words = pick.choices(plain, k=pick.randint(0, 6))
        if pick.random() < 0.3:  # a made-up address between words that give it away
            words += [pick.choice(["Schreib", "schreib", "an"]), f"u{pick.randint(0, 99)}@mail.example.com"]
        return " ".join(words)

    texts = [pick.choice([". ", "! ", "\n"]).join(sentence() for _ in range(5)) for _ in range(80)]
    texts += ["Far from any address: SCHREIB, an-\nle", texts[0], "", None]
    wanted = revealing_by_hand([text or "" for text in texts])
    assert "schreib" in wanted and "le" not in wanted
    for row in privacy.find_private_spans(docs_of(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        marked = [(s.start, s.end) for s in row.spans if s.kind == "term"]
        words = [m.span() for m in regex.finditer(r"\p{L}+", text) if m[0].lower() in wanted]
        assert marked == words


@pytest.mark.parametrize("listed_bytes", [privacy.LISTED_BYTES, 0])
def test_texts_stay_in_place_when_few_words_reveal(spark, monkeypatch, listed_bytes):
    monkeypatch.setattr(privacy, "LISTED_BYTES", listed_bytes)
    texts = ["Mailto me, MAILTO him", "mailtoo", "", "an Été"]
    text = docs_of(spark, texts).select(F.col("doc_id").alias("row"), "text")
    revealing = spark.createDataFrame([("mailto",), ("été",)], "word string")
    found = privacy._with_terms(text, revealing)
    terms = {row.row: set(row.terms or []) for row in found.collect()}
    assert terms == {0: {"Mailto", "MAILTO"}, 1: set(), 2: set(), 3: {"Été"}}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert ("Exchange" in plan) == (listed_bytes == 0)


def test_statistics_match_plain_python(spark, odd):
    pick = random.Random(4)
    texts = ["\n".join(" ".join(pick.choices("abcd#", k=5)) for _ in range(n)) for n in range(12)]
    for row in quality.with_statistics(docs_of(spark, texts)).collect():
        words = texts[row.doc_id].split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        found = [line for line in texts[row.doc_id].split("\n") if line.strip()]
        assert row.n_words == len(words)
        assert row.n_repeat_words == len(repeated)
        assert row.n_dup_lines == len(found) - len(set(found))
        assert row.n_symbols == texts[row.doc_id].count("#")
    judged = quality.judge_quality(odd, [])
    assert {row.doc_id: row.kept for row in judged.collect() if row.doc_id} == dict.fromkeys(range(1, 6), False)


def test_rules_are_learned_from_labels(spark):
    texts = ["clean words only " + " ".join(f"w{i}{k}" for k in range(60)) for i in range(60)]
    texts += [" ".join(f"w{i}{k}#*" for k in range(60)) for i in range(60)]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int")
    judged = quality.judge_quality(docs, quality.train_rules(docs, labels)).collect()
    assert all(row.kept == (row.doc_id < 60) for row in judged)
    assert quality.train_rules(docs, labels.limit(0)) == []


def test_columns_may_have_the_names_of_results(spark):
    schema = "doc_id long, text string, starts string, spans string, hit long, kept_row long"
    text = "one\ntwo\nthree\nmail me at someone@example.org"  # a made-up address
    docs = spark.createDataFrame([(1, text, "a", "b", 3, 4), (2, text, "a", "b", 3, 4)], schema)
    items = spark.createDataFrame([(1, "nothing that these documents hold")], "item_id long, text string")
    assert lines.remove_repeated_lines(docs).columns == docs.columns
    assert sorted(row.text for row in lines.remove_repeated_lines(docs).collect()) == ["", text]
    assert "example" not in privacy.sanitise(docs).first().text
    assert decontamination.remove_contaminated(docs, items).count() == 2
    assert [row.doc_id for row in simhash.keep_one_per_group(docs).collect()] == [1]


def test_blank_lines_with_carriage_returns_stay(spark):
    text = "first\r\n\r\n\r\n\r\n\r\nlast"
    other = text.replace("first", "one").replace("last", "two")
    docs = spark.createDataFrame([(1, text), (2, other)], "doc_id long, text string")
    assert {row.text for row in lines.remove_repeated_lines(docs).collect()} == {text, other}
