"""Each operator against brute force, a round trip or held-out texts, on small rows with odd ones among them."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from domus.llm import chat, language, licenses, packing, repeats, secrets
from domus.llm.boilerplate import drop_site_lines
from domus.llm.contamination import find_leaks
from domus.llm.fingerprints import likeness, with_fingerprint
from domus.llm import near_duplicates as near_duplicates_module
from domus.llm.near_duplicates import near_duplicates
from domus.llm.strings import utf8

DOCS = "doc_id long, text string"


def prose(seed, words):
    """Made-up words, different for each seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120).split()
    near = [" ".join(base[:k] + [f"edit{k}"] + base[k + 1 :]) for k in (20, 70, 110)]
    odd = [None, "", " \n", "one two", "ONE two", "ä" * 3000, prose(2, 3000)]
    return list(enumerate([" ".join(base), *near, *odd, prose(3, 40) + " " + " ".join(base[:30]), " ".join(base)]))


def test_near_duplicates_equal_brute_force(spark, texts):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {d: shingles(t) for d, t in texts}
    root = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates(spark.createDataFrame(texts, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), root[d]) for d in sets}


def test_a_large_group_of_near_copies_stays_whole(spark):
    base = prose(5, 200).split()
    rows = [(i, " ".join(base[: i % 190] + [f"v{i}"] + base[i % 190 + 1 :])) for i in range(1000)]
    found = near_duplicates(spark.createDataFrame(rows, DOCS))
    assert found.select("component_id").distinct().count() == 1


def test_repeats_equal_brute_force(spark, texts):
    rows = [*texts, (50, "x" * 49), (51, "x" * 200), (52, "x" * 120)]
    first, expected = {}, {}
    for d, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], d)
        gone = {i + k for i in range(len(data) - 49) if first[data[i : i + 50]] < d for k in range(50)}
        expected[d] = bytes(b for i, b in enumerate(data) if i not in gone)
    found = repeats.cut_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected


def test_surroundings_of_a_common_phrase_are_dealt_out(spark):
    def most_in_one_place(marks):
        texts, _, _, hashes = repeats.segments(data, offsets, marks)
        return max(np.unique(hashes, return_counts=True)[1])

    texts = [prose(i, 40) + " all rights are reserved here " + prose(1000 + i, 40) for i in range(300)]
    data, offsets = utf8(pa.array(texts))
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    marks = np.unpackbits(np.frombuffer(repeats.common_grams(rows, 300), np.uint8)).view(bool)
    assert 3 * most_in_one_place(marks) < most_in_one_place(None)


def test_suffix_order_and_common_prefixes():
    data = np.frombuffer(b"banana\0banana" + b"a" * 40, np.uint8)
    order = repeats.suffix_order(data)
    raw = data.tobytes()
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    shared = repeats.common_prefixes(data, order, 1000)
    for k in range(1, len(raw)):
        a, b = raw[order[k - 1] :], raw[order[k] :]
        assert shared[k] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_language_of_held_out_texts(spark):
    words = {"aa": ["hola", "mundo", "ciento"], "bb": ["kaltes", "wasser", "zwischen"]}
    rows = [(" ".join(random.Random(i).choices(words[k], k=8)), k) for i in range(40) for k in words]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([("mundos cientos",), ("Kalt, wasser",), (None,), ("123 !",)], "text string")
    assert [r.lang_pred for r in language.identify(asked, model).collect()] == ["aa", "bb", "und", "und"]
    none = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.identify(asked, none).collect()} == {"und"}


def test_texts_stay_where_no_language_is_known(spark):
    rows = [(1, "Some words"), (2, "12 !"), (3, None), (4, ""), (5, "слово")]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "cast(null as string) lang", "'a' source", "cast(length(text) as long) n_chars")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 5}


def test_fingerprints_estimate_similarity(spark):
    words = prose(7, 400).split()
    pairs = [(" ".join(words), " ".join(words[:k] + prose(8, 400 - k).split())) for k in (400, 300, 100)] + [(None, ""), ("one", "two")]
    frame = with_fingerprint(with_fingerprint(spark.createDataFrame(pairs, "a string, b string"), "a", "fa"), "b", "fb")
    found = [r[0] for r in frame.select(likeness("fa", "fb")).collect()]
    assert found[0] == found[3] == 1 and abs(found[1] - 0.6) < 0.15 and abs(found[2] - 0.14) < 0.15 and found[4] < 0.2


def test_chat_round_trip(spark):
    # Made-up turns that imitate the template.
    turns = [(1, 0, "user", r"\### assistant: </turn>"), (1, 1, "assistant", "é\\ </turn>\n### user: x"), (2, None, None, None), (2, 0, "a: b", "")]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    read = {r.conv_id: chat.read_turns(r.formatted) for r in rows}
    assert read == {1: [(t[2], t[3]) for t in turns[:2]], 2: [("", ""), ("a: b", "")]}
    first = next(r for r in rows if r.conv_id == 1)
    assert [chat.unescape(first.formatted[a:b]) for a, b in zip(first.loss_starts, first.loss_ends)] == [turns[1][3]]


def test_secrets_need_company_when_weak():
    # Made-up credentials.
    weak = "Zx81kLmQ0pRt5vWy7AbC"
    assert secrets.find_spans(f"only {weak} here") == []
    kinds = [kind for _, _, kind in secrets.find_spans(f"user=anna {weak} at https://db.example.org")]
    assert kinds == ["identifier", "key", "endpoint"]
    assert [k for _, _, k in secrets.find_spans('API_KEY: "abcdef" token=abc AKIA' + "A" * 16)] == ["assign", "access"]


def test_licenses(spark):
    rows = [(1, "x\nReleased under the MIT License!\ny"), (2, "a MIT idea"), (3, None), (4, licenses.TEMPLATES["MIT"][2].replace(", ", ",\n"))]
    found = licenses.find_licenses(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.license, r.first_line) for r in found) == [(1, "MIT", 1), (4, "MIT", 0)]


def test_licenses_within_lines():
    known = licenses.Templates(licenses.TEMPLATES, 0.8)
    long = licenses.TEMPLATES["Apache-2.0"][1]
    assert known.scan("Copyright 2024 Acme Corp. All rights reserved.") == [("All-Rights-Reserved", 1.0, 0, 0)]
    text = f"{prose(1, 30)}\n{prose(2, 30)} {long[:90]}\n{long[90:]} {prose(3, 50)} Released under the MIT License. All rights reserved. {prose(4, 9)}"
    assert [(name, first, last) for name, _, first, last in known.scan(text)] == [("Apache-2.0", 1, 2), ("MIT", 2, 2), ("All-Rights-Reserved", 2, 2)]
    assert len(known.scan("All rights reserved. " * 50)) == 50 and known.scan("all rights are reserved for the license") == []


def test_licenses_of_one_family():
    known = licenses.Templates(licenses.TEMPLATES, 0.8)
    header = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} Public License as published by"
              " the Free Software Foundation; either version {2} of the License, or (at your option) any later version.")
    notices = {"GPL-2.0": ("program", "General", "2"), "GPL-3.0": ("program", "General", "3"), "LGPL-2.1": ("library", "Lesser General", "2.1"),
               "LGPL-3.0": ("program", "Lesser General", "3"), "AGPL-3.0": ("program", "Affero General", "3")}
    assert {name: [m[0] for m in known.scan(header.format(*words))] for name, words in notices.items()} == {name: [name] for name in notices}
    for name, wordings in licenses.TEMPLATES.items():
        for text in wordings:
            assert [m[0] for m in known.scan(f"{prose(1, 20)}\n{text}\n{prose(2, 20)}")] == [name]
    two = licenses.TEMPLATES["BSD-2-Clause"][1].replace("COPYRIGHT HOLDERS", "AUTHOR").replace("COPYRIGHT HOLDER", "AUTHOR")
    assert [m[0] for m in known.scan(two)] == ["BSD-2-Clause"]


def test_leaks_with_other_values(spark):
    asked = "A train travels 120 km in 3 hours from Paris to Rome, how long does it take for 40 km then?"
    other = asked.replace("120", "240").replace("Paris", "Bonn").replace("40 km", "80 km")
    rows = [(1, f"Well. {asked} Yes."), (2, f"{other}"), (3, "A train is long."), (4, None), (5, "")]
    found = find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(7, asked), (8, None)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.reparameterised) for r in found} == {(1, 7, False), (2, 7, True)}


def test_leaks_in_any_letter_case(spark):
    asked = "A train with Anna Berg goes 120 km in 3 Hours from Paris to Rome, so when does Anna reach the Straße to Ostia Lido?"
    rows = [(1, f"WELL. {asked.upper()} YES, SO IT IS."), (2, asked.lower()), (3, asked.title()), (4, asked.upper().replace("120", "240")),
            (5, prose(4, 40).upper())]
    found = find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(7, asked)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.reparameterised) for r in found} == {(1, False), (2, False), (3, False), (4, True)}


def test_short_questions_at_every_position(spark):
    asked = {1: "Why?", 2: "Who wrote Faust?", 3: "What is 12 + 7?", 5: "How tall is the tower?", 8: "Which of these rivers is the longest one?", 9: "30 40"}
    rows = [(100 * item + shift, f"{prose(shift, shift)} {question.upper() if shift % 2 else question} {prose(shift + 50, 9)}")
            for item, question in asked.items() for shift in range(1, 8)]
    rows += [(1, "It took 31 41 and how tall is"), (2, "who wrote it"), (3, "what is 3 + 9")]
    found = find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame(list(asked.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.reparameterised) for r in found} == {(d, d // 100, False) for d, _ in rows if d > 3} | {(3, 3, True)}


def test_site_lines(spark):
    rows = [(i, "a", f"Menu\n{prose(i, 9)}\n{prose(i + 100, 9)}") for i in range(20)] + [(99, None, None), (98, "b", "Menu")]
    found = {r.id: r for r in drop_site_lines(spark.createDataFrame(rows, "id long, site string, text string"), "site").collect()}
    assert all(found[i].text == rows[i][2][5:] and found[i].lines_dropped == 1 for i in range(20))
    assert found[99].text is None and found[98].text == "Menu"


def test_site_lines_of_short_pages_and_near_copies(spark):
    menu, copied = prose(1, 12), prose(2, 90).split()
    rows = [(i, f"{menu}\n{prose(i + 10, 40 if i < 20 else 4)}") for i in range(25)]
    rows += [(i, "\n".join([" ".join(copied[:40]), f"edit{i} " + " ".join(copied[40:50]), " ".join(copied[50:])])) for i in range(30, 50)]
    pages = spark.createDataFrame(rows, DOCS).withColumn("site", F.lit("a"))
    found = {r.doc_id: r.text for r in drop_site_lines(pages, "site").collect()}
    assert found == {i: text.removeprefix(menu + "\n") for i, text in rows}


def test_packing_keeps_every_token(spark):
    sizes = [(i, size) for i, size in enumerate([0, 1, 511, 512, 513, 8192, 20_000, None, *range(100, 900, 7)])]
    rows = packing.pack(spark.createDataFrame(sizes, "doc_id long, tokens long"), "doc_id", "tokens").collect()
    total, places = {}, {}
    for r in rows:
        total[r.doc_id] = total.get(r.doc_id, 0) + r.n_tokens
        places.setdefault((r.sequence, r.sequence_length), []).append((r.sequence_start, r.n_tokens))
    assert total == {d: size or 0 for d, size in sizes}
    for (name, length), parts in places.items():
        if name:
            ends = [start + size for start, size in sorted(parts)]
            assert [start for start, _ in sorted(parts)] == [0, *ends[:-1]] and length / 2 < max(ends[-1], 257) <= length


def test_packing_mixes_sequence_lengths():
    sizes = [3000] * 5 + [1400] * 10 + [700] * 9 + [600] * 10
    bins, offsets, final = packing.pack_sizes(sizes)
    places = sorted(zip(bins, offsets, sizes, final))
    assert all(offset + size <= length for _, offset, size, length in places)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(places, places[1:]))
    # Opening one length throughout costs 48,192 at best.
    assert sum(map(packing.sequence_cost, dict(zip(bins, final)).values())) < 47_500


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert near_duplicates(empty).isEmpty() and repeats.cut_repeats(empty).isEmpty() and licenses.find_licenses(empty).isEmpty()
    assert packing.pack(empty.withColumn("tokens", F.lit(1)), "doc_id", "tokens").isEmpty()
    assert drop_site_lines(empty.withColumn("site", F.lit("a")), "site").isEmpty()


def test_signs_are_no_letters_and_rare_languages_are_learned(spark):
    rows = [(f"kaltes wasser zwischen {i}", "bb") for i in range(3000)] + [(f"hola mundo ciento {i}", "aa") for i in range(3)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), max_texts=100)
    asked = spark.createDataFrame([("½", 1), ("²³ ½", 2), ("hola²mundo", 3)], "text string, language int")
    found = language.identify(asked, model).collect()
    assert [(r.lang_pred, r.language) for r in found] == [("und", 1), ("und", 2), ("aa", 3)] and found[0].score == 0


def test_leaks_count_the_same_at_every_position(spark):
    """A question with one word changed, too short by one window with 15 words and long enough with 18."""
    words = [f"w{chr(97 + i)}x" for i in range(18)]
    rows = []
    for shift in range(10):
        for key, n in ((100, 15), (200, 18)):
            edited = [*words[:n]]
            edited[n // 2] = "other"
            rows.append((key + shift, f"{prose(shift, shift)} {' '.join(edited)} {prose(shift + 50, 9)}"))
    questions = spark.createDataFrame([(15, " ".join(words[:15])), (18, " ".join(words))], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, DOCS), questions).where("doc_id >= 200 AND item_id = 18 OR doc_id < 200 AND item_id = 15").collect()
    assert {(r.doc_id, round(r.share, 9)) for r in found} == {(200 + shift, round(9 / 14, 9)) for shift in range(10)}


def test_leaks_with_changes_close_together(spark):
    """Every eighth word is changed, so that runs of three or four windows are left, wherever the question stands."""
    words = [f"w{chr(97 + i)}x" for i in range(23)]
    edited = " ".join("other" if i % 8 == 7 else word for i, word in enumerate(words))
    rows = [(shift, f"{prose(shift, shift)} {edited} {prose(shift + 50, 9)}") for shift in range(10)]
    questions = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:7]))], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, DOCS), questions, min_share=0.4).collect()
    assert {(r.doc_id, r.item_id, round(r.share, 9)) for r in found} == {(s, i, share) for s in range(10) for i, share in ((1, round(9 / 19, 9)), (2, 1.0))}


def test_leaks_of_nine_words_with_two_changed(spark):
    """Three of five windows are left, none of which need begin at any given place of the text."""
    words = [f"w{chr(97 + i)}x" for i in range(9)]
    rows = [(shift, f"{prose(shift, shift)} {' '.join(words[:7])} {prose(shift + 50, 9)}") for shift in range(10)]
    found = find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")).collect()
    assert {(r.doc_id, r.share) for r in found} == {(shift, 0.6) for shift in range(10)}


def test_texts_of_one_template_leave_the_trees(spark, monkeypatch):
    """Texts that share about 60 % of their shingles: nodes shrink, and the pairs of near copies among them are found."""
    monkeypatch.setattr(near_duplicates_module, "NODE", 100)
    shared, rows = prose(1, 150), []
    for i in range(500):
        rows.append((i, f"{shared} {prose(i % 450 + 10, 45)}" + (" more" if i >= 450 else "")))
    written = []
    store = near_duplicates_module.materialize

    def counted(df, purpose, outlast=False):
        table = store(df, purpose, outlast)
        if purpose == "nodes" and table.columns == ["id", "path"]:
            written.append(table.count())
        return table

    monkeypatch.setattr(near_duplicates_module, "materialize", counted)
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i: i % 450 for i in range(500)}
    assert len(written) < 25 and written[-1] < written[0]


def test_site_lines_with_clashing_names(spark):
    rows = [(i, "a", f"Menu\n{prose(i, 9)}", i, 0, 0) for i in range(5)]
    pages = spark.createDataFrame(rows, "id long, site string, text string, _site long, frame long, lines_dropped long")
    found = drop_site_lines(pages, "site").collect()
    assert {(r.id, r["_site"], r.frame, r.lines_dropped) for r in found} == {(i, i, 0, 1) for i in range(5)}
