"""Language, quality, line, licence and perplexity operators on small made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickpath.llm import common, language, licenses, lines, outliers, perplexity, wordmodel
from clickpath.llm.common import stored
from clickpath.llm.license_texts import GNU_HEADER, LICENSES, MIT

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD = [None, "", " \n\t", "12 34", "a", "é" * 3000, "x\n\nx\n", "\x00   漢字"]


def documents(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else None, None if i % 3 else "s", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def test_held_out_languages_are_recognised(spark, sf001):
    from clickpath.llm.common import corpus_table

    docs = corpus_table(spark, sf001, "documents")
    rated = language.identify_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, n = rated.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.95


def test_language_of_odd_texts(spark):
    docs = documents(spark, [*ODD, "the thing that", "der die das"], [None] * 8 + ["en", "de"])
    got = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in got.values())
    unlabelled = language.identify_languages(documents(spark, ["text"])).first()
    assert (unlabelled.lang_pred, unlabelled.score) == ("und", 0.0)


def test_long_texts_score_as_in_pieces(monkeypatch):
    model = language.LanguageModel(["a", "b"], np.zeros(2), np.random.default_rng(1).normal(size=(2, 1 << 16)))
    texts = ["abc " * 50, "", None, "xyz" * 40]
    whole = model.rate(texts)
    monkeypatch.setattr(language, "SLICE", 16)
    pieces = model.rate(texts)
    assert whole["lang"].equals(pieces["lang"])
    assert np.allclose(np.exp(whole["best"] - whole["together"]), np.exp(pieces["best"] - pieces["together"]))


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {k for at in seen.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    full = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(full) - len(set(full)), len(covered))


def test_quality_counts_and_outliers(spark):
    rng = random.Random(2)
    clean = [prose(rng, ["ba", "ti", "on", "re"], rng.randint(30, 200)) for _ in range(150)]
    junk = [" ".join(w + "###$$$" for w in text.split()) for text in clean[:5]]
    loops = ["a b c d e f g h i " * 9, "one line here\n" * 30]
    texts = [*ODD, *loops, *clean, *junk]
    got = {r.doc_id: r for r in outliers.judge_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert [got[i].kept for i in range(len(texts))] == [False] * 10 + [True] * 150 + [False] * 5
    assert outliers.judge_quality(documents(spark, [])).count() == 0


def test_passage_inside_other_text_is_found(spark):
    # Made-up prose: two sentences of nine words that another document has in the middle of its paragraph.
    passage = "One two three four five six seven eight nine. " * 2
    passage = passage.replace("One", "First", 1)
    texts = [f"An opening of its own. {passage}An end.", f"Quite another start here! {passage}And another end."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed) for r in lines.remove_repeated_lines(docs).collect()}
    assert got[0] == (texts[0], None)
    text, removed = got[1]
    assert text == "Quite another start here! And another end."
    assert "".join(texts[1][a : a + n] for a, n in removed) == passage


def test_short_sentences_and_unspaced_scripts_are_found(spark):
    # Made-up text: a line and a passage of short sentences, and a Chinese line without any space.
    short = "He came. She saw him. They all went home. It rained. "
    chinese = "今天的天气非常好我们一起去公园散步吧"
    texts = [f"{short}\n{chinese}\nend", f"{short}\nrest", f"Now for this. {short}That was that.", f"start\n{chinese}", "去公园\nHe came."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "rest", 2: "Now for this. That was that.", 3: "start\n", 4: texts[4]}


def test_first_copy_of_a_line_stays(spark):
    shared = "one two three four five six seven eight nine ten"
    texts = [*ODD, f"alone\n{shared}\nend", f"{shared.upper()}  \nrest", f"short\n{shared}", "short\nline"]
    docs = documents(spark, texts)
    got = sorted((r.doc_id, r.start, r.length, r.first_doc_id, r.first_start) for r in lines.repeated_lines(docs).collect())
    assert got == [(9, 0, len(shared) + 3, 8, 6), (10, 6, len(shared), 8, 6)]
    twice = docs.unionByName(docs)
    cut = {(r.doc_id, r.text) for r in lines.remove_repeated_lines(twice).collect()}
    assert cut == {*enumerate(texts[:9]), (9, "rest"), (10, "short\n"), (11, texts[11])}
    assert lines.remove_repeated_lines(twice).count() == 2 * len(texts)


def test_every_repeated_unit_stands_whole_somewhere(spark):
    # Made-up texts of few different sentences, so that units overlap and repeat in many ways.
    rng = random.Random(9)
    stock = ["It rained all day. ", "He came. ", "They went home again. ", "One two three four five six seven eight. ", "So it was.\n"]
    texts = ["It rained all day. " * 6, *("".join(rng.choices(stock, k=rng.randint(1, 14))) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in lines.remove_repeated_lines(docs).collect()}
    assert got[0].text == "It rained all day. " * 2
    whole, times = set(), Counter()
    for i, text in enumerate(texts):
        gone = {k for start, length in got[i].removed or [] for k in range(start, start + length)}
        for start, end, words in lines.line_units(text):
            times[words] += 1
            if gone.isdisjoint(range(start, end)):
                whole.add(words)
    assert {words for words, n in times.items() if n > 1} <= whole
    assert sum(len(r.text) for r in got.values()) < 0.5 * sum(map(len, texts))


def test_spans_of_many_documents_are_merged_in_little_memory():
    documents, each = 10_000, 20
    starts = np.tile(np.arange(each) * 10, documents)
    ends = np.arange(documents + 1, dtype=np.int32) * each
    spans = pa.StructArray.from_arrays([starts, starts * 0 + 15, starts, starts], lines.SPAN_FIELDS)
    kept = pa.StructArray.from_arrays([starts[::each] + 50, starts[::each] + 60], ["start", "end"])
    ids = np.arange(documents)
    columns = [ids, ids, pa.ListArray.from_arrays(ends, spans), pa.ListArray.from_arrays(ends // each, kept)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "doc_key", "spans", "kept"])
    tracemalloc.start()
    try:
        found = 0
        for part in lines.merged_repeats(iter([batch])):
            assert part.column("removed")[0].as_py() == [{"start": 0, "length": 50}, {"start": 60, "length": 145}]
            found += part.num_rows
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == documents
    assert peak < 10 << 20


def test_licenses_with_edits(spark):
    edited = MIT.replace("free of charge", "at no cost").replace("Software", "Program", 2)
    texts = [*ODD, f"é intro {edited} outro", "Released under the MIT licence", "x. Licensed under CC BY-NC 4.0. y"]
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert set(got) == {8, 9, 10}
    assert got[8].license == "MIT" and 0.9 < got[8].coverage < 1
    assert texts[8][got[8].start : got[8].end] == edited.rstrip(".")
    assert texts[10][got[10].start : got[10].end] == "Licensed under CC BY-NC 4.0"


NOTICES = {
    "Released under the BSD License.": ["BSD"],
    "Released under the ISC License.": ["ISC"],
    "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
    "This work is licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
    "This work is licensed under the GNU General Public License, version 1.": ["GPL-1.0"],
    "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"],
    "Licensed under CC BY 3.0.": ["CC-BY-3.0"],
    "This is not released under the license.": [],
    "Released under the Example License.": [],
    "Released under the MIT License. Licensed under CC BY 4.0": ["MIT", "CC-BY-4.0"],
    GNU_HEADER.format(family="General", version="2"): ["GPL-2.0"],
    GNU_HEADER.format(family="General", version="9"): [],
    GNU_HEADER.format(family="Lesser General", version="3"): ["LGPL-3.0"],
}


@pytest.mark.parametrize("text", NOTICES, ids=lambda text: text[-40:])
def test_similar_licenses_are_told_apart(text):
    index = licenses.LicenseIndex(LICENSES)
    assert [m.license for m in index.scan(licenses.plain_words(text))] == NOTICES[text]


def test_index_finds_what_all_alignments_find():
    # Made-up text with every template in it, one word in twenty changed in the long ones.
    rng = random.Random(8)
    index = licenses.LicenseIndex(LICENSES)
    for name, template in LICENSES[:: 7] + LICENSES[:15]:
        words = licenses.plain_words(template)
        if len(words) > licenses.NOTICE_WORDS:
            for i in range(10, len(words), 20):
                words[i] = b"changed" if rng.random() < 0.5 else words[i]
        words = [b"some", b"words", *words, b"the", b"software", b"is"]
        numbers = [index.vocabulary.get(w, 0) for w in words]
        tried = [index.match(t, numbers, shift) for t in range(len(LICENSES)) for shift in range(0, 8, 1)]
        want = licenses.best_matches([m for m in tried if m])
        got = index.scan(words)
        assert [m.license for m in got] == [m.license for m in want]
        if len(template.split()) <= licenses.NOTICE_WORDS or b"changed" not in words:
            assert name in [m.license for m in got]


def test_languages_beyond_one_matrix(spark, monkeypatch):
    # Seven made-up languages, each of its own letters and a shared one.
    rng = random.Random(7)
    letters = ["abcz", "defz", "ghiz", "jklz", "mnoz", "pqrz", "stuz"]
    rows = [(i, "".join(rng.choices(letters[i % 7] + " ", k=60)), f"l{i % 7}") for i in range(140)]
    rows += [(200, "z z", None), (201, "12 !", None), (202, None, "l1"), (203, "ad be", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    one = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    monkeypatch.setattr(language, "MATRIX_LANGUAGES", 3)
    several = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert all(one[i].lang_pred == lang for i, _, lang in rows[:140])
    assert one[201].lang_pred == one[202].lang_pred == "und" and one[201].score == 0
    for i, row in one.items():
        assert several[i].lang_pred == row.lang_pred and np.isclose(several[i].score, row.score)
    assert len(language.train(docs)) == 3


def test_probabilities_sum_to_one_and_junk_is_rejected(spark):
    rng = random.Random(4)
    clean = [prose(rng, ["ba", "ti", "on", "re"], 80) for _ in range(60)]
    docs = documents(spark, [*clean, "#7$ Q!x%" * 60, None, ""])
    table = perplexity.model_table(perplexity.sequence_counts(docs.where("doc_id < 60")))
    assert np.allclose(np.exp(table.reshape(-1, 64).astype(float)).sum(axis=1), 1, atol=1e-3)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in perplexity.rate_by_perplexity(docs, labels).collect()}
    # The limit comes from the 40 trusted documents, so these stay; one of the others may lie beyond it.
    assert [kept[i] for i in range(40)] == [True] * 40
    assert sum(kept[i] for i in range(40, 60)) >= 19
    assert [kept[i] for i in range(60, 63)] == [False] * 3


def test_limit_is_the_quantile_of_trusted_documents(spark):
    # Made-up prose; in the last document every fifth word is of other syllables.
    rng = random.Random(6)
    texts = [prose(rng, ["ba", "ti", "on", "re"], 200) for _ in range(200)]
    texts.append(" ".join(w if i % 5 else "okzu" for i, w in enumerate(texts[0].split())))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(200)], "doc_id bigint, quality int, toxic int")
    rated = perplexity.rate_by_perplexity(documents(spark, texts), labels).collect()
    trusted = sorted(r.perplexity for r in rated if r.doc_id < 200)
    assert all(np.isclose(r.threshold, trusted[197]) for r in rated)
    assert [r.kept for r in rated if r.doc_id == 200] == [False]


def test_only_trusted_texts_are_shuffled_and_only_once(spark, monkeypatch):
    # Made-up texts; one id is missing, and one row comes twice.
    rows = [(i, f"ba ti {i}", None, None, None) for i in [*range(40), 3, None]]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(None, 1, 0), *((i, i % 2, 0) for i in range(40))], "doc_id bigint, quality int, toxic int")
    learned = []
    monkeypatch.setattr(perplexity, "pair_counts", lambda texts: learned.append(texts) or wordmodel.pair_counts(texts))
    perplexity.rate_by_perplexity(docs, labels)
    assert sorted(r.doc_id for r in learned[0].collect()) == sorted([*range(1, 40, 2), 3])
    assert "Join" not in learned[0]._jdf.queryExecution().toString()
    chosen = stored(spark.range(5).withColumnRenamed("id", "doc_id"), "chosen")
    plan = perplexity.texts_of(docs, chosen)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_word_probabilities_sum_to_one(spark):
    rng = random.Random(4)
    docs = documents(spark, [prose(rng, ["ba", "ti", "on", "re"], 80) for _ in range(60)])
    counts = stored(wordmodel.pair_counts(docs), "pair-counts")
    words, pairs, unknown = (x if isinstance(x, list) else x.toPandas() for x in wordmodel.word_model(counts))
    for fold in range(2):
        own = words[words.fold == fold].set_index("word")
        assert np.isclose(own.p.sum() + unknown[fold], 1)
        for first, seen in pairs[pairs.fold == fold].groupby("first"):
            unseen = 1 - own.p[seen.second].sum()
            assert np.isclose(seen.p.sum() + own.rest[first] * unseen, 1)


def test_word_scores_follow_the_model_and_leave_only_scores_on_disk(spark, monkeypatch):
    # Made-up prose; one id is missing, one row comes twice, and one id has more digits than a double holds.
    rng = random.Random(8)
    texts = [prose(rng, ["ba", "ti", "on"], 30) for _ in range(30)]
    ids = [None, (1 << 53) + 1, *range(2, 30), 29]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in zip(ids, [*texts, texts[29]])], DOCS)
    counts = wordmodel.pair_counts(docs.where("doc_id < 20"))
    words, pairs, unknown = wordmodel.word_model(stored(counts, "all-counts"))
    single = {(r.fold, r.word % 2**64): r for r in words.collect()}
    double = {(r.fold, r.first % 2**64, r.second % 2**64): r.p for r in pairs.collect()}
    numbers = wordmodel.WordNumbers()

    def surprise(fold, text):
        seen = [0, *map(int, wordmodel.text_words(text, numbers))]
        lower = [(single[fold, b].p if (fold, b) in single else unknown[fold]) for b in seen[1:]]
        # An unknown word leaves all of its share to the words alone.
        rest = [(single[fold, a].rest if (fold, a) in single else 1.0) for a in seen[:-1]]
        p = [double.get((fold, a, b), r * q) for a, b, r, q in zip(seen, seen[1:], rest, lower)]
        return -np.mean(np.log(p))

    made, new_folder = {}, common.new_folder
    monkeypatch.setattr(common, "new_folder", lambda s, purpose: made.setdefault(new_folder(s, purpose), purpose) and [*made][-1])
    got = {r.doc_id: r.word_surprise for r in wordmodel.word_surprise(docs, counts).collect()}
    folds = docs.select("doc_id", "text", wordmodel.text_fold().alias("fold")).distinct().collect()
    assert len(got) == 30 and {r.doc_id for r in folds} == set(got)
    assert all(np.isclose(got[r.doc_id], surprise(r.fold, r.text)) for r in folds)
    left = {purpose for path, purpose in made.items() if spark.read.schema("any int").parquet(path).count()}
    assert left == {"text-scores"}


def test_word_order_and_unknown_words_are_surprising(spark):
    # Made-up sentences in Latin and Cyrillic script, their words shuffled, and words of the same letters.
    rng = random.Random(5)
    latin = "the old miller carried his heavy sacks over the narrow bridge before the rain began".split()
    cyrillic = "старый мельник нёс тяжёлые мешки через узкий мост перед самым началом дождя".split()
    texts = []
    for words in (latin, cyrillic):
        clean = [" ".join(words[i % 4 :] + words) for i in range(40)]
        texts += [f"{text} {i}" for i, text in enumerate(clean)]
        texts.append(" ".join(rng.sample(words * 2, 2 * len(words))))
        texts.append(" ".join("".join(rng.sample(w, len(w))) + w[0] for w in words * 2))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(84) if i % 42 < 40], "doc_id bigint, quality int, toxic int")
    rated = {r.doc_id: r for r in perplexity.rate_by_perplexity(documents(spark, texts), labels).collect()}
    for start in (0, 42):
        good = max(rated[start + i].word_perplexity for i in range(40))
        for odd in (rated[start + 40], rated[start + 41]):
            assert odd.word_perplexity > 2 * good and not odd.kept
