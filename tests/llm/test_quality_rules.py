"""Quality rules against a plain per-text count, and the verdict on hand-made texts."""

import re
from collections import Counter

from termsift.llm import quality_rules


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def check(docs):
    rows = docs.select("doc_id", "text").collect()
    judged = quality_rules.judge_quality(docs).collect()
    expected = sorted((r.doc_id, *plain_counts(r.text)) for r in rows)
    assert sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
                  for r in judged) == expected


def test_counts_match_a_plain_count_on_hand_made_texts(spark):
    # Made-up texts: odd white space, repeats that overlap, symbols outside the basic plane.
    phrase = "one two three four five six seven eight"
    texts = [None, "", " \t\n\x0b\x0c\r ", "  no-break space", phrase, f"{phrase} {phrase}",
             f"{phrase} x {phrase} y {phrase} z", "a " * 30, "a\na\n\n \n \nb\r\nb\r\n", "😀 # * $ % & | < > ||",
             "\x1c x\x00y", "a b " * 5000 + "end", " ".join(map(str, range(20000)))]
    check(spark.createDataFrame(list(enumerate(texts)) + [(4, phrase)], "doc_id long, text string"))


def test_counts_match_a_plain_count_on_sample_documents(spark, data_dir):
    check(spark.read.parquet(f"{data_dir}/odd/documents.parquet"))


def test_verdicts_and_kept_columns(spark):
    good = " ".join(f"the word{i} of a thing{i} was" for i in range(10))
    rows = [(1, good, "x"), (2, "too short", "x"), (3, good.replace(" ", "%%% "), "x"), (4, None, None),
            (5, " ".join(f"word{i}" for i in range(80)), "x"), (6, "the " * 50, "x"), (1, good, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    broken = {r.doc_id: r.broken_rules for r in quality_rules.judge_quality(docs).collect()}
    assert broken[1] == [] and broken[2] == broken[4] == ["too_short"]
    assert broken[3] == ["symbols", "no_stop_words"] and broken[5] == ["no_stop_words"] and "stuttering" in broken[6]
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [rows[0]] * 2


def test_stop_words_only_judge_languages_with_a_list(spark):
    text = " ".join(f"slovo{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, "pl"), (2, text, "de"), (3, text, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality_rules.keep_good(docs).collect()] == [1]
    assert {r.doc_id: r.kept for r in quality_rules.judge_quality(docs).collect()} == {1: True, 2: False, 3: False}


def test_plan_is_one_stage_without_python(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    plan = quality_rules.judge_quality(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0
