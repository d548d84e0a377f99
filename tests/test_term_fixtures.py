"""Hand-built inputs for the tokenizers, the presence chi-square and the term report."""

import os

import pytest

from termsift.functions.stats import presence_chi_square
from termsift.functions.text import tokenize
from termsift import jobs
from termsift.operators import terms as T
from termsift.plans.term_workflow import run_term_workflow


@pytest.mark.parametrize("text,terms,delimited,words", [
    ("Don't re-use MP3s", ["don", "re", "use", "mp"], ["don", "t", "re", "use", "mp", "s"],
     ["don", "t", "re", "use", "mp3s"]),
    ("Café a_b x", ["café"], ["café", "a", "b", "x"], ["caf", "a_b", "x"]),
    ("5€ <b>hi</b> a|b x^y", ["<b>hi<", "b>", "a|b", "x^y"], ["<b>hi<", "b>", "a|b", "x^y"],
     ["5", "b", "hi", "b", "a", "b", "x", "y"]),
    ("aa bb", ["aa", "bb"], ["aa bb"], ["aa", "bb"]),
    ("İSTANBUL ΟΔΟΣ", ["i̇stanbul", "οδος"], ["i̇stanbul", "οδος"], ["i", "stanbul"]),
    (None, [], [], []),
])
def test_tokenizer_presets(spark, text, terms, delimited, words):
    df = spark.createDataFrame([(text,)], "review_text string")
    row = df.select(tokenize("review_text", "terms").alias("t"), tokenize("review_text", "delimited").alias("d"),
                    tokenize("review_text", "words").alias("w")).first()
    assert (row.t, row.d, row.w) == (terms, delimited, words)


def _docs(spark):
    rows = [(1, "Music", "Great sound, great bass!"), (2, "Music", "The bass is weak"),
            (3, "Garden", "Great hose and nozzle"), (4, "Garden", "Hose leaks; 2nd hose OK"),
            (5, "Garden", "the"), (6, "Toys", "a 1 !")]
    docs = spark.createDataFrame(rows, "review_id long, category string, review_text string")
    stop = spark.createDataFrame([(w,) for w in ["the", "and", "is", "ok", "nd"]], "word string")
    return docs, stop


def test_presence_chi_square_cells_and_scores(spark):
    docs, stop = _docs(spark)
    cells = T.contingency_table(T.pair_counts(T.term_postings(docs, stop)), T.class_counts(docs))
    scored = T.chi_square_scores(cells).join(cells, ["category", "term"])
    top = T.top_terms(T.chi_square_scores(cells), 4)
    got = {(r.category, r.rank, r.term): round(r.chi2, 6) for r in top.collect()}
    assert got == {("Garden", 1, "hose"): 3.0, ("Garden", 2, "leaks"): 1.2, ("Garden", 3, "nozzle"): 1.2,
                   ("Garden", 4, "great"): 0.0, ("Music", 1, "bass"): 6.0, ("Music", 2, "sound"): 2.4,
                   ("Music", 3, "weak"): 2.4, ("Music", 4, "great"): 0.375}
    cell = {(r.category, r.term): (r.a, r.b, r.c, r.d) for r in scored.collect()}
    assert cell[("Garden", "hose")] == (2, 0, 1, 3)
    assert cell[("Music", "great")] == (1, 1, 1, 3)
    assert all(sum(v) == 6 for v in cell.values())


def test_term_report_cuts_ties_and_keeps_empty_categories(spark, tmp_path):
    docs, stop = _docs(spark)
    result = run_term_workflow(docs, stop, str(tmp_path / "out"), k=2)
    lines = [r.line for r in result.report.orderBy("line_no").collect()]
    assert lines == ["Garden hose:3.000000 leaks:1.200000", "Music bass:6.000000 sound:2.400000", "Toys",
                     "bass hose leaks sound"]
    written = "".join(open(os.path.join(result.report_path, f), encoding="utf-8").read()
                      for f in sorted(os.listdir(result.report_path)) if f.startswith("part-"))
    assert written == "Garden hose:3.000000 leaks:1.200000\nMusic bass:6.000000 sound:2.400000\nToys\n" \
                      "bass hose leaks sound\n"


@pytest.mark.parametrize("a,b,c,d,want", [
    (20000, 5000, 5000, 50000, 40224.793388),
    (2, 3, 0, 0, 0.0),
    (2, 0, 3, 0, 0.0),
    (1, 9, 9, 1, 12.8),
])
def test_chi_square_numeric_edges(spark, a, b, c, d, want):
    n = a + b + c + d
    df = spark.createDataFrame([(a, a + b, a + c, n)], "a long, n_t long, n_k long, n long")
    got = df.select(presence_chi_square("a", "n_t", "n_k", "n").alias("x")).first().x
    assert got == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_chi_square_is_exact_beyond_64_bit_products(spark):
    # a*n and n_t*n_k pass 2^63 here; the score must still be the true quotient.
    a, n_t, n_k, n = 3_000_000_000, 5_000_000_000, 4_000_000_000, 9_000_000_000
    df = spark.createDataFrame([(a, n_t, n_k, n)], "a long, n_t long, n_k long, n long")
    got = df.select(presence_chi_square("a", "n_t", "n_k", "n").alias("x")).first().x
    from fractions import Fraction
    x = Fraction(a * n - n_t * n_k)
    want = float(n * x * x / (Fraction(n_t) * (n - n_t) * n_k * (n - n_k)))
    assert got == pytest.approx(want, rel=1e-9)


def test_top_terms_plan_limits_before_the_shuffle(spark, data_dir):
    top = jobs.top_terms_per_category(spark, f"{data_dir}/sf0.01")  # with sizes that Spark knows
    top.collect()
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
