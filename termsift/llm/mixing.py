"""Mix sources to target weights.

Iterative proportional fitting rakes the token weight of each (source, language, topic) cell until the weighted
corpus has the target shares in all three margins; documents are then sampled with probabilities that follow.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.session import run_dir

MARGINS = ("source", "lang", "topic")

#: Text forms that stand in for topics when documents carry none, with strings that show them; the first match counts.
TOPIC_MARKS = {
    "licence": ["icensed under", "opyright"],
    "code": ["{\n", ";\n", "</"],
    "contact": ["@"],
}


def text_topic(text: Column) -> Column:
    """A coarse topic from the text's form: licence notices, code, contact data, figures or plain prose."""
    topic = F.when(text.rlike("[0-9]{4}"), F.lit("figures")).otherwise(F.lit("prose"))
    for name, marks in reversed(TOPIC_MARKS.items()):
        topic = F.when(reduce(or_, [text.contains(m) for m in marks]), F.lit(name)).otherwise(topic)
    return topic


def n_tokens(text: Column) -> Column:
    """Estimated tokens of a text: a quarter of its bytes, and at least one (the end of the document)."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4).cast("long") + 1


def _with_goal(cells: DataFrame, margin: str, target: dict[str, float] | float) -> DataFrame:
    """``cells`` with the tokens that all cells of the same value should have together, as ``goal_<margin>``."""
    sizes = cells.groupBy(margin).agg(F.sum("tokens").cast("double").alias("has"))
    if isinstance(target, dict):
        shares = cells.sparkSession.createDataFrame(list(target.items()), f"{margin} string, share double")
        sizes = sizes.join(shares, margin, "left")
        given, free = sizes.agg(F.sum("share"), F.sum(F.when(F.col("share").isNotNull(), F.col("has")))).first()
        goal = F.coalesce(F.col("share") * F.lit(free / given), F.col("has")) if given else F.col("has")
    else:
        goal = F.pow("has", F.lit(target))
    sizes = sizes.select(margin, "has", goal.alias("goal"))
    total, goals = sizes.agg(F.sum("has"), F.sum("goal")).first()
    scale = total / goals if goals else 0.0
    return cells.join(sizes.select(margin, (F.col("goal") * F.lit(scale)).alias(f"goal_{margin}")), margin)


def rake(cells: DataFrame, targets: dict[str, dict[str, float] | float], rounds: int = 200,
         tolerance: float = 1e-6) -> DataFrame:
    """``cells`` with a factor ``weight`` each, such that the weighted cells meet every margin's target shares.

    ``cells`` has ``tokens`` and a column per margin.  A target is a dict of shares, or an exponent: shares are then
    proportional to each value's size raised to it, so that below 1 small values gain.  A value missing from a dict
    keeps the share it has.  Targets that no cell can serve are spread over the others.
    """
    columns = cells.columns
    for margin, target in targets.items():
        cells = _with_goal(cells, margin, target)
    cells = cells.withColumn("weight", F.lit(1.0)).checkpoint()
    for _ in range(rounds):
        cells = cells.withColumn("before", F.col("weight"))
        for margin in targets:
            now = cells.groupBy(margin).agg(F.sum(F.col("weight") * F.col("tokens")).alias("now"))
            factor = F.when(F.col("now") > 0, F.col(f"goal_{margin}") / F.col("now")).otherwise(0.0)
            cells = cells.join(now, margin).withColumn("weight", F.col("weight") * factor).drop("now").checkpoint()
        change, largest = cells.agg(F.max(F.abs(F.col("weight") - F.col("before"))), F.max("weight")).first()
        cells = cells.drop("before")
        if change is None or change <= tolerance * largest:
            break
    return cells.select(*columns, "weight")


def _draw(doc_id: Column, seed: int) -> Column:
    """A number from 0 to 1 that only depends on the id and the seed."""
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)


def _mixed(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, exponent: float = 0.7,
        budget: float = 0.9, seed: int = 1) -> DataFrame:
    """Every document as a struct ``row``, and its sampling decision as a struct ``mix``.

    Its fields: ``source``, ``lang``, ``topic`` and ``tokens``; ``weight``, ``probability``, ``sampled``, ``copies``.

    ``targets`` maps ``source``, ``lang`` and ``topic`` to shares of tokens; in a margin without targets, shares are
    proportional to each value's size raised to ``exponent``.  Nulls are a value of their own (``""``).  ``topic`` is
    taken from the text's form when ``docs`` has no such column.

    ``weight`` is the cell's raked factor.  Times ``budget``, it is how often a document is expected in the sample,
    which so has that share of all tokens.  Up to 1 this is the ``probability``; above, where the corpus has too little
    of a cell, ``copies`` says how often training should use the document.  A document is ``sampled`` when a hash of its
    id and ``seed`` falls below the probability, so repeated rows share their fate and reruns agree.  An empty table
    gives no rows.
    """
    keys = {m: F.coalesce(docs[m].cast("string") if m in docs.columns else
                          text_topic(docs["text"]) if m == "topic" else F.lit(None), F.lit("")) for m in MARGINS}
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.struct(
        *[v.alias(k) for k, v in keys.items()], n_tokens(docs["text"]).alias("tokens")).alias("mix"))
    # One pass over the texts; margins are counted from the cells' sums.
    cells = (keyed.groupBy(*[F.col(f"mix.{m}").alias(m) for m in MARGINS]).agg(F.sum("mix.tokens").alias("tokens"))
             .checkpoint())
    # Read back from files, the table has a known size, by which Spark chooses the join.
    path = run_dir(docs.sparkSession, "mix")
    expected = F.col("weight") * budget
    rake(cells, {m: (targets or {}).get(m) or exponent for m in MARGINS}).select(
        F.struct(*MARGINS).alias("_cell"), "weight", F.least(F.lit(1.0), expected).alias("probability"),
        F.greatest(F.lit(1.0), expected).alias("copies")).coalesce(8).write.parquet(path)
    joined = keyed.withColumn("_cell", F.struct(*[F.col(f"mix.{m}").alias(m) for m in MARGINS])).join(
        docs.sparkSession.read.parquet(path), "_cell", "left")
    draw = _draw(F.col("row.doc_id"), seed)
    return joined.select("row", F.struct(
        *[F.col(f"mix.{m}").alias(m) for m in MARGINS], F.col("mix.tokens").alias("tokens"), F.col("weight"),
        F.col("probability"), (draw < F.col("probability")).alias("sampled"), F.col("copies")).alias("mix"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """``doc_id`` and the sampling decision of every document; the options are those of ``_mixed``."""
    return _mixed(docs, **options).select("row.doc_id", "mix.*")


def sample_mix(docs: DataFrame, seed: int = 1, **options) -> DataFrame:
    """The sampled documents with their columns unchanged; the options are those of ``_mixed``.

    Each comes as often as its ``copies`` say; a fraction is one more copy for that share of the documents.
    """
    whole = F.floor("mix.copies")
    more = (_draw(F.col("row.doc_id"), seed) < F.col("mix.copies") - whole).cast("int")
    times = F.sequence(F.lit(1), (whole + more).cast("int"))
    return _mixed(docs, seed=seed, **options).filter("mix.sampled").select("row", F.explode(times)).select("row.*")
