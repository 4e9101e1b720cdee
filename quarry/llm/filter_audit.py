"""What each quality filter removes, in every order the filters could run in.

Documents are reduced to cells: how many of a source fail exactly this set of
filters. A recursive query then extends filter orders by one unused filter at a
time. It carries the set of filters applied so far, and each level reads off the
cells what its new filter removes. Costs after the first pass over the texts
depend on the number of sources alone.

Filters, by letter:

* A: fewer than 50 words
* B: less than 65 % of the words are different ones
* C: more than 5 % of the characters are A-Z
* D: a character that is rare in prose: ``# $ % & * |``
* E: the same text as a document with a smaller number
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shingles import computed_once
from quarry.session import discard, stage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
LETTERS = "ABCDE"
COPY = 1 << LETTERS.index("E")
TALLIES = ("n", "good", "toxic")

# One row per source comes in: part, cells (array of failed, n, good, toxic).
# LIMIT ALL lifts the bound that recursive queries have on their rows.
FILTER_ORDERS = """
WITH RECURSIVE orders(part, filter_order, applied, steps) AS (
  SELECT part, '', 0, CAST(array() AS ARRAY<STRUCT<
    step: INT, letter: STRING, kept: BIGINT, removed: BIGINT, redundant: BIGINT, unique_fails: BIGINT, good_lost: BIGINT, toxic_lost: BIGINT>>)
  FROM {cells}
  UNION ALL
  SELECT part, filter_order || letter, applied | bit, steps || array(named_struct(
    'step', length(filter_order) + 1,
    'letter', letter,
    'kept', aggregate(cells, 0L, (s, c) -> s + if(c.failed & (applied | bit) = 0, c.n, 0L)),
    'removed', aggregate(cells, 0L, (s, c) -> s + if(c.failed & applied = 0 AND c.failed & bit <> 0, c.n, 0L)),
    'redundant', aggregate(cells, 0L, (s, c) -> s + if(c.failed & applied <> 0 AND c.failed & bit <> 0, c.n, 0L)),
    'unique_fails', aggregate(cells, 0L, (s, c) -> s + if(c.failed = bit, c.n, 0L)),
    'good_lost', aggregate(cells, 0L, (s, c) -> s + if(c.failed & applied = 0 AND c.failed & bit <> 0, c.good, 0L)),
    'toxic_lost', aggregate(cells, 0L, (s, c) -> s + if(c.failed & applied = 0 AND c.failed & bit <> 0, c.toxic, 0L))))
  FROM (
    SELECT o.*, m.cells, letter, shiftleft(1, ascii(letter) - ascii('A')) AS bit
    FROM orders o JOIN {cells} m USING (part)
    LATERAL VIEW explode(array('A', 'B', 'C', 'D', 'E')) AS letter
    WHERE instr(filter_order, letter) = 0)
)
SELECT part, filter_order, steps FROM orders WHERE length(filter_order) = 5 LIMIT ALL
"""


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source, '' if null), ``failed`` (a bit for each
    of the filters A to D, A lowest) and ``digest`` of every text."""
    text = F.coalesce("text", F.lit(""))

    def failed(words):
        tests = (F.size(words) < 50,
                 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
                 100 * (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))) > 5 * F.length(text),
                 text.rlike("[#$%&*|]"))
        return sum((F.when(t, 1 << i).otherwise(0) for i, t in enumerate(tests)), F.lit(0))

    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    return docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), computed_once(words, failed).alias("failed"),
                       F.unhex(F.sha2(text, 256)).alias("digest"))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each part by the exact set of filters they fail: ``part``,
    ``failed``, ``n``, and of these the ``good`` and the ``toxic`` ones.

    All documents are counted as copies first; then one of each text, that with
    the smallest number, moves to the cell without that bit. So no task ever
    holds the copies of one text.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("long")).alias("good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("long")).alias("toxic"))
    judged = stage(failed_filters(docs).join(marks, "doc_id", "left")
                   .select("doc_id", "digest", "part", "failed", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("good", "toxic"))), "judged")
    kind = ("part", "failed", "good", "toxic")
    counts = judged.groupBy(*kind).agg(F.count(F.lit(1)).alias("n")).withColumn("failed", F.col("failed").bitwiseOR(F.lit(COPY)))
    first = (judged.groupBy("digest").agg(F.min(F.struct("doc_id", *kind)).alias("first")).select("first.*")
             .groupBy(*kind).agg(F.count(F.lit(1)).alias("n")))
    moves = first.unionByName(first.withColumns({"failed": F.col("failed").bitwiseOR(F.lit(COPY)), "n": -F.col("n")}))
    cells = stage(counts.unionByName(moves).groupBy("part", "failed")
                  .agg(F.sum("n").alias("n"), *(F.sum(F.col(c) * F.col("n")).alias(c) for c in ("good", "toxic"))), "cells")
    discard(judged)
    return cells.where("n > 0")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of each filter at each place of all 120 orders, for every part.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``. One row per ``part`` (a source; '' if null),
    ``filter_order`` and ``step``, with counts of documents: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (fail its filter but went earlier),
    ``unique_fails`` (fail its filter alone), ``good_lost`` and ``toxic_lost``
    (removed here and labelled so), and ``shapley`` (removed by its filter,
    summed over all orders).

    Null texts are empty, and equal to one another. Of rows that repeat a
    number and a text, all but one fail E. Repeated labels count once, and a
    document is good or toxic if any of them says so. No documents give no rows.
    """
    cells = failure_cells(docs, labels)
    by_part = cells.groupBy("part").agg(F.collect_list(F.struct("failed", *TALLIES)).alias("cells"))
    orders = stage(docs.sparkSession.sql(FILTER_ORDERS, cells=stage(by_part, "cells-by-part")), "filter-orders")
    steps = orders.select("part", "filter_order", F.inline("steps"))
    shapley = steps.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return steps.join(shapley, ["part", "letter"]).drop("letter")


def document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of the five filters over all documents."""
    return filter_interactions(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels")))
