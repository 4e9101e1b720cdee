"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once. The top bits of the hash choose one of 256
bins, which keeps its smallest hash. An empty bin borrows from a filled one,
found by a fixed series of random probes of its own, so two texts that share
their filled bins also borrow alike. Of each bin only four bits are stored,
as one hexadecimal digit; they are hashed with the bin's number, so that a value
borrowed twice gives unrelated digits. Two unlike bins agree in one digit out of 16,
for which the estimated likeness is corrected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.shingles import computed_once, run_hashes

BINS = 256
PROBES = 8
SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"


def shingle_hashes(text: Column, shingle_words: int = 5) -> Column:
    """Hash of every run of ``shingle_words`` words; a text with fewer words is
    one shingle, and one without words has none."""
    words = F.split(F.btrim(text, F.lit(SPACES)), SPACE)

    return F.when(F.btrim(text, F.lit(SPACES)) == "", F.array().cast("array<long>")).otherwise(run_hashes(words, shingle_words))


def fingerprint(text: Column, shingle_words: int = 5) -> Column:
    """Fingerprint of a text, ``BINS`` hexadecimal digits. Null counts as
    empty, and a text without words has the fingerprint of zeros."""
    low = (1 << 56) - 1
    edges = F.lit([(b - BINS // 2) << 56 for b in range(BINS)])
    digits = F.array(*(F.lit(d) for d in "0123456789abcdef"))
    probe = lambda b, t: F.pmod(F.xxhash64(b, F.lit(t)), F.lit(BINS)).cast("int")

    def smallest(hashes: Column) -> Column:
        """The smallest hash of each bin, null if it has none: in sorted order,
        what follows the bin's edge, unless that is the next edge."""
        edge = lambda x: x.bitwiseAND(F.lit(low)) == 0
        after = computed_once(F.sort_array(F.concat(hashes, edges)),
                      lambda row: F.filter(row, lambda x, i: (i > 0) & edge(F.get(row, i - 1))))
        return F.transform(after, lambda x: F.when(~edge(x), x))

    def digit(bins: Column, filled: Column) -> Callable[[Column], Column]:
        onward = lambda b: F.get(F.filter(filled, lambda x: F.shiftright(x, 56) >= probe(b, PROBES) - BINS // 2), 0)
        return lambda b: F.get(digits, F.xxhash64(F.coalesce(F.get(bins, b), *(F.get(bins, probe(b, t)) for t in range(PROBES)),
                                                  onward(b), F.get(filled, 0)), b).bitwiseAND(F.lit(15)).cast("int"))

    packed = computed_once(smallest(shingle_hashes(F.coalesce(text, F.lit("")), shingle_words)),
                   lambda bins: computed_once(F.filter(bins, lambda x: x.isNotNull()), lambda filled: F.array_join(
                       F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), digit(bins, filled)), "")))
    return F.coalesce(F.nullif(packed, F.lit("")), F.lit("0" * BINS))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprints' texts have in common."""
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda x: x)) / BINS
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), (same - 1 / 16) / (1 - 1 / 16)))


def with_next(docs: DataFrame, columns: list[str], parts: int | None = None) -> DataFrame:
    """Add ``next_<column>`` for each of ``columns``: its value in the row with
    the next smaller ``doc_id``, and for the smallest in the row with the largest.

    Rows are cut into ranges of ``doc_id`` and each range sorted by itself; the
    first row of a range also visits the range before it.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({int(x) for x in docs.select(F.col("doc_id").cast("double").alias("d")).approxQuantile(
        "d", [i / parts for i in range(1, parts)], 0.1 / parts)}) if parts > 1 else []
    range_no = F.size(F.filter(F.lit(cuts) if cuts else F.array().cast("array<long>"), lambda c: c <= F.col("doc_id"))) if cuts else F.lit(0)
    ranged = docs.withColumn("range_no", range_no)
    tops = ranged.groupBy("range_no").agg(F.max("doc_id").alias("top")).orderBy("range_no").collect()
    visits = [(tops[i]["top"], tops[(i + 1) % len(tops)]["range_no"]) for i in range(len(tops))]
    visits = docs.sparkSession.createDataFrame(visits, "doc_id long, visited int")
    met = (ranged.join(F.broadcast(visits), "doc_id", "left")
           .withColumn("stay", F.explode(F.when(F.col("visited").isNull(), F.array(F.lit(True))).otherwise(F.array(F.lit(True), F.lit(False)))))
           .withColumn("range_no", F.when(F.col("stay"), F.col("range_no")).otherwise(F.col("visited"))))
    order = Window.partitionBy("range_no").orderBy(F.col("stay").desc(), F.col("doc_id").desc())
    return (met.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where("stay").drop("range_no", "visited", "stay"))


def edited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, whose second half
    comes from the start of the next document, with their likeness."""
    docs = (spark.read.parquet(f"{data_dir}/documents.parquet")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("fingerprint", fingerprint(F.col("text"))))
    near = with_next(docs, ["text", "fingerprint"]).withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = near.withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - half), F.left("next_text", half)))
    return (edited.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint",
                          fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))
