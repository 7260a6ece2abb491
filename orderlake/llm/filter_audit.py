"""How the filters of a cleaning pipeline interact, kept up to date as files arrive.

Five filters look at each document. It fails A with too few words, B with too few different
ones, C with too many capitals, D with symbols of markup or noise, and E if a document with a
smaller id has the same text. What a filter removes depends on the filters before it, so the audit
covers every order, with each filter's share of all orders' removals.

All of that follows from a few counters: how many documents fail which set of filters, by
part and label. A stream keeps them. A to D judge a document by itself. For E, the stream keeps a
table of the smallest id of every distinct text. When a smaller one arrives, the document that was
first becomes a copy: its count is taken back, and counted again as failing E. So files may
come in any order, each is read once, and a later run on the same store takes only new files.
No step gathers the documents of one text, however many share it.

A null text counts as empty, and a null part as the empty part. Documents with a null id are
not copies and make no others copies; rows that repeat the smallest id are all first.
Without a label, a document counts as neither good nor toxic; of several labels, one is enough.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = "#$%&*|"
COPY = "E"
# What documents are counted by; ``failed`` holds the letters of the filters that a document fails.
CLASS = ["part", "failed", "good", "toxic"]
COUNTERS = "part string, failed string, good boolean, toxic boolean, n long"
# All files that wait are taken in so many micro-batches, however many there are.
STEPS = 4


def own_failures(text: F.Column) -> F.Column:
    """Letters of the filters A to D that a text fails."""
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    n_words, capitals = F.size(words).cast("long"), F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    tests = {"A": n_words < MIN_WORDS, "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * n_words,
             "C": 100 * capitals > MAX_CAPITALS_PERCENT * F.length(text), "D": text.rlike(f"[{SYMBOLS}]")}
    return F.concat(*(F.when(test, letter).otherwise("") for letter, test in tests.items()))


def _counted(rows: DataFrame, n: F.Column, copies: bool = False) -> DataFrame:
    """``n`` for the class of every row, as copies or as they are."""
    return rows.select("part", (F.concat("failed", F.lit(COPY)) if copies else F.col("failed")).alias("failed"), "good", "toxic", n.alias("n"))


def _take(spark: SparkSession, store: str, step: int) -> None:
    """Change the firsts and the counters by the documents that came in ``step``; a step taken again replaces its own changes."""
    came = spark.read.parquet(f"{store}/documents/step={step}")
    known = came.filter("doc_id is not null")
    # The first document of each text. Joined by id as well, a very common text stays spread out.
    firsts = (known.join(known.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")), ["text_key", "doc_id"])
              .groupBy("text_key", "doc_id", *CLASS).agg(F.count("*").alias("n")).withColumn("new", F.lit(True)))
    if step:
        firsts = firsts.unionByName(spark.read.parquet(f"{store}/firsts").filter(F.col("step") < step).drop("step").withColumn("new", F.lit(False)))
    same = Window.partitionBy("text_key")
    ranked = firsts.select("*", F.min("doc_id").over(same).alias("least"), F.min(F.when(~F.col("new"), F.col("doc_id"))).over(same).alias("least_before"))
    is_first, was_first = F.col("doc_id") == F.col("least"), ~F.col("new") & (F.col("doc_id") == F.col("least_before"))
    changed = ranked.filter(is_first != F.coalesce(was_first, F.lit(False))).withColumn("more", F.when(is_first, F.col("n")).otherwise(-F.col("n")))
    changed.write.mode("overwrite").parquet(f"{store}/changes/step={step}")
    changed = spark.read.parquet(f"{store}/changes/step={step}")
    changed.filter("new").select("text_key", "doc_id", *CLASS, "n").write.mode("overwrite").parquet(f"{store}/firsts/step={step}")
    one, more = F.lit(1).cast("long"), F.col("more")
    # All count as copies, until they are known to be first.
    counts = [_counted(came.filter("doc_id is null"), one), _counted(known, one, copies=True), _counted(changed, more), _counted(changed, -more, copies=True)]
    reduce(DataFrame.unionByName, counts).groupBy(*CLASS).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{store}/counters/step={step}")


def update_counters(spark: SparkSession, documents: str, store: str, labels: DataFrame | None = None, part: str = "lang") -> DataFrame:
    """Count the Parquet files of ``documents`` that ``store`` has not seen, and return all counters.

    ``store`` is a folder that all machines share, for this audit alone. ``labels`` has the
    columns doc_id, quality and toxic; documents keep the labels that they came with.
    """
    documents = documents.rstrip("/")
    stored = spark.read.parquet(documents)
    docs = (spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", -(-len(stored.inputFiles()) // STEPS) or 1)
            # Otherwise files that are a week older than the newest would be passed over.
            .option("maxFileAge", "100000d")
            # A plain path has to be a folder; a pattern may name a single file as well.
            .parquet(f"{documents[:-1]}[{documents[-1]}]"))
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("text_key"), F.coalesce(part, F.lit("")).alias("part"), own_failures(text).alias("failed"))
    if labels is None:
        labels = stored.select("doc_id", F.lit(0).alias("quality"), F.lit(0).alias("toxic")).limit(0)
    labels = (labels.filter("doc_id is not null").groupBy("doc_id")
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))

    def take(batch: DataFrame, step: int) -> None:
        marked = batch.join(labels, "doc_id", "left").fillna(False, ["good", "toxic"])
        marked.write.mode("overwrite").parquet(f"{store}/documents/step={step}")
        _take(spark, store, step)

    (docs.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{store}/progress").foreachBatch(take)
     .start().awaitTermination())
    return spark.read.schema(COUNTERS).parquet(f"{store}/counters/*").groupBy(*CLASS).agg(F.sum("n").alias("n"))


def interactions(counters: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step in it.

    All counts are of documents: ``kept`` after the step, ``removed`` in it, ``redundant`` for those that fail its
    filter but went before, ``unique_fails`` for those that fail no other. ``shapley`` adds up what the step's filter removes in all orders.
    """
    orders = ",".join(map("".join, permutations(FILTERS)))
    steps = (counters.select("*", F.explode(F.split(F.lit(orders), ",")).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")))
    here = F.expr("contains(failed, substring(filter_order, step, 1))")
    before = F.expr("translate(failed, substring(filter_order, 1, step - 1), '') != failed")
    # A filter removes a document in those orders in which it comes first of all that the document fails.
    share = F.floor(F.lit(len(orders.split(","))) / F.length("failed"))
    counts = {"kept": ~here & ~before, "removed": here & ~before, "redundant": here & before, "unique_fails": here & (F.length("failed") == 1),
              "good_lost": here & ~before & F.col("good"), "toxic_lost": here & ~before & F.col("toxic")}
    return steps.groupBy("part", "filter_order", "step").agg(
        *(F.sum(F.when(test, F.col("n")).otherwise(0)).alias(name) for name, test in counts.items()),
        F.sum(F.when(here, F.col("n") * share).otherwise(0)).alias("shapley"))
