"""Drop lines whose template recurs across documents.

Headers, footers, navigation and generated messages repeat with small changes: a date, a
name, a counter. As in log parsing, lines go down a tree, by their number of words and then
by their leading words, where a word with a digit counts as a variable field. In a leaf, the
words that more than half of the lines have at the same place are the fixed part of a
template, and lines with most of these words belong to it. The other lines part by the most
frequent word that is not fixed, and each part is searched for its own template, until no
part has lines of enough documents. The lines of a template in enough documents are dropped.

Copies and near copies count as one document, so that their lines are kept. A text is taken
for a copy if nearly all of it stands in lines of other texts, most of it word for word and the rest in lines that begin
or end alike, as after an edit; with n texts sharing such lines, each counts as 1 / n document.
A text with a body of its own counts in full, even if headers and footers make up most of it.

Words are separated by single spaces. Short lines can be templates too, except those without
a word of letters: blank lines, numbers in a table and closing brackets carry no wording that
could recur. Null texts stay as they are. Rows with equal ids and texts are treated alike,
whatever the id is. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import broadcast_if_small
from orderlake.session import ensure_checkpoint_dir

LEADING_WORDS = 3
MIN_DOCUMENTS = 10
# A word is fixed when more than this share of a group's lines has it at the same place.
FIXED_SHARE = 0.5
# A line fits its group's template when this share of its words is fixed.
FIT_SHARE = 0.8
# A text is a copy when more than the first share of it stands in lines of other texts, and more
# than the second in lines of which other texts have at least the first or last ``EDGE_WORDS``.
COPIED_SHARE, ALIKE_SHARE = 0.5, 0.85
EDGE_WORDS = 5

# A word with a digit. Looked for at word starts only, and without stepping back.
_VARIABLE = "(?<![^ ])[^ 0-9]*+[0-9][^ ]*"


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that can belong to a template: document, version (a hash of the text), place, leaf, line."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    leading = F.regexp_replace(F.substring_index("line", " ", LEADING_WORDS), _VARIABLE, "<*>")
    # The text before the n-th space is the whole line unless more than n words are there.
    long = F.substring_index("line", " ", LEADING_WORDS) != F.col("line")
    spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))
    return lines.filter(long | leading.rlike(r"\p{L}")).withColumn("leaf", F.xxhash64(spaces, leading))


def copied_texts(docs: DataFrame) -> DataFrame:
    """(version, weight) of texts that are copies: the share of a document that each stands for."""
    parts = F.array_distinct(F.split("text", "\n"))
    texts = docs.select(F.xxhash64("text").alias("version"), parts.alias("parts"))
    text_lines = (texts.select("version", F.octet_length(F.array_join("parts", "")).alias("size"), F.explode("parts").alias("text_line"))
                  .filter("text_line != ''").withColumn("line", F.xxhash64("text_line")))
    lines = text_lines.select("version", "size", "line", F.octet_length("text_line").alias("length"))
    shared = broadcast_if_small(lines.select("version", "line").distinct().groupBy("line").agg(F.count("*").alias("texts")).filter("texts > 1").checkpoint())
    copied = (lines.join(shared, "line").distinct().groupBy("version", "size")
              .agg(F.sum("length").alias("copied"), F.percentile("texts", 0.5, F.col("length")).alias("texts"))
              .filter(F.col("copied") > COPIED_SHARE * F.col("size")).checkpoint())
    # What is left of these texts is their own body, or a line of the others with a few words changed.
    open_texts = copied.filter(F.col("copied") <= ALIKE_SHARE * F.col("size")).select("version")
    edges = F.array(*(F.xxhash64(F.lit(n), F.substring_index("text_line", " ", n)) for n in (EDGE_WORDS, -EDGE_WORDS)))
    own = (text_lines.join(broadcast_if_small(open_texts), "version").join(shared, "line", "left_anti")
           .select("version", "line", F.octet_length("text_line").alias("length"), F.explode(edges).alias("edge")).distinct().checkpoint())
    common = own.select("version", "edge").distinct().groupBy("edge").count().filter("count > 1").select("edge")
    alike = (own.join(broadcast_if_small(common.checkpoint()), "edge").select("version", "line", "length").distinct()
             .groupBy("version").agg(F.sum("length").alias("alike")))
    return (copied.join(alike, "version", "left").filter(F.col("copied") + F.coalesce("alike", F.lit(0)) > ALIKE_SHARE * F.col("size"))
            .select("version", (1 / F.col("texts")).alias("weight")))


def _documents(texts: DataFrame, copied: DataFrame, *by: str) -> DataFrame:
    """How many documents, copies counted as one, the different texts in each group stand for."""
    weight = F.coalesce("weight", F.lit(1.0))
    return (texts.select(*by, "version").distinct().join(copied, "version", "left")
            .groupBy(*by).agg(F.round(F.sum(weight), 3).alias("documents")))


def _templates(forms: DataFrame) -> DataFrame:
    """(form, template) of the lines that fit a template; ``forms`` has form, group, documents, n_words, keys.

    A key stands for a word at its place. Lines part by a word that at most half of their
    group has, so the number of steps grows with the logarithm of the largest group.
    """
    found = []
    while not found or not forms.isEmpty():
        words = forms.select("form", "group", "documents", "n_words", F.explode("keys").alias("key"))
        sizes = forms.groupBy("group").agg(F.sum("documents").alias("size")).filter(F.col("size") >= MIN_DOCUMENTS)
        counts = words.groupBy("group", "key").agg(F.sum("documents").alias("n"))
        fixed = F.col("n") > FIXED_SHARE * F.col("size")
        known = (counts.join(broadcast_if_small(sizes.checkpoint()), "group").filter(fixed | (F.col("n") >= MIN_DOCUMENTS))
                 .select("group", "key", "n", fixed.alias("fixed")).checkpoint())
        # Words that are rare in a group are as rare in its parts, and need not go on.
        judged = (words.join(broadcast_if_small(known), ["group", "key"]).groupBy("form", "group", "documents", "n_words")
                  .agg(F.count_if("fixed").alias("n_fixed"), F.collect_list("key").alias("keys"),
                       F.max(F.when(~F.col("fixed"), F.struct("n", "key"))).alias("next")).checkpoint())
        fits = F.col("n_fixed") >= FIT_SHARE * F.col("n_words")
        found.append(judged.filter(fits).select("form", F.col("group").alias("template")))
        forms = (judged.filter(~fits & F.col("next").isNotNull())
                 .select("form", F.xxhash64("group", "next.key").alias("group"), "documents", "n_words", "keys"))
    return reduce(DataFrame.unionByName, found)


def recurring_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, version, place) of the lines to drop."""
    ensure_checkpoint_dir(docs.sparkSession)
    lines = _lines(docs)
    copied = broadcast_if_small(copied_texts(docs).checkpoint())
    leaves = _documents(lines, copied, "leaf").filter(F.col("documents") >= MIN_DOCUMENTS).select("leaf").checkpoint()
    # Only lines in such leaves go on. Tables that a count shows to be small are broadcast;
    # then a line or leaf that is very common never meets in one task.
    members = (lines.join(broadcast_if_small(leaves), "leaf").withColumn("line", F.regexp_replace("line", _VARIABLE, "<*>"))
               .withColumn("form", F.xxhash64("leaf", "line")).checkpoint())
    keys = F.transform(F.split("line", " "), lambda word, at: F.xxhash64(at, word))
    forms = (_documents(members, copied, "form", "leaf", "line")
             .select("form", F.col("leaf").alias("group"), "documents", F.size(keys).alias("n_words"), keys.alias("keys")))
    fitting = members.select("doc_id", "version", "place", "form").join(broadcast_if_small(_templates(forms.checkpoint())), "form")
    # One document may hold many lines of a template, so its documents are counted at the end.
    recurring = _documents(fitting, copied, "template").filter(F.col("documents") >= MIN_DOCUMENTS).select("template")
    return fitting.join(broadcast_if_small(recurring.checkpoint()), "template").select("doc_id", "version", "place")


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``; all rows and columns stay."""
    # Other columns travel as one, so that their names cannot clash.
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(*others or [F.lit(None)]).alias("others"))
    return _without_lines(packed).select(*(name if name not in others else F.col(f"others.`{name}`").alias(name) for name in docs.columns))


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_lines, n_dropped, and the text that is left."""
    n_lines = F.coalesce(F.size(F.split("before", "\n")), F.lit(0))
    return (_without_lines(docs.select("doc_id", "text", F.col("text").alias("before")))
            .select("doc_id", F.when(F.col("before").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
                    F.greatest(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"), "text"))


def _without_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` shortened, and the dropped lines' places in ``places``."""
    dropped = (recurring_lines(docs).groupBy("doc_id", "version").agg(F.collect_set("place").alias("places"))
               .select(F.col("doc_id").alias("dropped_from"), "version", "places"))
    joined = docs.join(dropped, docs["doc_id"].eqNullSafe(F.col("dropped_from")) & (F.xxhash64(docs["text"]) == F.col("version")), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("places", at)), "\n")
    return joined.withColumn("text", F.when(F.col("places").isNull(), F.col("text")).otherwise(left))
