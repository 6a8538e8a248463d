"""License notices in whole texts, found by the diagonals on which word n-grams meet templates.

Every run of three words of every text is joined to the places where it stands in the
templates. Hits of one notice share a diagonal: their place in the text less their
place in the template. Votes are summed by diagonal, and neighbouring diagonals (a word
more or less) are merged into spans. A span is verified by its hits: they have to cover
enough of the template, and each word that tells its license from related ones. Of
spans that overlap in the text, the best one names the license.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerpulse.llm.license_texts import FULL_TEXTS, NOTICES, TELLING

#: Phrases whose exact places are reported: (label, words).
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Words of an n-gram, and the fewest of a template.
SIZE = 3
#: Diagonals up to so many apart may belong to one notice, which has to cover this share of its template.
DRIFT, COVERED = 2, 0.6

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Words of a text: ASCII letters, with A-Z as a-z, digits and everything beyond ASCII."""
    pieces = F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS, -1)
    return F.filter(pieces, lambda w: w != "")


def gram_hashes(words: Column) -> Column:
    """Hashes of all runs of ``SIZE`` words, in order."""
    return F.transform(F.sequence(F.lit(0), F.size(words) - SIZE), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SIZE)]))


def template_places(spark, phrases: list, wordings: list) -> DataFrame:
    """Each n-gram's places in the templates; one more row has an n-gram that no text has, for texts without hits.

    ``tells`` has a bit for each telling word of the template that the n-gram holds, ``all_tell`` has all of them.
    """
    rows = [f"(-1, false, '', 1, 0L, 0, 0L{", ''" * SIZE})"]
    for number, (label, text) in enumerate(phrases + wordings):
        words = [word for word in re.split(BETWEEN_WORDS, text.translate(str.maketrans(UPPER, LOWER))) if word]
        telling = [at for at, word in enumerate(words) if word in TELLING and number >= len(phrases) and len(words) < NOTICE_WORDS]
        grams = len(words) - SIZE + 1
        for place in range(grams):
            tells = sum(1 << bit for bit, at in enumerate(telling) if place <= at < place + SIZE)
            gram = "".join(f", '{word}'" for word in words[place:place + SIZE])
            rows.append(f"({number}, {str(number < len(phrases)).lower()}, '{label}', {grams}, {(1 << len(telling)) - 1}L, {place}, {tells}L{gram})")
    parts = ", ".join(f"word{n}" for n in range(SIZE))
    return spark.sql(f"SELECT template, exact, label, grams, all_tell, place, tells, xxhash64({parts}) AS gram "
                     f"FROM VALUES {', '.join(rows)} AS t (template, exact, label, grams, all_tell, place, tells, {parts})")


#: The hash of empty words.
NO_GRAM = "xxhash64(" + ", ".join(["''"] * SIZE) + ")"
#: Telling words matter in templates shorter than this; longer ones are whole texts.
NOTICE_WORDS = 32


def scan_licenses(docs: DataFrame, phrases: list = PHRASES, wordings: list = NOTICES + FULL_TEXTS) -> DataFrame:
    """Find license notices in whole texts.

    docs: ``doc_id``, ``text``; other columns are ignored. phrases, wordings: label and
    text of templates of three words or more. Returns a row per input row:
    ``doc_id``, ``n_words``, ``n_base`` (places where the words of a phrase of
    ``phrases`` stand consecutively), ``first_word`` and ``last_word`` (the least and the
    greatest start of those, in words from 0, else null), ``base_labels`` (theirs, sorted,
    comma-joined), ``labels`` (also those of other wordings) and ``score`` (the largest
    share of a template that was found, from 0 to 1).

    Where wordings overlap in the text, the one with most telling words gives the label,
    then the one with the larger share found, the longer one, and the last label by name.
    A null text counts as empty. Repeated rows stay repeated. An empty table gives an
    empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text_words(text).alias("words"))
    grams = words.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), F.posexplode(F.concat(
        F.array(F.expr(NO_GRAM)), F.when(F.size("words") >= SIZE, gram_hashes(F.col("words"))).otherwise(F.array().cast("array<bigint>")))).alias("at", "gram"))
    key = ["doc_id", "text_key", "n_words"]
    # The templates are a fixed list of about a thousand n-grams.
    hits = grams.join(F.broadcast(template_places(docs.sparkSession, phrases, wordings)), "gram")
    template = ["template", "exact", "label", "grams", "all_tell"]
    # Places found are bits, 64 to a row.
    votes = (hits.groupBy(*key, *template, (F.col("at") - 1 - F.col("place")).alias("diagonal"), F.expr("place div 64").alias("block"))
             .agg(F.expr("bit_or(shiftleft(1L, place % 64))").alias("found"), F.expr("bit_or(tells)").alias("tells"), F.count("*").alias("n"),
                  F.min("at").alias("from"), F.max("at").alias("to")))

    order = Window.partitionBy(*key, "template").orderBy("diagonal")
    begins = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT).cast("int"), F.lit(1))
    on_diagonal = F.sum(F.bit_count("found")).over(Window.partitionBy(*key, "template", "diagonal"))
    whole = F.col("exact") & (F.col("block") == 0) & (on_diagonal == F.col("grams"))
    votes = votes.withColumn("begins", begins).withColumn("whole", whole).withColumn("span", F.sum("begins").over(order))
    blocks = (votes.groupBy(*key, *template, "span", "block")
              .agg(F.expr("bit_or(found)").alias("found"), F.expr("bit_or(tells)").alias("tells"), F.sum(F.col("whole").cast("long")).alias("places"),
                   F.max("n").alias("n"), F.min("from").alias("from"), F.max("to").alias("to"),
                   F.min(F.when(F.col("whole"), F.col("diagonal"))).alias("first_word"), F.max(F.when(F.col("whole"), F.col("diagonal"))).alias("last_word")))
    spans = (blocks.groupBy(*key, *template, "span")
             .agg((F.sum(F.bit_count("found")) / F.col("grams")).alias("covered"), F.expr("bit_or(tells)").alias("tells"), F.sum("places").alias("places"),
                  F.max("n").alias("n"), F.min("from").alias("from"), (F.max("to") + SIZE - 1).alias("to"),
                  F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
             .withColumn("notice", (F.col("template") >= 0) & ~F.col("exact") & (F.col("covered") >= COVERED) & (F.col("tells") == F.col("all_tell"))))

    # Spans that overlap, directly or through others, are one notice.
    along = Window.partitionBy(*key, "notice").orderBy("from", "to", "template")
    apart = F.coalesce((F.col("from") > F.max("to").over(along.rowsBetween(Window.unboundedPreceding, -1))).cast("int"), F.lit(1))
    notices = (spans.withColumn("apart", apart).withColumn("number", F.when(F.col("notice"), F.sum("apart").over(along)))
               .groupBy(*key, "notice", "number", F.when(F.col("places") > 0, F.col("label")).alias("base"))
               .agg(F.max_by("label", F.struct(F.bit_count("tells"), "covered", "grams", "label")).alias("best"), F.sum("places").alias("places"),
                    F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"),
                    F.max(F.when(F.col("template") >= 0, F.col("covered"))).alias("covered"), F.max(F.when(F.col("template") < 0, F.col("n"))).alias("rows")))

    def labels(label):
        return F.array_join(F.array_sort(F.collect_set(label)), ",")

    found = notices.groupBy(*key).agg(
        F.sum("places").alias("n_base"), F.min("first_word").cast("long").alias("first_word"), F.max("last_word").cast("long").alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.when(F.col("notice"), F.col("best")).otherwise(F.col("base"))).alias("labels"),
        F.coalesce(F.max("covered"), F.lit(0.0)).alias("score"), F.max("rows").cast("int").alias("rows"))
    return (found.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"))
