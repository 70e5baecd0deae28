"""Line dedup by a log-template tree: lines that follow a recurring template are kept once.

A line goes down a tree of fixed depth: its number of tokens, then its leading
tokens. Tokens with digits are variable fields from the start. In a leaf, each line
goes to one group, named by a token that recurs at its place: the rarest of those
that a template must have at least. The tokens that most lines of a group share
are its template, all other places are variable. Groups that come to the same
template are one. A template that occurs in enough different texts is boilerplate:
its first line in the order of documents stays, all others are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martpulse.llm.frames import let, sent_if_small, words, written

#: Leading tokens that choose a leaf, after the number of tokens.
DEPTH = 3
#: Different texts in which a template must occur to count as recurring.
MIN_TEXTS = 10
#: Least share of fixed positions in a template.
FIXED = 0.6
#: Leaves, tokens or templates that may be sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
FIELD = r"(?<!\S)[^\s\d]*+\d\S*"


def _tokens(line: Column) -> Column:
    """A line's tokens, those with a digit generalised."""
    return words(F.when(line.rlike("[0-9]"), F.regexp_replace(line, FIELD, "<*>")).otherwise(line))


def _lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text_id, line, tokens, leaf, body) of every line with a token; tokens are hashes."""
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_id"),
                             F.posexplode(F.split("text", "\n")).alias("line", "body"))
    tokens = F.transform(_tokens(F.col("body")), lambda t: F.xxhash64(t))
    return (lines.select("doc_id", "text_id", "line", tokens.alias("tokens")).where(F.size("tokens") > 0)
            .withColumn("leaf", F.xxhash64(F.size("tokens"), F.slice("tokens", 1, DEPTH)))
            .withColumn("body", F.xxhash64("tokens")))


def _groups(bodies: DataFrame, min_texts: int) -> DataFrame:
    """(body, texts, need, own, group): lines with enough recurring tokens, and the token that names their group.

    ``need`` is the least number of fixed tokens, at least one more than the
    leading ones. ``own`` has the line's recurring tokens with their place.
    """
    tokens = bodies.select("body", "leaf", "texts", F.size("tokens").alias("size"), F.posexplode("tokens").alias("at", "token"))
    tokens = tokens.select("body", "texts", "size", F.xxhash64("leaf", "at", "token").alias("token"))
    frequent = written(tokens.groupBy("token").agg(F.sum("texts").alias("count")).where(F.col("count") >= min_texts),
                       "frequent-tokens")
    lines = tokens.join(sent_if_small(frequent, BROADCAST_ROWS), "token").groupBy("body", "texts", "size").agg(
        F.sort_array(F.collect_list(F.struct("count", "token")), asc=False).alias("own"))
    need = F.greatest(F.ceil(FIXED * F.col("size")), F.lit(DEPTH + 1)).cast("int")
    return written(lines.withColumn("need", need).where(F.size("own") >= F.col("need")).select(
        "body", "texts", "need", "own", F.get("own", F.col("need") - 1)["token"].alias("group")), "line-groups")


def _templates(bodies: DataFrame, min_texts: int) -> DataFrame:
    """(body, template) of the lines that follow a template with variable places.

    A template's tokens are in most texts of its group. The token that names the
    group must not be rare beside all the others, since a frequent word in
    ordinary sentences with the same beginning makes no template.
    """
    lines = _groups(bodies, min_texts)
    sizes = lines.groupBy("group").agg(F.sum("texts").alias("all"))
    votes = (lines.select("group", "need", "texts", F.explode("own").alias("t")).groupBy("group", "need", "t.token", "t.count")
             .agg(F.sum("texts").alias("texts")).join(sizes, "group").where(2 * F.col("texts") >= F.col("all")))
    named = F.col("token") == F.col("group")
    found = votes.groupBy("group", "need").agg(
        F.sort_array(F.collect_list("token")).alias("fixed"), F.max(F.when(named, F.col("count"))).alias("own_count"),
        F.min(F.when(~named, F.col("count"))).alias("least"))
    found = written(found.where((F.size("fixed") >= F.col("need")) & (2 * F.col("own_count") >= F.col("least")))
                    .select("group", "fixed", F.xxhash64("fixed").alias("template")), "templates")
    return (lines.join(sent_if_small(found, BROADCAST_ROWS), "group")
            .where(F.size(F.array_intersect("own.token", "fixed")) >= F.col("need")).select("body", "template"))


def repeated_lines(documents: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """(doc_id, line): lines to drop, numbered from 0 in each document."""
    lines = written(_lines(documents), "lines")
    leaves = written(lines.select("leaf", "text_id").distinct().groupBy("leaf").agg(F.count("*").alias("texts"))
                     .where(F.col("texts") >= min_texts).select("leaf"), "leaves")
    lines = lines.join(sent_if_small(leaves, BROADCAST_ROWS), "leaf")
    bodies = (lines.groupBy("body", "leaf", "text_id").agg(F.any_value("tokens").alias("tokens"))
              .groupBy("body", "leaf").agg(F.count("*").alias("texts"), F.any_value("tokens").alias("tokens")))
    templates = written(_templates(written(bodies, "bodies"), min_texts), "line-templates")
    lines = written(lines.select("doc_id", "text_id", "line", "body")
                    .join(sent_if_small(templates, BROADCAST_ROWS), "body", "left")
                    .select("doc_id", "text_id", "line", F.coalesce("template", "body").alias("template")), "template-lines")
    texts = lines.groupBy("template", "text_id").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    recurring = written(texts.groupBy("template").agg(F.count("*").alias("texts"), F.min("first").alias("first"))
                        .where(F.col("texts") >= min_texts).select("template", "first"), "recurring-templates")
    return (lines.join(sent_if_small(recurring, BROADCAST_ROWS), "template")
            .where(F.struct("doc_id", "line") != F.col("first")).select("doc_id", "line"))


def drop_repeated_lines(documents: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """The documents with ``n_lines`` and ``n_dropped``, and a ``text`` without its repeated boilerplate lines.

    Whole copies of one text count once, so their lines are not boilerplate for
    that. No document is dropped: one may be left with an empty text. A null text
    stays null; blank lines stay where they are. Other columns pass through, but for
    those named ``n_lines`` or ``n_dropped``, which the new ones replace. Rows that
    repeat a doc_id lose the same lines.
    """
    dropped = (repeated_lines(documents.select("doc_id", "text"), min_texts)
               .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_lines")))
    text = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lines")), lambda i: F.get(lines, i)), "\n"))
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    kept = documents.join(dropped, documents["doc_id"] == dropped["_doc"], "left")
    return kept.select(*[F.when(F.col("_lines").isNull(), F.col("text")).otherwise(text).alias("text") if c == "text"
                         else documents[c] for c in documents.columns if c not in ("n_lines", "n_dropped")],
                       F.when(F.col("text").isNull(), 0).otherwise(n_lines).alias("n_lines"),
                       F.coalesce(F.size("_lines"), F.lit(0)).alias("n_dropped"))
