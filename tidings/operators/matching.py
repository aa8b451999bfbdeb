"""Keyword and phrase matching of customer posts.

A match is one occurrence of a live dictionary key among the words of a post
(``tidings.functions.words``). Repeated words repeat the match; nothing is
deduplicated, because a redelivered post or a repeated word is a real
occurrence in the log.

When the dictionary fits a broadcast, words are exploded and looked up in the
same pipelined stage as the scan: posts are never shuffled and each post's text
is copied only for the words that hit. When it does not, only thin rows
``(log position, word position, word)`` are shuffled to the dictionary, the
hits are reduced to one per word position, and joined back to the posts by
their log position, so the text crosses the network once per post rather than
once per word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions import words
from tidings.operators.asof import join_intervals
from tidings.operators.joins import fits_broadcast, join_dimension

POSITION = ["log_partition", "log_offset"]


def explode_words(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` (1-based) and ``word``."""
    return df.select(*keep, F.posexplode(words(F.col(text_col))).alias("_p", "word")) \
        .select(*keep, (F.col("_p") + 1).alias("pos"), "word")


def match_keywords(posts: DataFrame, dictionary: DataFrame, text_col: str = "tweet",
                   broadcast_ok: bool | None = None, at: str | None = None) -> DataFrame:
    """Join each word occurrence of ``posts`` to ``dictionary(key, topic)``.

    ``posts`` must carry ``log_partition`` and ``log_offset`` (rows equal in
    those are copies). Output: the posts' columns plus ``pos``, ``keyword`` (the
    word) and ``topic``.

    With ``at`` (a time column of ``posts``) the dictionary is a history with
    ``valid_from``/``valid_to``/``slot`` (see ``operators.changelog.winner_intervals``)
    and each word sees the entry valid at that time.
    """
    if broadcast_ok is None:
        broadcast_ok = fits_broadcast(dictionary)
    keep = ["valid_from", "valid_to", "slot"] if at else []
    dic = dictionary.select(F.col("key").alias("_key"), F.col("topic"), *keep)
    cols = posts.columns
    if broadcast_ok or posts.isStreaming:
        # A stream keeps the text with each word: the thin form's per-position
        # reduction would become unbounded streaming state.
        w = explode_words(posts, text_col, cols).withColumnRenamed("word", "keyword")
        return _look_up(w, dic, at, broadcast_ok=broadcast_ok).drop("_key")
    carry = POSITION + ([at] if at else [])
    thin = explode_words(posts, text_col, carry).withColumnRenamed("word", "keyword")
    # A common word would go to one task, so hot words are salted.
    hits = _look_up(thin, dic, at, broadcast_ok=False, salt_cols=POSITION + ["pos"]).drop(
        "_key", *([at] if at else []))
    hits = hits.dropDuplicates(POSITION + ["pos"])
    return posts.join(hits, POSITION)


def _look_up(words_: DataFrame, dictionary: DataFrame, at: str | None, **join) -> DataFrame:
    if at:
        return join_intervals(words_, dictionary, "keyword", "_key", at, **join)
    return join_dimension(words_, dictionary, "keyword", "_key", **join)


def phrase_dictionary(dictionary: DataFrame) -> DataFrame:
    """Dictionary keys as phrases: their own words, case kept, joined by spaces, and the
    number of words; keys with no word dropped."""
    key_words = words(F.col("key"), lower=False)
    return dictionary.select("key", "topic", F.array_join(key_words, " ").alias("phrase"),
                             F.size(key_words).alias("n_words")).where("n_words > 0")


def word_windows(text: Column, lengths: list[int]) -> Column:
    """All runs of ``lengths`` consecutive words, as ``(pos, phrase)`` with ``pos`` from 1.

    The text is split once; the outer transform gives the words a name.
    """
    def runs(w: Column, n: int) -> Column:
        starts = F.when(F.size(w) >= n, F.sequence(F.lit(1), F.size(w) - n + 1)).otherwise(F.array().cast("array<int>"))
        phrase = (lambda p: F.get(w, p - 1)) if n == 1 else (lambda p: F.array_join(F.slice(w, p, F.lit(n)), " "))
        return F.transform(starts, lambda p: F.struct(p.alias("pos"), phrase(p).alias("phrase")))

    return F.transform(F.array(words(text)), lambda w: F.concat(*[runs(w, n) for n in lengths]))[0]


def match_phrase_keys(posts: DataFrame, dictionary: DataFrame, text_col: str = "tweet",
                      broadcast_ok: bool | None = None) -> DataFrame:
    """Match keys of one or more words as consecutive words of the post.

    One row per (start position, key) where the key's words equal the post's
    words from that position on; overlapping and nested keys all match.
    ``keyword`` is the key as stored. Each post is split once, into runs of as many
    words as the dictionary's phrases have, and every run is looked up whole. With a
    dictionary too large to broadcast only thin rows are shuffled, as in
    ``match_keywords``.
    """
    phrases = phrase_dictionary(dictionary).select(F.col("key").alias("keyword"), "topic", "n_words",
                                                   F.col("phrase").alias("_phrase"))
    lengths = sorted(phrases.agg(F.collect_set("n_words")).first()[0]) or [1]
    phrases = phrases.drop("n_words")
    if broadcast_ok is None:
        broadcast_ok = fits_broadcast(phrases)
    thin = not (broadcast_ok or posts.isStreaming)
    cols = POSITION if thin else posts.columns
    runs = posts.select(*cols, F.explode(word_windows(F.col(text_col), lengths)).alias("_run")) \
        .select(*cols, F.col("_run.pos").alias("pos"), F.col("_run.phrase").alias("_words"))
    hits = join_dimension(runs, phrases, "_words", "_phrase", broadcast_ok=broadcast_ok,
                          salt_cols=POSITION + ["pos"]).drop("_words", "_phrase")
    return posts.join(hits.dropDuplicates(POSITION + ["pos", "keyword"]), POSITION) if thin else hits
