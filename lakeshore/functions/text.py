"""Commit-message text: JSON parsing, tokenizing and word cleaning.

Cleaning rules of the word table: messages are split on the single space
character only (tabs and newlines stay inside a piece); each piece is
lower-cased, every ASCII punctuation mark and every digit 0-9 is deleted,
leading and trailing Unicode whitespace (including the separators 0x1C-0x1F)
is stripped, and empty pieces are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMMIT_MESSAGES = "array<struct<message:string>>"

# The 32 ASCII punctuation marks and the ten digits.
PUNCT_AND_DIGITS = r"[\p{Punct}0-9]"
# Unicode whitespace plus the information separators 0x1C-0x1F, at either end.
# Possessive, and no start inside a run, so that long runs take linear time.
EDGE_WHITESPACE = r"(?U)^[\s\x1c-\x1f]++|(?<![\s\x1c-\x1f])[\s\x1c-\x1f]++$"
# Runs of Unicode whitespace, for plain tokenizing.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def commits_count(commits_json: Column | str) -> Column:
    """Number of elements of a JSON array; NULL text gives NULL."""
    c = F.col(commits_json) if isinstance(commits_json, str) else commits_json
    return F.json_array_length(c)


def commit_messages(commits_json: Column | str) -> Column:
    """array<string> of the ``message`` of each commit in a JSON array."""
    c = F.col(commits_json) if isinstance(commits_json, str) else commits_json
    return F.from_json(c, COMMIT_MESSAGES).getField("message")


def clean_word(piece: Column) -> Column:
    """Lower-case, delete punctuation and digits, strip edge whitespace."""
    lowered = F.lower(piece)
    deleted = F.regexp_replace(lowered, PUNCT_AND_DIGITS, "")
    return F.regexp_replace(deleted, EDGE_WHITESPACE, "")


def cleaned_words(commits_json: Column | str) -> Column:
    """array<string> of the cleaned words of all messages, in order, repeats kept.

    Per-row higher-order functions; use :func:`commit_word_rows` when the words
    are wanted as rows, which keeps the cleaning in generated code.
    """
    messages = commit_messages(commits_json)
    pieces = F.flatten(F.transform(
        F.coalesce(messages, F.array().cast("array<string>")),
        lambda m: F.coalesce(F.split(m, " "), F.array().cast("array<string>"))))
    return F.filter(F.transform(pieces, clean_word), lambda w: w != F.lit(""))


def cleaned_word_count(commits_json: Column | str) -> Column:
    """Number of cleaned words in a push (0 when there are none)."""
    return F.coalesce(F.size(cleaned_words(commits_json)), F.lit(0))


def commit_word_rows(events: DataFrame, key: str = "id",
                     commits: str = "payload_commits") -> DataFrame:
    """One row per cleaned word occurrence: (github_event_foreign_key, word).

    Explodes commits and pieces first and cleans afterwards, so the cleaning
    runs as plain column expressions on narrow rows.
    """
    messages = events.select(
        F.col(key).alias("github_event_foreign_key"),
        F.explode(commit_messages(commits)).alias("message"))
    pieces = messages.select(
        "github_event_foreign_key", F.explode(F.split("message", " ")).alias("piece"))
    # An array of one, so that each piece is cleaned once and not again by the filter.
    word = F.filter(F.array(clean_word(F.col("piece"))), lambda w: w != "")
    return pieces.select("github_event_foreign_key", F.explode(word).alias("word"))


def raw_token_rows(events: DataFrame, commits: str = "payload_commits") -> DataFrame:
    """One row per whitespace-separated token of every commit message, uncleaned."""
    messages = events.select(F.explode(commit_messages(commits)).alias("message"))
    tokens = messages.select(F.explode(F.split("message", WHITESPACE_RUN)).alias("word"))
    return tokens.where(F.col("word") != "")
