"""View texts compared by what they say, not by how they are laid out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A quoted part runs to its next quote, a comment to the end of its line or its closing mark; what is
# not closed runs to the text's end.
QUOTED = r"""'[^']*(?:'|\z)|"[^"]*(?:"|\z)|`[^`]*(?:`|\z)"""
SPACE = r"\s++|--[^\n]*+|/\*(?s:.*?)(?:\*/|\z)"
OTHER = r"""[^\s'"`/-]++|[/-]"""
PARTS = f"(?U){QUOTED}|{SPACE}|{OTHER}"
WORD_START, WORD_END = r"^[\p{L}\p{N}_]", r"[\p{L}\p{N}_]$"


def is_space(part: Column) -> Column:
    return part.rlike(r"(?U)^(\s|--|/\*)")


def view_parts(text: Column) -> Column:
    """A view's text cut into quoted parts, white space and comments, and the rest."""
    return F.regexp_extract_all(text, F.lit(PARTS), F.lit(0))


def merged_space(parts: Column) -> Column:
    """The parts without white space that follows white space."""
    return F.filter(parts, lambda part, at: ~(is_space(part) & F.coalesce(is_space(F.get(parts, at - 1)), F.lit(False))))


def plain_text(parts: Column) -> Column:
    """The parts put together again without layout.

    Outside quoted parts, letters are in lower case, white space between two word characters is one
    blank, and other white space is gone.
    """
    def plain(part: Column, at: Column) -> Column:
        between_words = F.get(parts, at - 1).rlike(WORD_END) & F.get(parts, at + 1).rlike(WORD_START)
        return (F.when(part.rlike("^['\"`]"), part)
                 .when(is_space(part), F.when(between_words, F.lit(" ")).otherwise(F.lit("")))
                 .otherwise(F.lower(part)))

    return F.concat_ws("", F.transform(parts, plain))


def view_change_kinds(views: DataFrame, left: str = "uat", right: str = "prod") -> DataFrame:
    """Views of both environments whose texts differ: ``layout`` if only their layout does, else ``content``.

    ``views`` has ``env``, ``table_name`` and ``view_definition``. Names compare exactly.
    """
    side = lambda env, name: views.where(F.col("env") == env).select(F.col("table_name").alias("view_name"), F.col("view_definition").alias(name))
    changed = side(left, "a").join(side(right, "b"), "view_name").where(~F.col("a").eqNullSafe(F.col("b")))
    parts = changed.select("view_name", view_parts(F.col("a")).alias("a"), view_parts(F.col("b")).alias("b"))
    parts = parts.select("view_name", merged_space(F.col("a")).alias("a"), merged_space(F.col("b")).alias("b"))
    same = plain_text(F.col("a")).eqNullSafe(plain_text(F.col("b")))
    return parts.select("view_name", F.when(same, "layout").otherwise("content").alias("kind"))
