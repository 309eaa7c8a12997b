"""The text feature of a PR and its word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, Unicode numbers and '_' with at
# least two characters. Combining marks, punctuation, symbols and spaces end a
# run. This is the code-point class behind Python's (?u)\b\w\w+\b word rule,
# written so that Java's regex engine reads it the same way.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def text_feature(title: str = "title", body: str = "body", labels: str = "labels",
                 association: str = "author_association") -> Column:
    """Title, body, label names and association joined by single spaces.

    Missing parts count as empty, so the result is never null.
    """
    return F.concat_ws(
        " ",
        F.coalesce(F.col(title), F.lit("")),
        F.coalesce(F.col(body), F.lit("")),
        F.coalesce(F.array_join(F.col(labels), " "), F.lit("")),
        F.coalesce(F.col(association), F.lit("")),
    )


def tokenize(text: Column) -> Column:
    """Lower-case by full Unicode case mapping and extract the word tokens in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def text_tokens() -> Column:
    """Tokens of a stored PR's text feature (an empty list when there are none)."""
    return tokenize(text_feature())
