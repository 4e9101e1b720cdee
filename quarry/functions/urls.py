"""Query parameters of requested URLs."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

_ESCAPE = re.compile(rb"%([0-9A-Fa-f]{2})")


def decoded(text: str) -> str:
    """URL-decoded text: '+' is a space and '%' with two hexadecimal digits the
    byte they name. Other '%' stay; text whose bytes aren't UTF-8 is left as it is."""
    if "%" not in text:
        return text.replace("+", " ")
    raw = _ESCAPE.sub(lambda m: bytes([int(m[1], 16)]), text.replace("+", " ").encode())
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return text


def parameters(query: str) -> set[tuple[str, str]]:
    """Different (name, value) pairs of a URL's query. Empty pieces are
    ignored; a piece without '=' has the value ''."""
    pieces = (piece.partition("=") for piece in query.split("&") if piece)
    return {(decoded(name), decoded(value)) for name, _, value in pieces}


@udtf(returnType="name STRING, value STRING", useArrow=True)
class UrlParameters:
    """Table function: one row per different parameter of a query."""

    def eval(self, query: str) -> Iterator[tuple[str, str]]:
        yield from parameters(query or "")


def register_url_parameters(spark: SparkSession, name: str = "url_parameters") -> str:
    """Make the table function callable from SQL: ``SELECT ... FROM t, LATERAL url_parameters(query)``."""
    spark.udtf.register(name, UrlParameters)
    return name
