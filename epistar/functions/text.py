"""Text expressions: state codes and URL hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epistar.functions.dates import strip_edges


def normalise_state(c: str | Column) -> Column:
    """State code trimmed and upper-cased, so ``' sp'`` and ``SP`` agree."""
    return F.upper(strip_edges(c))


def url_host(c: str | Column) -> Column:
    """Host of a URL: the text after the first ``://`` up to ``/ ? # :``, lower-cased.

    NULL when the URL is NULL or has no ``://``.
    """
    url = F.col(c) if isinstance(c, str) else c
    return F.when(
        F.instr(url, "://") > 0,
        F.lower(F.regexp_extract(url, r"^.*?://([^/?#:]*)", 1)),
    )


def nfc(c: str | Column) -> Column:
    """Text in Unicode NFC (composed) form.

    Spark has no normalisation function, so this calls ICU's composer, which
    Spark ships, through ``reflect``: it stays in the JVM with no Python worker.
    """
    value = F.col(c) if isinstance(c, str) else c
    return F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), value, F.lit(False))


def nfc_lower(c: str | Column) -> Column:
    """NFC form, lower-cased, so composition and case never matter."""
    return F.lower(nfc(c))
