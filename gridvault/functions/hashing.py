"""SHA-256 keys of the Data Vault.

* A hash key is the lower-case hex SHA-256 of a business key's UTF-8 bytes, taken exactly as stored
  (no trimming, case folding or normalisation).
* A link key is the SHA-256 of the hub hash keys written one after the other with no delimiter,
  followed by the role text when the link has one.
* A hash diff is the SHA-256 of the attributes written as text and joined by ``|``, with NULL
  written as ``∅`` (U+2205). Decimals keep their declared scale (``100.00``), dates are
  ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss`` and booleans ``true``/``false``.

All of them are built-in ``sha2`` expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

NULL_MARK = "∅"  # the empty-set sign written for NULL attributes in a hash diff


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text of ``c``; NULL stays NULL."""
    return F.sha2(_col(c).cast("string"), 256)


def link_key(*parts: str | Column) -> Column:
    """SHA-256 of the parts concatenated with no delimiter (hub hashes, then an optional role)."""
    return F.sha2(F.concat(*[_col(p).cast("string") for p in parts]), 256)


def hash_text(c: str | Column, data_type=None) -> Column:
    """The text a hash diff writes for one attribute (``∅`` for NULL)."""
    col = _col(c)
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL_MARK))


def hash_diff(cols: Iterable[str | Column], types: dict[str, object] | None = None) -> Column:
    """SHA-256 of the attributes in the given order, pipe-delimited, NULL written as ``∅``.

    ``types`` maps column names to their Spark types so timestamps get the fixed text format; other
    types use Spark's cast to string, which keeps a decimal's scale and writes dates as ISO text.
    """
    types = types or {}
    texts = [hash_text(c, types.get(c) if isinstance(c, str) else None) for c in cols]
    return F.sha2(F.concat_ws("|", *texts), 256)
