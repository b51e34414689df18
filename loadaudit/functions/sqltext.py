"""The legacy byte-width functions for authors of SQL text."""

from __future__ import annotations

from pyspark.sql import SparkSession

BYTE_LENGTH = r"""
CREATE OR REPLACE TEMPORARY FUNCTION byte_length_euckr(text STRING) RETURNS INT
RETURN CASE WHEN length(text) > 0 THEN length(text) + regexp_count(text, r'[^\x00-\x7F]') END
"""

# A NUL after every wide character makes positions in x byte positions.  A cut
# that starts at such a NUL skips it, and one that ends before it drops the character.
BYTE_SLICE = r"""
CREATE OR REPLACE TEMPORARY FUNCTION substrb_euckr(text STRING, position INT, bytes INT DEFAULT NULL) RETURNS STRING
RETURN CASE WHEN position IS NOT NULL THEN
  transform(transform(transform(
    array(regexp_replace(text, r'([^\x00-\x7F])', concat('$1', chr(0)))),
    x -> struct(x, CASE WHEN position = 0 THEN 1 WHEN position < 0 THEN greatest(length(x) + position + 1, 1)
                        ELSE position END AS start)),
    s -> struct(s.x, s.start, int(s.start > 1 AND substring(s.x, s.start - 1, 1) RLIKE r'[^\x00-\x7F]') AS skip)),
    s -> regexp_replace(regexp_replace(
           substring(s.x, s.start + s.skip, greatest(coalesce(bytes, length(s.x)) - s.skip, 0)),
           r'[^\x00-\x7F]\z', ''), r'([^\x00-\x7F])\x00', '$1'))[0]
END
"""


def register_width_functions(spark: SparkSession) -> None:
    """Let the session's SQL call ``byte_length_euckr(text)`` and ``substrb_euckr(text, position, bytes)``.

    They give what ``byte_width`` and ``byte_slice`` give, from Spark's own expressions.
    """
    spark.sql(BYTE_LENGTH)
    spark.sql(BYTE_SLICE)
