"""Repeatable assignment of ids to shares."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelkeel.functions.numeric import as_column


def percent_bucket(key: Column | str) -> Column:
    """A number from 0 to 99: the first eight hex digits of the MD5 of the key's text, modulo 100.

    Unlike a random draw it survives retries and repartitioning, and any other tool can repeat it.
    """
    leading_digits = F.substring(F.md5(as_column(key).cast("string")), 1, 8)
    return F.conv(leading_digits, 16, 10).cast("bigint") % 100
