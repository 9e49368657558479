"""Parse version numbers from the folder names under a model's export path."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A version consists solely of 1 to 18 ASCII digits; 18 digits always fit in a bigint.
VERSION_PATTERN = "[0-9]{1,18}"


def parse_version(name: Column) -> Column:
    """Parse a name as a version number; return null if it is not a valid version."""
    return F.when(name.rlike(rf"\A{VERSION_PATTERN}\z"), name.try_cast("bigint"))


def parse_folder_versions(folder_names: Column | str) -> Column:
    """Return the distinct valid versions in descending order, or an empty array for null input."""
    versions = F.array_distinct(
        F.array_compact(F.transform(folder_names, parse_version))
    )
    return F.coalesce(
        F.sort_array(versions, asc=False), F.array().cast("array<bigint>")
    )


def increment_version(version: Column) -> Column:
    """Return the next version number, or 1 if ``version`` is null."""
    return F.coalesce(version.cast("bigint"), F.lit(0)) + 1
