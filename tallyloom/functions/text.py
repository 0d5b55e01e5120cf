"""Parse and normalize strings from the source systems."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values treated as true in string-typed flags.
TRUE_SPELLINGS = ("true", "t", "yes", "y", "1")


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats dots and spaces as part of the name."""
    return "`" + name.replace("`", "``") + "`"


def is_true(flag: Column | str) -> Column:
    """Parse a string flag as a boolean, ignoring case and surrounding spaces. Null is false."""
    return F.coalesce(F.lower(F.trim(flag)).isin(*TRUE_SPELLINGS), F.lit(False))


def normalize_join_key(text: Column | str) -> Column:
    """Trim and lowercase a string for joins across systems. Blank strings become null."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def remove_substring(text: Column | str, substring: str) -> Column:
    """Remove every occurrence of `substring`, such as the prefix of a picklist ID."""
    return F.replace(text, F.lit(substring), F.lit(""))


def extract_path_level(path: Column | str, separator: str, level: int) -> Column:
    """Return the path segment at `level` (1-based), or null if it is missing or empty.

    `split_part` is equivalent, but compiles a regular expression for every row.
    """
    remainder = path
    for _ in range(level - 1):
        position = F.instr(remainder, separator)
        remainder = F.when(position > 0, F.substr(remainder, position + len(separator)))
    return F.nullif(F.substring_index(remainder, separator, 1), F.lit(""))
