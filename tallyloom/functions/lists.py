"""Select elements from array columns without an explode or a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_max_element(records: Column | str, *fields: str) -> Column:
    """Return the maximum non-null struct in an array, ordered by `fields`.

    Null fields sort lowest and ties go to the first element. Returns null if there are no structs.
    """

    def sort_key(record: Column) -> Column:
        return F.struct(
            record.isNotNull().alias("present"),
            *(record[field].alias(field) for field in fields)
        )

    def keep_max(acc: Column, record: Column) -> Column:
        return F.when(sort_key(record) > sort_key(acc), record).otherwise(acc)

    return F.aggregate(records, F.get(records, 0), keep_max)


def find_first_match(records: Column, field: str, value: Column) -> Column:
    """Return the first struct whose `field` equals `value`, or null if none matches."""
    return F.get(records, F.array_position(records[field], value).cast("int") - 1)
