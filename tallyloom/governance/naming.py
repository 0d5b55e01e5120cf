"""Standardize the names and order of published columns.

Names are snake_case and prefixed with their subject, as in `product_list_price`.
Dates come first, then dimensions and facts, each grouped by subject, followed by an appendix of
helper and ad hoc columns.
"""

import re
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tallyloom.functions.text import quoted

SECTIONS = ("date", "dimension", "fact", "appendix")


class StandardColumn(NamedTuple):
    section: str
    subject: str
    column_name: str
    source_column: str
    data_type: str


@dataclass(frozen=True)
class NamingConvention:
    """Column naming rules for a group of related datasets.

    `subjects` maps each subject to its columns. `synonyms` maps column names to canonical names.
    `periods` lists numeric columns that belong in the date section. Columns listed in `appendix`,
    and columns without a subject, go in the appendix section.
    """

    subjects: Mapping[str, Collection[str]]
    synonyms: Mapping[str, str] = field(default_factory=dict)
    periods: Collection[str] = ()
    appendix: Collection[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        """Rename and reorder columns according to the convention."""
        layout = self._layout(df)
        return df.select(
            *(df[quoted(c.source_column)].alias(c.column_name) for c in layout)
        )

    def dictionary(self, df: DataFrame) -> DataFrame:
        """Build the data dictionary for `apply`: column positions, sections and source names."""
        entries = [
            {"position": position, **column._asdict()}
            for position, column in enumerate(self._layout(df), start=1)
        ]
        return df.sparkSession.createDataFrame(pa.Table.from_pylist(entries))

    def _layout(self, df: DataFrame) -> list[StandardColumn]:
        columns = [self._standard(source_field) for source_field in df.schema]
        duplicates = [
            name for name, n in Counter(c.column_name for c in columns).items() if n > 1
        ]
        if duplicates:
            raise ValueError(f"several columns would be named {', '.join(duplicates)}")
        return sorted(
            columns, key=lambda c: (SECTIONS.index(c.section), c.subject, c.column_name)
        )

    def _standard(self, source_field: StructField) -> StandardColumn:
        snake_name = re.sub(r"[\W_]+", "_", source_field.name.lower()).strip("_")
        subject = next(
            (s for s, names in self.subjects.items() if snake_name in names), None
        )
        is_temporal = isinstance(
            source_field.dataType, DateType | TimestampType | TimestampNTZType
        )
        if subject is None or snake_name in self.appendix:
            section = "appendix"
        elif is_temporal or snake_name in self.periods:
            section = "date"
        else:
            section = (
                "fact"
                if isinstance(source_field.dataType, NumericType)
                else "dimension"
            )
        subject = subject or "other"
        name = self.synonyms.get(snake_name, snake_name).removeprefix(f"{subject}_")
        return StandardColumn(
            section,
            subject,
            f"{subject}_{name}",
            source_field.name,
            source_field.dataType.simpleString(),
        )
