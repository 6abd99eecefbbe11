"""Parse numeric fields by position from long, whitespace-delimited lines.

Lines are split in Arrow batches. For lines with dozens of fields, this is more than twice as fast as
Spark's ``split`` and guarded casts, which convert every field to a Java string and back.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from magnetide.functions.text import DECIMAL_NUMBER


class Field(NamedTuple):
    """A numeric field's zero-based position in a line and the regex it must match."""

    position: int
    pattern: str = DECIMAL_NUMBER


def select_positional(
    df: DataFrame, line_col: str, layout: Mapping[str, Field], *, keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns, then each ``layout`` field parsed as a double. Supports batch and streaming.

    Fields are delimited by ASCII whitespace, and ``#`` starts a comment. A field is null if it is missing,
    does not match its pattern or overflows a double.
    """
    field_count = max(field.position for field in layout.values()) + 1

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uncommented = pc.list_element(
                pc.split_pattern(batch[line_col], "#", max_splits=1), 0
            )
            tokens = pc.ascii_split_whitespace(
                pc.ascii_ltrim_whitespace(uncommented), max_splits=field_count
            )
            parsed_columns = {
                name: _parse_numeric_field(tokens, field)
                for name, field in layout.items()
            }
            yield pa.record_batch({name: batch[name] for name in keep} | parsed_columns)

    schema = StructType(
        [
            *(df.schema[name] for name in keep),
            *(StructField(name, DoubleType()) for name in layout),
        ]
    )
    return df.select(*dict.fromkeys([*keep, line_col])).mapInArrow(
        parse_batches, schema
    )


def _parse_numeric_field(tokens: pa.ListArray, field: Field) -> pa.DoubleArray:
    offsets = tokens.offsets.to_numpy()
    indices = offsets[:-1] + field.position
    # Values repeat often, so dictionary-encode them to validate and cast each distinct string only once.
    encoded = tokens.values.take(
        pa.array(indices, mask=indices >= offsets[1:])
    ).dictionary_encode()
    is_valid = pc.match_substring_regex(encoded.dictionary, rf"\A(?:{field.pattern})\z")
    numbers = pc.if_else(is_valid, encoded.dictionary, None).cast(pa.float64())
    return pc.if_else(pc.is_finite(numbers), numbers, None).take(encoded.indices)
