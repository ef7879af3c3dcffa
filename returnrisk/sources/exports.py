"""Parse CSV exports whose headers, column order and line endings vary between files.

Spark's CSV reader applies one header to all files by position, so it cannot load these. Instead,
each file is a row of ``file_id, file_name, feed, listed_at, content`` that built-in expressions
split into records, in parallel and without a shuffle. A large file is chunked into several such
rows, each of which starts with the header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.text import strip

# Record types emitted by the parser in the ``kind`` column.
HEADER = "header"
LOADED = "loaded"
REJECTED = "rejected"

# Strings that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "null", "NULL", "None", "NaN", "nan")

# A field is quoted only if it starts with a quote. Possessive quantifiers keep matching linear and
# avoid stack overflows on long values.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f'(?:"{_QUOTED_TEXT}")?+{_PLAIN_TEXT}'
# Zero or more complete fields, followed by one with an unclosed quote.
_UNCLOSED_QUOTE_FIELDS = (
    rf'(?:(?:"{_QUOTED_TEXT}"|(?!")){_PLAIN_TEXT},)*+"{_QUOTED_TEXT}\z'
)
# A record cannot start at a leading byte-order mark or on an empty line.
_RECORD = rf"(?!\A\uFEFF|\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def clean_header(name: Column) -> Column:
    """Trim and lowercase a column name and replace spaces with ``_``, preserving punctuation."""
    return F.translate(F.lower(strip(name)), " ", "_")


def extract_header(content: Column) -> Column:
    """Return a file's raw header, or null if the file has no records."""
    return F.regexp_substr(content, F.lit(_RECORD))


def closes_quotes(line: Column) -> Column:
    """Check whether a line closes a quoted value continued from the previous line."""
    return line.rlike(f'^{_QUOTED_TEXT}"')


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Check whether a line ends inside a quoted value, given whether it starts inside one."""
    if starts_inside:
        return line.rlike(
            rf'^{_QUOTED_TEXT}(?:\z|"{_PLAIN_TEXT},{_UNCLOSED_QUOTE_FIELDS})'
        )
    return line.rlike(f"^{_UNCLOSED_QUOTE_FIELDS}")


def parse_exports(files: DataFrame) -> DataFrame:
    """Split each file's ``content`` into records, keeping the file's other columns.

    Every file yields a row whose ``kind`` is header, even if it is empty or has not ``arrived``.
    Each data record is either loaded, with ``values`` aligned to the cleaned ``header``, or
    rejected with its raw ``text`` if it has more fields than the header.
    """
    metadata_cols = [name for name in files.columns if name != "content"]
    content = F.col("content")
    with_header = files.select(
        *metadata_cols,
        content,
        content.isNotNull().alias("arrived"),
        F.transform(_split_fields(extract_header(content)), clean_header).alias(
            "header"
        ),
    )
    exploded = F.posexplode_outer(F.regexp_extract_all(content, F.lit(_RECORD), 0))
    raw = with_header.select(
        *metadata_cols, "arrived", "header", exploded.alias("record", "text")
    )
    records = raw.withColumn("values", _split_fields(F.col("text")))

    is_data = F.col("record") > 0
    too_wide = F.size("values") > F.size("header")
    return records.withColumns(
        {
            "kind": F.when(
                is_data, F.when(too_wide, REJECTED).otherwise(LOADED)
            ).otherwise(HEADER),
            "text": F.when(is_data & too_wide, F.col("text")),
        }
    )


def replace_null_tokens(value: Column) -> Column:
    """Replace values listed in ``NULL_TOKENS`` with null."""
    return F.when(~value.isin(*NULL_TOKENS), value)


def _split_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
