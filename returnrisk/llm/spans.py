"""Finding, listing and replacing spans of text with built-in functions alone.

A span is a struct with ``kind``, ``start`` and ``end``, in code points and end exclusive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.arrays import let, prefix_scan

CONTEXT_CHARACTERS = 40


def find_matches(text: Column, pattern: str) -> Column:
    """A pattern's leftmost matches: ``value``, ``start``, ``end``, ``before`` and ``after``.

    The context stops at a neighboring match. Offsets come from the lengths of the matches and the
    gaps between them, because looking a place up in a text takes time in proportion to the text.
    """

    def described(values: Column, gaps: Column) -> Column:
        steps = F.transform(
            values, lambda value, place: F.length(gaps[place]) + F.length(value)
        )
        return F.transform(
            prefix_scan(steps, lambda earlier, later: earlier + later),
            lambda end, place: F.struct(
                values[place].alias("value"),
                (end - F.length(values[place])).alias("start"),
                end.alias("end"),
                F.right(gaps[place], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[place + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def located(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound: described(values, bound))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def running_max_ends(spans: Column) -> Column:
    """For spans ordered by start: how far those before each one reach, and how far all do."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def redact_spans(text: Column, spans: Column) -> Column:
    """The text with ``<kind>`` for each span. Spans go by start, and overlapping ones join."""

    def rebuilt(wide: Column, bound: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.decode(
                F.substring(wide, 4 * start + 1, 4 * (end - start)), "UTF-32"
            )

        def up_to_end(span: Column, place: Column) -> Column:
            lead = between(reach[place], span["start"])
            marked = F.concat(lead, F.lit("<"), span["kind"], F.lit(">"))
            return F.when(span["start"] >= reach[place], marked)

        tail = F.substring(text, F.array_max(reach) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(bound, up_to_end), ""), tail)

    def replaced(bound: Column) -> Column:
        # With four bytes for every character, a slice costs only its own length.
        inputs = F.struct(
            F.encode(text, "UTF-32").alias("wide"),
            running_max_ends(bound).alias("reach"),
        )
        changed = let(
            inputs, lambda given: rebuilt(given["wide"], bound, given["reach"])
        )
        return F.when(F.size(bound) > 0, changed).otherwise(text)

    return let(spans, replaced)


def summarize_spans(found: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Per row: a count for each base kind, a digest of the base spans, and all spans as text."""

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        each = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(each, ",")

    return found.select(
        "doc_id",
        *(
            F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(listed(of_kinds(*base_kinds)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
