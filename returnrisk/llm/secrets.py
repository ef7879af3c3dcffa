"""Secret detection using regex patterns and compressibility.

Three patterns produce the base findings. In addition, any long string shortly after a sensitive
keyword is a candidate. Its context is compressed with and without it, using Zstandard with a
dictionary of the corpus's identifiers. Names, paths and placeholders add few bytes because their
parts appear in the dictionary or nearby; a random key adds about a byte per character and is reported.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.batches import apply_in_chunks
from returnrisk.llm.corpus import sanitized_text

BASE_PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
MIN_ASSIGNED_LENGTH = 6

MIN_CANDIDATE_LENGTH = 16
MIN_BYTES_PER_CHARACTER = 0.8
# In characters: how far before a candidate to search for a sensitive keyword, and how much context
# on each side of a candidate is compressed with it.
CUE_REACH, SURROUNDINGS = 40, 400
DICTIONARY_WORDS = 4096

_SENSITIVE_WORDS = (
    "passw|passphrase|pwd|secret|token|key|credential|auth|bearer|signature|cookie"
)
_SENSITIVE = re.compile(_SENSITIVE_WORDS, re.IGNORECASE | re.ASCII)
_CANDIDATE = re.compile(
    rf"[A-Za-z0-9+/_~-]{{{MIN_CANDIDATE_LENGTH},}}(?:\.[A-Za-z0-9+/_~-]+)*=*"
)
_IDENTIFIER_PART = re.compile(r"[A-Z]?[a-z]{3,24}|[A-Z]{4,24}")
# A text that does not match this pattern has no base findings or candidates.
_PREFILTER_PATTERN = rf"(?i:{_SENSITIVE_WORDS})|AKIA|[0-9a-f]{{24}}"

# Common words in code and configuration. They are prepended to every compressed frame so that it
# has the letter frequencies of identifiers even when a candidate has little context.
_COMMON_WORDS = """
    access account address admin application authentication authorization backup bucket buffer cache
    certificate change client cluster column configuration connection content context controller
    create credentials current database default delete development directory encrypted endpoint
    environment error example expiration factory file format function generate handler header here
    identifier index insert instance internal length local location manager maximum message method
    name network number object options parameter password path placeholder primary private
    production project property provider public refresh region replace repository request resource
    response secret security server service session settings signing source storage store string
    system table timeout token update user validation value variable version with your
"""
_BASE_COMPRESSION_DICTIONARY = "_".join(_COMMON_WORDS.split())


class Finding(NamedTuple):
    """An end-exclusive span in code points, plus compressed bytes per character if ``novel``."""

    kind: str
    start: int
    end: int
    novelty: float | None = None


def scan_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] | None = None,
    min_novelty: float = MIN_BYTES_PER_CHARACTER,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for every row, including duplicates.

    Spans are sorted by start, then by kind: ``assign``, ``access``, ``hex``, ``novel``. Spans of
    different base kinds may overlap, but they never fully cover a ``novel`` span. Texts are scanned
    in full, and empty and null texts have no spans. ``identifiers`` populate the compression
    dictionary and default to the corpus's most common identifiers.
    """
    words = find_common_identifiers(docs) if identifiers is None else identifiers
    # Closer matches are cheaper to encode, so the most common words go last.
    dictionary = "_".join(
        [_BASE_COMPRESSION_DICTIONARY.upper(), *reversed(words)]
    ).encode()

    def scan_batch(texts: pa.Array) -> list[list[Finding]]:
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(
            level=13, dict_data=zstd_dict, write_content_size=False
        )
        prefiltered = _prefilter_texts(texts)
        return [
            _findings(text, compressor, min_novelty) if text else []
            for text in prefiltered
        ]

    schema = "array<struct<kind: string, start: int, end: int, novelty: double>>"
    return docs.select(
        "doc_id", apply_in_chunks(scan_batch, sanitized_text(), schema).alias("spans")
    )


def find_common_identifiers(
    docs: DataFrame, limit: int = DICTIONARY_WORDS
) -> list[str]:
    """Return the top identifier parts near candidates by document frequency, ties in sorted order.

    The candidates themselves are excluded, so a widely copied key cannot enter the dictionary.
    """

    def extract_parts(text: str) -> list[str]:
        contexts = (
            _CANDIDATE.sub(" ", _extract_context(text, match))
            for match in _candidates(text)
        )
        return list(
            {part for context in contexts for part in _IDENTIFIER_PART.findall(context)}
        )

    def extract_batch_parts(texts: pa.Array) -> list[list[str]]:
        return [extract_parts(text) if text else [] for text in _prefilter_texts(texts)]

    doc_parts = docs.select(
        apply_in_chunks(extract_batch_parts, sanitized_text(), "array<string>").alias(
            "parts"
        )
    )
    counts = doc_parts.select(F.explode("parts").alias("part")).groupBy("part").count()
    ranked = counts.filter(F.col("count") > 1).orderBy(F.desc("count"), "part")
    return [row["part"] for row in ranked.take(limit)]


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts, with ``None`` in place of those ruled out by a fast regex prefilter."""
    match_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        texts[row].as_py() if matched else None
        for row, matched in enumerate(match_mask)
    ]


def _findings(
    text: str, compressor: zstandard.ZstdCompressor, min_novelty: float
) -> list[Finding]:
    findings, covered = [], bytearray(len(text))
    for kind, pattern in BASE_PATTERNS.items():
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[2]) >= MIN_ASSIGNED_LENGTH:
                findings.append(Finding(kind, *match.span()))
                covered[match.start() : match.end()] = b"\1" * len(match[0])

    for match in _candidates(text):
        has_uncovered = covered.find(0, *match.span()) >= 0
        if (
            has_uncovered
            and (novelty := _compute_novelty(text, match, compressor)) >= min_novelty
        ):
            findings.append(Finding("novel", *match.span(), novelty))
    return sorted(findings, key=lambda finding: finding.start)


def _compute_novelty(
    text: str, candidate: re.Match, compressor: zstandard.ZstdCompressor
) -> float:
    """Return the compressed bytes added per character of the candidate.

    UPPER_SNAKE_CASE constants are lowercased so that their case does not inflate the score.
    """
    context, value = (
        f"{_BASE_COMPRESSION_DICTIONARY}\n{_extract_context(text, candidate)}\n",
        candidate[0],
    )
    value = value.lower() if re.fullmatch("[A-Z]+_[A-Z_]+", value) else value
    base_size, full_size = (
        len(compressor.compress(part.encode())) for part in (context, context + value)
    )
    return (full_size - base_size) / len(value)


def _candidates(text: str) -> Iterator[re.Match]:
    for match in _CANDIDATE.finditer(text):
        if _SENSITIVE.search(text, max(match.start() - CUE_REACH, 0), match.start()):
            yield match


def _extract_context(text: str, candidate: re.Match) -> str:
    """Return a candidate's context with all copies of it removed, so a reused key is still found."""
    context = text[
        max(candidate.start() - SURROUNDINGS, 0) : candidate.end() + SURROUNDINGS
    ]
    return re.sub(
        r"[\w+/~.-]{8,}",
        lambda match: "" if match[0] in candidate[0] else match[0],
        context,
    )
