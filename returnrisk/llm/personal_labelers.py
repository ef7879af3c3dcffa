"""What may be personal data, and the labelers that vote on it.

A labeler gives 1 for personal, -1 for not personal and 0 for no opinion. Patterns are Java's. Their
possessive quantifiers and look-behinds change no match; they keep the time linear and the stack
flat on very long runs of letters or digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers. Callers with more complete lists can pass their own detectors.
GIVEN_NAMES = (
    "Ahmed|Alice|Amit|Ana|Andreas|Anna|Antonio|Carlos|Carmen|Claire|Daniel|David|Elena|Elizabeth|"
    "Emily|Emma|Fatima|François|Hans|Isabel|James|Jane|Jean|Jennifer|John|José|Juan|Julia|Klaus|"
    "Laura|Linda|Luis|Maria|Marie|Mary|Michael|Mohammed|Monika|Olga|Paul|Peter|Pierre|Priya|Rahul|"
    "Richard|Robert|Sarah|Sophie|Stefan|Susan|Thomas|Wei|William"
)
STREET_WORDS = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Way"
)
EMAIL_TLDS = "com|de|edu|es|fr|gov|in|io|net|org|uk"
CARD_ISSUERS = "2[2-7]|3[04-8]|4|5[1-5]|6011|62|65"
IMPERSONAL_WORDS = (
    "admin|airport|bank|college|company|corporation|foundation|hospital|inc|info|institute|license|"
    "ltd|museum|no-?reply|postmaster|sales|school|support|university|webmaster"
)
PRIVATE_NETWORKS = r"0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168|255"
# Preceding words that indicate a number or name refers to an object rather than a person.
NEGATIVE_CUES = (
    "build|chapter|invoice|isbn|model|order|part|release|section|serial|sku|version"
)

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALIZED = r"\p{Lu}\p{Ll}++"
_TITLES = "Dear|Dr|Frau|Herr|Hi|Mme|Mr|Mrs|Ms|Prof|Sr|Sra"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|telephone|text"
_EMAIL_CUES = "contact|e-?mail|from|mail|reach|write"


class SpanDetector(NamedTuple):
    """A pattern for candidate spans, with the settings used by the labeling functions.

    A match that satisfies ``is_base`` is always reported as ``base_kind``. Any other candidate
    matching ``worth_a_vote`` is reported as ``kind`` if the classifier accepts it. Texts that do
    not match the ``needs`` prefilter are skipped.
    """

    kind: str
    pattern: str
    needs: str
    cues: str
    typical: str | None = None
    gazetteer: str | None = None
    worth_a_vote: str = ""
    base_kind: str | None = None
    is_base: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        term = digit.cast("int") * (index % 2 + 1)
        return F.when(term > 9, term - 9).otherwise(term)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), passes_luhn
    ).otherwise(False)


DEFAULT_DETECTORS = (
    SpanDetector(
        kind="email",
        pattern=rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues=_EMAIL_CUES,
        typical=r"^[A-Za-z].{0,63}@.*\.[A-Za-z]{2,}$",
        gazetteer=rf"(?i)\.(?:{EMAIL_TLDS})$",
        base_kind="email",
        is_base=lambda value: F.lit(True),
    ),
    SpanDetector(
        kind="malformed_ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs="[0-9]",
        cues="address|client|from|host|ip|login|visitor",
        typical=r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
        worth_a_vote="^.{7,15}$",
        base_kind="ip",
        is_base=lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
    ),
    SpanDetector(
        kind="account",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        needs="[0-9]",
        cues="account|amex|card|carte|credit|debit|karte|konto|mastercard|tarjeta|visa",
        typical=r"^[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        gazetteer=f"^(?:{CARD_ISSUERS})",
        worth_a_vote=r"^(?:[0-9][\x20-]?){12,19}$",
        base_kind="card",
        is_base=_is_card_number,
    ),
    SpanDetector(
        kind="short_phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="[0-9]",
        cues=_PHONE_CUES,
        typical=r"^\+[1-9][0-9]{0,2}[\x20(-]",
        worth_a_vote=r"^(?:[^0-9]*+[0-9]){7,8}$",
        base_kind="phone",
        is_base=lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    SpanDetector(
        kind="local_phone",
        pattern=(
            r"[(0-9](?<![0-9+].)[0-9]{2,4}\)?[\x20./-]"
            r"[0-9]{3,4}[\x20.-][0-9]{3,4}(?![\x20.-]?[0-9])"
        ),
        needs="[0-9]",
        cues=_PHONE_CUES,
        typical=r"^(?:\([0-9]{3}\)\x20|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$",
    ),
    SpanDetector(
        kind="national_id",
        pattern=r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        needs="[0-9]",
        cues="id|identity|security|social|ssn|tax",
        typical="^(?!000|666|9)...-(?!00)..-(?!0000)",
    ),
    SpanDetector(
        kind="spelled_email",
        pattern=(
            rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[(\[]at[)\]] ?"
            r"[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++"
        ),
        needs=r"[(\[]at[)\]]",
        cues=_EMAIL_CUES,
        typical=r"[(\[]dot[)\]]",
        gazetteer=rf"(?i)\b(?:{EMAIL_TLDS})$",
    ),
    SpanDetector(
        kind="address",
        pattern=rf"[1-9](?<![\w.,-].)[0-9]{{0,4}}(?: {_CAPITALIZED}){{2,4}}",
        needs="[0-9]",
        cues="address|deliver|home|lives?|resides?|ship",
        gazetteer=rf" (?:{STREET_WORDS})\b",
    ),
    SpanDetector(
        kind="name",
        pattern=(
            rf"{_CAPITALIZED} (?:\p{{Lu}}\. )?{_CAPITALIZED}(?:-{_CAPITALIZED})?+"
            r"(?! \p{Lu}\p{Ll})"
        ),
        needs="",
        cues=f"{_TITLES}|customer|name|patient|regards|signed|sincerely",
        typical=r" \p{Lu}\. ",
        gazetteer=f"^(?:{GIVEN_NAMES}) ",
    ),
)


def _vote_if(vote: int, condition: Column) -> Column:
    return F.when(condition, vote).otherwise(0)


def _vote_typical_format(finder: SpanDetector, match: Column) -> Column:
    return (
        _vote_if(1, match["value"].rlike(finder.typical))
        if finder.typical
        else F.lit(0)
    )


def _vote_valid_format(finder: SpanDetector, match: Column) -> Column:
    return (
        F.when(finder.is_base(match["value"]), 1).otherwise(-1)
        if finder.is_base
        else F.lit(0)
    )


def _vote_placeholder(_: SpanDetector, match: Column) -> Column:
    repetition_pattern = r"^\W*+([0-9])(?:\W|\1)*+$|^(\S++) \2$"
    return _vote_if(
        -1, match["value"].rlike(rf"{repetition_pattern}|^\W?123\W*+45\W?6\W?789")
    )


def _vote_gazetteer(finder: SpanDetector, match: Column) -> Column:
    if not finder.gazetteer:
        return F.lit(0)
    return F.when(match["value"].rlike(finder.gazetteer), 1).otherwise(-1)


def _vote_impersonal(_: SpanDetector, match: Column) -> Column:
    pattern = rf"(?i)\b(?:{IMPERSONAL_WORDS})\b(?![\w-]*+\.)|^(?:{PRIVATE_NETWORKS})\."
    return _vote_if(-1, match["value"].rlike(pattern))


def _vote_context_cue(finder: SpanDetector, match: Column) -> Column:
    return _vote_if(
        1, match["before"].rlike(rf"(?iU)\b(?:{finder.cues})\b(?:\W++\w++){{0,2}}\W*+$")
    )


def _vote_negative_cue(_: SpanDetector, match: Column) -> Column:
    return _vote_if(
        -1, match["before"].rlike(rf"(?iU)\b(?:{NEGATIVE_CUES})(?: no| number)?\W*+$")
    )


def _vote_inside_token(_: SpanDetector, match: Column) -> Column:
    return _vote_if(
        -1, match["before"].rlike(r"(?U)\w\z") | match["after"].rlike(r"(?U)^\w")
    )


class Labeler(NamedTuple):
    """A labeling function and the prior estimate of its accuracy."""

    name: str
    vote: Callable[[SpanDetector, Column], Column]
    prior_accuracy: float


LABELERS = (
    Labeler("regex_typical", _vote_typical_format, 0.75),
    Labeler("regex_valid", _vote_valid_format, 0.85),
    Labeler("regex_placeholder", _vote_placeholder, 0.99),
    Labeler("gazetteer_listed", _vote_gazetteer, 0.7),
    Labeler("gazetteer_impersonal", _vote_impersonal, 0.85),
    Labeler("context_cue", _vote_context_cue, 0.9),
    Labeler("context_counter_cue", _vote_negative_cue, 0.9),
    Labeler("context_inside_token", _vote_inside_token, 0.9),
)

# Context features that no labeling function votes on. The classifier learns their weights.
SPAN_FEATURE_PATTERNS = (
    ("before", r"[:=]\s*+$"),
    ("before", r"(?:^|[\n.!?])\s*+$"),
    ("before", r"""["'(<\[]$"""),
    ("after", r"^(?:[,.;\n]|$)"),
)
