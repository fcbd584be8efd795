"""PII patterns and the labelers (labeling functions) that vote on each candidate match.

A labeler votes positive, votes negative or abstains. The *regex* labeler validates the format and
any checksum. The *gazetteer* and *stop list* labelers look up parts of the match in lists of PII
and non-PII values. Two labelers use context: *cue* checks the preceding words, and *boundary*
checks for adjacent word characters.

Patterns use possessive quantifiers and lookbehinds wherever that does not change the matches.
Without them, a long run of letters or digits takes quadratic time or overflows the JVM stack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from takerate.llm.columns import let

CONTEXT_CHARS = 40
# Each labeler's assumed accuracy before fitting.
PRIOR_ACCURACY = {
    "regex": 0.9,
    "gazetteer": 0.7,
    "stop_list": 0.9,
    "cue": 0.85,
    "boundary": 0.8,
}
SURFACE_FEATURES = ("is_long", "has_separators", "after_colon", "ends_phrase")

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = (
    "James|John|Robert|Michael|William|David|Richard|Joseph|Thomas|Charles|Daniel|Matthew|Paul"
    "|Peter|George|Mary|Patricia|Jennifer|Linda|Elizabeth|Barbara|Susan|Jessica|Sarah|Karen|Emma"
    "|Olivia|Alice|Jane|Anna|Laura|Hans|Klaus|Jürgen|Stefan|Wolfgang|Andreas|Ursula|Monika|Petra"
    "|Sabine|Jean|Pierre|Michel|Philippe|Nicolas|François|Marie|Nathalie|Isabelle|Sophie|Camille"
    "|José|Juan|Antonio|Manuel|Carlos|Javier|Miguel|María|Maria|Carmen|Isabel|Lucía"
)
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Madame|Monsieur|Señor|Señora"
# Words that mark a capitalised phrase as a location, an organisation or a generic addressee.
NON_PERSON_WORDS = (
    "Street|Road|Avenue|Square|Park|River|Island|Bay|Airport|University|College|School|Hospital"
    "|Museum|Foundation|Company|Inc|Ltd|Award|Prize|Customer|Team|Sir|Madam|User|Reader"
)
STREET_TYPES = (
    "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Ln|Drive|Court|Way|Place"
)
MAIL_PROVIDERS = (
    "gmail|googlemail|yahoo|hotmail|outlook|icloud|aol|proton|protonmail|gmx|yandex"
)
SHARED_MAILBOXES = (
    "info|support|sales|admin|contact|noreply|no-reply|webmaster|postmaster"
)
# Words that precede a non-personal identifier, such as an order or version number.
NON_PII_CUES = (
    "order|invoice|serial|sku|isbn|version|build|release|tracking|part|model|section"
)
PHONE_CUES = (
    "phone|telephone|tel|call|mobile|cell|fax|whatsapp|telefon|téléphone|teléfono"
)


@dataclass(frozen=True)
class PiiPattern:
    """Detection spec for one kind of PII. ``known``, ``excluded`` and ``cues`` are regexes.

    ``trigger`` is a prefilter: texts that do not match it are skipped. If ``is_certain`` is set,
    well-formed candidates are reported regardless of the classifier score.
    """

    kind: str
    pattern: str
    trigger: str | None
    cues: str
    is_well_formed: Callable[[Column], Column] | None = None
    known: str | None = None
    excluded: str | None = None
    min_length: int = 1
    is_certain: bool = False


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _is_card_number(span: Column) -> Column:
    def to_luhn_value(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    def passes_luhn(digits: Column) -> Column:
        values = F.transform(F.split(F.reverse(digits), ""), to_luhn_value)
        total = F.aggregate(values, F.lit(0), lambda acc, value: acc + value)
        return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(span), passes_luhn)


def _is_ip_address(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_iban(span: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rearranged = F.regexp_replace(F.replace(span, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rearranged, ""), F.lit(0), update_mod97) == 1


PII_PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        cues="e-?mail|mail|mailto|contact|write|reach|from|cc",
        is_well_formed=lambda span: F.lit(True),
        known=rf"(?i)@({MAIL_PROVIDERS})\.|^({GIVEN_NAMES})[._@]",
        excluded=rf"(?i)^({SHARED_MAILBOXES})@",
        is_certain=True,
    ),
    PiiPattern(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        trigger="[0-9]",
        cues="ip|ipv4|host|client|logged|login",
        is_well_formed=_is_ip_address,
        excluded=r"^(0|10|127|255|192\.168)\.",
        is_certain=True,
    ),
    PiiPattern(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        trigger="[0-9]",
        cues="card|visa|mastercard|amex|credit|debit|kreditkarte|carte|tarjeta",
        is_well_formed=_is_card_number,
        # Issuer prefixes of the major card networks, and leading digits that none of them uses.
        known=r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
        excluded=r"^[01789]",
        min_length=12,
        is_certain=True,
    ),
    PiiPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger="[0-9]",
        cues=PHONE_CUES,
        is_well_formed=lambda span: F.length(_extract_digits(span)).between(9, 15),
        # Country calling codes.
        known=r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
        is_certain=True,
    ),
    PiiPattern(
        "local_phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        trigger="[0-9]",
        cues=PHONE_CUES,
        is_well_formed=lambda span: _extract_digits(span).rlike("^[2-9]..[2-9]"),
        # Toll-free area codes belong to businesses.
        excluded=r"^\(?8(00|33|44|55|66|77|88)",
    ),
    PiiPattern(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        trigger="[0-9]",
        cues="ssn|social security|taxpayer|national id",
        is_well_formed=lambda span: ~span.rlike("^(000|666|9)|-00-|-0000"),
    ),
    PiiPattern(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        trigger="[0-9]",
        cues="iban|account|bank|konto|compte|cuenta",
        is_well_formed=_is_iban,
        known="^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
        min_length=15,
    ),
    PiiPattern(
        "birth_date",
        r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        trigger="[0-9]",
        cues="born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
    PiiPattern(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} (?:{STREET_TYPES})(?!\p{{L}})",
        trigger="[0-9]",
        cues="address|lives?|living|resides?|home|ship|deliver",
        known=r" (Street|Avenue|Road|Boulevard|Lane|Drive)$",
    ),
    PiiPattern(
        "person",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?<=\b(?:{TITLES})\.? )\p{{Lu}}\p{{Ll}}++"
        rf"|(?:{GIVEN_NAMES}|(?<=name is |[Nn]ame: |Dear )\p{{Lu}}\p{{Ll}}++)(?= \p{{Lu}}\p{{Ll}}))"
        r"(?: \p{Lu}\p{Ll}++){0,2}",
        trigger=None,
        cues=f"{TITLES}|name|dear|contact|signed|patient|regards|sincerely",
        known=rf"^({GIVEN_NAMES}) ",
        excluded=rf"\b({NON_PERSON_WORDS})$",
    ),
)


def select_by_pattern(
    pattern_idx: Column, build_expr: Callable[[PiiPattern], Column | None]
) -> Column:
    """Return ``build_expr`` applied to ``PII_PATTERNS[pattern_idx]``, or null if it gives None."""
    case_expr = F
    for i, spec in enumerate(PII_PATTERNS):
        if (value := build_expr(spec)) is not None:
            case_expr = case_expr.when(pattern_idx == i, value)
    return case_expr


def evidence(
    pattern_idx: Column, span: Column, left_context: Column, right_context: Column
) -> Column:
    """Build a candidate's bitmask: a positive and a negative bit per labeler, then feature bits."""

    def matches(pattern: str | None) -> Column | None:
        return span.rlike(pattern) if pattern else None

    def is_well_formed(spec: PiiPattern) -> Column | None:
        return spec.is_well_formed(span) if spec.is_well_formed else None

    def is_preceded_by(cues: str) -> Column:
        return left_context.rlike(rf"(?iU)\b(?:{cues})\b\W*+(?:\p{{L}}++\W*+){{0,2}}$")

    def encode_vote(is_positive: Column, is_negative: Column) -> Column:
        return F.when(is_negative, 2).when(is_positive, 1).otherwise(0)

    votes = {
        "regex": let(
            select_by_pattern(pattern_idx, is_well_formed),
            lambda is_valid: encode_vote(is_valid, ~is_valid),
        ),
        "gazetteer": encode_vote(
            select_by_pattern(pattern_idx, lambda spec: matches(spec.known)),
            F.lit(False),
        ),
        "stop_list": encode_vote(
            F.lit(False),
            select_by_pattern(pattern_idx, lambda spec: matches(spec.excluded)),
        ),
        "cue": encode_vote(
            select_by_pattern(pattern_idx, lambda spec: is_preceded_by(spec.cues)),
            is_preceded_by(NON_PII_CUES),
        ),
        "boundary": encode_vote(
            F.lit(False),
            left_context.rlike(r"(?U)\w\z") | right_context.rlike(r"(?U)^\w"),
        ),
    }
    features = {
        "is_long": F.length(span) > 15,
        "has_separators": span.rlike("[ -]"),
        "after_colon": left_context.rlike(r": *\z"),
        "ends_phrase": right_context.rlike(r"^([.,;\n]|\z)"),
    }
    bits = [votes[name] * 4**i for i, name in enumerate(PRIOR_ACCURACY)]
    for i, name in enumerate(SURFACE_FEATURES, 2 * len(PRIOR_ACCURACY)):
        bits.append(features[name].cast("int") * 2**i)
    return sum(bits[1:], bits[0])
