"""Column expressions that detect candidate PII spans and apply labeling functions to them.

The regexes use possessive quantifiers and lookarounds so that they run in linear time and cannot
overflow the stack on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    conv,
    floor,
    forall,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from nodeprop.llm.spans import let, prefix_scan

LABELERS = ("format", "gazetteer", "cue", "counter_cue", "boundary")
CONTEXT_CHARS = 32

# Checks whether an array of words contains a given name.
NamePredicate = Callable[[Column], Column]

# Gazetteers: common given names, email TLDs, card issuer prefixes, country calling codes, street
# suffixes, IBAN country codes, and final words that mark a name as not belonging to a person.
GIVEN_NAMES = (
    "Ahmed|Alice|Andrew|Anna|Barbara|Bob|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emily|"
    "Emma|Fatima|François|Hans|Ivan|James|Jane|Javier|Jean|Jennifer|Jessica|John|Joseph|José|Juan|"
    "Julia|Jürgen|Karen|Klaus|Laura|Linda|Lisa|Luis|Maria|Marie|Mary|María|Matthew|Michael|"
    "Mohammed|Olga|Patricia|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Stefan|Susan|"
    "Thomas|Ursula|Wei|William|Wolfgang|Yuki"
)
EMAIL_TLDS = "ca|cn|com|de|edu|es|eu|fr|gov|in|info|io|it|jp|net|nl|org|ru|uk|us"
CARD_PREFIXES = "2[2-7]|3[04-8]|4|5[1-5]|6[0245]"
CALLING_CODES = "1|7|2[07]|3[0-69]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
STREET_SUFFIXES = (
    "Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Place|Rd|Road|St|Street|Terrace|Way"
)
IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE"
NON_PERSON_WORDS = "Bank|City|College|Company|Foundation|Hospital|Inc|Institute|License|Ltd|Museum|University"

# Context words: titles that precede a name, and words after which a span is probably not PII.
TITLES = "Dear|Dr|Frau|Herr|Madame|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora"
COUNTER_CUES = (
    "build|chapter|commit|invoice|isbn|order|release|section|serial|sku|ticket|version"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column, min_digits: int, max_digits: int) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    checksum = aggregate(
        transform(reversed_digits, luhn_term), lit(0), lambda acc, x: acc + x
    )
    return length(_extract_digits(value)).between(min_digits, max_digits) & (
        checksum % 10 == 0
    )


def _has_valid_ipv4_octets(value: Column) -> Column:
    at_most_255 = "^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    return forall(split(value, r"\."), lambda octet: octet.rlike(at_most_255))


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )


@dataclass(frozen=True)
class SpanDetector:
    """A regex that finds candidate spans of one PII type, plus the labeling rules for that type.

    `needs` is a cheap prefilter regex that a text must match to be searched. `cue` is matched
    against the text before a span. `listed` (positive evidence) and `unlisted` (negative evidence)
    are matched against the span itself. Well-formed spans from a `base` detector are always PII.
    """

    kind: str
    pattern: str
    cue: str
    well_formed: Callable[[Column], Column] | None = None
    listed: str | None = None
    unlisted: str | None = None
    needs: str = "[0-9]"
    base: bool = False


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_NUMBER_START = "[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])"
CAPITALIZED_WORD = r"\p{Lu}\p{Ll}++"
_EMAIL_CUE = "contact|correo|courriel|e-?mail|mail|write"
_CARD_CUE = "amex|card|carte|credit|karte|mastercard|tarjeta|visa"
_PHONE_CUE = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"

# This detector's gazetteer is a DataFrame, passed to the labelers as a `NamePredicate`.
NAME_DETECTOR = SpanDetector(
    "name",
    rf"{CAPITALIZED_WORD}(?= \p{{Lu}})(?<!{TITLES})(?: {CAPITALIZED_WORD})++",
    f"{TITLES}|name|signed|sincerely",
    unlisted=f" (?:{NON_PERSON_WORDS}|{STREET_SUFFIXES})$",
    needs=" ",
)

DETECTORS = (
    SpanDetector(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_CUE,
        lambda value: lit(True),
        listed=rf"(?i)\.(?:{EMAIL_TLDS})$",
        needs="@",
        base=True,
    ),
    SpanDetector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "address|client|from|host|ip|server",
        _has_valid_ipv4_octets,
        unlisted=r"^(?:0|127|255)\.",
        base=True,
    ),
    SpanDetector(
        "card",
        _NUMBER_START + "(?:[ -]?[0-9]){15,}+",
        _CARD_CUE,
        lambda value: _passes_luhn(value, 16, 19),
        listed=f"^(?:{CARD_PREFIXES})",
        base=True,
    ),
    SpanDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUE,
        lambda value: length(_extract_digits(value)).between(8, 15),
        listed=rf"^\+(?:{CALLING_CODES})",
        base=True,
    ),
    SpanDetector(
        "card",
        _NUMBER_START + "(?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])",
        _CARD_CUE,
        lambda value: _passes_luhn(value, 13, 15),
        listed="^(?:3[04678]|4)",
        unlisted="^[^34]",
    ),
    SpanDetector(
        "phone",
        r"(?:\([0-9]{3}\) ?|[0-9](?<![0-9]{2})[0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        _PHONE_CUE,
        lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
    ),
    SpanDetector(
        "ssn",
        "[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "social security|ssn|taxpayer",
        lambda value: value.rlike("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    SpanDetector(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3}\b)?",
        "account|compte|cuenta|iban|konto",
        _passes_mod_97,
        listed=f"^(?:{IBAN_COUNTRIES})",
    ),
    SpanDetector(
        "birth_date",
        "(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        "birth|birthday|born|dob|geboren|nacid[ao]|née?",
    ),
    SpanDetector(
        "address",
        rf"[0-9](?<![0-9]{{2}})[0-9]{{0,4}}(?: {CAPITALIZED_WORD}){{2,4}}+",
        "address|lives|resides|ship to",
        listed=f" (?:{STREET_SUFFIXES})$",
    ),
    NAME_DETECTOR,
)


def given_name_candidates(phrase: Column) -> Column:
    """Return the possible given names in a capitalized phrase: every word except the last."""
    return split(regexp_replace(phrase, " [^ ]++$", ""), " ")


def _labeler_votes(
    detector: SpanDetector,
    value: Column,
    before: Column,
    after: Column,
    has_name: NamePredicate,
) -> Column:
    """Return the votes in `LABELERS` order. Only well-formed spans get a positive gazetteer vote."""

    def preceded_by(words: str) -> Column:
        """Check whether one of `words` is among the three words before the span."""
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{words})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*\z"
        )

    def matches_gazetteer(gazetteer: str | None) -> Column:
        return value.rlike(gazetteer) if gazetteer else lit(False)

    well_formed = detector.well_formed(value) if detector.well_formed else lit(True)
    is_listed = matches_gazetteer(detector.listed)
    if detector is NAME_DETECTOR:
        is_listed = has_name(given_name_candidates(value))
    is_inside_word = before.rlike(r"[\p{L}\p{N}_]\z") | after.rlike(r"^[\p{L}\p{N}_]")
    return array(
        when(well_formed, 1).otherwise(-1) if detector.well_formed else lit(0),
        (is_listed & well_formed).cast("int")
        - matches_gazetteer(detector.unlisted).cast("int"),
        preceded_by(detector.cue).cast("int"),
        -preceded_by(COUNTER_CUES).cast("int"),
        -is_inside_word.cast("int"),
    )


# Number of possible values for each of a candidate's `shape` features.
SHAPE_CARDINALITIES = (6, 2, 2)


def _shape_features(value: Column, before: Column) -> Column:
    """Return features no labeler uses: log2 length bucket, preceding `:`/`=`, preceding newline."""
    length_bucket = least(floor(log2(length(value))), lit(SHAPE_CARDINALITIES[0] - 1))
    features = (length_bucket, before.rlike(r"[:=] *\z"), before.endswith("\n"))
    return array(*(feature.cast("int") for feature in features))


def _detect_spans(detector_id: int, text: Column, has_name: NamePredicate) -> Column:
    """Return one detector's spans. Offsets are prefix sums of the match and gap lengths."""
    detector = DETECTORS[detector_id]

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            before = right(gaps[i], lit(CONTEXT_CHARS))
            after = left(gaps[i + 1], lit(1))
            return struct(
                (ends[i + 1] - length(value)).alias("start"),
                ends[i + 1].alias("end"),
                lit(detector_id).alias("finder"),
                _labeler_votes(detector, value, before, after, has_name).alias("votes"),
                _shape_features(value, before).alias("shape"),
            )

        return transform(matches, build_span)

    def locate_spans(matches: Column, gaps: Column) -> Column:
        strides = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        ends = prefix_scan(strides, lambda acc, stride: acc + stride)
        return let(ends, lambda end_offsets: build_spans(matches, gaps, end_offsets))

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, detector.pattern), lambda gaps: locate_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(detector.pattern), 0), matches_to_spans)


def candidate_spans(text: Column, has_name: NamePredicate) -> Column:
    """Return all detected spans: start, end (code points), finder (detector index), votes, shape."""

    def detect_with_prefilter(prefilter: str) -> Column:
        detector_ids = [
            i for i, detector in enumerate(DETECTORS) if detector.needs == prefilter
        ]
        spans = concat(*(_detect_spans(i, text, has_name) for i in detector_ids))
        return when(text.rlike(prefilter), spans).otherwise(array())

    return concat(
        *map(
            detect_with_prefilter,
            dict.fromkeys(detector.needs for detector in DETECTORS),
        )
    )
