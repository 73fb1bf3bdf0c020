"""Column expressions that generate candidate PII spans with format and context features.

The patterns use possessive quantifiers and anchor at the start of a character run. This does not change the matches,
but keeps matching time linear and stack depth constant on texts of any length.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    concat,
    create_map,
    floor,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

KINDS = ("email", "ip", "card", "phone")

# Keywords that indicate each kind of PII or a non-personal number, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": r"e-?mail|mail|write|contact|reach|schreib\w*|courriel|correo",
    "ip": r"ip|ipv6|host|server|address|login|client|adresse",
    "card": r"card|visa|mastercard|amex|credit|debit|\w*karte|carte|tarjeta",
    "phone": r"\w*phone|call|tel|mobile|cell|fax|reach|contact|telefon|handy|tél|teléfono|móvil",
}
NON_PII_KEYWORDS = (
    r"order|invoice|isbn|sku|serial|version|build|ticket|tracking|ref|id|total|price|date|timestamp|page|section"
    r"|checksum|rechnung|bestellung|commande|facture|pedido|factura"
)

_CONTEXT_CHARS = 28
_MAX_FEATURE_VALUE = 63


class CandidateGenerator(NamedTuple):
    """A regex, a cheap prefilter regex with no false negatives, and a predicate that marks a match as certain."""

    kind: str
    pattern: str
    screen: str
    is_certain: Callable[[Column], Column] = lambda match: lit(False)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in O(n log n), doubling the offset on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        padding = array_repeat(lit(0), F.pow(2, level).cast("int"))
        shifted = F.slice(concat(padding, acc), 1, size(acc))
        return zip_with(acc, shifted, lambda a, b: combine(a, b))

    def levels(array: Column) -> Column:
        return sequence(lit(0), floor(log2(size(array) + 1)))

    return let(values, lambda array: aggregate(levels(array), array, scan_step))


def extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is zero if the last digit is a valid check digit."""

    def weight_digit(character: Column, i: Column) -> Column:
        value = (F.ascii(character) - ord("0")) * (1 + i % 2)
        return when(value > 9, value - 9).otherwise(value)

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda a, b: a + b,
        )
        % 10
    )


def _is_ipv4_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(match: Column) -> Column:
    return length(extract_digits(match)).between(16, 19) & (
        luhn_remainder(extract_digits(match)) == 0
    )


def _is_phone(match: Column) -> Column:
    return length(extract_digits(match)).between(8, 15)


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda match: lit(True),
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", r"\.[0-9]", _is_ipv4_address
    ),
    CandidateGenerator(
        "card", r"[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){12}", _is_card
    ),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone),
    # Email addresses obfuscated to evade scrapers.
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.%+-])[\w.%+-]++(?: ?[\[({]at[\])}] ?| at | @ )[a-z0-9-]++"
        r"(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[a-z0-9-]++)++",
        r"(?i)[\[({]at[\])}]| @ | at [a-z0-9-]++(?: ?[\[({]dot| dot |\.[a-z0-9])",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        r":[0-9A-Fa-f]{0,4}:",
    ),
    # Shorter card numbers, national phone numbers, and either kind immediately followed by another number.
    CandidateGenerator(
        "card",
        r"[0-9](?<![\w+.-].)[0-9]{3}(?:[ .-]?[0-9]){9,15}(?!\w|\.[0-9])",
        r"[0-9]{4}",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(0-9])(?<![\w+.-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,5}\)|[0-9]{2,4})"
        r"(?:[ ./-]?[0-9]){5,10}(?!\w|\.[0-9])",
        r"[0-9](?:[ ./-]?[0-9]){4}",
    ),
)


def find_candidates(text: Column) -> Column:
    """Return all candidate spans, including overlaps: ``kind``, ``start``, ``end``, ``certain`` and ``features``.

    Positions are zero-based code point offsets, and ends are exclusive.
    """
    # Most texts fail this prefilter and are skipped after a single scan.
    may_contain_pii = text.rlike(r"[0-9@:\[({]| [Aa][Tt] ")
    matches = concat(*(_find_matches(text, i) for i in range(len(GENERATORS))))
    return when(may_contain_pii, transform(matches, _with_features)).otherwise(
        F.array()
    )


def _find_matches(text: Column, generator_index: int) -> Column:
    """Return one generator's matches, deriving offsets from the lengths of the matches and the gaps between them."""
    generator = GENERATORS[generator_index]

    def locate_matches(parts: Column) -> Column:
        matches, gaps = parts["found"], parts["gaps"]

        def build_span(end: Column, i: Column) -> Column:
            return struct(
                lit(generator.kind).alias("kind"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                generator.is_certain(matches[i]).alias("certain"),
                lit(generator_index).alias("generator"),
                matches[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(segment_lengths, lambda a, b: a + b), build_span)

    matches = regexp_extract_all(text, lit(generator.pattern), 0)
    gaps = split(text, generator.pattern)
    spans = let(struct(matches.alias("found"), gaps.alias("gaps")), locate_matches)
    return when(text.rlike(generator.screen), spans).otherwise(F.array())


def _with_features(match: Column) -> Column:
    value = match["value"]
    before = lower(match["before"])
    after = match["after"]
    digits = extract_digits(match["value"])
    keyword_patterns = create_map(
        *(
            lit(part)
            for kind, keywords in CONTEXT_KEYWORDS.items()
            for part in (kind, rf"\b(?:{keywords})\b")
        )
    )
    format_features = [
        match["generator"],
        length(value),
        length(digits),
        F.ascii(digits) - ord("0"),
        length(regexp_extract(value, "[0-9]+", 0)),
        length(regexp_extract(reverse(value), "[0-9]+", 0)),
        length(digits).between(12, 19) & (luhn_remainder(digits) == 0),
        *(
            regexp_count(value, lit(pattern))
            for pattern in ("[0-9]+", "[A-Za-z]", " ", r"\.", "-", ":", "::", r"[\[({]")
        ),
        value.startswith("+"),
        value.rlike(r"(?i)\bdot\b"),
        value.rlike(
            r"^(?:19|20)[0-9]{2}\b|^[0-9]{2}[./-][0-9]{2}[./-](?:19|20)[0-9]{2}$"
        ),
    ]
    context_features = [
        regexp_like(before, keyword_patterns[match["kind"]]),
        before.rlike(rf"\b(?:{NON_PII_KEYWORDS})\b"),
        before.rlike(r"[$€£#=/] ?$"),
        after.rlike(r"(?i)^ ?(?:[$€£%]|(?:usd|eur|km|kg|ms|bytes|people|items)\b)"),
    ]
    features = F.array(
        *(feature.cast("int") for feature in (*format_features, *context_features))
    )
    clipped = transform(
        features,
        lambda feature: least(greatest(feature, lit(0)), lit(_MAX_FEATURE_VALUE)),
    )
    return match.dropFields("generator", "value", "before", "after").withField(
        "features", clipped
    )
