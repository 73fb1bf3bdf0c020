"""Generate annotated sentences from formats and context templates, to train a detector without labelled data.

All values are synthetic: in a format, ``#`` is a random digit, ``?`` a letter, ``%`` a hex digit, and a trailing ``!``
the Luhn check digit.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from lastleg.llm.pii_candidates import extract_digits, luhn_remainder

_NEUTRAL_TEMPLATES = [
    "{}",
    "It was {} in the end.",
    "Siehe {} und weiter.",
    "Voir {} pour la suite.",
    "Notes: {}, as agreed.",
]
_BUSINESS_TEMPLATES = [
    "Order {} has shipped.",
    "Invoice no. {}",
    "ISBN {}",
    "Serial {}",
    "tracking id: {}",
    "Bestellung {}",
]
_AMOUNT_TEMPLATES = [
    "A total of {}.",
    "It costs ${}.",
    "About {} people came.",
    "size={}",
    "{} EUR",
    "Timestamp {}",
    "build {}",
]
_PHONE_TEMPLATES = [
    "Call me on {}.",
    "Phone: {}",
    "Tel. {}",
    "Mobile {} after six",
    "Fax {}",
    "Telefon: {}",
    "Teléfono {}.",
]
_PAYMENT_TEMPLATES = [
    "Card number {}",
    "Paid by Visa {}.",
    "amex: {}",
    "Kreditkarte {}",
    "Ma carte {} expire.",
    "tarjeta {}",
]
_EMAIL_TEMPLATES = [
    "Write to {}.",
    "E-mail: {}",
    "Contact {} for details.",
    "Correo {}",
]
_ADJACENT_NUMBER_TEMPLATES = [
    "{} 4000000000000001",
    "and {} 5000000000000001 too",
    "{} 10.300.0.1 next",
]
_HOST_TEMPLATES = [
    "Login from {} failed.",
    "The server {} is down.",
    "IPv6 address: {}",
]

_BARE_NUMBER_FORMATS = [
    "##########",
    "0#########",
    "###########",
    "###-####",
    "### ### ###",
]
_UNVALIDATED_CARD_FORMATS = [
    "4### #### #### ####",
    "5###-####-####-####",
    "4###############",
]

# Each entry is (PII kind or None for negative examples, value formats, context templates in which that label applies).
EXAMPLE_FAMILIES = [
    (
        "email",
        [
            "????? [at] ?????? [dot] com",
            "???.????(at)????.org",
            "???? at ????? dot net",
        ],
        _EMAIL_TEMPLATES + _NEUTRAL_TEMPLATES,
    ),
    (
        "email",
        [
            "??????## @ ?????.de",
            "????{at}?????{dot}co{dot}uk",
            "???_?? AT ???? DOT edu",
        ],
        _EMAIL_TEMPLATES + _NEUTRAL_TEMPLATES,
    ),
    (
        "ip",
        [
            "2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "2a0%:%%%:%%::%%",
            "fe80::%%%%:%%%:%%%%",
        ],
        _HOST_TEMPLATES + _NEUTRAL_TEMPLATES,
    ),
    (
        "card",
        [
            "37## ###### ####!",
            "34############!",
            "4###.####.####.###!",
            "36###########!",
        ],
        _PAYMENT_TEMPLATES + _NEUTRAL_TEMPLATES,
    ),
    (
        "card",
        ["4##############!", "5##############!", "5### #### #### ###!"],
        _PAYMENT_TEMPLATES + _NEUTRAL_TEMPLATES,
    ),
    ("card", _UNVALIDATED_CARD_FORMATS, _PAYMENT_TEMPLATES),
    (
        "phone",
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0## #### ####",
        ],
        _PHONE_TEMPLATES + _NEUTRAL_TEMPLATES,
    ),
    (
        "phone",
        ["+# (###) ###-####", "+## ## #### ####", "+## ###/#######", "(0##) ########"],
        _PHONE_TEMPLATES + _NEUTRAL_TEMPLATES,
    ),
    (
        "phone",
        ["+# (###) ###-####", "+## ## #### ####", "(###) ###-####"],
        _ADJACENT_NUMBER_TEMPLATES,
    ),
    ("phone", [*_BARE_NUMBER_FORMATS, "0###/######"], _PHONE_TEMPLATES),
    (None, _UNVALIDATED_CARD_FORMATS, _NEUTRAL_TEMPLATES),
    (
        None,
        _BARE_NUMBER_FORMATS,
        _NEUTRAL_TEMPLATES + _BUSINESS_TEMPLATES + _AMOUNT_TEMPLATES,
    ),
    (
        None,
        [
            *_UNVALIDATED_CARD_FORMATS,
            "###-###-####",
            "978-#-###-#####-#",
            "###-#######-#######",
        ],
        _BUSINESS_TEMPLATES,
    ),
    (
        None,
        [
            "20##-0#-1#",
            "1#.0#.19##",
            "0#/2#/20##",
            "19##-20##",
            "20## 20## 20## 20##",
            "20##-0#-2# 1#",
        ],
        _NEUTRAL_TEMPLATES,
    ),
    (
        None,
        [
            "#######",
            "########",
            "1############",
            "## ### ###",
            "###.######",
            "##.###.###",
        ],
        _NEUTRAL_TEMPLATES + _AMOUNT_TEMPLATES,
    ),
    (
        None,
        [
            "978##########",
            "1#################",
            "## ## ## ## ## ## ## ##",
            "####.#####",
        ],
        _NEUTRAL_TEMPLATES + _BUSINESS_TEMPLATES,
    ),
    (
        None,
        ["3##.###.##.###", "##.7##.###.##", "10.0.#####.####", "###.###.9##.###"],
        _NEUTRAL_TEMPLATES + _HOST_TEMPLATES + _AMOUNT_TEMPLATES,
    ),
    (
        None,
        [
            "###-####################",
            "+# (###) ###-####################",
            "+#.##",
            "+## ###",
        ],
        _NEUTRAL_TEMPLATES,
    ),
    (
        None,
        ["1#:3#:0#", "#:#:#", "0#:1#:2#:##", "::", "a::b", "%%:%%:%%"],
        _NEUTRAL_TEMPLATES + _AMOUNT_TEMPLATES + _HOST_TEMPLATES,
    ),
    (
        None,
        [
            "look at ?????.com",
            "????? at ????.??????",
            "???? at #.##",
            "sold at www.?????.org",
        ],
        _NEUTRAL_TEMPLATES + _EMAIL_TEMPLATES,
    ),
]

_PLACEHOLDER_ALPHABETS = {
    "#": "0123456789",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "%": "0123456789abcdef",
}


def generate_annotated_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate ``count`` sentences as ``text``, annotated with their PII ``spans``."""

    def choose_by_hash(options: Column, *salt: Column) -> Column:
        return options[pmod(xxhash64("id", *salt), size(options)).cast("int")]

    def fill_placeholder(character: Column, i: Column) -> Column:
        alphabets = create_map(
            *(lit(part) for entry in _PLACEHOLDER_ALPHABETS.items() for part in entry)
        )
        return coalesce(
            choose_by_hash(split(try_element_at(alphabets, character), ""), i),
            character,
        )

    families = array(
        *(
            struct(
                lit(kind).cast("string").alias("kind"),
                _string_array_literal(formats).alias("formats"),
                _string_array_literal(templates).alias("around"),
            )
            for kind, formats, templates in EXAMPLE_FAMILIES
        )
    )
    df = spark.range(count).withColumn("family", choose_by_hash(families))
    value = array_join(
        transform(
            split(choose_by_hash(col("family.formats"), lit("format")), ""),
            fill_placeholder,
        ),
        "",
    )
    df = df.withColumns(
        {
            "value": value,
            "around": split(
                choose_by_hash(col("family.around"), lit("around")), r"\{}"
            ),
        }
    )
    check_digit = (
        10 - luhn_remainder(concat(extract_digits(col("value")), lit("0")))
    ) % 10
    df = df.withColumn("value", replace("value", lit("!"), check_digit.cast("string")))
    prefix = col("around")[0]
    suffix = col("around")[1]
    span = struct(
        "family.kind",
        length(prefix).alias("start"),
        (length(prefix) + length("value")).alias("end"),
    )
    spans = F.filter(array(span), lambda x: x["kind"].isNotNull())
    return df.select(
        concat(prefix, "value", suffix).alias("text"), spans.alias("spans")
    )


def _string_array_literal(values: list[str]) -> Column:
    return split(lit("\n".join(values)), "\n")
