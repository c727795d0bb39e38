"""Synthetic training sentences for teams without labeled data: fake PII, and hard negatives that resemble it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplace.functions.hashing import DEFAULT_SEED, random_choice
from fleetplace.functions.literals import typed_literal, name_array
from fleetplace.llm.expressions import let, named_struct, with_struct_fields
from fleetplace.llm.pii_candidates import extract_digits, luhn_checksum

# Each placeholder in a format is replaced by a random character from its alphabet; "!" is a card's Luhn check digit.
_PLACEHOLDERS = {
    "#": "0123456789",
    "%": "123456789",
    "*": "0123456789abcdef",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
_NEUTRAL_PREFIXES = ["", "~~~ ", "~~~~~~ ", "~~~~, ", "~~~~.\n"]
_EMAIL_PREFIXES = ["mail: ", "contact ", "write to ", "correo ", *_NEUTRAL_PREFIXES]
_IP_PREFIXES = ["client ", "login from ", "IP: ", "Adresse ", *_NEUTRAL_PREFIXES]
_CARD_PREFIXES = [
    "card number ",
    "paid with Visa ",
    "Kreditkarte: ",
    "tarjeta ",
    "carte ",
    *_NEUTRAL_PREFIXES,
]
_PHONE_PREFIXES = [
    "call ",
    "phone: ",
    "Tel. ",
    "my mobile is ",
    "fax ",
    "appelez le ",
    "llame al ",
    "Telefon: ",
    "hotline ",
]
_PHONE_PREFIXES += [
    "call ~~ ~~ ",
    "phone ~~~~~~ ~~ ",
    "reach ~~~ ~~~~~ ~~ ",
    "cell ~~~ ~~~~ ~~~~~ ~~ ",
    "ring ~~~~ ~~~~~ ~~ ",
]
_PHONE_PREFIXES += [
    "for orders call ",
    "about the invoice, phone ~~ ~~ ",
    "ticket line: ",
    "dial ",
]
_IDENTITY_PREFIXES = [
    "SSN ",
    "social security number: ",
    "passport ",
    "tax number ",
    "Ausweis ",
    "tax ID: ",
]
_IDENTITY_PREFIXES += [
    "passport ~~~~~~ ~~ ",
    "SSN ~~ ~~~~ ~~ ",
    "pasaporte ~~ ",
    "invoice to taxpayer ",
]
_BANK_PREFIXES = ["IBAN: ", "transfer to ", "Konto ", "compte ", *_NEUTRAL_PREFIXES]
_BIRTH_PREFIXES = [
    "born on ",
    "date of birth: ",
    "DOB ",
    "geboren am ",
    "née le ",
    "nacido el ",
    "birthday ~~ ",
]
_BIRTH_PREFIXES += [
    "born ~~ ^~~~~ ~~ ",
    "birth ~~~~ ~~ ",
    "Geburtsdatum: ",
    "updated birthdate ",
]
_ADDRESS_PREFIXES = ["lives at ", "ship to ", "home: ", *_NEUTRAL_PREFIXES]
_BUSINESS_PREFIXES = [
    "order ",
    "invoice no. ",
    "tracking ",
    "serial: ",
    "part ",
    "ticket ",
    "ref ",
    "Bestellung ",
    "facture ",
]
_BUSINESS_PREFIXES += [
    "call about order ",
    "phone ~~~~~ serial ",
    "tax invoice ",
    "card ~~~ error code ",
    "order ~~~~~~ ~~ ",
]
# Cues that should be ignored: inside another word, in an earlier sentence, or too far from the value.
_FALSE_CUES = [
    "basically ",
    "recalled ",
    "airborne ",
    "taxonomy ",
    "hotel ",
    "excellent ",
    "online ",
    "automobile ",
]
_FALSE_CUES += [
    "~~ phone. ^~~ ",
    "~~ born. ^~~~ ~~ ",
    "~~ passport! ^~ ",
    "call ~~ ~~~ ~~ ~~~~ ~~ ~~~ ~~ ",
]
_BARE_PHONE_FORMATS = ["%#########", "0%#########", "0%########"]
_DATE_FORMATS = ["19##-0%-1#", "2#/0%/19##", "1#.0%.19##", "%/1#/200#"]
_CARD_FORMATS = [
    "################",
    "%###############",
    "4### #### #### ####",
    "5###-####-####-####",
    "3### ###### #####",
]
_PHONE_FORMATS = [
    "(%##) ###-####",
    "%##-###-####",
    "%##.###.####",
    "0%# #######",
    "0% ## ## ## ##",
    "0%## ### ####",
]
# Each template is (PII kind or None for a hard negative, value formats, possible prefixes).
_EXAMPLE_TEMPLATES = [
    (
        "email",
        ["~~~~ [at] ~~~~~ [dot] com", "~~~.~~~~(at)~~~~~~.org", "~~~~~## @ ~~~~.net"],
        _EMAIL_PREFIXES,
    ),
    (
        "ip",
        [
            "2***:****:****:****:****:****:****:****",
            "2***:***::****:***:****",
            "fe80::****:****",
        ],
        _IP_PREFIXES,
    ),
    ("card", _CARD_FORMATS, _CARD_PREFIXES),
    (
        "card",
        ["4###.####.####.###!", "5##############!", "4### #### #### ###!"],
        _CARD_PREFIXES,
    ),
    ("phone", _PHONE_FORMATS, _PHONE_PREFIXES + _NEUTRAL_PREFIXES),
    (
        "phone",
        ["+% (###) ###-####", "+%# ## #### ####", "+%-###-###-####"],
        _PHONE_PREFIXES + _NEUTRAL_PREFIXES,
    ),
    (
        "phone",
        ["%##-####", "%## ### ###", "%## ### ####", "+%# ######"],
        _PHONE_PREFIXES,
    ),
    ("phone", _BARE_PHONE_FORMATS, _PHONE_PREFIXES),
    ("identity", ["%##-##-####"], _IDENTITY_PREFIXES + _NEUTRAL_PREFIXES),
    ("identity", ["%########", "^########", "%## ## ####"], _IDENTITY_PREFIXES),
    (
        "iban",
        [
            "DE## #### #### #### #### ##",
            "GB##^^^^##############",
            "FR## #### #### #### #### #### ###",
        ],
        _BANK_PREFIXES,
    ),
    ("birth_date", _DATE_FORMATS, _BIRTH_PREFIXES),
    (
        "street",
        ["%## ^~~~~ Street", "%# ^~~~~~ ^~~~ Road", "%### ^~~~~~ Ave"],
        _ADDRESS_PREFIXES,
    ),
    (
        None,
        _DATE_FORMATS + ["20##-0%-2#"],
        ["published ", "updated on ", "as of ", *_NEUTRAL_PREFIXES],
    ),
    (None, _CARD_FORMATS + ["%########", "^########"], _BUSINESS_PREFIXES),
    (None, _PHONE_FORMATS + _BARE_PHONE_FORMATS + ["%##-##-####"], _BUSINESS_PREFIXES),
    (
        None,
        _DATE_FORMATS
        + _BARE_PHONE_FORMATS
        + ["%##-%###", "%## ### ###", "%#######", "%########"],
        _FALSE_CUES,
    ),
    (
        None,
        [
            "19##-20##",
            "%#.######",
            "%##-%### times",
            "%## ### ### users",
            "%######## bytes",
        ],
        _PHONE_PREFIXES + _IDENTITY_PREFIXES,
    ),
    (
        None,
        [
            "%#######",
            "%########",
            "1#########",
            "1############",
            "%###################",
            "%##########",
        ],
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        [
            "19##-20##",
            "%##-%###",
            "%# ### ###",
            "%## ### ###",
            "%#.######",
            "%##.###.###",
            "%###/%###",
        ],
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        [
            "%# %# %# %# %#",
            "% % % % % % %",
            "19## 19## 20## 20##",
            "978-#-###-#####-#",
            "+%.######",
        ],
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        ["%.#.%###.%###", "%#.#.%####.###", "%.%#.%#", "9##.###.###.###"],
        ["version ", "build ", *_NEUTRAL_PREFIXES],
    ),
    (
        None,
        [
            "1#:##:##",
            "**:**:**",
            "*" * 18,
            "*" * 32,
            "*" * 40,
            "********-****-****-****-************",
        ],
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        ["*" * 18, "*" * 40, "~~########~~", "#" * 16 + "~*~*", "*~*~" + "#" * 16],
        ['~~~~~ = "', "~~~~="],
    ),
    (
        None,
        ["%## ### ### km", "%###### bytes", "%##.###.### EUR", "%## ### #### USD"],
        ["total ", "$", *_NEUTRAL_PREFIXES],
    ),
]
_OPENINGS = [
    "",
    "^~~~~ ~~ ",
    "^~~ ~~~~~~ ~~~~ ~~~~~~~ ",
    "~~~~~~~~ ~~ ~~~~~~~~~~~ ~~~~ ~~~ ~~~~~ ",
]
_ENDINGS = [
    "",
    ".",
    ", ~~~ ~~~~.",
    " ~~~~ ~~~~~~",
    ".\n^~~~ ~~",
    "; ~~",
    '" ~~~~',
    " %###########",
]


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 8_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate sentences as ``text``, each labeled with at most one ``personal`` span (``kind``, ``start``, ``end``).

    Sentences that introduce their value with the same cue phrase share a ``wording``.
    """

    def choose(options: Column, purpose: str, *keys: Column) -> Column:
        return random_choice(options, seed, purpose, "id", *keys)

    def fill_random_format(formats: Column, purpose: str) -> Column:
        alphabets = typed_literal(
            {
                placeholder: list(alphabet)
                for placeholder, alphabet in _PLACEHOLDERS.items()
            },
            "map<string, array<string>>",
        )
        chars = F.split(choose(formats, purpose), "")
        filled = F.transform(
            chars, lambda char, i: F.coalesce(choose(alphabets[char], purpose, i), char)
        )
        return F.array_join(filled, "")

    def with_check_digit(value: Column) -> Column:
        digit = F.pmod(
            -luhn_checksum(F.concat(extract_digits(value), F.lit("0"))), F.lit(10)
        )
        return F.replace(value, F.lit("!"), digit.cast("string"))

    def build_sentence_parts(template: Column) -> Column:
        return named_struct(
            kind=template["kind"],
            cue=choose(template["cues"], "cue"),
            before=F.concat(
                fill_random_format(name_array(_OPENINGS), "opening"),
                fill_random_format(template["cues"], "cue"),
            ),
            value=let(
                fill_random_format(template["shapes"], "value"), with_check_digit
            ),
            after=fill_random_format(name_array(_ENDINGS), "ending"),
        )

    templates = typed_literal(
        [
            {"kind": kind, "shapes": formats, "cues": cues}
            for kind, formats, cues in _EXAMPLE_TEMPLATES
        ],
        "array<struct<kind: string, shapes: array<string>, cues: array<string>>>",
    )
    span = named_struct(
        kind=F.col("kind"),
        start=F.length("before"),
        end=F.length("before") + F.length("value"),
    )
    return with_struct_fields(
        spark.range(n_examples), let(choose(templates, "form"), build_sentence_parts)
    ).select(
        F.concat("before", "value", "after").alias("text"),
        F.filter(
            F.array(span), lambda annotation: annotation["kind"].isNotNull()
        ).alias("personal"),
        F.when(~F.col("cue").isin(_NEUTRAL_PREFIXES), F.col("cue")).alias("wording"),
    )
