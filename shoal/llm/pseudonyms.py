"""Format-preserving pseudonyms for personal data in text.

Validated numbers and dates go through a keyed Feistel permutation of all
values of their format.  A pseudonym is again a valid value of the format,
equal values get equal pseudonyms in every document, and different values
never meet in one pseudonym.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoal.llm.common import documents, without

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)++"
IP = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<!\d)\d{4}-\d\d-\d\d(?!\d)"
SLASH_DATE = r"(?<!\d)\d\d/\d\d/\d{4}(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
#: Ten digits: behind a country code or with brackets in any spacing, with both separators, or with valid area and exchange codes.
PHONE = (r"(?:\+\d{1,3}[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}"
         r"|(?<!\d)\d{3}[ .-]\d{3}[ .-]\d{4}|(?<!\d)(?<!\d\.)1?[2-9]\d\d[ .-]?[2-9]\d\d[ .-]?\d{4})(?!\d)")
FORMATS = "|".join((EMAIL, IP, DATE, SLASH_DATE, SOCIAL, PHONE))

#: Marks that are in no format.  Texts are cut behind them, so that the cards of one piece are never looked for in another.
CUT = r"(?<=[\n\r\t,;|])"

#: Digits with at most one blank or hyphen between them: one or more cards, and numbers beside them.
DIGIT_RUN = r"(?<!\d)\d(?:[ -]?\d){12,}+"
#: Card numbers as they are printed, from one to five groups of digits, found at every group of a run.
PRINTED_CARDS = (r"(?<!\d)(?=(\d{13,19})(?!\d))",
                 *(rf"(?<!\d)(?=(\d{{4,15}}(?:[ -]\d{{4,11}}){{{n}}}[ -]\d{{3,15}})(?!\d))" for n in range(4)))
#: Card numbers in any other grouping.
SPACED_CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"

#: Days permuted among each other: 271 * 270 days from 1900-01-01 to 2100-04-30.
FIRST_DAY, DAYS = "1900-01-01", (271, 270)
#: Valid social numbers: 898 areas (001-899 without 666), 99 groups times 9999 serials.
SOCIAL_SPACE = (898, 99 * 9999)


def permute(value: Column, sides: tuple[Column | int, Column | int], key: str, kind: str, rounds: int = 8) -> Column:
    """Feistel permutation of the numbers below ``sides[0] * sides[1]``.

    The number is split into two digits of mixed radix; each round adds to
    one of them a keyed SHA-256 value of the other.
    """
    left, right = (F.lit(x).cast("long") if isinstance(x, int) else x for x in sides)

    def mixed(r: Column, other: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), r.cast("string"), other.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(s: Column, r: Column) -> Column:
        a, b = s["a"], s["b"]
        return F.struct(F.when(r % 2 == 0, F.pmod(a + mixed(r, b), left)).otherwise(a).alias("a"),
                        F.when(r % 2 == 1, F.pmod(b + mixed(r, a), right)).otherwise(b).alias("b"))

    start = F.struct(((value - F.pmod(value, right)) / right).cast("long").alias("a"), F.pmod(value, right).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(rounds - 1)), start, turn, lambda s: s["a"] * right + s["b"])


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def laid_out(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order by ``digits``."""
    start = F.struct(F.lit("").alias("done"), digits.alias("rest"))
    return F.aggregate(F.split(value, ""), start, lambda s, c: F.when(
        c.rlike(r"\d"), F.struct(F.concat(s["done"], F.substring(s["rest"], 1, 1)).alias("done"),
                                 F.substr(s["rest"], F.lit(2)).alias("rest")),
    ).otherwise(F.struct(F.concat(s["done"], c).alias("done"), s["rest"].alias("rest"))), lambda s: s["done"])


def check_digit(payload: Column) -> Column:
    """Luhn check digit of a card number without its last digit."""
    def sum_of(digits: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            d = F.substr(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
            return total + F.when(d > 9, d - 9).otherwise(d)
        return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.pmod(-bound(F.reverse(payload), sum_of), F.lit(10)).cast("string")


def is_card(value: Column) -> Column:
    """Whether ``value`` has the length and the check digit of a card number."""
    return bound(digits_of(value), lambda digits: F.when(
        F.length(digits).between(13, 19), check_digit(F.substr(digits, F.lit(1), F.length(digits) - 1)) == F.right(digits, F.lit(1))
    ).otherwise(False))


def cards_in(run: Column) -> Column:
    """Card numbers in a run of digits, whatever other numbers stand before or behind them."""
    printed = F.filter(F.concat(*[F.regexp_extract_all(run, F.lit(p), F.lit(1)) for p in PRINTED_CARDS]), is_card)
    return F.when(F.size(printed) > 0, printed).otherwise(
        F.filter(F.regexp_extract_all(run, F.lit(SPACED_CARD), F.lit(0)), is_card))


def formats_in(text: Column) -> Column:
    """Pattern of all personal data in ``text``.

    No pattern can tell a card number from the expiry date or security code
    next to it, but the check digit can: cards are looked up first and join
    the pattern as they stand.
    """
    cards = F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(DIGIT_RUN), F.lit(0)), cards_in)))
    return F.when(F.size(cards) > 0, F.concat(F.lit(FORMATS + r"|(?<!\d)(?=\d)(?:"), F.array_join(cards, "|"), F.lit(r")(?!\d)"))
                  ).otherwise(FORMATS)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Permutation among all digit strings of the same length (up to 18)."""
    n = F.length(digits)
    sides = (F.pow(F.lit(10), F.floor(n / 2)).cast("long"), F.pow(F.lit(10), n - F.floor(n / 2)).cast("long"))
    return F.lpad(permute(digits.cast("long"), sides, key, kind).cast("string"), n, F.lit("0"))


def permuted_phone(own: Column, key: str) -> Column:
    """Permutation of ten-digit phone numbers; valid area and exchange codes (from 200) stay valid."""
    area, exchange, line = (F.substring(own, a, n).cast("long") for a, n in ((1, 3), (4, 3), (7, 4)))
    valid = (area >= 200) & (exchange >= 200)
    first_area, areas = F.when(area < 200, 0).otherwise(200), F.when(area < 200, 200).otherwise(800)
    first, exchanges = F.when(valid, 200).otherwise(0), F.when(valid, 800).when(area < 200, 1000).otherwise(200)
    lines = exchanges.cast("long") * 10000
    new = permute((area - first_area) * lines + (exchange - first) * 10000 + line, (areas.cast("long"), lines), key, "phone")
    rest = F.pmod(new, lines)
    return F.format_string("%03d%07d", F.floor(new / lines) + first_area, rest + first * 10000)


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one found value; null where the value is not valid."""
    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    def moved(day: Column) -> Column:
        number = F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("long")
        new = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(number, DAYS, key, "date").cast("int"))
        return F.when(number.between(0, DAYS[0] * DAYS[1] - 1), new)

    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    address = F.aggregate(octets, F.lit(0).cast("long"), lambda s, x: s * 256 + x)
    new_address = permute(address, (1 << 16, 1 << 16), key, "ip")
    ip = F.concat_ws(".", *[F.pmod(F.shiftright(new_address, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)])

    area, group, serial = (F.substring(value, a, n).cast("long") for a, n in ((1, 3), (5, 2), (8, 4)))
    real = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    number = (area - F.when(area > 666, 2).otherwise(1)) * SOCIAL_SPACE[1] + (group - 1) * 9999 + serial - 1
    new = permute(number, SOCIAL_SPACE, key, "social")
    new_area = F.floor(new / SOCIAL_SPACE[1]) + 1
    new_area = new_area + F.when(new_area >= 666, 1).otherwise(0)
    rest = F.pmod(new, F.lit(SOCIAL_SPACE[1]))
    social = F.format_string("%03d-%02d-%04d", new_area, F.floor(rest / 9999) + 1, F.pmod(rest, F.lit(9999)) + 1)

    digits = digits_of(value)
    own = F.substr(digits, F.length(digits) - 9)  # a phone number without its country code
    phone = F.concat(F.substr(digits, F.lit(1), F.length(digits) - 10), permuted_phone(own, key))
    payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
    new_payload = permuted_digits(payload, key, "card")

    name = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)), 256), 1, 16)
    day_first, month_first = (F.try_to_date(value, f) for f in ("dd/MM/yyyy", "MM/dd/yyyy"))
    return (
        F.when(whole(EMAIL), F.concat(F.lit("user-"), name, F.lit("@"), F.substring_index(value, "@", -1)))
        .when(whole(IP), F.when(F.forall(octets, lambda x: x < 256), ip))
        .when(whole(DATE), F.date_format(moved(F.try_to_date(value, "yyyy-MM-dd")), "yyyy-MM-dd"))
        .when(whole(SLASH_DATE), F.when(day_first.isNotNull(), F.date_format(moved(day_first), "dd/MM/yyyy"))
              .otherwise(F.date_format(moved(month_first), "MM/dd/yyyy")))
        .when(whole(SOCIAL), F.when(real, social))
        .when(whole(PHONE), laid_out(value, phone))
        .otherwise(laid_out(value, bound(new_payload, lambda new: F.concat(new, check_digit(new)))))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` and count it in ``n_replaced``.

    Found are e-mail addresses, IPv4 addresses, dates (year first, or with
    slashes), social security numbers, phone numbers of ten digits with or
    without country code, and payment cards, also with other numbers beside
    them.  Values that fail their check (Luhn digit, calendar, number ranges)
    stay as they are.  An e-mail address
    keeps its domain and gets a keyed name, as its names have no fixed format.
    A null text stays null with a count of 0; other columns stay.
    """
    docs = without(docs, "n_replaced")

    def replaced(piece: Column) -> Column:
        def joined(formats: Column, found: Column, new: Column) -> Column:
            values = F.zip_with(found, new, lambda v, p: F.coalesce(p, v))
            parts = F.zip_with(F.split(piece, formats, -1), values, lambda between, v: F.concat(between, F.coalesce(v, F.lit(""))))
            return F.struct(F.array_join(parts, "").alias("text"), F.size(F.filter(new, lambda v: v.isNotNull())).alias("n"))

        changed = bound(formats_in(piece), lambda formats: bound(
            F.regexp_extract_all(piece, formats, F.lit(0)), lambda found: bound(
                F.transform(found, lambda v: pseudonym(v, key)), lambda new: joined(formats, found, new))))
        return F.when(piece.rlike("[0-9@]"), changed).otherwise(F.struct(piece.alias("text"), F.lit(0).alias("n")))

    return (
        docs.withColumn("_pieces", F.when(F.col("text").rlike("[0-9@]"), F.transform(F.split("text", CUT, -1), replaced)))
        .withColumn("n_replaced", F.coalesce(F.aggregate("_pieces", F.lit(0).cast("long"), lambda n, p: n + p["n"]), F.lit(0).cast("long")))
        .withColumn("text", F.when(F.col("n_replaced") > 0, F.array_join("_pieces.text", "")).otherwise(F.col("text")))
        .drop("_pieces")
    )


def pseudonymised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents under pseudonyms, keyed by ``spark.shoal.pseudonymKey``.

    Set that key to a secret of your own; without it a fixed key for trials
    is used, and its pseudonyms protect nobody.
    """
    key = spark.conf.get("spark.shoal.pseudonymKey", "trial key")
    return pseudonymise(documents(spark, base_dir), key).select("doc_id", "text", "n_replaced")
