"""Personal data replaced by pseudonyms of the same format, from Spark expressions only.

Valid card numbers, phone numbers, IPv4 addresses, identity numbers and dates
go through a keyed Feistel permutation of all values of their format.  The same
value gets the same pseudonym in every document, two values never share one,
and a pseudonym is again a valid value.  E-mail addresses and access keys,
which have no such format, get keyed digests.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read

KEY_SETTING = "depotlens.pseudonym.key"
ROUNDS = 8
#: Dates are permuted within the 17 * 4297 days from this one, which end with 2099-12-31.
FIRST_DAY, SPANS, SPAN_DAYS = "1900-01-01", 17, 4297

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_HEX = r"(?=[0-9a-fA-F]*[0-9])(?=[0-9a-fA-F]*[a-fA-F])[0-9a-fA-F]{16,}+"
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
#: What is looked for besides e-mail addresses, in order; none starts inside a word or number.
PATTERNS = {
    "access_key": rf"(?:AKIA[0-9A-Z]{{16}}|{_HEX})(?![A-Za-z0-9])",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)",
    "date": r"(?:19|20)\d\d-[01]\d-[0-3]\d(?:(?=[Tt]\d\d)|(?![\w-]))|[0-3]\d(?<mark>[/.])[01]\d\k<mark>(?:19|20)\d\d(?![\w/])",
    "identity": r"\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])",
    "long_phone": r"\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\w)",
    "card": r"(?:\d{13,19}|\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
}
#: The first two conditions reject most places of a text at once.
_NUMBER = r"(?<!\w)(?=[0-9+(A-Fa-f])(?:" + "|".join(PATTERNS.values()) + ")"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _keyed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts], F.lit(key)), 256)


def _permuted(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """A keyed permutation of all pairs with 0 <= left < left_size and 0 <= right < right_size."""
    def step(pair: Column, i: Column) -> Column:
        even = i % 2 == 0
        drawn = F.conv(F.substring(_keyed(key, i, left_size, right_size, F.when(even, pair["b"]).otherwise(pair["a"])),
                                   1, 15), 16, 10).cast("long")
        return F.struct(F.when(even, (pair["a"] + drawn % left_size) % left_size).otherwise(pair["a"]).alias("a"),
                        F.when(even, pair["b"]).otherwise((pair["b"] + drawn % right_size) % right_size).alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _digits_permuted(digits: Column, key: str) -> Column:
    """``digits``, a column that is cheap to repeat, permuted among all numbers of that length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half

    def size(n: Column) -> Column:
        return F.pow(F.lit(10.0), n).cast("long")

    pair = _permuted(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), size(half), size(rest), key)
    return _let(pair, lambda new: F.concat(F.lpad(new["a"].cast("string"), half, F.lit("0")),
                                           F.lpad(new["b"].cast("string"), rest, F.lit("0"))))


def _check_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; ``doubled`` says whether the last digit (1) or the one before it (0) is the first doubled."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        twice = (F.length(digits) - i + doubled) % 2 == 1
        return total + F.when(twice, 2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(places, F.lit(0), add)


def _refilled(value: Column, new_digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``new_digits``."""
    def put(digits: Column, done: Column, i: Column) -> Column:
        char = F.substring(value, i, F.lit(1))
        number = char.between("0", "9")
        return F.struct(F.concat(done["text"], F.when(number, F.substring(digits, done["next"], F.lit(1)))
                                 .otherwise(char)).alias("text"),
                        (done["next"] + F.when(number, 1).otherwise(0)).alias("next"))

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    places = F.sequence(F.lit(1), F.length(value))
    return _let(new_digits, lambda digits: F.aggregate(places, start, lambda done, i: put(digits, done, i))["text"])


def _card(value: Column, key: str) -> Column:
    def new(digits: Column) -> Column:
        body = _let(F.substring(digits, F.lit(1), F.length(digits) - 1), lambda own: _digits_permuted(own, key))
        checked = _let(body, lambda own: F.concat(own, F.pmod(-_check_sum(own, 1), F.lit(10)).cast("string")))
        return F.when(_check_sum(digits, 0) % 10 == 0, _refilled(value, checked)).otherwise(value)

    return _let(F.regexp_replace(value, r"\D", ""), new)


def _address(value: Column, key: str) -> Column:
    octet = [F.split_part(value, F.lit("."), F.lit(i)).cast("long") for i in (1, 2, 3, 4)]
    pair = _permuted(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], F.lit(65536), F.lit(65536), key)
    return _let(pair, lambda new: F.concat_ws(
        ".", *[F.shiftright(new[half], by).bitwiseAND(255).cast("string") for half in "ab" for by in (8, 0)]))


def _date(value: Column, key: str) -> Column:
    iso, mark, first = F.substring(value, 5, 1) == "-", F.substring(value, 3, 1), F.lit(FIRST_DAY).cast("date")

    def new(number: Column) -> Column:
        pair = _permuted(F.floor(number / SPAN_DAYS), number % SPAN_DAYS, F.lit(SPANS), F.lit(SPAN_DAYS), key)
        day = _let(pair, lambda own: F.date_add(first, (own["a"] * SPAN_DAYS + own["b"]).cast("int")))
        text = F.when(iso, F.date_format(day, "yyyy-MM-dd")).otherwise(
            F.replace(F.date_format(day, "dd/MM/yyyy"), F.lit("/"), mark))
        return F.when(number.isNotNull(), text).otherwise(value)

    day = F.when(iso, F.try_to_date(value, "yyyy-MM-dd")).otherwise(
        F.try_to_date(F.replace(value, F.lit("."), F.lit("/")), "dd/MM/yyyy"))
    return _let(F.datediff(day, first), new)


def _address_name(value: Column, key: str) -> Column:
    return F.concat(F.lit("user-"), F.left(_keyed(key, F.lower(value)), F.lit(32)), F.lit("@mail.invalid"))


def _number(value: Column, key: str) -> Column:
    def matches(kind: str) -> Column:
        return value.rlike("^(?:" + PATTERNS[kind] + ")$")

    def subscriber(digits: Column) -> Column:
        """The last ten digits change; what stands before them is a country code."""
        number = F.right(digits, F.least(F.length(digits), F.lit(10)))
        country = F.left(digits, F.greatest(F.length(digits) - 10, F.lit(0)))
        return F.concat(country, _let(number, lambda own: _digits_permuted(own, key)))

    return (F.when(matches("access_key"), F.concat(F.lit("key-"), F.left(_keyed(key, value), F.lit(32))))
            .when(matches("ipv4"), _address(value, key))
            .when(matches("date"), _date(value, key))
            .when(matches("identity") | matches("phone") | matches("long_phone"),
                  _refilled(value, _let(F.regexp_replace(value, r"\D", ""), subscriber)))
            .otherwise(_card(value, key)))


def _replaced(documents: DataFrame, pattern: str, possible: Column, new: Callable[[Column, str], Column],
              key: str) -> DataFrame:
    """``text`` with ``new`` of each match of ``pattern``; ``possible`` is a cheap test that rules most texts out."""
    values = F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), lambda value: new(value, key))
    pieces = F.zip_with(F.split("text", pattern, -1), F.concat(values, F.array(F.lit(""))),
                        lambda piece, value: F.concat(piece, value))
    return documents.withColumn("text", F.when(possible & F.col("text").rlike(pattern), F.array_join(pieces, ""))
                                .otherwise(F.col("text")))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` by keyed pseudonyms; all other columns stay.

    Numbers that only look like personal data, such as card numbers with a
    wrong check digit or days that no calendar has, stay as they are, and so
    does all other text.  Null stays null.  Keep ``key`` secret: whoever has it
    can undo the permutations.
    """
    text = F.col("text")
    named = _replaced(documents, EMAIL, text.contains("@"), _address_name, key)
    return _replaced(named, _NUMBER, text.rlike("[0-9]") | text.contains("AKIA"), _number, key)


def session_key(spark: SparkSession) -> str:
    """The secret in the setting ``depotlens.pseudonym.key``.

    Where it is unset, a key is drawn and set for the rest of the session; equal
    values then get equal pseudonyms in this session only.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def run_pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms under the session's key."""
    return pseudonymise(read(spark, folder, "documents"), session_key(spark))
