"""An invented identity for every person, with numbers of their own.

Persons are numbered by key. A person's new social security and phone numbers
are encryptions of that number, not of the old ones: a keyed permutation of all
numbers of the same length, so no two persons can get the same one even where
their real numbers repeat. It is a Feistel network over decimal digits, so a
number keeps its length and its dashes, and whoever has the secret key can lead
a masked number back to its person. Nobody else can.

The secret takes part in expressions only. It is in no written table, but query
plans show the round keys derived from it, so keep event logs as safe as the key.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import key_norm
from carveout.functions.numbering import numbered
from carveout.sources.scratch import Scratch

PHONES = ("home_phone", "day_phone", "alt_phone")
ROUNDS = 10

UNIQUE_DIGITS = 9
"""Digits from which a number belongs to one person only."""

MOST_DIGITS = 18
"""Digits that are permuted as one number; longer values get their first ones from a keyed hash."""

# Given names for test patients.
FIRST_NAMES = "Avery Blair Corin Darcy Ellis Frankie Glenn Harley Indigo Jules Kit Lane".split()


def round_keys(secret: str, use: str) -> list[str]:
    """Keys of the rounds for one use of the secret."""
    if not secret:
        raise ValueError("an empty secret protects nothing")
    return [hmac.new(secret.encode(), f"{use}/{i}".encode(), hashlib.sha256).hexdigest() for i in range(ROUNDS)]


def _keyed(key: Column, value: Column) -> Column:
    """A number of up to 60 bits that only the key's owner can compute."""
    return F.conv(F.left(F.sha2(F.concat(key, F.lit(":"), value.cast("string")), 256), F.lit(15)), 16, 10).cast("bigint")


def _power(digits: Column) -> Column:
    return F.pow(F.lit(10.0), digits).cast("bigint")


def _rounds(number: Column, digits: Column, keys: list[str], back: bool) -> Column:
    low = _power(F.floor(digits / 2))
    high = _power(digits - F.floor(digits / 2))
    state = lambda x, y, of_x, of_y: F.struct(x.cast("bigint").alias("x"), y.cast("bigint").alias("y"), of_x.alias("of_x"), of_y.alias("of_y"))

    def forth_step(s: Column, key: Column) -> Column:
        return state(s["y"], F.pmod(s["x"] + _keyed(key, s["y"]), s["of_x"]), s["of_y"], s["of_x"])

    def back_step(s: Column, key: Column) -> Column:
        return state(F.pmod(s["y"] - _keyed(key, s["x"]), s["of_y"]), s["x"], s["of_y"], s["of_x"])

    listed = F.array(*[F.lit(k) for k in (reversed(keys) if back else keys)])
    # The halves change places every round and are back after an even number of them.
    return F.aggregate(listed, state(F.floor(number / low), number % low, high, low), back_step if back else forth_step, lambda s: s["x"] * s["of_y"] + s["y"])


def permuted(number: Column, digits: Column, keys: list[str]) -> Column:
    """Where a keyed permutation of all numbers of ``digits`` digits takes ``number``."""
    return _rounds(number, digits, keys, back=False)


def restored(number: Column, digits: Column, keys: list[str]) -> Column:
    """The number that :func:`permuted` took to ``number``."""
    return _rounds(number, digits, keys, back=True)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def new_number(value: Column, place: Column, places: Column, keys: list[str]) -> Column:
    """``value`` with its digits replaced by those of the number at ``place`` of ``places``.

    Should that be the old number, the one as far behind all places is taken.
    """
    old = _digits(value)
    size = F.char_length(old)
    short = F.least(size, F.lit(MOST_DIGITS))

    def number(at: Column) -> Column:
        last = F.lpad(permuted(at % _power(short), short, keys).cast("string"), short, F.lit("0"))
        first = F.transform(F.sequence(F.lit(1), size - short), lambda i: (_keyed(F.lit(keys[0]), F.concat_ws("/", at, i)) % 10).cast("string"))
        return F.when(size > short, F.concat(F.array_join(first, ""), last)).otherwise(last)

    # As an element of an array the first choice is computed once.
    chosen = F.transform(F.array(number(place)), lambda new: F.when(new != old, new).otherwise(number(place + places)))[0]
    filled = F.transform(F.array(chosen), lambda new: F.array_join(
        F.zip_with(F.split(value, "[0-9]", -1), F.transform(F.sequence(F.lit(1), size), lambda i: F.substring(new, i, F.lit(1))), lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), ""
    ))[0]
    return F.when(size > 0, filled).otherwise(value)


def number_persons(person: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """Every person key, normalized, with its place in the order of all; written once."""
    keys = person.where(F.col(key).isNotNull()).select(key_norm(key).alias("_mk")).distinct()
    return scratch.materialize(numbered(keys, ["_mk"], scratch, "person_keys"), "person_numbers")


def invented_identities(person: DataFrame, places: DataFrame, key: str, secret: str) -> DataFrame:
    """Every person's new identity: ``_mk`` and the new values, prefixed ``_id_``.

    Names and address follow from the person's number alone. ``places`` comes
    from :func:`number_persons`.
    """
    most = places.agg(F.max("total")).first()[0] or 0
    if 2 * len(PHONES) * most > 10**UNIQUE_DIGITS:
        raise ValueError(f"{most} persons are too many for phone numbers of {UNIQUE_DIGITS} digits")
    pos, total = F.col("pos"), F.col("total")
    code = F.translate(pos.cast("string"), "0123456789", "abcdefghij")
    names = F.array(*[F.lit(n) for n in FIRST_NAMES])
    name = lambda shift: F.get(names, ((pos + shift) % len(FIRST_NAMES)).cast("int"))
    same = F.lower(F.trim(F.coalesce("first_name", F.lit("")))) == F.lower(name(0))
    ssn_keys, phone_keys = round_keys(secret, "ssn"), round_keys(secret, "phone")
    phones = [new_number(F.col(c), pos * len(PHONES) + i, total * len(PHONES), phone_keys).alias(f"_id_{c}") for i, c in enumerate(PHONES)]
    joined = person.join(places, key_norm(person[key]) == places["_mk"])
    return joined.select(
        "_mk", F.concat(F.lit("Testt"), code).alias("_id_last_name"), F.when(same, name(1)).otherwise(name(0)).alias("_id_first_name"),
        new_number(F.col("ssn"), pos, total, ssn_keys).alias("_id_ssn"), F.concat((pos + 1).cast("string"), F.lit(" Test Street")).alias("_id_address1"), *phones,
    )


def find_persons(masked: DataFrame, places: DataFrame, secret: str, column: str = "ssn") -> DataFrame:
    """``masked`` with ``person_key``, the normalized key of the person whose masked ssn is in ``column``.

    Null where the number is no masked one of at least ``UNIQUE_DIGITS`` digits.
    """
    digits = _digits(masked[column])
    size = F.char_length(digits)
    last = F.when(size >= UNIQUE_DIGITS, F.right(digits, F.least(size, F.lit(MOST_DIGITS))))
    most = places.agg(F.max("total")).first()[0] or 0
    place = restored(last.cast("bigint"), F.char_length(last), round_keys(secret, "ssn"))
    found = masked.withColumn("_place", place).withColumn("_place", F.when(F.col("_place") >= most, F.col("_place") - most).otherwise(F.col("_place")))
    return found.join(places.select(F.col("pos").alias("_place"), F.col("_mk").alias("person_key")), "_place", "left").drop("_place")
