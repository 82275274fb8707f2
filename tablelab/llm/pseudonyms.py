"""Format-preserving pseudonyms for personal data in texts.

Card and bank numbers, phone numbers, addresses of people and machines, dates and keys are
validated by their own rules and then permuted, under a secret key, among the values of the
same format. Equal values get equal pseudonyms in every document, so they stay linked.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.graph import read_table

TURNS = 8
# What each kind of value looks like; the first that fits a stretch of text names it.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "date": r"(?<![\d-])(?:1[89]|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-]*\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]*\d)",
    "bank": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    # Groups have at least four digits, but for the last one.
    "card": r"(?<![\d-])(?=\d{4})\d(?:(?:[ -](?=\d{4}|\d+(?![ -]?\d)))?\d){12,18}(?![\d-]*\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(?\d{2,4}\)?[ .-]\d{3,4}[ .-]\d{3,4}(?!\d)|\+\d{8,15}(?!\d)",
    "key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "secret": r"(?:password|passwd|secret|token)=[^\s\"'&<>]+",
    "hex": r"\b(?=[0-9a-f]*\d)(?=\d*[a-f])[0-9a-f]{32,64}\b",
}
ANY_KIND = "|".join(f"(?:{pattern})" for pattern in KINDS.values())
DIGITS, LOWER, UPPER, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"
# Dates are permuted within 270 x 270 days, counted from this one in both directions.
DATE_SIDE, FIRST_DATE = 270, "1880-01-01"


def with_value(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def feistel(digits: Column, sizes: Column, key: str) -> Column:
    """Permute a list of digits, each below its own size in ``sizes``, among all lists with these sizes.

    In turn, each half is shifted digit by digit by a keyed hash of the other, so every turn can be undone.
    """
    half = F.floor(F.size(digits) / 2)

    def turn(state: Column, number: Column) -> Column:
        moved = number % 2
        fixed = F.filter(state, lambda _, i: (i < half).cast("int") == moved)
        digest = F.sha2(F.concat_ws(",", F.lit(key), number.cast("string"), F.concat_ws(".", sizes.cast("array<string>")),
                                    F.concat_ws(".", fixed.cast("array<string>"))), 512)
        return with_value(digest, lambda d: F.transform(state, lambda x, i: F.when(
            (i < half).cast("int") == moved, x).otherwise(
            F.pmod(x + F.conv(F.substring(d, (i % 16) * 8 + 1, F.lit(8)), 16, 10).cast("long"), sizes[i]))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TURNS)), digits, turn)


def permuted_text(value: Column, key: str, *alphabets: str) -> Column:
    """Permute each character within the first alphabet that has it; other characters stay."""

    def alphabet_of(char: Column) -> Column:
        found = char
        for letters in reversed(alphabets):
            found = F.when(F.position(char, F.lit(letters)) > 0, F.lit(letters)).otherwise(found)
        return found

    def permute(state: Column) -> Column:
        chars, letters = state["chars"], state["letters"]
        digits = F.transform(chars, lambda c, i: (F.position(c, letters[i]) - 1).cast("long"))
        sizes = F.transform(letters, lambda x: F.length(x).cast("long"))
        return F.array_join(F.transform(feistel(digits, sizes, key),
                                        lambda x, i: F.substring(letters[i], x.cast("int") + 1, F.lit(1))), "")

    return with_value(F.split(value, ""), lambda chars: with_value(
        F.struct(chars.alias("chars"), F.transform(chars, alphabet_of).alias("letters")), permute))


def after(value: Column, prefix: str, use) -> Column:
    """``use`` on what follows the part of the value that ``prefix`` matches."""
    return F.concat(F.regexp_extract(value, f"^(?:{prefix})", 0), use(F.regexp_replace(value, f"^(?:{prefix})", "")))


def without_separators(value: Column, use) -> Column:
    """``use`` on the letters and digits of the value; what stands between them returns to its place."""

    def put_back(new: Column) -> Column:
        place = lambda i: F.length(F.regexp_replace(F.left(value, i + 1), "[^A-Za-z0-9]", ""))
        return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
            F.regexp_like(c, F.lit("[A-Za-z0-9]")), F.substring(new, place(i), F.lit(1))).otherwise(c)), "")

    return with_value(use(F.regexp_replace(value, "[^A-Za-z0-9]", "")), put_back)


def check_digit(number: Column) -> Column:
    """The Luhn check digit of a number without its own."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda total, d: total + d), F.lit(10))


def remainder(number: Column) -> Column:
    """A bank number's remainder by 97, with its first four characters read last and A to Z as 10 to 35."""
    chars = F.split(F.regexp_replace(number, "^(.{4})(.*)$", "$2$1"), "")
    values = F.transform(F.filter(chars, lambda c: c != " "), lambda c: F.position(c, F.lit(DIGITS + UPPER)) - 1)
    return F.aggregate(values, F.lit(0), lambda total, v: (total * F.when(v > 9, 100).otherwise(10) + v) % 97)


def valid_part(value: Column) -> Column:
    """The value, if it is no card or bank number or one with right check digits.

    If only what precedes its last group is such a number, that part; otherwise null.
    """
    is_card, is_bank = (F.regexp_like(value, F.lit(f"^(?:{KINDS[kind]})$")) for kind in ("card", "bank"))

    def right(number: Column) -> Column:
        digits = F.regexp_replace(number, r"\D", "")
        return F.when(is_bank, (F.length(number) > 14) & (remainder(number) == 1)).otherwise(
            (F.length(digits) > 12) & (check_digit(F.left(digits, F.length(digits) - 1)) == F.right(digits, F.lit(1)).cast("int")))

    shorter = F.regexp_replace(value, "[ -][A-Z0-9]+$", "")
    return F.when(~is_card & ~is_bank, value).when(right(value), value).when(right(shorter), shorter)


def bank_pseudonym(value: Column, key: str) -> Column:
    """Permute all but the country, and compute the check digits anew."""
    country, rest = F.left(value, F.lit(2)), F.substring(value, F.lit(5), F.length(value))
    return with_value(permuted_text(rest, key, DIGITS, UPPER), lambda new: F.concat(
        country, F.lpad((98 - remainder(F.concat(country, F.lit("00"), new))).cast("string"), 2, "0"), new))


def card_pseudonym(value: Column, key: str) -> Column:
    """Permute all digits but the last, which becomes the new check digit."""
    return with_value(permuted_text(F.left(value, F.length(value) - 1), key, DIGITS),
                      lambda new: F.concat(new, check_digit(new).cast("string")))


def date_pseudonym(value: Column, key: str) -> Column:
    """Another day of the same span of 72,900 days; a date that doesn't exist stays."""
    span = DATE_SIDE * DATE_SIDE
    days = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DATE).cast("date")).cast("long")
    return F.coalesce(with_value(days, lambda day: with_value(
        feistel(F.array(F.floor(F.pmod(day, F.lit(span)) / DATE_SIDE), F.pmod(day, F.lit(DATE_SIDE))),
                F.array(F.lit(DATE_SIDE).cast("long"), F.lit(DATE_SIDE).cast("long")), key),
        lambda new: F.date_add(F.lit(FIRST_DATE).cast("date"), (
            F.floor(day / span) * span + new[0] * DATE_SIDE + new[1]).cast("int")).cast("string"))), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value that one of ``KINDS`` found."""
    address = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    of_kind = {
        "email": F.concat(permuted_text(F.regexp_extract(value, "^[^@]*", 0), key, DIGITS, LOWER, UPPER),
                          F.regexp_extract(value, "@.*$", 0)),
        "ip": F.array_join(feistel(address, F.array(*[F.lit(256).cast("long")] * 4), key).cast("array<string>"), "."),
        "date": date_pseudonym(value, key),
        "ssn": permuted_text(value, key, DIGITS),
        "bank": without_separators(value, lambda v: bank_pseudonym(v, key)),
        "card": without_separators(value, lambda v: card_pseudonym(v, key)),
        # Area and exchange codes never start with 0 or 1, so these two only trade places.
        "phone": after(value, r"\+\d{1,3}[ .-]|\+", lambda number: without_separators(
            number, lambda v: permuted_text(v, key, "01", "23456789"))),
        "key": after(value, "AKIA|ASIA", lambda v: permuted_text(v, key, UPPER + DIGITS)),
        "hex": permuted_text(value, key, HEX),
    }
    out = after(value, "[a-z]+=", lambda v: permuted_text(v, key, DIGITS, LOWER, UPPER))
    for kind in reversed(of_kind):
        out = F.when(F.regexp_like(value, F.lit(f"^(?:{KINDS[kind]})$")), of_kind[kind]).otherwise(out)
    return out


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced by pseudonyms, plus their number n_replaced.

    Nothing but the values found changes, and each keeps its length or format: card and bank
    numbers stay valid, and those with wrong check digits are none; dates stay dates, and the domain of a mail address, the country code
    of a phone number and the kind of an access key stay as they are. The same ``key`` gives the
    same pseudonyms in every run, and so does the same number with other separators. An input column
    named n_replaced is replaced. A null text stays null with 0 replaced; rows are independent
    of each other, so repeated rows, and any other columns, come back as they are.
    """
    found, pieces = F.regexp_extract_all("text", F.lit(ANY_KIND), F.lit(0)), F.split("text", ANY_KIND, -1)
    docs = docs.drop("n_replaced")
    columns = docs.columns
    state = docs.select(*columns, F.transform(found, lambda v: F.struct(v.alias("all"), valid_part(v).alias("valid"))).alias("__found"))

    def new_value(v: Column) -> Column:
        rest = F.substring(v["all"], F.length(v["valid"]) + 1, F.length(v["all"]))
        return F.coalesce(F.concat(pseudonym(v["valid"], key), rest), v["all"])

    replaced = F.when(F.size("__found") > 0, with_value(F.transform("__found", new_value), lambda new: F.array_join(
        F.transform(pieces, lambda piece, i: F.concat(piece, F.coalesce(F.get(new, i), F.lit("")))), ""))).otherwise(F.col("text"))
    return state.select(*(replaced.alias(c) if c == "text" else F.col(f"`{c}`") for c in columns),
                        F.coalesce(F.size(F.filter("__found", lambda v: v["valid"].isNotNull())), F.lit(0)).alias("n_replaced"))


def pseudonymised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal values.

    The key is the session's setting ``spark.tablelab.pseudonymKey``. Without it a random key is
    used, and pseudonyms of different runs can't be linked.
    """
    key = spark.conf.get("spark.tablelab.pseudonymKey", None) or secrets.token_hex(16)
    return with_pseudonyms(read_table(spark, base_dir, "documents", "doc_id", "text"), key)
