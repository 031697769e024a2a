"""Format-preserving pseudonyms for personal data and secrets in texts.

Every found value is checked and split into symbols (digits, letters, octets,
a day number), and the symbols are permuted by a keyed Feistel network: each
round shifts one half of them, each within its own range, by amounts hashed
from the key and the other half. The result has the same format and passes the
same check, equal values get equal pseudonyms in every document, different
values get different ones, and without the key nothing leads back.

All of it is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.llm.text import fresh_name

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
# Digits per group on cards; one row per set of shapes that never start alike.
CARD_SHAPES = (
    r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]\d{3}){3}|\d{6}[ -]\d{13}",
    r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}",
)
CARD_START, CARD_END = r"(?<![\d.])", r"(?!\d)"
CARD = f"{CARD_START}(?:{'|'.join(CARD_SHAPES)}){CARD_END}"
PHONE_START, PHONE_END = r"(?<![\d.])\(?[2-9]\d{2}\)?[ .-]{0,2}[2-9]\d{2}[ .-]", r"\d{4}(?!\d)"
PHONE = PHONE_START + PHONE_END
SOCIAL_SECURITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"
DATE = r"(?<![\d-])(?:19|20)\d{2}-[01]\d-[0-3]\d(?![\d-])"
# The name before the value, which stays: password=, token: ", AKIA.
SECRET_NAME = r"(?:(?:[Pp]assword|PASSWORD|[Ss]ecret|SECRET|[Tt]oken|TOKEN|[Aa]pi_?[Kk]ey|API_KEY)\s{0,3}[=:]\s{0,3}[\"']?|\bAKIA)"
# Punctuation that closes a sentence or bracket after the value is not part of it.
SECRET = SECRET_NAME + r"[!#-&(-~]{6,}(?<![.,;:!?)\]}>])"
# Every value holds one of these characters; most texts hold none of them.
HINT = r"[0-9@=:]|AKIA"

# Ranges of characters that are permuted among themselves, by class letter.
ALPHABETS = {
    "d": "0123456789",
    "n": "23456789",
    "h": "0123456789abcdef",
    "l": "abcdefghijklmnopqrstuvwxyz",
    "u": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
# Days from 1900-01-01 to 2099-12-31 are 17 times 4297.
FIRST_DAY, DAY_RANGES = "1900-01-01", (17, 4297)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def permuted(symbols: Column, ranges: Column, key: str, kind: str) -> Column:
    """Keyed permutation of an array of ints, each from 0 to its range - 1.

    Symbols with a range of 0 or 1 stay as they are.
    """

    def changes(position: Column, turn: Column) -> Column:
        return (position * 2 < F.size(ranges)) == (turn % 2 == 0)

    def shifted(state: Column, turn: Column, digest: Column) -> Column:
        def symbol_after(symbol: Column, position: Column) -> Column:
            amount = F.conv(F.substring(digest, position % 32 * 4 + 1, F.lit(4)), 16, 10).cast("int")
            own = F.get(ranges, position)
            return F.when(changes(position, turn) & (own > 1), F.pmod(symbol + amount, own)).otherwise(symbol)

        return F.transform(state, symbol_after)

    def one_round(state: Column, turn: Column) -> Column:
        rest = F.filter(state, lambda _, position: ~changes(position, turn)).cast("array<string>")
        seed = F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), F.array_join(rest, ","))
        return _let(F.sha2(seed, 512), lambda digest: shifted(state, turn, digest)).cast("array<int>")

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), symbols.cast("array<int>"), one_round)


def _classes(value: Column) -> Column:
    """The class letter of every character; `.` for those that stay."""
    for pattern, letter in ((r"[^0-9A-Za-z]", "."), (r"[A-Z]", "U"), (r"[a-z]", "l"), (r"[0-9]", "d"), (r"U", "u")):
        value = F.regexp_replace(value, pattern, letter)
    return value


def _permuted_text(value: Column, classes: Column, key: str, kind: str) -> Column:
    """Permutes the characters of an ASCII text within their classes."""

    def alphabet(letter: Column) -> Column:
        found = F.lit("")
        for name, characters in ALPHABETS.items():
            found = F.when(letter == name, characters).otherwise(found)
        return found

    def with_alphabets(alphabets: Column) -> Column:
        characters = F.split(value, "")
        numbers = F.zip_with(characters, alphabets, lambda character, own: F.instr(own, character) - 1)
        after = permuted(numbers, F.transform(alphabets, F.length), key, kind)
        new = F.zip_with(after, alphabets, lambda number, own: F.substring(own, number + 1, F.lit(1)))
        return F.array_join(F.zip_with(characters, new, lambda old, n: F.when(n == "", old).otherwise(n)), "")

    return _let(F.transform(F.split(classes, ""), alphabet), with_alphabets)


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a string of digits, the last one being the check digit."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (i % 2 + 1))
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + F.when(n > 9, n - 9).otherwise(n))


def _card_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[ -]", "")


def _with_digits(value: Column, change: Callable[[Column], Column]) -> Column:
    """`value` with its digits changed as one number, whatever stands between them."""

    def put_back(digits: Column) -> Column:
        def character(old: Column, position: Column) -> Column:
            number = F.length(F.regexp_replace(F.substring(value, F.lit(1), position + 1), "[^0-9]", ""))
            return F.when(old.between("0", "9"), F.substring(digits, number, F.lit(1))).otherwise(old)

        return F.array_join(F.transform(F.split(value, ""), character), "")

    return _let(_let(F.regexp_replace(value, "[^0-9]", ""), change), put_back)


def _other_card(value: Column, key: str) -> Column:
    """Permutes all digits after the first and renews the check digit."""

    def checked(permuted_digits: Column) -> Column:
        body = F.substring(permuted_digits, F.lit(1), F.length(permuted_digits) - 1)
        return F.concat(body, F.pmod(-_luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))

    def changed(digits: Column) -> Column:
        classes = F.concat(F.lit("."), F.repeat(F.lit("d"), F.length(digits) - 2), F.lit("."))
        return _let(_permuted_text(digits, classes, key, "card"), checked)

    return _with_digits(value, changed)


def _other_address(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    return F.array_join(permuted(octets, F.array_repeat(F.lit(256), 4), key, "address").cast("array<string>"), ".")


def _other_date(value: Column, key: str) -> Column:
    day = F.datediff(F.try_to_date(value), F.lit(FIRST_DAY).cast("date"))
    symbols = F.array(F.floor(day / DAY_RANGES[1]), F.pmod(day, F.lit(DAY_RANGES[1])))
    return _let(
        permuted(symbols, F.array(*map(F.lit, DAY_RANGES)), key, "date"),
        lambda s: F.date_add(F.lit(FIRST_DAY).cast("date"), F.get(s, F.lit(0)) * DAY_RANGES[1] + F.get(s, F.lit(1))).cast("string"),
    )


def _other_phone(value: Column, key: str) -> Column:
    """Area and exchange codes keep a first digit from 2 to 9."""
    return _with_digits(value, lambda digits: _permuted_text(digits, F.lit("nddndddddd"), key, "phone"))


def _other_email(value: Column, key: str) -> Column:
    """Permutes all but the last label of the domain."""
    last = F.length(F.regexp_extract(value, r"\.[A-Za-z]+$", 0))
    classes = F.concat(F.substring(_classes(value), F.lit(1), F.length(value) - last), F.repeat(F.lit("."), last))
    return _permuted_text(value, classes, key, "email")


def _other_secret(value: Column, key: str) -> Column:
    name = F.length(F.regexp_extract(value, "^" + SECRET_NAME, 0))
    rest = F.substring(value, name + 1, F.length(value))
    hexadecimal = rest.rlike(r"^[0-9a-f]+[\"']?$")
    classes = F.when(hexadecimal, F.regexp_replace(rest, r"[0-9a-f]", "h")).otherwise(_classes(rest))
    return F.concat(F.substring(value, F.lit(1), name), _permuted_text(rest, classes, key, "secret"))


@dataclass(frozen=True)
class Kind:
    """A kind of value: how it is found, checked and replaced."""

    pattern: str
    valid: Callable[[Column], Column]
    replaced: Callable[[Column, str], Column]


def _any(value: Column) -> Column:
    return F.lit(True)


KINDS = (
    Kind(SECRET, _any, _other_secret),
    Kind(EMAIL, _any, _other_email),
    Kind(ADDRESS, lambda v: F.forall(F.split(v, r"\.").cast("array<int>"), lambda n: n < 256), _other_address),
    Kind(DATE, lambda v: F.try_to_date(v).isNotNull(), _other_date),
    Kind(SOCIAL_SECURITY, _any, lambda v, key: _permuted_text(v, _classes(v), key, "ssn")),
    Kind(PHONE, _any, _other_phone),
    Kind(CARD, lambda v: _luhn_sum(_card_digits(v)) % 10 == 0, _other_card),
)


def _pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a found value; the value itself if it fails its check."""
    result = value
    for kind in reversed(KINDS):
        own = F.when(kind.valid(value), kind.replaced(value, key)).otherwise(value)
        result = F.when(value.rlike(f"^(?:{kind.pattern})$"), own).otherwise(result)
    return result


def _pattern(text: Column) -> Column:
    """Pattern of all values in a text, in which only cards with a right check digit count.

    Candidates for cards may overlap each other and other values. They are all
    checked first, and those that pass are named in the pattern, so that a
    number that fails hides nothing. A phone number doesn't take a card's start.
    """
    candidates = [F.regexp_extract_all(text, F.lit(f"{CARD_START}(?=({shapes}){CARD_END})"), F.lit(1)) for shapes in CARD_SHAPES]
    valid = F.filter(F.array_distinct(F.concat(*candidates)), lambda value: _luhn_sum(_card_digits(value)) % 10 == 0)
    others = "|".join(kind.pattern for kind in KINDS if kind.pattern not in (PHONE, CARD))

    def with_cards(cards: Column) -> Column:
        named = F.concat(F.lit(f"{CARD_START}(?=\\d)(?:"), F.array_join(cards, "|"), F.lit(f"){CARD_END}"))
        phone = F.concat(F.lit(f"{PHONE_START}(?!"), named, F.lit(f"){PHONE_END}"))
        return F.when(F.size(cards) > 0, F.concat_ws("|", F.lit(others), named, phone)).otherwise(f"{others}|{PHONE}")

    return F.when(text.rlike(CARD), _let(valid, with_cards)).otherwise(f"{others}|{PHONE}")


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """`docs` with personal data and secrets in the text column replaced.

    Found are e-mail addresses, IPv4 addresses, ISO dates from 1900 to 2099,
    US social security and phone numbers, card numbers with a right check
    digit (unbroken or grouped as on cards), and passwords, tokens and keys
    written after their name. Cards and phone numbers get the same new digits
    however they are grouped. Numbers that fail their check, all other text, null
    and empty texts, and the other columns stay as they are. `count_column` adds the number of values
    replaced (0 for a null text).
    """
    pattern = "|".join(kind.pattern for kind in KINDS)
    text = F.col(text_column)
    pieces = fresh_name(docs, "pieces_")

    def cut(own: Column) -> Column:
        return F.struct(F.split(text, own, -1).alias("between"), F.regexp_extract_all(text, own, F.lit(0)).alias("values"))

    found = F.when(text.rlike(HINT) & text.rlike(pattern), _let(_pattern(text), cut))
    values, between = F.col(f"{pieces}.values"), F.col(f"{pieces}.between")
    new = F.transform(values, lambda value: _pseudonym(value, key))
    changed = docs.withColumn(pieces, found).withColumn(
        pieces, F.when(F.col(pieces).isNotNull(), F.struct(between.alias("between"), values.alias("values"), new.alias("new")))
    )
    new = F.col(f"{pieces}.new")
    joined = F.array_join(F.zip_with(between, new, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    columns = {text_column: F.when(F.col(pieces).isNotNull(), joined).otherwise(text)}
    if count_column:
        differ = F.filter(F.zip_with(values, new, lambda old, value: old != value), lambda d: d)
        columns[count_column] = F.coalesce(F.when(F.col(pieces).isNotNull(), F.size(differ)), F.lit(0))
    return changed.withColumns(columns).drop(pieces)
