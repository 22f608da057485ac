"""Replace personal data by keyed pseudonyms that keep their format.

Card, account (IBAN), phone and social security numbers, IP addresses and
dates are found by pattern and validated, and each is mapped by a keyed
Feistel network to another valid value of the same format. The map is a
permutation, so equal values stay equal and different ones stay different in
all documents, and nobody without the key can undo it. Mail addresses and
secrets have no numeric format; they get a keyed label.

All of it is column expressions: texts without a match pass through as they
are, the others are put together again from the parts between the matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

MAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ASSIGNED = (r"(?i:password|passwd|pwd|secret|token|api[_-]?key)"
            r"[ ]?[=:][ ]?[\"']?[A-Za-z0-9+/_.-]{8,}")
ACCESS_KEY = r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b"
# Any area code counts in brackets or after +1, else only those that are in use.
PHONE = (r"(?<![\w+])(?:(?:\+?1[ .-]?)?\(\d{3}\) ?|\+1[ .-]?\d{3}[ .-]?|(?:1[ .-]?)?[2-9]\d{2}[.-])"
         r"\d{3}[ .-]\d{4}(?!\w)|(?<![\w+.,-])(?<!\d )[2-9]\d\d [2-9]\d\d \d{4}(?! ?\d|\w)")
# A country code other than 1, then 8 to 15 digits in all.
ABROAD = (r"(?<![\w+])\+(?=[2-9](?:[ .()-]{0,2}\d){7,14}(?!\d))[2-9]\d{0,2}"
          r"(?:[ .-]?(?:\(\d{1,5}\)|\d{1,14})){1,6}(?!\w)")
# A country, check digits, a bank, and groups of an account number.
ACCOUNT = (r"(?<!\w)[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|"
           r" [A-Z0-9]{4}(?: (?=[A-Z]*\d)[A-Z0-9]{4}){1,6}(?: [A-Z0-9]{1,3})?)(?!\w)")
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS = rf"(?<![\w.]){BYTE}(?:\.{BYTE}){{3}}(?!\.?\w)"
GROUP = "[0-9A-Fa-f]{1,4}"
LONG_ADDRESS = (rf"(?<![\w:.])(?:(?:{GROUP}:){{7}}{GROUP}|(?=[A-Fa-f:]*\d)(?!(?:{GROUP}::?){{7}})"
                rf"(?:{GROUP}:){{1,6}}(?::{GROUP}){{1,6}})(?![\w:])")
YEAR = r"(?:19|20)\d\d"
MONTH = (r"(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?"
         r"|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)")
DATE = (rf"(?<![\w/.-])(?:{YEAR}(?:-\d\d-|/\d\d/)\d\d|\d\d(?:/\d\d/|\.\d\d\.){YEAR}"
        rf"|\d\d? {MONTH} {YEAR}|{MONTH} \d\d?, {YEAR})(?![\w/-]|\.\d)")
LAYOUTS = ["yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "yyyy/MM/dd", "dd.MM.yyyy",
           "d MMMM yyyy", "d MMM yyyy", "MMMM d, yyyy", "MMM d, yyyy"]
OTHER = "|".join([ASSIGNED, MAIL, ACCESS_KEY, ACCOUNT, PHONE, ABROAD, SOCIAL, DATE, ADDRESS,
                  LONG_ADDRESS])
# Neighbouring groups of digits, 13 digits or more, up to where other data starts.
DIGITS = (r"(?<![\w.])(?=\d(?:[ -]?\d){12})\d++(?!\w)"
          rf"(?:[ -](?!{OTHER})\d++(?!\w))*+")
ANY = f"{OTHER}|{DIGITS}"
# Ways to write a card number, usual ones first. Only the check digit tells
# which of the groups are one, so all places are tried.
CARDS = [rf"(?<!\d)(?=({card})(?!\d))" for card in (
    r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}",
    r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}")] + [r"(?<!\d)(\d(?:[ -]?\d){12,18})(?!\d)"]

# Dates are permuted among the 17 * 4297 days from 1900 to 2099.
FIRST_DAY = "1900-01-01"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _keyed(key: Column, *values: Column) -> Column:
    """A non-negative long that only holders of the key can compute."""
    digest = F.sha2(F.concat_ws("|", key, *values, key), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(value: Column, left: Column, right: Column, key: Column, kind: str) -> Column:
    """Another number below ``left * right``, by a permutation of them all."""
    def round_(pair: Column, i: Column) -> Column:
        high = F.pmod(pair["high"] + _keyed(key, F.lit(kind), i, F.lit("a"), pair["low"]), left)
        return _bound(high, lambda h: F.struct(
            h.alias("high"),
            F.pmod(pair["low"] + _keyed(key, F.lit(kind), i, F.lit("b"), h), right).alias("low")))

    start = F.struct(F.floor(value / right).cast("long").alias("high"),
                     F.pmod(value, right).alias("low"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, round_,
                       lambda pair: pair["high"] * right + pair["low"])


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _with_digits(match: Column, digits: Column) -> Column:
    """``match`` with its digits replaced in order and all else kept."""
    return F.array_join(F.zip_with(F.split(match, "[0-9]", -1), F.split(digits, ""),
                                   lambda other, digit: F.concat(other, F.coalesce(digit, F.lit("")))), "")


def _permuted_digits(digits: Column, count: Column, key: Column, kind: str) -> Column:
    half = F.pow(F.lit(10), F.floor(count / 2)).cast("long")
    rest = F.pow(F.lit(10), count - F.floor(count / 2)).cast("long")
    return F.lpad(permuted(digits.cast("long"), half, rest, key, kind).cast("string"), 20, "0") \
        .substr(F.lit(21) - count, count)


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum of a card number; a valid one's ends in 0."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(
            2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _card(card: Column, key: Column) -> Column:
    def replaced(digits: Column) -> Column:
        # The first digit names the kind of card, the last one is the check digit.
        inner = F.length(digits) - 2
        payload = F.concat(digits.substr(F.lit(1), F.lit(1)), _permuted_digits(
            digits.substr(F.lit(2), inner), inner, key, "card"))
        full = _bound(payload, lambda p: F.concat(
            p, F.pmod(-luhn_sum(F.concat(p, F.lit("0"))), F.lit(10)).cast("string")))
        return _with_digits(card, full)

    return _bound(_digits(card), replaced)


def _cards(match: Column, key: Column) -> Column:
    """``match`` with the valid card numbers among its digits replaced."""
    written = F.concat(*[F.regexp_extract_all(match, F.lit(card), F.lit(1)) for card in CARDS])
    valid = F.filter(written, lambda card: luhn_sum(_digits(card)) % 10 == 0)
    return F.aggregate(valid, match, lambda text, card: F.replace(text, card, _card(card, key)))


def _tail(match: Column, count: Column, key: Column, kind: str) -> Column:
    """The last ``count`` digits permuted."""
    return _bound(_digits(match), lambda d: _with_digits(match, F.concat(
        d.substr(F.lit(1), F.length(d) - count),
        _permuted_digits(F.right(d, count), count, key, kind))))


def _remainder(account: Column) -> Column:
    """An account number modulo 97, letters counting from 10 on and the first
    four characters last; valid ones leave 1."""
    signs = F.split(F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4)), "")
    return F.aggregate(signs, F.lit(0), lambda rest, sign: F.when(
        sign.rlike("[A-Z]"), (rest * 100 + F.ascii(sign) - 55) % 97).otherwise(
        (rest * 10 + F.ascii(sign) - 48) % 97))


def _account(account: Column, key: Column) -> Column:
    """Country and letters stay, all digits change. More than 16 digits are
    permuted in two parts."""
    def replaced(own: Column) -> Column:
        digits = _digits(own)
        tail = F.least(F.length(digits), F.lit(16))
        head = F.length(digits) - tail
        other = F.concat(
            _permuted_digits(F.concat(F.lit("0"), digits.substr(F.lit(1), head)), head, key, "bank"),
            _permuted_digits(F.right(digits, tail), tail, key, "account"))
        return _with_digits(own, other)

    country = F.substring(account, 1, 2)
    plain = F.replace(account, F.lit(" "), F.lit(""))
    return _bound(replaced(F.substring(plain, 5, 40)), lambda own: F.concat(
        country, F.lpad((98 - _remainder(F.concat(country, F.lit("00"), own))).cast("string"), 2, "0"), own))


def _accounts(match: Column, key: Column) -> Column:
    """``match`` with the account number that it starts with replaced. Groups
    at its end may belong to the text behind."""
    groups = F.split(match, " ")
    written = F.transform(F.sequence(F.lit(0), F.least(F.size(groups) - 1, F.lit(4))), lambda left:
                          F.array_join(F.slice(groups, F.lit(1), F.size(groups) - left), " "))
    valid = F.filter(written, lambda w: (F.length(w) > 14) & (
        _remainder(F.replace(w, F.lit(" "), F.lit(""))) == 1))

    def spaced(old: Column) -> Column:
        new = _account(old, key)
        return F.concat(F.when(old.contains(" "), F.rtrim(F.regexp_replace(new, "(.{4})", "$1 ")))
                        .otherwise(new), F.substr(match, F.length(old) + 1))

    return F.when(F.size(valid) > 0, spaced(F.get(valid, F.lit(0)))).otherwise(_cards(match, key))


def _social(match: Column, key: Column) -> Column:
    """Another of the 898 areas, 99 groups and 9999 serials that are valid."""
    area, group, serial = (F.split_part(match, F.lit("-"), F.lit(i)).cast("long") for i in (1, 2, 3))
    # Area 666 is left out.
    number = ((area - 1 - (area > 666).cast("long")) * 99 + group - 1) * 9999 + serial - 1
    other = permuted(number, F.lit(898 * 99), F.lit(9999), key, "social")

    def written(n: Column) -> Column:
        place = F.floor(n / (99 * 9999)).cast("long")
        return F.format_string("%03d-%02d-%04d", place + 1 + (place >= 665).cast("long"),
                               F.floor(n / 9999).cast("long") % 99 + 1, n % 9999 + 1)

    return _bound(other, written)


def _address(match: Column, key: Column) -> Column:
    parts = F.split(match, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p.cast("long"))
    other = permuted(number, F.lit(65536), F.lit(65536), key, "address")
    return _bound(other, lambda n: F.array_join(F.transform(
        F.array(*[F.lit(s) for s in (24, 16, 8, 0)]),
        lambda s: F.pmod(F.floor(n / F.pow(F.lit(2), s)).cast("long"), F.lit(256)).cast("string")), "."))


def _long_address(match: Column, key: Column) -> Column:
    """Another IPv6 address, written in full."""
    def half(groups: Column, start: int) -> Column:
        return F.conv(F.array_join(F.slice(groups, start, 4), ""), 16, -10).cast("long")

    def mixed(pair: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, F.lit("long address"), i, pair["low"], key), 256)
        return F.struct(pair["low"].alias("high"), pair["high"].bitwiseXOR(
            F.conv(F.substring(digest, 1, 16), 16, -10).cast("long")).alias("low"))

    # "::" stands for as many groups of zeros as are missing.
    missing = 8 - F.regexp_count(match, F.lit(GROUP))
    full = F.replace(match, F.lit("::"), F.concat(F.lit(":"), F.repeat(F.lit("0:"), missing)))
    groups = F.transform(F.split(full, ":"), lambda group: F.lpad(group, 4, "0"))
    other = _bound(groups, lambda g: F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(half(g, 1).alias("high"), half(g, 5).alias("low")), mixed,
        lambda pair: F.format_string("%016x%016x", pair["high"], pair["low"])))
    return F.regexp_replace(other, "(.{4})(?=.)", "$1:")


def _date(match: Column, key: Column) -> Column:
    def read(layout: str) -> Column:
        day = F.to_date(F.try_to_timestamp(match, F.lit(layout)))
        return F.when(day.isNotNull(), F.struct(day.alias("day"), F.lit(layout).alias("layout")))

    def moved(found: Column) -> Column:
        number = F.datediff(found["day"], F.lit(FIRST_DAY).cast("date")).cast("long")
        other = permuted(number, F.lit(17), F.lit(4297), key, "date").cast("int")
        return F.call_function("date_format", F.date_add(F.lit(FIRST_DAY).cast("date"), other), found["layout"])

    return F.coalesce(_bound(F.coalesce(*map(read, LAYOUTS)), moved), match)


def _label(value: Column, key: Column) -> Column:
    return F.substring(F.sha2(F.concat(key, value, key), 256), 1, 12)


def pseudonym(match: Column, key: Column) -> Column:
    """What stands for one match of ``ANY``; not valid ones stay as they are."""
    def whole(pattern: str) -> Column:
        return match.rlike(f"^(?:{pattern})$")

    value = r"[A-Za-z0-9+/_.-]{8,}$"
    return (F.when(whole(MAIL), F.concat(F.lit("user-"), _label(F.lower(match), key),
                                         F.lit("@mail.invalid")))
            .when(whole(ASSIGNED), F.concat(F.regexp_replace(match, value, ""), F.lit("secret-"),
                                            _label(F.regexp_extract(match, value, 0), key)))
            .when(whole(ACCESS_KEY), F.concat(F.lit("secret-"), _label(match, key)))
            .when(whole(ACCOUNT), _accounts(match, key))
            .when(whole(PHONE), _tail(match, F.lit(9), key, "phone"))
            .when(whole(ABROAD), _tail(match, F.length(_digits(match)) - 3, key, "phone abroad"))
            .when(whole(SOCIAL), _social(match, key))
            .when(whole(DATE), _date(match, key))
            .when(whole(ADDRESS), _address(match, key))
            .when(whole(LONG_ADDRESS), _long_address(match, key))
            .otherwise(_cards(match, key)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced.

    All columns and rows are kept, repeated ones too; null and empty texts and
    texts without personal data stay as they are. The same key gives the same
    pseudonyms in every run and table.
    """
    text = F.col("text")
    # Read by a subquery, the key stands in no plan or log.
    name = "key" + "_" * max(map(len, docs.columns))
    secret = docs.sparkSession.createDataFrame([(key,)], "key string")
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)),
                        lambda match: pseudonym(match, F.col(name)))
    joined = F.array_join(F.zip_with(F.split(text, ANY, -1), found, lambda between, new: F.concat(
        between, F.coalesce(new, F.lit("")))), "")
    return (docs.withColumn(name, secret.scalar())
            .withColumn("text", F.when(text.rlike(ANY), joined).otherwise(text)).drop(name))
