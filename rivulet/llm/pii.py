"""Format-preserving pseudonyms for personal data in texts.

Values are found by pattern and validated. Each is permuted by a keyed Feistel network
within its own format, so that a card number stays a valid card number. What is permuted
is the bare value, without blanks, hyphens and capitals; the way it was written is then
restored. Equal values thus get equal pseudonyms in every document, however written.

These formats are looked for:

- e-mail addresses (the name changes, the domain stays) and hexadecimal secrets of 32 to 128 digits
- card numbers of 13 to 19 digits, and IBANs, both with valid check digits
- phone numbers after a plus sign, in groups of 3, 3 and 4 digits, or in five pairs that begin with 0
- dates from 1800 to 2199 as YYYY-MM-DD, DD.MM.YYYY or DD/MM/YYYY
- social security numbers as 123-45-6789
- network addresses of version 4 and 6; those of version 6 come out in full length
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import documents_table, with_fields

#: Setting that holds the secret key; whoever knows it can undo the pseudonyms.
KEY_CONF = "spark.rivulet.pseudonyms.key"
#: An even number, so that both halves end where they began.
ROUNDS = 8

EMAIL = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
SECRET = r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?|[A-Z0-9]{11,30})(?![A-Za-z0-9])"
CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?: [0-9]{4}){3}|[0-9]{4}(?:-[0-9]{4}){3})(?![0-9])"
PHONE = (
    r"(?:\+[0-9]{1,3}[ .-]?|(?<![0-9]))(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
    r"|(?<![0-9])0[1-9](?:[ .-][0-9]{2}){4}(?![0-9])|\+[1-9][0-9]{0,3}(?:[ .-]?\(?[0-9]{1,5}\)?){1,6}(?![0-9])"
)
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
GROUP = "[0-9A-Fa-f]{1,4}"
LONG_ADDRESS = f"(?<![0-9A-Za-z:])(?:(?:{GROUP}:){{7}}{GROUP}|{GROUP}(?::{GROUP}){{0,5}}::(?:{GROUP}(?::{GROUP}){{0,5}})?)(?![0-9A-Za-z:])"
DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9]|-[0-9])|(?<![0-9./])[0-9]{2}([./])[0-9]{2}\1[0-9]{4}(?![0-9]|[./][0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])"

#: Country codes of phone numbers have one digit for these zones, two for those, else three.
COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"

#: Dates from 1800 to 2199 are permuted among themselves: 400 years have 146,097 = 189 x 773 days.
FIRST_DAY, DAY_RADICES = "1800-01-01", (189, 773)
#: Valid social security numbers: 898 areas (not 000, 666 or from 900), 99 groups and 9,999 serials.
SOCIAL_RADICES = (898 * 99, 9999)
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def keyed_hash(key: str, kind: str, turn: Column, value: Column) -> Column:
    """128 hexadecimal digits that depend on the key, the format, the round and a value."""
    return F.sha2(F.concat_ws("\n", F.lit(key), F.lit(kind), turn.cast("string"), value.cast("string")), 512)


def hex_number(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("long")


def shifted(text: Column, shifts: Column, letters: int) -> Column:
    """Move each digit and letter of a text on within its own kind; other characters stay."""

    def move(c: Column, i: Column) -> Column:
        by = hex_number(F.substring(shifts, 1 + 2 * (i % 64), F.lit(2)))
        code = F.ascii(c)
        kinds = (("[0-9]", 48, 10), ("[a-z]", 97, letters), ("[A-Z]", 65, letters))
        out = F.when(F.lit(False), c)
        for pattern, first, size in kinds:
            out = out.when(c.rlike(pattern), F.char(first + (code - first + by) % size))
        return out.otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), move), "")


def permute_text(text: Column, key: str, kind: str, letters: int = 26) -> Column:
    """Permute digits among digits and letters among letters, keeping each one's place."""
    half = (F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))

    def turn(s: Column, i: Column) -> Column:
        return F.struct(s["b"].alias("a"), shifted(s["a"], keyed_hash(key, kind, i, s["b"]), letters).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def permute_number(number: Column, radices: tuple[int, int], key: str, kind: str) -> Column:
    """Permute the whole numbers below the product of two radices."""
    high, low = radices
    start = F.struct(F.floor(number / low).cast("long").alias("a"), (number % low).cast("long").alias("b"))

    def turn(s: Column, i: Column) -> Column:
        def added(part: str, other: str, size: int) -> Column:
            return (s[part] + hex_number(F.substring(keyed_hash(key, kind, i, s[other]), 1, 12))) % size

        even = i % 2 == 0
        return F.struct(F.when(even, added("a", "b", high)).otherwise(s["a"]).alias("a"), F.when(even, s["b"]).otherwise(added("b", "a", low)).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * low + s["b"])


def bound(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to an expression that needs it several times."""
    return F.transform(F.array(value), use)[0]


def bare(value: Column) -> Column:
    """Letters and digits of a value, A-Z in lower case."""
    return F.translate(F.regexp_replace(value, "[^0-9A-Za-z]", ""), CAPITALS, SMALL)


def written_like(value: Column, characters: Column) -> Column:
    """Put characters in the places of a value's letters and digits, in capitals where it has them."""

    def place(c: Column, i: Column) -> Column:
        new = F.substring(characters, F.length(bare(F.substring(value, F.lit(1), i + 1))), F.lit(1))
        return F.when(c.rlike("[0-9a-z]"), new).when(c.rlike("[A-Z]"), F.upper(new)).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), place), "")


def card_pseudonym(card: Column, key: str) -> Column:
    """All digits but the last are permuted; the last makes the number valid again."""

    def checked(digits: Column) -> Column:
        last = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(digits, d.cast("string"))))
        return F.concat(digits, last[0].cast("string"))

    plain = bare(card)
    new = bound(permute_text(F.substring(plain, F.lit(1), F.length(plain) - 1), key, "card"), checked)
    return F.when(F.call_function("luhn_check", plain), written_like(card, new))


def remainder(account: Column) -> Column:
    """An IBAN's remainder by 97, letters counted from 10 up; the country and check digits go to the end."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(n: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), (n * 10 + F.ascii(c) - 48) % 97).otherwise((n * 100 + F.ascii(c) - 87) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), add)


def account_pseudonym(account: Column, key: str) -> Column:
    """The country stays, the account is permuted and gets the check digits that make it valid."""

    def checked(number: Column) -> Column:
        check = 98 - remainder(F.concat(F.substring(bare(account), 1, 2), F.lit("00"), number))
        return F.concat(F.substring(bare(account), 1, 2), F.lpad(check.cast("string"), 2, "0"), number)

    new = bound(permute_text(F.substring(bare(account), F.lit(5), F.length(account)), key, "account"), checked)
    return F.when(remainder(bare(account)) == 1, written_like(account, new))


def phone_pseudonym(phone: Column, key: str) -> Column:
    """The country code and the zeros after it stay, so that national and international forms agree."""
    digits = F.regexp_replace(phone, "[^0-9+]", "")
    kept = F.regexp_extract(digits, f"(?:{COUNTRY})?0*", 0)
    number = F.substring(digits, F.length(kept) + 1, F.length(digits))
    new = F.concat(F.replace(kept, F.lit("+"), F.lit("")), permute_text(number, key, "phone"))
    return F.when(F.length(number).between(7, 14), written_like(phone, new))


def address_pseudonym(address: Column, key: str) -> Column:
    """Network addresses are permuted as 32-bit numbers."""
    number = F.aggregate(F.split(address, r"\."), F.lit(0).cast("long"), lambda n, part: n * 256 + part.cast("long"))
    new = bound(permute_number(number, (65536, 65536), key, "address"), lambda n: F.array_join(
        F.transform(F.array(*map(F.lit, (24, 16, 8, 0))), lambda shift: F.call_function("shiftright", n, shift).bitwiseAND(F.lit(255)).cast("string")), "."))
    return F.when(F.forall(F.split(address, r"\."), lambda part: part.cast("int") < 256), new)


def long_address_pseudonym(address: Column, key: str) -> Column:
    """All 32 hexadecimal digits are permuted, those left out included. Short forms of few groups are no addresses."""
    ends = F.transform(F.split(F.lower(address), "::"), lambda part: F.array_remove(F.split(part, ":"), ""))
    groups = F.size(F.flatten(ends))
    filled = F.concat(ends[0], F.array_repeat(F.lit("0"), 8 - groups), F.coalesce(F.get(ends, F.lit(1)), F.array().cast("array<string>")))
    new = permute_text(F.array_join(F.transform(filled, lambda g: F.lpad(g, 4, "0")), ""), key, "long address", letters=6)
    return F.when(groups.between(3, 8) & address.rlike("[0-9]"), F.rtrim(F.regexp_replace(new, "(.{4})", "$1:"), F.lit(":")))


def date_pseudonym(date: Column, key: str) -> Column:
    turned = F.concat_ws("-", F.substring(date, 7, 4), F.substring(date, 4, 2), F.substring(date, 1, 2))
    day = F.when(date.rlike("^[0-9]{4}"), date).otherwise(turned).try_cast("date")
    first = F.lit(FIRST_DAY).cast("date")
    new = F.date_add(first, permute_number(F.datediff(day, first), DAY_RADICES, key, "date").cast("int"))
    written = F.when(date.rlike("^[0-9]{4}"), F.date_format(new, "yyyy-MM-dd")).when(date.contains("/"), F.date_format(new, "dd/MM/yyyy"))
    return F.when(F.year(day).between(1800, 2199), written.otherwise(F.date_format(new, "dd.MM.yyyy")))


def social_pseudonym(number: Column, key: str) -> Column:
    """Valid numbers are permuted among themselves."""
    area, group, serial = (F.substring(number, *place).cast("long") for place in ((1, 3), (5, 2), (8, 4)))
    place = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1

    def written(n: Column) -> Column:
        area_place = F.floor(n / (99 * 9999))
        parts = (area_place + F.when(area_place >= 665, 2).otherwise(1), 3), (F.floor(n / 9999) % 99 + 1, 2), (n % 9999 + 1, 4)
        return F.concat_ws("-", *[F.lpad(part.cast("string"), size, "0") for part, size in parts])

    return F.when(~number.rlike("^(?:000|666|9)|-00-|-0000$"), bound(permute_number(place, SOCIAL_RADICES, key, "social"), written))


def email_pseudonym(email: Column, key: str) -> Column:
    name, domain = F.substring_index(email, "@", 1), F.substring_index(email, "@", -1)
    return F.concat(written_like(name, permute_text(bare(name), key, "email")), F.lit("@"), domain)


def secret_pseudonym(secret: Column, key: str) -> Column:
    return written_like(secret, permute_text(bare(secret), key, "secret", letters=6))


#: How values look and what takes their place, null if they aren't valid. The first match counts.
FORMATS = (
    (EMAIL, email_pseudonym), (SECRET, secret_pseudonym), (IBAN, account_pseudonym), (CARD, card_pseudonym), (LONG_ADDRESS, long_address_pseudonym),
    (DATE, date_pseudonym), (SOCIAL, social_pseudonym), (PHONE, phone_pseudonym), (ADDRESS, address_pseudonym),
)
#: The date pattern refers to its own group, which is the only one.
ANY = "|".join(pattern for pattern, _ in FORMATS)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a found value; null where the value isn't valid in its format."""
    found = F.when(F.lit(False), value)
    for pattern, replace in FORMATS:
        found = found.when(value.rlike(f"^(?:{pattern})$"), replace(value, key))
    return found


def with_pseudonyms(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in its text replaced, and ``n_replaced``, how many values were.

    Numbers and dates that aren't valid stay as they are, as do texts without
    personal data. A null text stays null, with none replaced. An input column named
    ``n_replaced`` gives way.
    """
    source = F.col(text)

    def rebuilt(values: Column) -> Column:
        pieces = F.zip_with(F.split(source, ANY, -1), values, lambda piece, value: F.array(piece, value["new"]))
        return F.struct(F.array_join(F.flatten(pieces), "").alias(text), F.size(F.filter(values, lambda v: v["valid"])).cast("long").alias("n_replaced"))

    def told(value: Column) -> Column:
        return bound(pseudonym(value, key), lambda p: F.struct(F.coalesce(p, value).alias("new"), p.isNotNull().alias("valid")))

    found = F.transform(F.regexp_extract_all(source, F.lit(ANY), F.lit(0)), told)
    none = F.struct(source.alias(text), F.lit(0).cast("long").alias("n_replaced"))
    # Few texts hold a digit pair, an @ or an address of single digits; the long pattern runs over those alone.
    worth_it = source.rlike(r"[0-9]{2}|@|[0-9A-Fa-f]{32}|[0-9]\.[0-9]\.[0-9]\.[0-9]|[0-9A-Fa-f]:[0-9A-Fa-f:]")
    replaced = F.when(worth_it, bound(found, rebuilt)).otherwise(none)
    return with_fields(docs, replaced, [text, "n_replaced"])


def pseudonym_key(spark: SparkSession) -> str:
    """The key of the session's setting; without one, a new random key.

    Pseudonyms of several runs agree only if the setting holds the same key."""
    return spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return with_pseudonyms(documents_table(spark, tables_dir).select("doc_id", "text"), pseudonym_key(spark))
