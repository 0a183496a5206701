import datetime
import re

from pyspark.sql import functions as F

from rivulet.llm.pii import permute_number, permute_text, pseudonym_key, social_pseudonym, with_pseudonyms

# All personal data and secrets here are made up for the test.
CARD, CARD_SPACED, NOT_A_CARD = "4111111111111111", "5500 0000 0000 0004", "4111111111111112"
SECRET = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"
TEXTS = [
    f"Pay with {CARD} or {CARD_SPACED}, not {NOT_A_CARD}.", f"{CARD} again, {CARD} {CARD}$$$", "Call +1 (017) 555-7713 or 017-555-7713 now",
    "und.34@mail7.example.com, UND.34@MAIL7.EXAMPLE.COM!", "host 152.143.123.131. and 999.1.1.1 and 1.2.3.4.5", "born 1987-02-28, not 1987-02-30 or 0001-01-01",
    f'token = "{SECRET}"### TOKEN = "{SECRET.upper()}"', "ssn 123-45-6789 and 000-45-6789", "Nothing here but 12 apples and 3,000 pears @ noon.", "", None,
]


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def pseudonyms(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r.text, r.n_replaced) for r in with_pseudonyms(docs, key).orderBy("doc_id").collect()]


def test_formats_stay_and_values_change(spark):
    got = pseudonyms(spark, TEXTS)
    shape = lambda s: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", s)))
    for i, ((new, n), old) in enumerate(zip(got, TEXTS)):
        if i != 4 and old is not None:
            assert shape(new) == shape(old)
        assert (new != old) == (n > 0)
    assert [n for _, n in got] == [2, 3, 2, 2, 1, 1, 2, 1, 0, 0, 0]
    cards = re.findall(r"\d{16}|\d{4}(?: \d{4}){3}", got[0][0])
    assert luhn(cards[0]) and luhn(cards[1]) and cards[2] == NOT_A_CARD and CARD not in got[0][0]
    assert got[1][0] == f"{cards[0]} again, {cards[0]} {cards[0]}$$$"
    assert got[4][0].endswith(" and 999.1.1.1 and 1.2.3.4.5") and "152.143" not in got[4][0]
    datetime.date.fromisoformat(got[5][0][5:15])
    assert got[5][0].endswith("not 1987-02-30 or 0001-01-01")
    assert re.fullmatch(r'token = "[0-9a-f]{40}"### TOKEN = "[0-9A-F]{40}"', got[6][0])
    assert pseudonyms(spark, TEXTS[:1], "other key") != got[:1]


def test_values_without_digit_pairs(spark):
    short, long = pseudonyms(spark, ["resolver is 8.8.8.8 here", "resolver is 8.8.8.8 here, port 53"])
    assert short[1] == long[1] == 1 and "8.8.8.8" not in short[0] and long[0] == short[0] + ", port 53"


def test_equal_values_stay_linked_however_written(spark):
    """Each row holds one value in several forms, made up for the test."""
    rows = [
        ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"],
        ["+15551234567", "+1 555 123 4567", "555-123-4567", "(555) 123-4567"],
        ["+33612345678", "+33 6 12 34 56 78", "06 12 34 56 78"],
        ["31.12.1980", "31/12/1980", "1980-12-31"],
        ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"],
        ["2001:db8::8a2e:370:7334", "2001:0DB8:0:0:0:8a2e:0370:7334"],
        ["jane.roe7@example.org", "Jane.Roe7@example.org", "JANE.ROE7@example.org"],
        ["24be64439e3e49cf46b2d7c90f3602a3", "24BE64439E3E49CF46B2D7C90F3602A3"],
    ]
    for forms, (text, n) in zip(rows, pseudonyms(spark, [" ; ".join(forms) for forms in rows])):
        found = text.split(" ; ")
        assert n == len(forms) and not set(found) & set(forms)
        if "." in forms[0] and forms[0][0] == "3":
            found = [found[0], found[1].replace("/", "."), ".".join(reversed(found[2].split("-")))]
        plain = [re.sub("[^0-9a-z]", "", f.lower()) for f in found]
        assert len({p[-9:] for p in plain}) == 1, (forms, found)


def test_account_numbers_stay_valid(spark):
    text, n = pseudonyms(spark, ["GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32"])[0]
    new, _, kept = text.partition(" and ")
    moved = new.replace(" ", "")[4:] + new[:4]
    assert n == 1 and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1
    assert re.fullmatch(r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d", new) and kept == "GB83 WEST 1234 5698 7654 32"


def test_social_numbers_are_permuted_among_valid_ones(spark):
    parts = [f"lpad(string({expression}), {size}, '0')" for expression, size in (("id % 665 + 1 + if(id % 2 = 0, 0, 1) * 234", 3), ("id % 99 + 1", 2), ("id % 9999 + 1", 4))]
    numbers = spark.range(20_000).selectExpr(f"concat_ws('-', {', '.join(parts)}) AS s").where("s NOT LIKE '666%'").distinct()
    found = numbers.select(social_pseudonym(F.col("s"), "k").alias("p"))
    assert found.where("p IS NULL OR p RLIKE '^(000|666|9)|-00-|-0000$' OR NOT p RLIKE '^[0-9]{3}-[0-9]{2}-[0-9]{4}$'").count() == 0
    assert found.distinct().count() == numbers.count()


def test_numbers_alike_but_not_personal_stay(spark):
    texts = ["a::b and std::move at 12:30:45", "1 + 1 and + 3 4 5", "version 1.2.3", "99.99.2020 or 12/2020", "0 1 2 3 4"]
    assert pseudonyms(spark, texts) == [(t, 0) for t in texts]


def test_long_texts_and_repeated_rows(spark):
    long = "word " * 200_000 + CARD
    rows = pseudonyms(spark, [long, long, CARD])
    assert rows[0] == rows[1] and rows[0][1] == 1 and rows[0][0].endswith(rows[2][0])


def test_each_run_without_a_key_has_its_own(spark):
    assert pseudonym_key(spark) != pseudonym_key(spark)
    spark.conf.set("spark.rivulet.pseudonyms.key", "held")
    try:
        assert pseudonym_key(spark) == "held"
    finally:
        spark.conf.unset("spark.rivulet.pseudonyms.key")


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(189 * 773).select(permute_number(F.col("id"), (189, 773), "k", "date").alias("n"))
    assert numbers.agg(F.countDistinct("n"), F.min("n"), F.max("n")).first()[:] == (146097, 0, 146096)
    texts = spark.range(1000).select(permute_text(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "x").alias("t"))
    assert texts.distinct().count() == 1000


def test_clashing_names_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, CARD, "x")], "doc_id long, text string, N_replaced string")
    row = with_pseudonyms(docs, "k").collect()[0]
    assert luhn(row.text) and row.n_replaced == 1
    assert with_pseudonyms(docs.limit(0), "k").count() == 0
