"""Surrogates keep kind and format, and never merge or split entities."""

import os
import re

from pyspark.sql import functions as F

from pitwall.llm.surrogates import replace_personal_data, shared_surrogates

# All personal data here is made up for the test.
TEXT = ("Write to ana.Lopez7@mail8.example.com or call +1 (386) 555-3733, from 152.143.123.131; card "
        "4041894974608795, order 4041894974608796. password=7187d069216479d4e3 token = \"0cab398dc1\" "
        "Señora María Lópeza met Herr Groß and Госпожа Иванова. Bye")
FORMAT = re.compile(
    r"Write to [aeiou][a-z][aeiou]\.[A-Z][a-z]{4}\d@[a-z]{4}\d\.[a-z]{7}\.com or call "
    r"\+1 \(3\d\d\) \d{3}-\d{4}, from (\d+\.\d+\.\d+\.\d+); card (4\d{15}), order 4041894974608796\. "
    r"password=[0-9a-f]{18} token = \"[0-9a-f]{10}\" Señora \w{4}a \w{5}a met Herr \w{3}ß and "
    r"Госпожа [А-Я][а-я]{5}а\. Bye")


def valid_card(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def test_formats_and_coreference(spark):
    docs = spark.createDataFrame([(1, TEXT, None), (2, TEXT + " x", "a"), (3, None, "a"), (4, "", "a"),
                                  (5, "a" * 50_000 + "@", "a"), (5, "1" * 50_000, "a")],
                                 "doc_id long, text string, entity string")
    out = replace_personal_data(docs, "k")
    assert out.columns == docs.columns
    got = out.orderBy("doc_id", "text").collect()
    match = FORMAT.fullmatch(got[0].text)
    assert match, got[0].text
    assert valid_card(match[2]) and match[2] not in TEXT
    assert all(int(o) < 256 for o in match[1].split(".")) and match[1] not in TEXT
    assert got[1].text == got[0].text + " x"
    assert (got[2].text, got[3].text) == (None, "")
    assert {got[4].text, got[5].text} == {"a" * 50_000 + "@", "1" * 50_000}
    other = replace_personal_data(docs, "another key").filter("doc_id = 1").first().text
    assert FORMAT.fullmatch(other) and other != got[0].text


def test_distinct_entities_stay_distinct(spark, data_root):
    few = spark.range(3000).select(F.format_string("+1 (386) 555-%04d", "id").alias("text"))
    assert shared_surrogates(few, "k").count() == 0
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    assert shared_surrogates(docs, "k").count() == 0


def test_no_given_address_survives(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    private = re.compile(r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b|"
                         r"\b[0-9a-f]{18,}\b")

    def entities(df):
        # A number with a wrong check digit is no card.
        return {m for r in df.filter("text is not null").collect() for m in private.findall(r.text)
                if not re.fullmatch(r"\d{16}", m) or valid_card(m)}

    before, after = entities(docs), entities(replace_personal_data(docs, "k"))
    assert len(before) > 20 and len(after) == len(before) and not before & after


def test_long_secrets_are_replaced_whole(spark):
    # A made-up token of 6,000 characters.
    secret = "eyJhbGciOi.Zm9vYmFy-c3Vy" * 250
    docs = spark.createDataFrame([(f"token={secret} end",)], "text string")
    got = replace_personal_data(docs, "k").first().text
    assert re.fullmatch(r"token=\S{6000} end", got)
    pieces = {secret[i:i + 12] for i in range(24)}
    assert not any(got[i:i + 12] in pieces for i in range(len(got)))


def test_formats_of_several_countries(spark):
    # All numbers and secrets here are made up for the test.
    shapes = {"+33 1 23 45 67 89": r"\+33 1( \d\d){4}", "06 12 34 56 78": r"0\d( \d\d){4}",
              "+49 30 12345678": r"\+49 3\d \d{8}", "+15555550123": r"\+15\d{9}",
              "+7 495 123-45-67": r"\+7 4\d\d \d{3}-\d\d-\d\d", "0171 2345678": r"0\d{3} \d{7}",
              "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}", "3782-822463-10005": r"3\d{3}-\d{6}-\d{5}",
              "4111 1111 1111 1112": r"4\d{3}( \d{4}){3}",
              "Password: Hunter22": r"Password: [A-Z][a-z]{5}\d\d", "API_KEY=Abcd1234": r"API_KEY=\w{8}",
              "TOKEN=Abcd1234": r"TOKEN=\w{8}", "DB_PASSWORD=Abcd1234": r"DB_PASSWORD=\w{8}",
              '"password": "Abcd1234"': r'"password": "\w{8}"', "Mot de passe : Abcd1234": r"Mot de passe : \w{8}"}
    docs = spark.createDataFrame([(e, f"see {e}, then go") for e in shapes], "entity string, text string")
    for r in replace_personal_data(docs, "k").collect():
        assert re.fullmatch(f"see {shapes[r.entity]}, then go", r.text), r
        assert r.entity not in r.text
        if r.entity[0] in "34":
            assert valid_card(re.sub(r"\D", "", r.text)) == valid_card(re.sub(r"\D", "", r.entity))
    many = spark.range(2000).select(F.explode(F.array(
        F.format_string("06 12 34 %02d %02d", F.expr("id div 100"), F.expr("id % 100")),
        F.format_string("+4930%08d", "id"), F.format_string("4111 1111 1111 %04d", "id"))).alias("text"))
    assert shared_surrogates(many, "k").count() == 0


def test_ordinary_numbers_and_prose_stay(spark):
    texts = ["It cost 25 000 000 euros, or 12.345.678 francs.", "See pages 120-135-150 and 1000-2000-3000.",
             "From 2019 2020 2021 to 2021-03-21 10:20:30.", "The secret: never give up.",
             "version 1.2.3.4.5 has 3 141 592 653 lines", "Mister Smith and the secretary: gone"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text for r in replace_personal_data(docs, "k").collect()} == set(texts)


def test_bank_accounts_are_replaced_whole(spark):
    # Made-up account numbers.
    texts = ["DE44 5001 0517 5407 3249 31", "GB33BUKB20201555555555", "FR14 2004 1010 0505 0001 3M02 606"]
    docs = spark.createDataFrame([(t,) for t in texts], "entity string").selectExpr("entity", "concat('to ', entity, '.') text")
    for r in replace_personal_data(docs, "k").collect():
        got = r.text[3:-1]
        shape = lambda t: re.sub("[A-Z]", "A", re.sub(r"\d", "0", t))
        assert shape(got) == shape(r.entity) and got[:2] == r.entity[:2]
        assert not set(re.findall(r"\w{4}", got)) & set(re.findall(r"\w{4}", r.entity))


def test_a_session_without_a_key_draws_one(spark):
    from pitwall.llm.jobs import surrogate_key
    assert len(surrogate_key(spark)) >= 32 and surrogate_key(spark) == surrogate_key(spark)
