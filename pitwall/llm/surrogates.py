"""Replaces personal data in texts by keyed surrogates of the same kind and format.

Found are e-mail addresses, telephone numbers, IPv4 addresses, payment card numbers (by their
check digit), international bank account numbers, passwords and tokens that follow their label, and
names that follow a form of address.  A surrogate is the entity with every letter and digit moved within its own class:
digits stay digits, vowels vowels, capitals capitals, Greek letters Greek.  How far each moves
depends on the key and on the rest of the entity (four rounds over its two halves), which makes
the replacement reversible with the key alone.  Hence different entities never share a surrogate
and the same entity has the same one in every document, without a table of entities and without
a shuffle.  ``shared_surrogates`` checks this on given texts.

A name keeps its form of address and each word's last letter, which carry the gender in the
languages covered; a card number stays valid.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters and digits that stand in for each other.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
           "áàâäéèêëíîïóôöúûü", "ÁÀÂÄÉÈÊËÍÎÏÓÔÖÚÛÜ", "αβγδεζηθικλμνξοπρστυφχψω",
           "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ", "абвгдежзийклмнопрстуфхцчшщъыьэюя",
           "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ")
HEX = "0123456789abcdef"

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: In any case, also at the end of a longer name such as DB_PASSWORD, and quoted as in JSON.
LABEL = (r"(?iu:password|passwd|pwd|token|api[_-]?key|secret|passwort|kennwort|mot de passe|contraseña|"
         r"пароль)[\"']?\s{0,3}[=:]\s{0,3}[\"']?")
#: Country codes; without a separator behind it, how long one is follows from its first digit.
COUNTRY = r"\+(?:\d{1,3}[ .-]|[17]|\d{2})"
ADDRESS = (r"(?:Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sra?|Κύριος|Κυρία|"
           r"Господин|Госпожа)\.? ")
PATTERNS = {
    # Behind a colon stands ordinary prose, too ("the secret: never give up"), but rarely with a digit.
    "secret": (rf"(?<![^\W_]){LABEL}(?:(?<=[=\"']\s{{0,3}})|(?=[^\s\"',;]*\d))[^\s\"',;]{{4,}}+"),
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "ip": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    # In one piece, or in groups as printed on the card.
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    # Groups of three or four digits, groups of two, an area code before one group, and any
    # grouping or none after a country code.  Without a country code, brackets or a leading zero the
    # last group has four digits: "25 000 000" and "120-135-150" are no telephone numbers.
    "phone": (r"(?<![\w+]|\d[.,])(?:(?:\+\d{1,3}[ .-]?\(?\d{2,4}\)?|\(\d{2,4}\)|0\d{1,3})[ .-]?\d{3,4}[ .-]\d{3,4}|"
              r"\d{3}[ .-]\d{3}[ .-]\d{4}|"
              r"(?:\+\d{1,3}[ .-]?|0)\d(?:[ .-]\d{2}){4}|0\d{2,4}[ /]\d{6,8}|"
              r"\+\d(?:[ ()./-]{0,3}\d){7,14})(?![\w-])"),
    "name": rf"(?<!\p{{L}}){ADDRESS}\p{{Lu}}[\p{{L}}'-]{{1,40}}(?: \p{{Lu}}[\p{{L}}'-]{{1,40}})?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def _permuted(text: Column, key: Column, classes: Column) -> Column:
    """A reversible replacement that keeps every character's class; others stay.

    Each round moves one half by a digest of the key and the other half, then swaps them.
    """
    middle = F.floor(F.length(text) / 2).cast("int")

    def one_round(halves: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, number.cast("string"), F.lower(halves["b"])), 256)

        def move(letter: Column, i: Column) -> Column:
            group = F.get(F.filter(classes, lambda g: F.position(letter, g) > 0), F.lit(0))
            far = F.conv(F.substr(digest, (i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
            return F.coalesce(F.substr(group, (F.position(letter, group) - 1 + far) % F.length(group)
                                       + 1, F.lit(1)), letter)

        moved = F.array_join(F.transform(F.split(halves["a"], ""), move), "")
        return F.struct(halves["b"].alias("a"), moved.alias("b"))

    halves = F.struct(F.substr(text, F.lit(1), middle).alias("a"),
                      F.substr(text, middle + 1, F.length(text)).alias("b"))
    return F.aggregate(F.array(*map(F.lit, range(4))), halves, one_round,
                       lambda h: F.concat(h["a"], h["b"]))


def _check_sum(digits: Column, doubled: int) -> Column:
    """Luhn's sum, doubling digits whose place from the right has this remainder by 2."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == doubled, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))
        .otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v)


def surrogate(entity: Column, key: Column) -> Column:
    """The replacement for one found entity."""
    def is_a(kind: str) -> Column:
        return entity.rlike(f"^(?:{PATTERNS[kind]})$")

    length = F.length(entity)
    digits = lambda number: F.regexp_replace(number, "[ -]", "")
    # What stays at the front and at the end; the rest moves.  A card's last digit follows later.
    head = (F.when(is_a("secret"), F.regexp_extract(entity, f"^{LABEL}", 0))
            .when(is_a("email") | is_a("ip"), "")
            .when(is_a("card"), F.substr(entity, F.lit(1), F.lit(1)))
            .when(is_a("iban"), F.substr(entity, F.lit(1), F.lit(2)))
            .when(is_a("phone"), F.regexp_extract(entity, rf"^(?:{COUNTRY})?\(?\d", 0))
            .otherwise(F.regexp_extract(entity, f"^{ADDRESS}", 0)))
    tail = F.when(is_a("email") & ~is_a("secret"), F.regexp_extract(entity, r"\.[^.]*$", 0)).otherwise("")
    octets = F.transform(F.split(entity, r"\."), lambda o: F.lower(F.lpad(F.hex(o.cast("int")), 2, "0")))
    rest = F.substr(entity, F.length(head) + 1, length - F.length(head) - F.length(tail)
                    - is_a("card").cast("int"))
    core = F.when(is_a("ip"), F.array_join(octets, "")).otherwise(rest)
    # The words of a name move one by one, so that a surname alone has the same surrogate.
    named = ~(is_a("secret") | is_a("email") | is_a("ip") | is_a("card") | is_a("iban") | is_a("phone"))
    parts = F.when(named, F.split(core, " ")).otherwise(F.array(core))
    classes = (F.when(is_a("ip") | entity.rlike(f"^{LABEL}[0-9a-f]+$"), F.array(F.lit(HEX)))
               .otherwise(F.array(*map(F.lit, CLASSES))))
    moved = F.array_join(F.transform(parts, lambda w: F.concat(
        _permuted(F.substr(w, F.lit(1), F.length(w) - named.cast("int")), key, classes),
        F.when(named, F.right(w, F.lit(1))).otherwise(""))), " ")
    return F.get(F.transform(F.array(moved), lambda m: F.when(is_a("ip"), F.array_join(F.transform(
        F.array(*map(F.lit, (1, 3, 5, 7))), lambda i: F.conv(F.substr(m, i, F.lit(2)), 16, 10)), "."))
        .when(is_a("card"), F.when(~entity.rlike("[ -]") & (_check_sum(digits(entity), 1) % 10 != 0), entity)
              # The sum's last digit stays, so a valid number stays valid and a mistyped one is not.
              .otherwise(F.concat(head, m, F.pmod(
                  _check_sum(digits(entity), 1) - _check_sum(digits(F.concat(head, m)), 0),
                  F.lit(10)).cast("string"))))
        .otherwise(F.concat(head, m, tail))), F.lit(0))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The same rows and columns with surrogates in the text.

    Null and empty texts stay as they are.  Keep ``key`` secret: with it, entities can be
    computed back.
    """
    text = F.col(text_col)
    pieces, found = F.split(text, ANY, -1), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    changed = F.array_join(F.zip_with(pieces, found, lambda piece, entity: F.concat(
        piece, F.when(entity.isNull(), "").otherwise(surrogate(entity, F.lit(key))))), "")
    return docs.withColumn(text_col, F.when(text.rlike(ANY), changed).otherwise(text))


def shared_surrogates(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Surrogates that stand for more than one entity of the texts; there should be none."""
    found = F.explode(F.regexp_extract_all(text_col, F.lit(ANY), F.lit(0)))
    return (docs.select(found.alias("entity")).distinct()
            .groupBy(surrogate(F.col("entity"), F.lit(key)).alias("surrogate"))
            .agg(F.count("*").alias("entities")).filter("entities > 1"))
