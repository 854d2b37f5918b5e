"""Replacement of personal data by keyed surrogates of the same kind.

E-mail addresses, phone, card and IP numbers, secret keys and names are found by one pattern.  A name
follows a title or begins with a common first name.  A number grouped like a card counts as one only if
its check digit is right.  A surrogate is drawn from a keyed hash of the entity's plain form, so an
entity has one surrogate everywhere, whatever its spelling, and the key cannot be read back:

- letters become letters of the same case and script, digits become digits, and all other
  characters stay where they are;
- mail domains end in one reserved for examples, so no surrogate can be written to;
- the words of a name are entities of their own, so a person keeps one surrogate with or without title
  and first name.  The last word is the family name.  First names are replaced by others of the same
  gender and script; titles, particles such as ``van`` and the dots of initials stay.

Two entities must not share a surrogate, and no surrogate may be an entity of the corpus, except for
first names, which are common to many people anyway.  Entities that break this are drawn again until
none does.  Names, mail addresses and phone numbers get longer with repeated draws, so none can run out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.config import work_root

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IP = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"
#: Digits after an area code.
LOCAL = r"(?:[0-9]{6,8}|[0-9]{3,4}[ -][0-9]{4}|[0-9]{2,3}(?:[ -][0-9]{2}){2,3}|[0-9]{3}[ -][0-9]{3})(?![0-9])"
PHONE = r"(?<![0-9A-Za-z]|[0-9][.,-])(?:" + "|".join([
    r"(?:\+[0-9]{1,3}[ -]?)?\([0-9]{2,4}\)[ -]?[0-9]{3,5}[ -]?[0-9]{4}",
    r"(?:\+1[ .-]?|1[ .-])?[2-9][0-9]{2}(?:-[0-9]{3}-|\.[0-9]{3}\.| [0-9]{3}[ -])[0-9]{4}",
    r"(?:\+|00(?=[0-9]{1,6}[ ./-]))[1-9](?:[ ./-]?(?:\([0-9]{1,5}\)[ ./-]?)?[0-9]){7,12}", r"\+[1-9][0-9]{13,14}",
    rf"(?:\(0[0-9]{{1,4}}\)[ ./-]?|0[1-9][0-9]{{1,3}}[ /-]){LOCAL}", r"0[1-9] (?!19|20)[0-9]{4} [0-9]{4}",
    r"0[1-9](?:(?: [0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4})",
]) + ")(?![0-9])"
#: What a phone number keeps: the country code, or the zero or one before an area code.
DIALLED = (r"\A(?:(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})(?:[ ./-]?\(0\))?|1(?=[ .-])|\(?0)")
#: 13 to 19 digits in one piece, in fours, or in groups of 4, 6 and 4 or 5.
CARD = (r"(?<![0-9A-Za-z])(?:[2-6][0-9]{12,18}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{1,3})?|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5})"
        r"(?![0-9A-Za-z])")
HEXADECIMAL = r"(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])"
#: Keys of mixed case with digits: 32 characters, or 20 after an underscore; and access key ids.
KEY = (r"(?<![0-9A-Za-z])(?:(?=[0-9A-Za-z]{32}|(?<=_)[0-9A-Za-z]{20})(?=[0-9A-Z]*[a-z])(?=[0-9a-z]*[A-Z])(?=[A-Za-z]*[0-9])[0-9A-Za-z]+"
       r"|A[KS]IA[0-9A-Z]{16})(?![0-9A-Za-z])")
TITLES = {
    "male": ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Господин", "Κύριος"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа", "Κυρία"],
    "any": ["Dr", "Prof", "Professor", "Доктор"],
}
#: Common first names by script and gender.  They tell names in a text and stand in for other first names.
FIRST_NAMES = {
    ("latin", "male"): ["Adam", "Andrew", "Anthony", "Bruno", "Charles", "Daniel", "David", "Edward", "Emil", "Felix", "George", "Hans", "Henry", "Hugo",
                        "James", "John", "Juan", "Karl", "Luis", "Martin", "Michael", "Oscar", "Paul", "Peter", "Pierre", "Richard", "Robert", "Simon",
                        "Thomas", "Victor", "William"],
    ("latin", "female"): ["Alice", "Anna", "Anne", "Barbara", "Clara", "Diana", "Elena", "Elizabeth", "Emma", "Helena", "Jane", "Jennifer", "Jessica",
                          "Julia", "Karen", "Laura", "Linda", "Lisa", "Maria", "Marie", "Marta", "Mary", "Nina", "Patricia", "Sara", "Sarah", "Sofia",
                          "Susan", "Vera"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Иван", "Олег", "Павел", "Роман", "Юрий"],
    ("cyrillic", "female"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Юлия"],
    ("greek", "male"): ["Αλέξανδρος", "Γιώργος", "Δημήτρης", "Κώστας", "Νίκος", "Πέτρος"],
    ("greek", "female"): ["Άννα", "Ελένη", "Ιωάννα", "Κατερίνα", "Μαρία", "Σοφία"],
}
#: Letters that stand in for others of their script; letters of further scripts become Latin ones.
LOWER = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "greek": "αβγδεζηθικλμνξοπρστυφχψω"}
#: A part of a name, such as Stone, STONE, McDonald, O'Brien, Anne-Marie or J., and what may stand between parts.
NAME_WORD = r"\p{Lu}(?:\.|\p{L}*+(?:['’-]\p{Lu}\p{L}*+)*+)"
PARTICLES = ["al", "bin", "da", "de", "del", "den", "der", "di", "du", "la", "van", "von"]
MORE_WORDS = rf"(?: (?:(?:{'|'.join(PARTICLES)}) ){{0,2}}{NAME_WORD})"
NAME = (rf"(?<!\p{{L}})(?=\p{{Lu}})(?:(?:{'|'.join(t for titles in TITLES.values() for t in titles)})\.?{MORE_WORDS}{{1,4}}"
        rf"|(?:{'|'.join(n for names in FIRST_NAMES.values() for n in names)})(?:-{NAME_WORD})?{MORE_WORDS}{{1,3}})")
ENTITY = "|".join([EMAIL, IP, PHONE, CARD, HEXADECIMAL, KEY, NAME])


def entities_in(text: str) -> Column:
    """All finds of the pattern in a text in order.  Texts without any digit, @ or name are not searched further."""
    return F.when(F.col(text).rlike(f"[0-9@]|{NAME}"), F.regexp_extract_all(text, F.lit(ENTITY), 0)).otherwise(F.array().cast("array<string>"))


def digits_of(text: Column) -> Column:
    """The digits of a text alone."""
    return F.regexp_replace(text, "[^0-9]", "")


def kind_of(entity: Column) -> Column:
    """The kind of a find; a ``number`` only looks like a card and is no personal data."""
    valid = F.call_function("luhn_check", digits_of(entity))
    return (F.when(entity.contains("@"), "email").when(entity.rlike(rf"\A{IP}\z"), "ip").when(entity.rlike(rf"\A{PHONE}\z"), "phone")
            .when(entity.rlike(rf"\A{CARD}\z"), F.when(valid, "card").otherwise("number"))
            .when(entity.rlike(rf"\A{HEXADECIMAL}\z"), "secret").when(entity.rlike(r"\A[0-9A-Za-z]+\z"), "key").otherwise("name"))


def plain_form(entity: Column) -> Column:
    """What spellings of one entity share: digits (after a + if international) for phones and cards, keys as they are, else lower case."""
    dialled = F.regexp_replace(F.regexp_replace(entity, r"\A(?:00|(?=1[ .-]))", "+"), r"\(0\)|[^0-9+]", "")
    return (F.when(entity.rlike(r"\A[0-9 ()+./-]+\z") & ~entity.rlike(rf"\A{IP}\z"), dialled)
            .when(entity.rlike(r"\A[0-9A-Za-z]+\z") & ~entity.rlike(rf"\A{HEXADECIMAL}\z"), entity).otherwise(F.lower(entity)))


def script_of(text: Column) -> Column:
    return F.when(text.rlike(r"\p{IsCyrillic}"), "cyrillic").when(text.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")


def parts_of(entity: Column) -> Column:
    """What gets a surrogate of its own, as structs (entity, kind, plain): the words of a name, else the whole find.

    Words of kind ``kept`` stay as they are, and an ``initial`` is too short to be told from others.
    """
    def known(word: Column, gender: str) -> Column:
        return F.lower(word).isin([n.lower() for (_, g), names in FIRST_NAMES.items() if g == gender for n in names])

    title = F.regexp_extract(entity, r"\A\p{L}+", 0)
    titled = title.isin([t for titles in TITLES.values() for t in titles])
    words = F.split(entity, " ")

    def part(word: Column, i: Column) -> Column:
        first = F.regexp_extract(word, r"\A\p{L}+", 0)
        # A known first name tells its gender; for others the title does, or else their last letter.
        female = known(first, "female") | (~known(first, "male") & (title.isin(TITLES["female"]) | (~title.isin(TITLES["male"]) & F.lower(word).rlike("[aаяαη]\\z"))))
        kind = (F.when(((i == 0) & titled) | word.rlike(r"\A\p{Ll}"), "kept").when(word.endswith("."), "initial")
                .when(i == F.size(words) - 1, "family").when(female, "female").otherwise("male"))
        return F.struct(word.alias("entity"), kind.alias("kind"), F.concat(kind, F.lit(" "), F.regexp_replace(F.lower(word), "[^\\p{L}-]", "")).alias("plain"))

    kind = kind_of(entity)
    return F.when(kind == "name", F.transform(words, part)).otherwise(F.array(F.struct(entity.alias("entity"), kind.alias("kind"), plain_form(entity).alias("plain"))))


def _pick(number: Column, choices: str) -> Column:
    return F.substr(F.lit(choices), number % len(choices) + 1, F.lit(1))


def _letter(char: Column, number: Column) -> Column:
    """A letter, digit or hexadecimal digit like ``char``; other characters stay."""
    lower = (F.when(char.rlike(r"\p{IsCyrillic}"), _pick(number, LOWER["cyrillic"])).when(char.rlike(r"\p{IsGreek}"), _pick(number, LOWER["greek"]))
             .otherwise(_pick(number, LOWER["latin"])))
    return (F.when(char.rlike("[0-9]"), _pick(number, "0123456789")).when(char.rlike(r"\p{Lu}"), F.upper(lower))
            .when(char.rlike(r"\p{L}"), lower).otherwise(char))


def surrogate(entity: Column, kind: Column, plain: Column, attempt: Column, key: str) -> Column:
    """The surrogate of one spelling of an entity; ``attempt`` counts how often it was drawn before."""
    def number(i: Column | int, part: str = "") -> Column:
        secret = F.sha2(F.concat_ws("|", F.lit(key), plain, attempt.cast("string"), F.lit(part), (i if isinstance(i, Column) else F.lit(i)).cast("string")), 256)
        return F.conv(F.substring(secret, 1, 8), 16, 10).cast("long")

    def drawn(text: Column, part: str = "") -> Column:
        """Each letter and digit replaced; the n-th digit depends on n alone, not on the spaces between."""
        at = F.transform(F.split(text, ""), lambda c, i: F.struct(c.alias("c"), F.length(F.regexp_replace(F.substr(text, F.lit(1), i + 1), r"[^\p{L}\p{N}]", "")).alias("n")))
        return F.array_join(F.transform(at, lambda x: _letter(x["c"], number(x["n"], part))), "")

    script = script_of(entity)
    lists = F.create_map(*[x for (s, g), names in FIRST_NAMES.items() for x in (F.lit(f"{s} {g}"), F.array(*map(F.lit, names)))])
    names = F.element_at(lists, F.concat_ws(" ", script, kind))
    # Another name is added with each draw, so there are always enough.
    given = F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: F.get(names, (number(i, "name") % F.size(names)).cast("int"))), "-")
    given = F.when((F.length(entity) > 1) & (entity == F.upper(entity)), F.upper(given)).otherwise(given)
    family = drawn(F.concat(entity, F.repeat(F.right(entity, F.lit(1)), attempt)))
    local = F.concat(F.regexp_extract(entity, r"\A([^@]*)@", 1), F.repeat(F.lit("a"), attempt))
    domain = F.concat(drawn(F.regexp_extract(entity, r"@(.*)\.", 1), "domain"), F.lit(".example."), F.regexp_extract(entity, r"([^.]*)\z", 1))
    octets = F.array_join(F.array(*[(number(i) % 254 + 1).cast("string") for i in range(4)]), ".")
    digits = "0123456789abcdef"
    hexadecimal = F.array_join(F.transform(F.sequence(F.lit(1), F.length(entity)), lambda i: _pick(number(i), digits)), "")
    hexadecimal = F.when(entity.rlike("[A-F]"), F.upper(hexadecimal)).otherwise(hexadecimal)
    kept = F.regexp_extract(entity, DIALLED, 0)
    # Counted from the end, digits fall on the same places however the country code is written.
    # After three draws its range may be full, and the number gets longer.
    longer = F.repeat(F.lit("0"), F.greatest(attempt - 3, F.lit(0)))
    phone = F.concat(kept, F.reverse(drawn(F.reverse(F.concat(F.substr(entity, F.length(kept) + 1, F.length(entity)), longer)))))
    # The issuer's digit stays, and the last one is the check digit of those before it.
    card = F.concat(F.left(entity, F.lit(1)), drawn(F.substr(entity, F.lit(2), F.length(entity) - 2)))
    check = F.filter(F.array(*map(F.lit, "0123456789")), lambda d: F.call_function("luhn_check", F.concat(digits_of(card), d)))
    return (F.when(kind == "email", F.concat(drawn(local), F.lit("@"), domain))
            .when(kind == "ip", octets).when(kind == "secret", hexadecimal)
            .when(kind == "phone", phone)
            .when(kind == "card", F.concat(card, check[0])).when(kind == "number", entity)
            .when(kind.isin("male", "female"), given).when(kind == "family", family).when(kind == "kept", entity).otherwise(drawn(entity)))


def redraws(entities: DataFrame, key: str) -> DataFrame:
    """``plain, attempt`` of the entities whose first surrogates clash; ``entities`` has distinct ``plain``, a spelling ``entity`` and its ``kind``."""
    drawn = entities.select("plain", "entity", "kind", F.lit(0).alias("attempt"))
    word, first_name = F.col("kind").isin("male", "female", "family"), F.col("kind").isin("male", "female")
    while True:
        named = drawn.withColumn("made", surrogate(F.col("entity"), F.col("kind"), F.col("plain"), F.col("attempt"), key))
        named = named.withColumn("new", F.when(word, F.concat("kind", F.lit(" "), F.regexp_replace(F.lower("made"), "[^\\p{L}-]", ""))).otherwise(plain_form(F.col("made")))).drop("made").checkpoint()
        shared = named.groupBy("new").agg(F.min("plain").alias("first"), F.count("*").alias("n")).where("n > 1").select("new", "first")
        real = named.where(~first_name).select(F.col("plain").alias("new")).withColumn("real", F.lit(True))
        clash = (named.join(shared, "new", "left").join(real, "new", "left")
                 .withColumn("again", F.coalesce("real", F.lit(False)) | F.coalesce(F.col("first") != F.col("plain"), F.lit(False))))
        if clash.where("again").isEmpty():
            return named.where("attempt > 0").select("plain", "attempt")
        drawn = clash.select("plain", "entity", "kind", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def replace_private_data(docs: DataFrame, key: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents with every entity in ``text`` replaced, all other columns as they were.

    ``key`` is the secret of the keyed hash; another key gives other surrogates.  A null text stays
    null, and a text without entities stays as it is.
    """
    work_root(docs.sparkSession)
    found = docs.select(F.explode(F.flatten(F.transform(entities_in(text), parts_of))).alias("part"))
    entities = (found.where(~F.col("part.kind").isin("number", "kept", "initial")).groupBy("part.plain")
                .agg(F.min("part.entity").alias("entity"), F.min("part.kind").alias("kind")))
    again = redraws(entities, key)
    names = docs.columns
    rows = docs.select(F.struct(*[F.col(c) for c in names]).alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("body"))
    # A generator row keeps the search from being repeated wherever its result is used.
    rows = rows.select("*", F.inline(F.array(F.struct(F.transform(entities_in("body"), parts_of).alias("hits")))))
    if again.isEmpty():
        rows = rows.withColumn("attempts", F.create_map().cast("map<string,int>"))
    else:
        attempts = (rows.select("id", F.explode(F.array_distinct(F.transform(F.flatten("hits"), lambda p: p["plain"]))).alias("plain")).join(again, "plain")
                    .groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("plain", "attempt"))).alias("attempts")))
        rows = rows.join(attempts, "id", "left")
    new = F.transform("hits", lambda parts: F.array_join(F.transform(parts, lambda p: surrogate(
        p["entity"], p["kind"], p["plain"], F.coalesce(F.try_element_at("attempts", p["plain"]), F.lit(0)), key)), " "))
    pieces = F.zip_with(F.split("body", ENTITY, -1), new, lambda gap, e: F.concat(gap, F.coalesce(e, F.lit(""))))
    replaced = F.when(F.size("hits") > 0, F.array_join(pieces, "")).otherwise(F.col("body"))
    return rows.select(*[replaced.alias(c) if c == text else F.col("row")[c].alias(c) for c in names])
