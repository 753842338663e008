"""Replaces personal data by surrogates of the same kind.

E-mail addresses, phone numbers, card numbers, IP addresses and names after a title are
found by pattern. Each gets a keyed replacement of its own: digits stay digits in the same
layout, card numbers keep a valid check digit, names keep gender and script. Names are
replaced word by word, also where a person found by title is named again without one. The
same name or number gets the same replacement everywhere, and a check over all replacements
makes sure that no two share one and that none equals a value of the corpus.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopseg.llm.common import let, scratch_table

MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Господин"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа"]
TITLE = "(?:" + "|".join(sorted(MALE_TITLES + FEMALE_TITLES, key=len, reverse=True)) + r")\.?"

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
CARD = r"(?<![\p{L}\p{N}])\d{4}(?:[ -]?\d{4}){3}(?![\p{L}\p{N}])"
#: Ten digits in groups of 3, 3 and 4.
GROUPED = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]\d{4}"
#: With a country code; where its numbers have a fixed length, digits that follow are left alone.
ABROAD = r"(?:\+|00(?=[1-9]\d{0,2}[ ./-]))(?:3[34](?: ?\(0\))?(?:[ ./()-]{0,2}\d){9}|(?:1|7|44)(?: ?\(0\))?(?:[ ./()-]{0,2}\d){10}|[1-9](?:[ ./()-]{0,2}\d){7,14})"
#: With the leading zero of a call within the country.
INLAND = r"0[1-9](?:[ .-]\d\d){4}|(?:\(0\d{1,4}\)|0\d{1,4}) \d{3,4} ?\d{3,5}"
PHONE = rf"(?<![\p{{L}}\p{{N}}+])(?:(?:{GROUPED}|{ABROAD}|{INLAND})(?![\p{{L}}\p{{N}}]))"
COUNTRY = r"^(?:(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|0)"
ADDRESS = r"(?<![\p{L}\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?![\p{L}\p{N}]|\.\d)"
#: A capitalised word of a name, with hyphens and apostrophes but without a possessive s.
NAME_WORD = r"\p{Lu}(?:[\p{L}\p{M}]|-(?=\p{L})|['’](?=\p{L})(?!s(?!\p{L})))+"
#: Initials and particles, which stand before such words.
SMALL = r"(?:\p{Lu}\.[ -]?|[B-HJ-NP-Z] |(?:von|van|der|den|zu|ten|ter|de|del|la|di|da) )*"
NAME = rf"(?<![\p{{L}}\p{{N}}]){TITLE} {SMALL}{NAME_WORD}(?: (?!{TITLE} ){SMALL}{NAME_WORD})*"
NUMBERS = "|".join((EMAIL, CARD, PHONE, ADDRESS))
ENTITY = f"{NUMBERS}|{NAME}"

#: Syllables that surrogate names are made of, by script, and endings by part of the name.
SYLLABLES = {
    "latin": ["bar", "den", "fol", "gar", "hal", "jor", "kel", "lam", "mer", "nor", "pel", "ros", "sten", "tor", "var", "wen"],
    "cyrillic": ["бар", "ден", "фол", "гар", "хал", "жор", "кел", "лам", "мер", "нор", "пел", "рос", "стен", "тор", "вар", "вен"],
}
ENDINGS = {("latin", "m"): "o", ("latin", "f"): "ia", ("cyrillic", "m"): "ий", ("cyrillic", "f"): "ия", ("latin", "s"): "", ("cyrillic", "s"): ""}
ATTEMPTS = 16
ALPHABETS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ", "ÀÁÂÄÅÆÇÈÉÊËÍÎÏÑÓÔÖØÚÛÜÝŠŽŁ"]


def _digits(seed: Column, n: int) -> Column:
    """``n`` (at most 30) decimal digits from a hash."""
    digest = F.sha2(seed, 256)
    parts = [F.lpad((F.conv(F.substring(digest, 15 * i + 1, 15), 16, 10).cast("decimal(20,0)") % 10**10).cast("string"), 10, "0") for i in range(3)]
    return F.substring(F.concat(*parts), 1, n)


def _syllables(seed: Column, script: str, n: int) -> Column:
    digest = F.sha2(seed, 256)
    known = F.array(*[F.lit(s) for s in SYLLABLES[script]])
    return F.concat(*[known[F.conv(F.substring(digest, i + 1, 1), 16, 10).cast("int")] for i in range(n)])


def _initial(secret: str, letter: Column) -> Column:
    """Another letter of the same alphabet for each initial, and no letter for two."""
    old = new = ""
    for alphabet in ALPHABETS:
        order = sorted(alphabet, key=lambda c: hashlib.sha256(f"{secret}\x1f{c}".encode()).digest())
        old, new = old + "".join(order), new + "".join(order[1:] + order[:1])
    return F.translate(letter, old, new)


def _name_words(values: Column) -> Column:
    """(``word``, ``part``) for the words of all names among the values found in a text. ``part``
    is s for a surname, and m or f for given names."""

    def split(name: Column) -> Column:
        title = F.regexp_replace(F.regexp_extract(name, f"^({TITLE}) ", 1), r"\.", "")
        given = F.when(title.isin(FEMALE_TITLES), "f").otherwise("m")
        words = F.regexp_extract_all(F.regexp_replace(name, f"^{TITLE} ", ""), F.lit(NAME_WORD), F.lit(0))
        return let(words, lambda w: F.transform(w, lambda word, i: F.struct(word.alias("word"), F.when(i == F.size(w) - 1, "s").otherwise(given).alias("part"))))

    return F.array_distinct(F.flatten(F.transform(F.filter(values, lambda v: v.rlike(f"^{TITLE} ")), split)))


def _pattern(names: Column) -> Column:
    """What to replace in a text whose people have the given ``names`` (joined by |): the words
    of the names, with or without a title, their initials, and everything that is no name."""
    edge = r"(?![\p{L}\p{N}])"
    people = F.concat(
        F.lit(NUMBERS + r"|(?<![\p{L}\p{N}])(?:(?:"), names, F.lit(rf"){edge}|\p{{Lu}}(?=\.(?:[ -]?\p{{Lu}}\.)*[ -]?(?:"), names,
        F.lit(rf"){edge})|[B-HJ-NP-Z](?= (?:"), names, F.lit(rf"){edge}))"),
    )
    return F.when(names == "", NUMBERS).otherwise(people)


def _check_digit(digits: Column) -> Column:
    """The Luhn check digit for fifteen digits."""
    total = F.lit(0)
    for i in range(15):
        digit = F.substring(digits, i + 1, 1).cast("int") * (2 if i % 2 == 0 else 1)
        total = total + F.when(digit > 9, digit - 9).otherwise(digit)
    return ((10 - total % 10) % 10).cast("string")


def describe_entities(values: DataFrame) -> DataFrame:
    """Adds ``kind`` and ``same`` (equal for all spellings of one entity) to found values. ``part``
    tells what part of a name a value is; other values have none."""
    value = F.col("value")
    bare = F.regexp_replace(value, r"\D", "")
    inland = F.regexp_replace(F.regexp_replace(value, r"\(0\)|[^\d+]", ""), COUNTRY, "")
    script = F.when(value.rlike(r"\p{IsCyrillic}$"), "cyrillic").otherwise("latin")
    kind = (
        F.when(F.col("part") == "i", "initial").when(F.col("part").isNotNull(), F.concat_ws("-", F.lit("name"), script, "part"))
        .when(F.contains(value, F.lit("@")), "email")
        .when(value.rlike(f"^(?:{CARD})$"), "card").when(value.rlike(f"^(?:{ADDRESS})$"), "address").otherwise("phone")
    )
    same = (
        F.when(F.col("kind") == "card", bare).when(F.col("kind") == "phone", F.when(value.rlike(f"^(?:{GROUPED})$"), F.right(bare, F.lit(10))).otherwise(inland))
        .otherwise(F.lower(value))
    )
    return values.withColumn("kind", kind).withColumn("same", same)


def _draw(secret: str, attempt: int) -> Column:
    """The replacement for (``kind``, ``same``) in a given attempt, before its layout."""
    seed = F.concat_ws("\x1f", F.lit(secret), F.lit(str(attempt)), "kind", "same")
    digits = _digits(seed, 30)
    card = F.concat(F.substring("same", 1, 1), F.substring(digits, 1, 14))
    numbers = [F.substring(digits, 3 * i + 1, 3).cast("int") for i in range(4)]
    # 240.0.0.0 and above belongs to nobody, and so does every name below example.org.
    address = F.concat_ws(".", (240 + numbers[0] % 15).cast("string"), *[(n % 255).cast("string") for n in numbers[1:]])
    local = F.translate(F.substring_index("same", "@", 1), "0123456789", "5794061832")
    letters = F.translate(F.substring(digits, 1, 24), "0123456789", "abdegklmor")
    email = F.concat(
        F.substring(letters, 1, 8), F.regexp_replace(local, r"[^0-9._-]", ""), F.lit("@mail-"), F.substring(letters, 9, 8), F.lit(".example.org")
    )
    drawn = F.when(F.col("kind") == "email", email).when(F.col("kind") == "address", address).when(F.col("kind") == "card", F.concat(card, _check_digit(card)))
    for (script, part), ending in ENDINGS.items():
        name = F.concat(_syllables(seed, script, (3 if ending else 4) + attempt // 2), F.lit(ending))
        drawn = drawn.when(F.col("kind") == f"name-{script}-{part}", F.initcap(name))
    number = F.concat((2 + F.substring(digits, 1, 1).cast("int") % 8).cast("string"), F.substring(digits, 2, 29))
    return drawn.otherwise(F.substring(number, F.lit(1), F.length("same")))


def draw_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """One distinct ``surrogate`` for each distinct (``kind``, ``same``).

    A replacement that another entity holds already, or that occurs in the corpus, is drawn
    again. Nearly all entities are settled in the first attempt; names grow in later ones, so
    that there are enough for any number of people.
    """
    real = entities.select("kind", F.lower("same").alias("taken"))
    waiting, settled = entities.select("kind", "same"), None
    for attempt in range(ATTEMPTS):
        drawn = waiting.withColumn("surrogate", _draw(secret, attempt)).withColumn("taken", F.lower("surrogate"))
        first = Window.partitionBy("kind", "taken").orderBy("same")
        drawn = drawn.withColumn("turn", F.row_number().over(first))
        used = real if settled is None else real.union(settled.select("kind", F.lower("surrogate").alias("taken")))
        drawn = drawn.join(used.distinct().withColumn("used", F.lit(True)), ["kind", "taken"], "left")
        drawn = scratch_table(drawn.withColumn("free", (F.col("turn") == 1) & F.col("used").isNull()).drop("turn", "used", "taken"), "surrogates")
        new = drawn.where("free").drop("free")
        settled = new if settled is None else settled.union(new)
        waiting = drawn.where("NOT free").select("kind", "same")
        if waiting.isEmpty():
            return settled
    raise RuntimeError(f"no free surrogates left after {ATTEMPTS} attempts")


def _in_layout(value: Column, digits: Column) -> Column:
    """``value`` with its last digits replaced by ``digits``; everything else stays."""
    start = F.struct(F.lit("").alias("out"), F.length(digits).alias("left"))

    def put(state: Column, letter: Column) -> Column:
        fill = letter.rlike(r"^\d$") & (state["left"] > 0)
        return F.struct(
            F.concat(F.when(fill, F.substring(digits, state["left"], F.lit(1))).otherwise(letter), state["out"]).alias("out"),
            (state["left"] - fill.cast("int")).alias("left"),
        )

    return F.aggregate(F.split(F.reverse(value), ""), start, put, lambda s: s["out"])


def replace_personal_data(documents: DataFrame, secret: str) -> DataFrame:
    """``documents`` with personal data replaced in ``text``, and ``n_replaced`` added (a column of
    that name is replaced).

    Texts without personal data, NULL and empty ones included, come back unchanged. The
    same ``secret`` gives the same replacements in every run over the same documents.
    """
    documents = documents.drop("n_replaced")
    has = F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))
    touched = documents.where(has).withColumn("_key", F.sha2("text", 256))
    found = touched.withColumn("words", _name_words(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))))
    spelled = F.flatten(F.transform("words", lambda w: F.array(w["word"], F.upper(w["word"]))))
    longest_first = F.transform(F.sort_array(F.transform(F.array_distinct(spelled), lambda w: F.struct(F.length(w), w.alias("word"))), asc=False), lambda p: p["word"])
    found = found.withColumn("_names", F.array_join(longest_first, "|"))

    def describe(value: Column) -> Column:
        parts = F.transform(F.filter("words", lambda w: F.lower(w["word"]) == F.lower(value)), lambda w: w["part"])
        return F.struct(value.alias("value"), F.when(value.rlike(r"^\p{Lu}$"), "i").otherwise(F.array_max(parts)).alias("part"))

    hits = F.transform(F.regexp_extract_all("text", _pattern(F.col("_names")), F.lit(0)), describe)
    found = scratch_table(found.select("_key", "_names", hits.alias("hits")).dropDuplicates(["_key"]), "personal-data")
    values = scratch_table(describe_entities(found.select(F.explode("hits").alias("hit")).select("hit.*").distinct()), "entities")
    drawn = draw_surrogates(values.where("kind <> 'initial'").select("kind", "same").distinct(), secret)
    capitals = F.col("part").isNotNull() & (F.col("value") == F.upper("value"))
    new = (
        F.when(F.col("kind") == "initial", _initial(secret, F.col("value"))).when(F.col("kind").isin("card", "phone"), _in_layout(F.col("value"), F.col("surrogate")))
        .when(capitals, F.upper("surrogate")).otherwise(F.col("surrogate"))
    )
    replaced = values.join(drawn, ["kind", "same"], "left").select("value", F.coalesce("part", F.lit("")).alias("part"), new.alias("new"))
    placed = found.select("_key", "_names", F.posexplode("hits").alias("i", "hit")).select("_key", "_names", "i", "hit.value", F.coalesce("hit.part", F.lit("")).alias("part"))
    lists = placed.join(replaced, ["value", "part"]).groupBy("_key").agg(
        F.first("_names").alias("_names"), F.sort_array(F.collect_list(F.struct("i", "new", (F.col("part") != "").alias("name")))).alias("_new")
    )
    pieces = F.arrays_zip(F.split("text", _pattern(F.col("_names")), F.lit(-1)).alias("gap"), F.col("_new").alias("new"))
    changed = touched.join(lists, "_key").withColumn("_pieces", pieces)
    text = F.array_join(F.transform("_pieces", lambda p: F.concat(p["gap"], F.coalesce(p["new"]["new"], F.lit("")))), "")
    # The words of one name count once.
    goes_on = lambda p, i: p["new"]["name"] & F.coalesce(F.get("_pieces", i - 1)["new"]["name"], F.lit(False)) & p["gap"].rlike(f"^[ .-]*{SMALL}$")
    number = F.size(F.filter("_pieces", lambda p, i: p["new"].isNotNull() & ~goes_on(p, i)))
    changed = changed.withColumn("text", text).withColumn("n_replaced", number.cast("long"))
    same = documents.where(~has).withColumn("n_replaced", F.lit(0).cast("long"))
    return same.union(changed.select(*documents.columns, "n_replaced"))
