"""Replacement of personal data and secrets by keyed surrogates of the same type and format.

Every entity is replaced by one that a keyed digest of its lower-case form gives, so it reads the same wherever it
occurs, and nobody without the key can tell what it was. Marks and lengths stay: digits become digits and letters letters,
address parts stay in range, and a name keeps its gender, script and number of words. Names are replaced word by word,
so a person who is first named with a title and then by one name only is still the same one.

Surrogates of different entities must differ, and none may be an entity of the corpus. Those
that fail this draw again. A document's replacements are then joined to it by a hash of its id and text.
Everything is made of DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appmetrics.llm.storage import shared_folder

#: Titles that mark the following capitalised words as a name, by gender.
FEMALE = ["Mrs", "Ms", "Miss", "Madam", "Lady", "Dame", "Frau", "Señora", "Señorita", "Sra", "Srta", "Dra", "Madame", "Mme",
          "Mademoiselle", "Mlle", "Signora", "Госпожа"]
MALE = ["Mr", "Sir", "Lord", "Herr", "Señor", "Sr", "Monsieur", "Signor", "Господин"]
NEUTRAL = ["Mx", "Dr", "Doctor", "Doktor", "Docteur", "Доктор", "Prof", "Professor", "Professeur", "Профессор", "Rev", "Reverend"]

_TITLE = rf"(?:(?:{'|'.join(FEMALE + MALE + NEUTRAL)})\.? )+"
_ANNOUNCED = r"(?i:password|passwd|secret)[\"']?[ \t]{0,9}[=:][ \t]{0,9}[\"']?"
#: A word of a name, without what a hyphen or apostrophe joins to it.
_NAME_WORD = r"(?<![\p{L}\p{N}_])\p{Lu}\p{L}+"
#: Kinds of entities and what they look like, from the start of a word; the first that fits counts. Passwords are found with
#: the word that announces them, and names with their title. Patterns begin with what fails fast, as most words are plain.
PATTERNS = {
    "email": r"[\w.%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,24}",
    "password": rf"{_ANNOUNCED}[^\s\"']{{6,}}",
    "access_key": r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])",
    "token": r"(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\d|\.\d)",
    "card": r"(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{13,19})(?![\dA-Za-z])",
    "social_number": r"\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
    "name": rf"{_TITLE}\p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+){{0,2}}",
}
ANY = rf"(?<!\w)(?:{'|'.join(PATTERNS.values())})"
#: Draws after which a surrogate grows by a character, as its format may have no free value left.
DRAWS = 8


def _number(digest: Column, at: Column, below: int) -> Column:
    """A number from 0 to ``below`` - 1 from three hex digits of a digest, other ones for each ``at``."""
    return (F.conv(digest.substr((at * 3) % 120 + 1, F.lit(3)), 16, 10).cast("int") % below).cast("int")


def _letter(letters: str, number: Column) -> Column:
    return F.lit(letters).substr(number + 1, F.lit(1))


def _by_character(form: Column, digest: Column, keep: Column, letters: str) -> Column:
    """Digits and letters replaced one by one; the first ``keep`` characters and all marks stay."""
    def other(at: Column) -> Column:
        old = form.substr(at, F.lit(1))
        return (F.when(at <= keep, old).when(old.rlike("[0-9]"), _number(digest, at, 10).cast("string"))
                .when(old.rlike(r"\p{L}"), _letter(letters, _number(digest, at, len(letters)))).otherwise(old))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), other), "")


def _invented_name(word: Column, kind: Column, draw: Column, key: str) -> Column:
    """Syllables in the word's script, with an ending by gender for given names."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("name"), word, draw.cast("string")), 512)

    def syllables(consonants: str, vowels: str, female: str, male: str) -> Column:
        parts = F.transform(F.sequence(F.lit(1), 3 + F.floor(draw / DRAWS).cast("int")), lambda k: F.concat(
            _letter(consonants, _number(digest, k * 2, len(consonants))),
            _letter(vowels, _number(digest, k * 2 + 1, len(vowels)))))
        return F.concat(F.array_join(parts, ""), F.when(kind == "name_female", female).when(
            kind == "name_male", male).otherwise(""))
    return F.when(word.rlike(r"\p{IsCyrillic}"), syllables("бвгдзклмнпрст", "аеиоу", "на", "н")).otherwise(
        syllables("bdfgklmnprstv", "aeiou", "na", "n"))


def _surrogate(form: Column, kind: Column, draw: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, form, draw.cast("string")), 512)
    plain = "abcdefghijklmnopqrstuvwxyz"
    address = F.array_join(F.transform(F.split(form, r"\."), lambda part, at: F.when(
        F.length(part) == 3, 100 + _number(digest, at, 155)).when(F.length(part) == 2, 10 + _number(digest, at, 90))
        .otherwise(1 + _number(digest, at, 9)).cast("string")), ".")
    user, domain = F.substring_index(form, "@", 1), F.substring_index(form, "@", -1)
    top = F.substring_index(domain, ".", -1)
    email = F.concat(_by_character(user, digest, F.lit(0), plain), F.lit("@"), _by_character(
        domain.substr(F.lit(1), F.length(domain) - F.length(top)), F.reverse(digest), F.lit(0), plain), top)
    country = F.length(F.regexp_extract(form, r"^\+\d{1,3}(?=[ .(-])", 0))
    new = (F.when(kind == "email", email).when(kind == "ip", address)
           .when(kind == "token", _by_character(form, digest, F.lit(0), "abcdef"))
           .when(kind == "access_key", _by_character(form, digest, F.lit(4), plain))
           .when(kind == "phone", _by_character(form, digest, country, plain))
           .otherwise(_by_character(form, digest, F.lit(0), plain)))
    longer = F.floor(draw / DRAWS).cast("int")
    return F.when(kind.startswith("name"), _invented_name(form, kind, draw, key)).otherwise(F.concat(new, F.when(longer > 0, _by_character(F.repeat(F.lit("0"), longer), F.reverse(digest), F.lit(0),
                                                          plain)).otherwise("")))


def _kind(entity: Column) -> Column:
    fits = [F.when(entity.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in PATTERNS.items()]
    return F.coalesce(*fits, F.lit("other"))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(form, surrogate) for distinct (form, kind); no two surrogates are equal and none is a form."""
    shared_folder(entities.sparkSession)
    forms = entities.select("form")
    given, left, draw = None, entities, 0
    while True:
        drawn = left.withColumn("surrogate", _surrogate(F.col("form"), F.col("kind"), F.lit(draw), key))
        first = drawn.groupBy("surrogate").agg(F.min("form").alias("form"))
        free = first.join(forms.select(F.col("form").alias("surrogate")), "surrogate", "left_anti")
        if given is not None:
            free = free.join(given, "surrogate", "left_anti")
        free = free.select("form", "surrogate").checkpoint()
        given = free if given is None else given.union(free)
        left = left.join(free, "form", "left_anti").checkpoint()
        if left.isEmpty():
            return given
        draw += 1


def _in_case_of(surrogate: Column, entity: Column) -> Column:
    """Capitals as in the entity: everywhere, at the start, or nowhere."""
    return F.when(entity == F.lower(entity), surrogate).when(entity == F.upper(entity), F.upper(surrogate)).when(
        entity.rlike(r"^\p{Lu}\p{L}+$"), F.initcap(surrogate)).otherwise(surrogate)


def _values(entity: Column, kind: Column) -> Column:
    """(value, kind) of what is replaced in an entity: each word of a name, and a password without its announcement."""
    title = F.regexp_extract(entity, f"^{_TITLE}", 0)
    has = lambda titles: title.rlike(rf"(?:^| )(?:{'|'.join(titles)})[. ]")
    gender = F.when(has(FEMALE), "name_female").when(has(MALE), "name_male").otherwise("name_neutral")
    words = F.regexp_extract_all(F.substr(entity, F.length(title) + 1), F.lit(f"({_NAME_WORD})"), F.lit(1))
    one = lambda value, kind: F.struct(value.alias("value"), kind.alias("kind"))
    return F.when(kind == "name", F.transform(words, lambda word, at: one(word, F.when(
        (at == 0) & (F.size(words) > 1), gender).otherwise(F.lit("name_of_family"))))).otherwise(
        F.array(one(F.regexp_replace(entity, f"^{_ANNOUNCED}", ""), kind)))


def _renamed(text: Column, names: Column) -> Column:
    """``text`` with the capitalised words that ``names`` holds in lower case replaced."""
    words = F.regexp_extract_all(text, F.lit(f"({_NAME_WORD})"), F.lit(1))
    return F.array_join(F.zip_with(F.split(text, _NAME_WORD, -1), words, lambda a, word: F.concat(a, F.coalesce(
        _in_case_of(F.element_at(names, F.lower(word)), word), word, F.lit("")))), "")


def replace_entities(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with entities replaced in ``text``, and their number in ``n_replaced``.

    A null text stays null. Texts without entities are unchanged. Equal texts stay equal. Names are found
    after a title, which tells their gender; then each of their words is replaced in all of the document, and
    counts where it stands without the title. Other columns are passed on; one named ``n_replaced`` is replaced.
    """
    shared_folder(documents.sparkSession)
    names = [c for c in documents.columns if c != "n_replaced"]
    marked = documents.select(*names, F.xxhash64("text").alias("_hash"), F.length("text").alias("_length"))
    matches = marked.select("_hash", "_length", F.explode(F.regexp_extract_all("text", F.lit(f"({ANY})"), F.lit(1)))
                            .alias("entity")).distinct().withColumn("kind", _kind(F.col("entity")))
    found = matches.select("_hash", "_length", "entity", F.explode(_values(F.col("entity"), F.col("kind"))).alias("of")).select(
        "_hash", "_length", "entity", "of.*", F.lower("of.value").alias("form")).checkpoint()
    entities = found.groupBy("form").agg(F.min("kind").alias("kind"))
    surrogates = assign_surrogates(entities.checkpoint(), key)
    named = F.col("kind").startswith("name")
    new = F.concat(F.expr("left(entity, length(entity) - length(value))"), _in_case_of(F.col("surrogate"), F.col("value")))
    lists = found.join(surrogates, "form").groupBy("_hash", "_length").agg(
        F.map_from_entries(F.collect_set(F.when(~named, F.struct("entity", new.alias("new"))))).alias("_new"),
        F.map_from_entries(F.collect_set(F.when(named, F.struct("form", "surrogate")))).alias("_names"))
    between = F.split("text", ANY, -1)
    old = F.regexp_extract_all("text", F.lit(f"({ANY})"), F.lit(1))
    rename = lambda part: F.when(F.size("_names") > 0, _renamed(part, F.col("_names"))).otherwise(part)
    text = F.when(F.col("_new").isNull(), F.col("text")).otherwise(F.array_join(F.zip_with(
        between, old, lambda a, b: F.concat(rename(a), F.coalesce(F.element_at("_new", b), rename(b), F.lit("")))), ""))
    again = F.when(F.size("_names") > 0, F.aggregate(between, F.lit(0), lambda n, part: n + F.size(F.filter(
        F.regexp_extract_all(part, F.lit(f"({_NAME_WORD})"), F.lit(1)),
        lambda word: F.map_contains_key("_names", F.lower(word)))))).otherwise(0)
    count = F.when(F.col("_new").isNull(), F.lit(0)).otherwise(F.size(old) + again)
    joined = marked.join(lists, ["_hash", "_length"], "left")
    return joined.select(*[text.alias("text") if c == "text" else F.col(c) for c in names], count.alias("n_replaced"))
